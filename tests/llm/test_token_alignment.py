"""Token alignment against a plain walk over both tokenizers' tokens. The texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest

from bandwatch.llm import token_alignment
from bandwatch.llm.token_alignment import align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, n int, a string"


def make_texts():
    draw = random.Random(4)
    parts = ["tokenization", "naïve", "日本語", "🙂", "don't", "12345", "x=y;", "\r\n", "\n", "  ", " ", "\t", " ",
             " ", "<|endoftext|>", "</s>", "<0x41>", "é", "ﬁ", "A", ");\r", "\x1c", "unbelievably", "the"]
    mixed = ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(150)]
    words = [" ".join(draw.choices(parts[:7] + parts[-2:], k=40)) for _ in range(30)]
    return [None, "", " ", "  ", "a", " a", "a ", "\n", "▁", "a▁b", "word " * 20_000, "x" * 5_000, *mixed, *words,
            words[0], words[0]]


def by_walking(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}

    def tokens(text):
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        names = [second.id_to_piece(i) for i in b]
        return (list(zip(a.ids, [bytes(map(byte_of.get, t)) for t in a.tokens], strict=True)),
                [(i, bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode())
                 for i, n in zip(b, names, strict=True)])

    links, results = {}, {}
    for i, text in rows:
        a, b = tokens(text) if text else ([], [])
        if not a or not b or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            results[i], links[i] = (0, 0, 0, ""), []
            continue
        groups, own, left, right, x, y = [], [], [], [], 0, 0
        while a or b or left:  # x and y are the bytes covered so far
            if left and x == y:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
                continue
            if x <= y:
                number, token = a.pop(0)
                left.append(number)
                if x < y:
                    own.append((number, right[-1]))
                x += len(token)
                if len(right) == 0:
                    number, token = b.pop(0)
                    right.append(number)
                    own.append((left[-1], number))
                    y += len(token)
            else:
                number, token = b.pop(0)
                right.append(number)
                own.append((left[-1], number))
                y += len(token)
        links[i] = own
        results[i] = (sum(len(g.split("|")[0].split(",")) for g in groups),
                      sum(len(g.split("|")[1].split(",")) for g in groups), len(groups),
                      hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for own in links.values() for pair in set(own))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    return sorted((i, n_a, n_b, n_groups, len(links[i]), digest, sum(counts[p] == best[p[0]] for p in links[i]),
                   sum(counts[p] for p in links[i])) for i, (n_a, n_b, n_groups, digest) in results.items()), counts


@pytest.mark.parametrize("block_bytes,remembered", [(4 << 20, 250_000), (2_000, 50)])
def test_equals_a_walk_over_the_tokens(spark, monkeypatch, block_bytes, remembered):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
    rows = [(i, text) for i, text in enumerate(make_texts())]
    docs = spark.createDataFrame([(*row, 1, "own") for row in rows], SCHEMA)
    documents, pairs = align_tokens(docs, *PATHS)
    expected, counts = by_walking(rows)
    assert sorted(map(tuple, documents.collect())) == expected
    assert {(r.a, r.b): r.n for r in pairs.collect()} == counts
    assert sum(row[1] > 0 for row in expected) > 150


def test_empty_table(spark):
    documents, pairs = align_tokens(spark.createDataFrame([], SCHEMA), *PATHS)
    assert (documents.count(), pairs.count()) == (0, 0)
