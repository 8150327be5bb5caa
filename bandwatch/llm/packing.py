"""Hierarchical packing of tokenised documents into training sequences.

Each document (its token ids and one separator id) is cut into full windows; what remains is
routed to the tier of context lengths (1024, 512, 256, 128 by default) that it more than half
fills. Tiers are packed from the longest: a window opens with a remainder of its own tier, its
gap is filled with the longest pieces from the shorter tiers that fit, and the last few tokens
with a cut piece, so every window is exactly full. The tail of a pack becomes windows of
power-of-two length. Sequences are dealt to step groups of equal token counts.

Every task packs the documents it reads, a bounded number of tokens at a time, so texts are
never shuffled and no group grows with the data.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bandwatch.llm.text_arrays import slices

WINDOW = 1024
SMALLEST_TIER = 128
#: Tokens packed together, and tokens in a step group (a multiple of the window).
PACK_TOKENS = 1 << 21
STEP_TOKENS = 64 * WINDOW
#: Distinct words whose ids a task keeps.
CACHED_WORDS = 600_000

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long, sequence_length long, step_group long")

#: White space whose split into tokens depends on more than one neighbour.
_LONG_GAP = re.compile(r"\s\s\s|\s\s\Z")


#: How the byte-level vocabulary's own tokenizer splits a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, the same as the tokenizer file gives.

    The tokenizer never joins a space with what stands before it, so texts are split before
    their spaces and each distinct word is encoded once, from the same vocabulary written as
    ranks (the file's name ending in .tiktoken). Texts with longer runs of white space or with
    the name of a special token are encoded whole by the tokenizer itself."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens={})
        self.ids: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids,
                        "<u4").tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.ids) > CACHED_WORDS:
            self.ids = {}
        plain = [not _LONG_GAP.search(t) and not any(s in t for s in self.special)
                 for t in texts]
        words = [t.split(" ") if p else [] for t, p in zip(texts, plain, strict=True)]
        encode, known = self.words.encode_ordinary, self.ids
        for word in set().union(*words).difference(known):
            known[word] = array("I", encode(" " + word)).tobytes()
        find = known.__getitem__
        return [array("I", encode(own[0])).tobytes() + b"".join(map(find, own[1:])) if p
                else self._whole(text)
                for text, own, p in zip(texts, words, plain, strict=True)]


def pack_remainders(remainders: list[tuple[int, int]], window: int = WINDOW,
                    smallest: int = SMALLEST_TIER) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences, as lists of (item, first token, tokens), that hold (item, tokens) remainders
    shorter than the window. All have a power-of-two length without padding."""
    pool = sorted((size, item, 0) for item, size in remainders if size)
    total = sum(size for size, _, _ in pool)
    while total:
        longest = pool[-1][0]
        tier = window
        while tier > smallest and longest * 2 <= tier:
            tier //= 2
        while tier > total:
            tier //= 2
        gap, sequence = tier, []
        while gap:
            at = bisect_right(pool, (gap, 1 << 62, 0)) - 1
            if at >= 0:
                size, item, first = pool.pop(at)
            else:  # nothing fits: cut the shortest piece
                size, item, first = pool.pop(0)
                insort(pool, (size - gap, item, first + gap))
                size = gap
            sequence.append((item, first, size))
            gap -= size
        total -= tier
        yield sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, *, separator: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences; one row per piece of a document.

    A piece is `length` ids of its document from `start`, placed at `offset` of the sequence
    `sequence_id`; `ids_crc32` is the checksum of its ids as little-endian 32-bit numbers, and
    `ids` (with `with_ids`) the ids themselves. `doc_tokens` counts the document's ids with the
    separator. A null or empty text is the separator alone; rows repeating an id are packed on
    their own. Other columns are ignored."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(tokenizer_path)
        end = np.array([separator], "<u4").tobytes()
        sequence_id = TaskContext.get().partitionId() << 40
        placed_tokens = 0

        def emit(held: list[tuple[int, bytes]]) -> pa.RecordBatch:
            nonlocal sequence_id, placed_tokens
            rows, remainders = [], []

            def place(item: int, start: int, length: int, offset: int, total: int) -> None:
                doc_id, ids = held[item]
                own = ids[4 * start:4 * (start + length)]
                rows.append((doc_id, start, length, zlib.crc32(own), len(ids) // 4, sequence_id,
                             offset, total, placed_tokens // STEP_TOKENS
                             + (TaskContext.get().partitionId() << 40), *([own] * with_ids)))

            for item, (_, ids) in enumerate(held):
                full, rest = divmod(len(ids) // 4, WINDOW)
                for k in range(full):
                    place(item, k * WINDOW, WINDOW, 0, WINDOW)
                    sequence_id += 1
                    placed_tokens += WINDOW
                remainders.append((item, rest))
            for sequence in pack_remainders(remainders):
                total, offset = sum(size for _, _, size in sequence), 0
                for item, first, size in sequence:
                    start = len(held[item][1]) // 4 // WINDOW * WINDOW + first
                    place(item, start, size, offset, total)
                    offset += size
                sequence_id += 1
                placed_tokens += total
            columns = list(zip(*rows, strict=True))
            names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")] + ["ids"] * with_ids
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64())
                 for n, c in zip(names, columns, strict=True)], names)

        held, tokens = [], 0
        for batch in batches:
            for part in slices(batch):
                texts = [x or "" for x in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts),
                                       strict=True):
                    held.append((doc_id, ids + end))
                    tokens += len(ids) // 4 + 1
                if tokens >= PACK_TOKENS:
                    yield emit(held)
                    held, tokens = [], 0
        if held:
            yield emit(held)

    return docs.select("doc_id", "text").mapInArrow(
        pack, PIECE_SCHEMA + ", ids binary" * with_ids)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
