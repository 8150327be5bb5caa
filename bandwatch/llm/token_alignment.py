"""Alignment of two tokenizers over a corpus: which tokens of one cover which of the other.

Both tokenizers cut a text's bytes into tokens. Where both cut at the same place, a group ends.
Most groups are one token of each with the same bytes. For these, an array gives every id of the
first tokenizer the id of the second with the same bytes, and the documents that hold such a pair
are counted in vectors as long as the vocabulary. Only the other pairs are shuffled, after each
block of documents has combined its own.

Neither tokenizer joins a space with what stands before it, so texts are cut there and every
distinct piece is aligned once by each worker.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.packing import SPLIT_PATTERN
from bandwatch.llm.tables import stored
from bandwatch.llm.text_arrays import slices

#: Bytes of text whose documents form a block, and distinct pieces that a worker remembers.
BLOCK_BYTES = 4 << 20
REMEMBERED = 250_000

# Characters that count as white space in Unicode.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE_CHARACTERS = {chr(i) for i in range(0x3001) if re.match(f"[{_WHITE}]", chr(i))}
_RUN = re.compile(f"[{_WHITE}] ")
_BEFORE_SPACE = re.compile(f"(?<=[^{_WHITE}])(?= )")

DOCUMENT_FIELDS = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
                   "n_links": pa.int64(), "groups_sha256": pa.string()}
_BLOCKS = ("block long, docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, "
           "n_links: long, groups_sha256: string>>, ends binary, links binary, times binary, "
           "pairs array<struct<a: int, b: int, n: long>>, same array<long>")


def pieces(text: str) -> list[str]:
    """`text`, which begins with a space, cut before each space that follows other characters."""
    if _RUN.search(text):
        return _BEFORE_SPACE.split(text)
    return [" " + word for word in text[1:].split(" ")]


class Aligner:
    """Aligns texts of a byte-level vocabulary, written as ranks, and a sentencepiece model."""

    def __init__(self, ranks_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.space = names.index("▁")
        assert not any(re.search("[^▁]▁", name) for name in names), "a token spans a space"
        bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                   for i, name in enumerate(names)]
        by_bytes = {}
        for i, token in enumerate(bytes_b):
            if token not in by_bytes or self.b.is_byte(by_bytes[token]):
                by_bytes[token] = i
        size = max(ranks.values()) + 1
        self.same = np.full(size, -1)
        self.length_a = np.zeros(size, np.int64)
        for token, i in ranks.items():
            self.same[i], self.length_a[i] = by_bytes.get(token, -1), len(token)
        self.bytes_b, self.length_b = bytes_b, np.array([len(token) for token in bytes_b])
        # how each id is written inside its side of a group, and at that side's end
        self.written = [f"{i}{end}" for end in ",|" for i in range(size)]
        self.written += [f"{i}{end}" for end in (",", ";", "\n") for i in range(len(names))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        # the first entry stands for pieces whose bytes a tokenizer doesn't give back
        self.groups: list[str | None] = [None]
        self.counts = np.zeros((1, 4), np.int64)
        self.starts = np.zeros(2, np.int64)
        self.pairs = np.zeros((0, 2), np.int64)

    def learn(self, new: list[str]) -> None:
        """Align pieces all at once and remember, for each, its groups as text, its numbers of tokens,
        groups and links, and its linked pairs."""
        # pieces that end with a character can be read as one text, as both cut before a space
        new = sorted(new, key=lambda piece: piece[-1] in _WHITE_CHARACTERS)
        joined = sum(piece[-1] not in _WHITE_CHARACTERS for piece in new)
        ids_a = self.a.encode_ordinary("".join(new[:joined]))
        for piece in new[joined:]:
            ids_a += self.a.encode_ordinary(piece)
        ids_b = [ids if piece != " " else [self.space] for piece, ids in
                 zip(new, self.b.encode([p[1:] for p in new], num_threads=1), strict=True)]
        n_b = np.array(list(map(len, ids_b)))
        given = b"".join(map(self.bytes_b.__getitem__, chain.from_iterable(ids_b)))
        if given != "".join(new).encode():
            changed = [piece for piece, ids in zip(new, ids_b, strict=True)
                       if b"".join(map(self.bytes_b.__getitem__, ids)) != piece.encode()]
            self.known.update(dict.fromkeys(changed, 0))
            if len(changed) < len(new):
                self.learn(list(set(new).difference(changed)))
            return
        a, b = (np.array(ids, np.int64) for ids in (ids_a, list(chain.from_iterable(ids_b))))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        last_b = np.cumsum(n_b) - 1
        n_a = np.diff(np.searchsorted(ends_a, ends_b[last_b]) + 1, prepend=0)
        # between two neighbouring cuts lies exactly one pair of overlapping tokens
        cuts = np.union1d(ends_a, ends_b)
        groups = np.intersect1d(ends_a, ends_b, assume_unique=True)
        link_a, link_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        group_a, group_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
        owner = np.repeat(np.arange(len(new)), n_a)  # the piece of each token of the first side
        n_links = np.bincount(owner[link_a], minlength=len(new))
        closes_a = np.append(group_a[1:] != group_a[:-1], True)
        closes_b = np.append(group_b[1:] != group_b[:-1], True) * 1
        closes_b[last_b] = 2
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + closes_a * len(self.same)
        text[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = (
            b + 2 * len(self.same) + closes_b * len(self.bytes_b))
        first = len(self.groups)
        self.groups += "".join(map(self.written.__getitem__, text.tolist())).split("\n")[:-1]
        n_groups = np.bincount(owner[closes_a], minlength=len(new))
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_links], axis=1)])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(n_links))
        self.pairs = np.concatenate([self.pairs, np.stack([a[link_a], b[link_b]], axis=1)])
        self.known.update(zip(new, range(first, len(self.groups)), strict=True))

    def documents(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: counts of tokens, groups and links, and its groups as text. And per text and linked
        pair of ids: the text's number, the pair as one number, and how often it is linked."""
        cut = [pieces(" " + text) if text else [] for text in texts]
        new = set().union(*cut).difference(self.known)
        if len(new) + len(self.known) > REMEMBERED:
            self._forget()
            new = set().union(*cut)
        if new:
            self.learn(list(new))
        find, written = self.known.__getitem__, self.groups
        numbers = [list(map(find, own)) for own in cut]
        groups = []
        for i, own in enumerate(numbers):
            parts = list(map(written.__getitem__, own))
            if None in parts:
                parts, numbers[i] = [], []
            groups.append(";".join(parts))
        sizes = np.array([len(own) for own in numbers], np.int64)
        doc = np.repeat(np.arange(len(texts)), sizes)
        piece = np.array([n for own in numbers for n in own], np.int64)
        counts = np.stack([np.bincount(doc, self.counts[piece, k], len(texts)) for k in range(4)], axis=1)
        both, times = np.unique(doc * len(self.groups) + piece, return_counts=True)
        doc, piece = np.divmod(both, len(self.groups))
        links = self.starts[piece + 1] - self.starts[piece]
        at = np.arange(links.sum()) + np.repeat(self.starts[piece] - np.cumsum(links) + links, links)
        pair = self.pairs[at, 0] * len(self.bytes_b) + self.pairs[at, 1]
        order = np.lexsort((pair, np.repeat(doc, links)))
        doc, pair, times = np.repeat(doc, links)[order], pair[order], np.repeat(times, links)[order]
        first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1]))[:len(doc)])
        return (counts.astype(np.int64), groups, doc[first], pair[first],
                np.add.reduceat(times, first) if len(first) else times)


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(*paths: str) -> Aligner:
    """The worker's aligner, which remembers pieces from one task to the next."""
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def _structs(columns: dict[str, pa.Array]) -> pa.Array:
    """One list that holds the columns' rows as structs."""
    rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


def align_tokens(docs: DataFrame, ranks_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level vocabulary (a, written as ranks) with those of a sentencepiece
    model (b) in whole texts of `docs` (doc_id, text), each read with a space before it.

    Returns two tables. Per document: doc_id, n_a, n_b (tokens), n_groups, n_links (overlapping pairs
    of tokens), groups_sha256 (digest of the groups written as `a1,a2|b1;a3|b2`), n_best (links whose
    pair is the commonest of its a) and count_sum (over links, the pair's number of documents). Per
    linked pair of ids: a, b, n (documents that link them).

    Texts that are null, empty, or that a tokenizer doesn't give back byte for byte have no tokens:
    zeros and an empty digest. Rows repeating an id are documents of their own. Other columns are
    ignored."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks_path, piece_path)
        size, width = len(aligner.same), len(aligner.bytes_b)
        same_pairs = np.zeros(size, np.int64)
        names = [field.split()[0] for field in re.split(r", (?=\w+ )", _BLOCKS)]
        block = TaskContext.get().partitionId() << 32

        def row(*values: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(values), names)

        nothing = _structs({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()),
                            "n": pa.array([], pa.int64())})
        for batch in batches:
            for part in slices(batch, limit=BLOCK_BYTES):
                counts, groups, doc, pair, times = aligner.documents(part.column("text").to_pylist())
                a, b = np.divmod(pair, width)
                regular = aligner.same[a] == b
                same_pairs += np.bincount(a[regular], minlength=size)
                own, link, n = np.unique(pair[~regular], return_inverse=True, return_counts=True)
                links = a.copy()
                links[~regular] = link + size
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                yield row(
                    pa.array([block]),
                    _structs(dict(zip(DOCUMENT_FIELDS, [
                        part.column("doc_id").cast(pa.int64()), *map(pa.array, counts.T), pa.array(digests)],
                        strict=True))),
                    pa.array([np.searchsorted(doc, np.arange(len(part) + 1)).astype("<i8").tobytes()]),
                    pa.array([links.astype("<i4").tobytes()]), pa.array([times.astype("<i4").tobytes()]),
                    _structs({"a": pa.array((own // width).astype(np.int32)),
                              "b": pa.array((own % width).astype(np.int32)), "n": pa.array(n)}),
                    pa.nulls(1, pa.list_(pa.int64())))
                block += 1
        yield row(pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.struct(list(DOCUMENT_FIELDS.items())))),
                  *[pa.nulls(1, pa.binary())] * 3, nothing, pa.array([same_pairs], pa.list_(pa.int64())))

    blocks = docs.select("doc_id", "text").mapInArrow(encode, _BLOCKS).transform(stored)
    aligner = _aligner(ranks_path, piece_path)
    size = len(aligner.same)
    irregular = (blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("n"))
                 .transform(stored))
    # both collect at most one row for each id of the vocabulary
    same = np.zeros(size, np.int64)
    for row in blocks.select(F.posexplode("same").alias("a", "n")).groupBy("a").agg(F.sum("n")).collect():
        same[row[0]] = row[1]
    best = same.copy()
    for row in irregular.groupBy("a").agg(F.max("n")).collect():
        best[row[0]] = max(best[row[0]], row[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part = batch.slice(i, 1)
                documents = part.column("docs").flatten()
                ends, links, times = (np.frombuffer(part.column(c)[0].as_py(), t) for c, t in
                                      (("ends", "<i8"), ("links", "<i4"), ("times", "<i4")))
                own = part.column("own").flatten()
                numbers, ids = (own.field(c).to_numpy(zero_copy_only=False) for c in ("n", "a"))
                n = np.concatenate([same, numbers])[links]
                top = np.concatenate([best, best[ids]])[links]
                sums = np.append(0, np.cumsum(n * times))
                commonest = np.append(0, np.cumsum((n == top) * times))
                yield pa.RecordBatch.from_arrays(
                    [*documents.flatten(), pa.array(np.diff(commonest[ends])), pa.array(np.diff(sums[ends]))],
                    [*DOCUMENT_FIELDS, "n_best", "count_sum"])

    # each block gets the corpus-wide numbers of its own pairs, in their order
    needed = (blocks.where("docs IS NOT NULL").select("block", F.posexplode("pairs").alias("at", "pair"))
              .select("block", "at", "pair.a", "pair.b").join(irregular, ["a", "b"])
              .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "a", "n"))).alias("own")))
    no_pairs = F.expr("cast(array() AS array<struct<at: int, a: int, n: long>>)")
    documents = (blocks.where("docs IS NOT NULL").join(needed, "block", "left")
                 .select("docs", "ends", "links", "times", F.coalesce("own", no_pairs).alias("own"))
                 .mapInArrow(count, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                             "groups_sha256 string, n_best long, count_sum long"))
    regular = docs.sparkSession.createDataFrame(
        [(int(a), int(aligner.same[a]), int(same[a])) for a in np.flatnonzero(same)], "a int, b int, n long")
    return documents, irregular.unionByName(regular)
