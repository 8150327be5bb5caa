"""Removal of passages that occur earlier in the corpus, by blockwise suffix sorting.

Suffixes matter here only as far as their first LENGTH bytes. Positions of a difference cover
are ranked first: whatever two suffixes agree on LENGTH bytes, some cover position lies at the
same distance after both, so a suffix without a repeated cover string behind it is unique and
needs no sorting. The rest are dealt into buckets and sorted one bucket at a time; equal ones
stand together and all but the earliest are repeats. Strings are ordered by 64-bit fingerprints,
since any order that keeps equal strings together will do.

Texts are held in compressed blocks of a few megabytes, so memory does not grow with the data."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.tables import stored
from bandwatch.llm.text_arrays import distinct, prefix_sums, slices, substring_hashes, text_bytes

#: Bytes of a repeated string.
LENGTH = 100
#: A difference cover: every distance modulo PERIOD is a difference of two of its numbers.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
COVERED = LENGTH - PERIOD + 1
BLOCK_BYTES, BUCKET_BYTES = 4 << 20, 8 << 20
#: Buckets are sorted in so many turns, each with its share of the suffixes on disk.
TURNS = 2


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts in blocks: block, doc_ids (ascending), ends of the texts, text (compressed). Blocks
    are numbered in the order of their documents."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            raw = b"".join(text for _, text in held)
            return pa.RecordBatch.from_arrays([
                pa.array([block]), pa.array([[i for i, _ in held]], pa.list_(pa.int64())),
                pa.array([np.cumsum([len(t) for _, t in held])], pa.list_(pa.int64())),
                pa.array([pa.compress(raw, "zstd", asbytes=True)])],
                ["block", "doc_ids", "ends", "text"])

        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                raw = data.tobytes()
                held += [(i, raw[a:b]) for i, a, b in zip(
                    part.column("doc_id").to_pylist(), offsets[:-1], offsets[1:], strict=True)]
                size += len(raw)
                if size >= BLOCK_BYTES:
                    yield row()
                    block, held, size = block + 1, [], 0
        if held:
            yield row()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return ordered.mapInArrow(
        build, "block long, doc_ids array<long>, ends array<long>, text binary")


class _Block:
    """One block's text with the hashes of its substrings."""

    def __init__(self, row: dict):
        self.block, self.doc_ids = row["block"], np.array(row["doc_ids"], np.int64)
        self.offsets = np.concatenate([[0], np.array(row["ends"], np.int64)])
        self.raw = pa.decompress(row["text"], int(self.offsets[-1]), "zstd", asbytes=True)
        self.sums = prefix_sums(np.frombuffer(self.raw, np.uint8))

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return substring_hashes(self.sums, starts, starts + length)

    def cover(self) -> np.ndarray:
        """Cover positions with COVERED bytes of their text from there."""
        pattern = np.array(COVER)
        found = [a + (np.arange(0, b - a, PERIOD)[:, None] + pattern).ravel()
                 for a, b in zip(self.offsets[:-1], self.offsets[1:], strict=True)]
        ends = np.repeat(self.offsets[1:], [len(x) for x in found])
        flat = np.concatenate(found) if found else np.zeros(0, np.int64)
        return flat[flat + COVERED <= ends]

    def tied(self, found: list[dict], buckets: int) -> np.ndarray:
        """Suffixes of at least LENGTH bytes that a repeated cover string follows in time, `found`
        telling which of the block's cover strings other blocks have."""
        cover = self.cover()
        own, place, counts = np.unique(self.hashes(cover, COVERED), return_inverse=True,
                                       return_counts=True)
        hits = cover[((counts > 1) | _found(own, found, buckets))[place]]
        marks = np.zeros(len(self.raw) + 1, np.int32)
        np.add.at(marks, np.maximum(hits - PERIOD + 1, 0), 1)
        np.add.at(marks, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
        ends = self.offsets[np.searchsorted(self.offsets, starts, side="right")]
        return starts[starts + LENGTH <= ends]


def _over_blocks(rows: DataFrame, work: Callable[[_Block, dict], list[dict]], schema: str,
                 kinds: dict) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pylist(work(_Block(row), row), pa.schema(kinds))

    return rows.mapInArrow(run, schema)


def _edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Offsets of the buckets in sorted hashes, which are dealt by value."""
    number = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(number, np.arange(buckets + 1, dtype=np.uint64))


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as steps, their lowest bytes first: the high bytes of steps are mostly zero
    and vanish when Spark compresses the shuffle."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _dealt(block: int, hashes: np.ndarray, buckets: int, turn: int = 0, turns: int = 1
           ) -> list[dict]:
    """Sorted distinct hashes of a block, dealt into the buckets whose turn it is."""
    edges = _edges(hashes, buckets)
    return [{"bucket": i, "block": block, "hashes": _packed(hashes[edges[i]:edges[i + 1]])}
            for i in range(turn, buckets, turns) if edges[i + 1] > edges[i]]


def _found(hashes: np.ndarray, found: list[dict] | None, buckets: int) -> np.ndarray:
    """Which of a block's sorted distinct hashes the sorted buckets marked."""
    marks, edges = np.zeros(len(hashes), bool), _edges(hashes, buckets)
    for part in found or []:
        a, b = edges[part["bucket"]], edges[part["bucket"] + 1]
        marks[a:b] = np.unpackbits(np.frombuffer(part["marks"], np.uint8), count=b - a)
    return marks


def _sorted_buckets(dealt: DataFrame, name: str, *, first: bool) -> DataFrame:
    """Sort each bucket and tell every block (block, `name`), by one bit for each hash that it
    sent, which of them another block has too; the first block that has one only with `first`."""
    def sort(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        parts = [_unpacked(data) for data in group.column("hashes").to_pylist()]
        values = np.concatenate(parts)
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        same = ranked[1:] == ranked[:-1]
        again = np.append(False, same)
        if first:
            again |= np.append(same, False)
        marks = np.zeros(len(values), bool)
        marks[order] = again
        own = np.split(marks, np.cumsum([len(part) for part in parts])[:-1])
        return pa.table({"block": group.column("block"), "bucket": group.column("bucket"),
                         "marks": pa.array([np.packbits(m).tobytes() for m in own])})

    return (dealt.groupBy("bucket").applyInArrow(sort, "block long, bucket int, marks binary")
            .groupBy("block").agg(F.collect_list(F.struct("bucket", "marks")).alias(name)))


def remove_repeated_passages(docs: DataFrame, *, with_text: bool = False) -> DataFrame:
    """Take out of every text of `docs` (doc_id, text) each byte that a LENGTH-byte string covers
    which also starts earlier: in a document with a smaller doc_id, or before it in the same one.

    Texts are UTF-8 bytes, a null text is empty, and strings never cross documents. All strings
    are judged on the input. Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 (hexadecimal, of what is left) and, with `with_text`, kept (what is left)."""
    blocks = stored(_blocks(docs))
    total = blocks.agg(F.sum(F.expr("element_at(ends, -1)"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    dealt_schema = "bucket int, block long, hashes binary"
    dealt_kinds = {"bucket": pa.int32(), "block": pa.int64(), "hashes": pa.binary()}

    def cover_ranks(block: _Block, row: dict) -> list[dict]:
        return _dealt(block.block, distinct(block.hashes(block.cover(), COVERED)), buckets)

    def suffixes(turn: int) -> Callable[[_Block, dict], list[dict]]:
        return lambda block, row: _dealt(
            block.block, distinct(block.hashes(block.tied(row["shared"], buckets), LENGTH)),
            buckets, turn, TURNS)

    def cut(block: _Block, row: dict) -> list[dict]:
        starts = block.tied(row["shared"], buckets)
        own, first, place = np.unique(block.hashes(starts, LENGTH), return_index=True,
                                      return_inverse=True)
        repeat = np.ones(len(starts), bool)
        repeat[first] = False
        for turn in range(TURNS):
            repeat |= _found(own, row[f"earlier_{turn}"], buckets)[place]
        marks = np.zeros(len(block.raw) + 1, np.int32)
        np.add.at(marks, starts[repeat], 1)
        np.add.at(marks, starts[repeat] + LENGTH, -1)
        gone, data, rows = np.cumsum(marks[:-1]) > 0, np.frombuffer(block.raw, np.uint8), []
        for doc_id, a, b in zip(block.doc_ids.tolist(), block.offsets[:-1], block.offsets[1:],
                                strict=True):
            own = gone[a:b]
            kept = data[a:b][~own].tobytes()
            rows.append({"doc_id": doc_id, "n_bytes": int(b - a), "n_removed": int(own.sum()),
                         "n_spans": int((own & ~np.append(False, own[:-1])[:len(own)]).sum()),
                         "kept_sha256": hashlib.sha256(kept).hexdigest(),
                         **({"kept": kept} if with_text else {})})
        return rows

    shared = stored(_sorted_buckets(
        _over_blocks(blocks, cover_ranks, dealt_schema, dealt_kinds), "shared", first=True))
    marked = blocks.join(shared, "block", "left")
    judged = marked
    for turn in range(TURNS):
        judged = judged.join(stored(_sorted_buckets(
            _over_blocks(marked, suffixes(turn), dealt_schema, dealt_kinds),
            f"earlier_{turn}", first=False)), "block", "left")
    return _over_blocks(
        judged, cut,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
        + ", kept binary" * with_text,
        {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(),
         "n_spans": pa.int64(), "kept_sha256": pa.string(),
         **({"kept": pa.binary()} if with_text else {})})
