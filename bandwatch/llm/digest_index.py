"""Exact deduplication through a live index of text digests.

The index keeps every live document under its digest, and for each shard of the digests a cuckoo
filter: a table of short fingerprints, four to a bucket, each in one of two buckets. A digest that
the filter doesn't know is new. One that it knows is looked up among the stored digests. Documents
can be deleted, which takes a digest's fingerprint out with its last document. A filter that
overflows is built again, larger, from the stored digests of its shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.tables import stored
from bandwatch.llm.text_arrays import mix

#: Documents per shard when an index is made, slots of a bucket, and moves before a filter is full.
SHARD_DOCUMENTS = 1 << 16
SLOTS = 4
MOVES = 200

_ENTRIES = "shard int, digest binary, doc_id long"
_FILTERS = "shard int, fingerprints binary"


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each whole text of `docs`, in which every run of spaces and of
    U+0009 to U+000D counts as one space; a null text is empty."""
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(normal.cast("binary"), 256)).alias("digest"))


class CuckooFilter:
    """Fingerprints of digests; works on arrays of digests (their first eight bytes) at once."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def build(cls, digests: np.ndarray) -> CuckooFilter:
        """The smallest filter that holds the digests with room for as many again."""
        buckets = 1 << max(4, int(2 * len(digests) / SLOTS).bit_length())
        while not (made := cls(np.zeros((buckets, SLOTS), np.uint16))).insert(digests):
            buckets *= 2
        return made

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = np.maximum(digests >> np.uint64(48), 1).astype(np.uint16)
        return prints, (digests & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Whether each digest may have been inserted; never false for one that was."""
        prints, first = self._places(digests)
        return ((self.table[first] == prints[:, None]) |
                (self.table[self._other(prints, first)] == prints[:, None])).any(axis=1)

    def insert(self, digests: np.ndarray) -> bool:
        """Insert different digests; False if the filter overflows (and is then incomplete)."""
        prints, buckets = self._places(digests)
        for move in range(MOVES):
            if not len(prints):
                return True
            # one digest at a time for each bucket; a full bucket gives one of its own away
            _, turn = np.unique(buckets, return_index=True)
            own, at = prints[turn], buckets[turn]
            free = self.table[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (own + move) % SLOTS)
            moved = self.table[at, slot]
            self.table[at, slot] = own
            waiting = np.ones(len(prints), bool)
            waiting[turn] = False
            away = moved > 0
            prints, buckets = (np.concatenate([prints[waiting], moved[away]]),
                               np.concatenate([buckets[waiting], self._other(moved[away], at[away])]))
        return not len(prints)

    def delete(self, digests: np.ndarray) -> None:
        """Take out one fingerprint for each digest; all must have been inserted."""
        prints, buckets = self._places(digests)
        for place in (lambda p, b: b, self._other):
            left = np.arange(len(prints))
            missed = []
            while len(left):
                at = place(prints[left], buckets[left])
                _, turn = np.unique(at, return_index=True)
                own, at = left[turn], at[turn]
                held = self.table[at] == prints[own, None]
                found = held.any(axis=1)
                self.table[at[found], held.argmax(axis=1)[found]] = 0
                missed.append(own[~found])
                left = np.delete(left, turn)
            missed = np.concatenate([np.zeros(0, np.int64), *missed])
            prints, buckets = prints[missed], buckets[missed]


def _heads(digests: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each digest as a number."""
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), "<u8")


def _filter(rows: pa.Table) -> CuckooFilter:
    data = rows.column("fingerprints")[0].as_py()
    return CuckooFilter(np.frombuffer(data, "<u2").reshape(-1, SLOTS).copy())


def _filter_row(shard: int, made: CuckooFilter | None) -> pa.Table:
    data = None if made is None else made.table.astype("<u2").tobytes()
    return pa.table({"shard": pa.array([shard], pa.int32()), "fingerprints": pa.array([data], pa.binary())})


class DigestIndex:
    """Live documents by digest. `entries` holds a row (shard, digest, doc_id) for each of them and
    `filters` the shards' cuckoo filters; both are tables in the folder spark.checkpoint.dir."""

    def __init__(self, spark: SparkSession, expected_documents: int):
        self.shards = 1 + expected_documents // SHARD_DOCUMENTS
        self.entries = spark.createDataFrame([], _ENTRIES)
        self.filters = spark.createDataFrame([], _FILTERS)

    def _sharded(self, digests: DataFrame) -> DataFrame:
        return digests.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int"))

    def _with_filters(self, digests: DataFrame):
        return digests.groupBy("shard").cogroup(self.filters.groupBy("shard"))

    def _known(self, digests: DataFrame) -> DataFrame:
        """Different digests (shard, digest) with `known`: whether a live document has them."""
        def probe(asked: pa.Table, filters: pa.Table) -> pa.Table:
            hit = (_filter(filters).contains(_heads(asked.column("digest"))) if len(filters)
                   else np.zeros(len(asked), bool))
            return asked.select(["shard", "digest"]).append_column("hit", pa.array(hit))

        probed = self._with_filters(digests).applyInArrow(
            probe, "shard int, digest binary, hit boolean").transform(stored)
        # the stored digests decide on the hits
        hits = probed.where("hit").select("shard", "digest")
        live = self.entries.select("shard", "digest").join(hits, ["shard", "digest"], "left_semi").distinct()
        return probed.join(live.withColumn("live", F.lit(True)), ["shard", "digest"], "left").select(
            "shard", "digest", F.coalesce("live", F.lit(False)).alias("known"))

    def lookup(self, digests: DataFrame) -> DataFrame:
        """The different digests among the rows of `digests` (digest), with `known`."""
        return self._known(self._sharded(digests.select("digest").distinct())).select("digest", "known")

    def insert(self, documents: DataFrame) -> None:
        """Add documents (doc_id, digest). Copies are one digest from the start, so the filters see each
        digest once, however many documents have it."""
        arrived = self._sharded(documents.select("doc_id", "digest")).transform(stored)
        new = self._known(arrived.select("shard", "digest").distinct()).where("NOT known").select(
            "shard", "digest").transform(stored)

        def add(asked: pa.Table, filters: pa.Table) -> pa.Table:
            rows = asked if len(asked) else filters
            own = _filter(filters) if len(filters) else None
            fits = own is not None and own.insert(_heads(asked.column("digest")))
            return _filter_row(rows.column("shard")[0].as_py(), own if fits else None)

        def rebuild(digests: pa.Table) -> pa.Table:
            return _filter_row(digests.column("shard")[0].as_py(),
                               CuckooFilter.build(_heads(digests.column("digest"))))

        filters = self._with_filters(new).applyInArrow(add, _FILTERS).transform(stored)
        self.entries = self.entries.unionByName(arrived)
        full = filters.where("fingerprints IS NULL").select("shard")
        if not full.isEmpty():
            digests = self.entries.select("shard", "digest").join(full, "shard", "left_semi").distinct()
            filters = filters.where("fingerprints IS NOT NULL").unionByName(
                digests.groupBy("shard").applyInArrow(rebuild, _FILTERS)).transform(stored)
        self.filters = filters

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove all documents whose doc_id is among `doc_ids` (doc_id); unknown ids change nothing."""
        gone = self.entries.join(doc_ids, "doc_id", "left_semi").select("shard", "digest").distinct()
        self.entries = self.entries.join(doc_ids, "doc_id", "left_anti").select(
            "shard", "digest", "doc_id").transform(stored)
        dead = gone.join(self.entries.select("shard", "digest").distinct(), ["shard", "digest"], "left_anti")

        def remove(asked: pa.Table, filters: pa.Table) -> pa.Table:
            own = _filter(filters)
            own.delete(_heads(asked.column("digest")))
            return _filter_row(filters.column("shard")[0].as_py(), own)

        self.filters = self._with_filters(dead).applyInArrow(remove, _FILTERS).transform(stored)

    def documents(self) -> DataFrame:
        """Every live document with its group of equal texts: doc_id, keep_id (the group's smallest
        doc_id, which alone is kept), group_size, kept, text_sha256."""
        groups = self.entries.groupBy("digest").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).transform(stored)
        # fewer than a thousand groups can hold a thousandth of all documents each; they are
        # broadcast, so that no task gets all copies of a text
        total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
        large = F.col("group_size") > total / 1000
        documents = self.entries.select("doc_id", "digest")
        found = documents.join(F.broadcast(groups.where(large)), "digest").unionByName(
            documents.join(F.broadcast(groups.where(large).select("digest")), "digest", "left_anti")
            .join(groups.where(~large), "digest"))
        return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                            F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(docs: DataFrame, loads: int = 2) -> DataFrame:
    """Groups of equal texts among `docs` (doc_id, text), as `DigestIndex.documents` returns them.

    Texts are equal when they are the same after replacing each run of white space (space and U+0009
    to U+000D) by one space; null counts as empty. The documents enter the index in `loads` deliveries
    of about equal size, and each is checked against those before it. Rows that repeat a doc_id are
    documents of their own. Other columns are ignored."""
    digests = text_digests(docs).transform(stored)
    index = DigestIndex(docs.sparkSession, digests.count())
    for load in range(loads):
        index.insert(digests.where(F.pmod(F.xxhash64("doc_id"), F.lit(loads)) == load))
    return index.documents()
