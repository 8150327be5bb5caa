"""Exact duplicates and their live index, on texts that are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from bandwatch.llm import digest_index
from bandwatch.llm.digest_index import CuckooFilter, DigestIndex, exact_duplicates, text_digests

SCHEMA = "doc_id long, text string, digest string, shard int"
TEXTS = [None, "", " ", "\t\n", "a b", "a  b", " a b", "a b", "A b", "a\x0bb", "é", "é",
         "long " * 50_000, "long  " * 50_000] + ["copy of one text"] * 300 + [f"text {i}" for i in range(200)]


def expected(rows):
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, text in texts:
        groups.setdefault(text, []).append(i)
    return sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                  for i, t in texts)


@pytest.mark.parametrize("loads", [1, 3])
def test_equals_brute_force(spark, loads):
    rows = [(1000 - 2 * i, t) for i, t in enumerate(TEXTS)] + [(4, "again"), (4, "again")]
    docs = spark.createDataFrame([(*row, "own", 1) for row in rows], SCHEMA)
    assert sorted(map(tuple, exact_duplicates(docs, loads).collect())) == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_follows_insertions_and_deletions(spark, monkeypatch):
    monkeypatch.setattr(digest_index, "SHARD_DOCUMENTS", 100)
    live = {}
    index = DigestIndex(spark, 300)

    def digests(rows):
        return text_digests(spark.createDataFrame(rows, "doc_id long, text string"))

    def check():
        assert sorted(map(tuple, index.documents().collect())) == expected(live.items())
        asked = digests([(0, f"text {i}") for i in range(500)] + [(0, f"text {i}") for i in range(9)])
        known = {bytes(r.digest): r.known for r in index.lookup(asked).collect()}
        texts = {hashlib.sha256(f"text {i}".encode()).digest(): f"text {i}" in live.values() for i in range(500)}
        assert known == texts

    for first, last in ((0, 40), (20, 300)):  # the second load overflows the filters of the first
        rows = [(10_000 * first + i, f"text {i}") for i in range(first, last)]
        index.insert(digests(rows))
        live |= dict(rows)
        check()
    gone = [i for i in live if i % 3 == 0] + [-5]
    index.delete(spark.createDataFrame([(i,) for i in gone], "doc_id long"))
    for i in gone:
        live.pop(i, None)
    check()
    index.insert(digests([(7_000_000, "text 3"), (7_000_001, "text 499")]))
    live |= {7_000_000: "text 3", 7_000_001: "text 499"}
    check()


def test_filter_forgets_what_is_deleted():
    digests = np.random.default_rng(2).integers(0, 1 << 63, 30_000).astype(np.uint64) * np.uint64(2)
    made = CuckooFilter.build(digests[:10_000])
    assert made.contains(digests[:10_000]).all()
    assert made.contains(digests[10_000:]).mean() < 0.001
    made.delete(digests[:5_000])
    assert made.contains(digests[5_000:10_000]).all()
    assert made.contains(digests[:5_000]).mean() < 0.001
    made.delete(digests[5_000:10_000])
    assert not made.table.any()
    small = CuckooFilter(np.zeros((16, digest_index.SLOTS), np.uint16))
    assert small.insert(digests[:40]) and not small.insert(digests[40:110])
