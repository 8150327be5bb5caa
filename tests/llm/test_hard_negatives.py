"""Hard negatives against brute force on vectors that are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bandwatch.llm import hard_negatives as module
from bandwatch.llm.hard_negatives import estimates, hard_negatives, sign_codes

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows, anchors, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, own, label in usable:
        if anchor not in anchors:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i, other) for i, v, other in usable
                        if i != anchor and len(v) == len(own))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            inside = [(n, i) for n, i, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 12))
    made = [(i, (centres[i % 6] + draw.normal(size=12) * draw.choice([0.05, 0.8])).tolist(), int(draw.integers(3)))
            for i in range(400)]
    made += [(1000 + i, made[5][1], i % 3) for i in range(40)]  # copies, so scores tie
    made += [(2000, None, 1), (2001, [], 1), (2002, [math.nan] * 12, 1), (2003, [None] * 12, 0),
             (2004, [0.0] * 12, 1), (2005, made[5][1], None), (2006, [1.0, 2.0, 3.0], 0),
             (2007, [1.0, 2.0, 2.0], 1), (2008, [1.0, 2.0, 3.5], 0), (2009, [math.inf] * 12, 2)]
    return [(*row, "own") for row in made]


@pytest.mark.parametrize("blocks", [(1 << 13, 1 << 11), (60, 7)])
def test_equals_brute_force(spark, rows, blocks, monkeypatch):
    monkeypatch.setattr(module, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(module, "ANCHOR_BLOCK", blocks[1])
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 < 2).collect()
    expected = brute_force(rows, {i for i, *_ in rows if i % 20 < 2})
    assert sorted(map(tuple, found)) == expected
    assert len(expected) > 500


def test_scores_beyond_doubles_are_exact(spark):
    rows = [(0, [2.0**20, 1.0], 1, ""), (1, [2.0**22 + 2.0**-8, 1.0], 1, ""), (2, [2.0**21, 3.0 + 2.0**-8], 2, "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, {0})


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") >= 0).count() == 0


@pytest.mark.parametrize("size", [3, 64, 100])
def test_intervals_hold_every_score_and_are_narrow(size):
    draw = np.random.default_rng(size)
    vectors = np.floor(256 * draw.normal(size=(2000, size)) / np.sqrt(size))
    found, off = estimates(vectors[:50], *sign_codes(vectors))
    scores = vectors[:50] @ vectors.T
    assert (np.abs(found - scores) <= off).all()
    # an interval reaches less than a tenth of the vectors' lengths to each side
    assert off.mean() < 0.1 * 256**2
