"""Tables whose columns are named like those that the operators add on the way. Texts are made up."""

import pytest
from pyspark.sql import functions as F

from bandwatch.llm.mixing import mixed_documents
from bandwatch.llm.near_lines import deduplicate_lines
from bandwatch.llm.quality import resample

HELPERS = ["removed", "removed_from", "runs", "taken_id", "labelled", "found_id", "doc", "lines", "line", "i",
           "words", "size", "good", "key", "log_weight", "a.b"]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, f"first line of text {i}\nthe line that all texts share\nlast words {i * i}", "s") for i in range(20)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return plain, plain.select("*", *[F.lit(f"own {name}").alias(name) for name in HELPERS])


@pytest.mark.parametrize("operator", [deduplicate_lines, mixed_documents])
def test_own_columns_stay(tables, operator):
    plain, named = (operator(docs) for docs in tables)
    assert [c for c in named.columns if c not in HELPERS] == plain.columns
    rows = named.collect()
    own = [tuple(row[name] for name in HELPERS) for row in rows]
    assert set(own) == {tuple(f"own {name}" for name in HELPERS)}
    assert sorted(tuple(row[c] for c in plain.columns) for row in rows) == sorted(map(tuple, plain.collect()))


def test_sample_is_the_same(spark, tables):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int")
    plain, named = (sorted(map(tuple, resample(docs, labels).collect())) for docs in tables)
    assert plain == named
