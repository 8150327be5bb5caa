"""Intermediate tables of long jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.session import run_dir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame) -> DataFrame:
    """`frame` written as a table in the shared folder and read again. Its rows are computed once,
    later steps don't depend on the executors that made them, and Spark removes the step's shuffle
    files as soon as the table is written."""
    spark = frame.sparkSession
    path = run_dir(spark, "step")
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(frame.schema).parquet(path)


def shuffled(frame: DataFrame) -> DataFrame:
    """`frame` as one side of a join that is never broadcast. For tables that grow with the corpus:
    Spark judges them by their compressed files, and a broadcast passes through the driver, where
    it takes many times that size."""
    return frame.hint("merge")


def with_found(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """`docs` as one column `doc` beside the columns of `found` (found_id, ...) for the same doc_id, so
    that no column of `docs` can be mistaken for one of `found`."""
    return docs.select(F.struct("*").alias("doc")).join(found, F.col("doc.doc_id") == F.col("found_id"), how)


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of `docs`, taken from the column `doc` of `with_found`, with another text."""
    return [(text if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns]
