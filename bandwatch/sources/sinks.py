"""Destinations of routed records.

A destination is either a Kafka cluster, where each record goes to the topic named in its
`topic` column, or a folder of Parquet files with one sub-folder per topic (`topic=<name>`).
Both take the same (topic, key, value) records, so a job can be pointed at either.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.session import path_exists


@dataclass(frozen=True)
class Destination:
    """Where records go: `kind` is "kafka" (with connection `options`) or "files" (with a
    folder `path`)."""

    kind: str
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def files(path: str) -> "Destination":
        return Destination("files", path=path)

    @staticmethod
    def kafka(options: dict[str, str]) -> "Destination":
        return Destination("kafka", options=dict(options))


def write_records(records: DataFrame, destination: Destination, mode: str = "append") -> None:
    """Write (topic, key, value) records in batch, each to its own topic; in files,
    those with an event_day to a folder of each day."""
    if destination.kind == "kafka":
        records.select("topic", "key", "value").write.format("kafka") \
            .options(**destination.options).save()
    else:
        folders = ["topic"] + ["event_day"] * ("event_day" in records.columns)
        records.write.mode(mode).partitionBy(*folders).parquet(destination.path)


def stream_records_to(records: DataFrame, destination: Destination, checkpoint: str,
                      query_name: str | None = None) -> DataStreamWriter:
    """A streaming writer of (topic, key, value) records, each to its own topic, with its
    offsets and state kept at `checkpoint`. Append output mode: rows are final when written."""
    if destination.kind == "kafka":
        writer = records.select("topic", "key", "value").writeStream.format("kafka") \
            .options(**destination.options)
    else:
        writer = records.writeStream.format("parquet").partitionBy("topic") \
            .option("path", destination.path)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer


# Columns of a file destination: the record's key and value, and its topic folder.
DESTINATION_SCHEMA = "key BINARY, value STRING, topic STRING"


def read_destination(spark: SparkSession, destination: Destination,
                     topic: str | None = None) -> DataFrame:
    """Records written to a file destination, optionally those of one topic; no rows when
    nothing has been written."""
    if not path_exists(spark, destination.path):
        return spark.createDataFrame([], DESTINATION_SCHEMA)
    df = spark.read.schema(DESTINATION_SCHEMA).parquet(destination.path)
    return df if topic is None else df.where(df.topic == topic)


def stream_destination(spark: SparkSession, destination: Destination,
                       topics: Iterable[str]) -> DataFrame:
    """Some topics of a file destination read together as one record stream, from their earliest
    record. A folder keeps no positions, so partition and offset are NULL: operators that tell
    records apart by them need `dedupe=False`."""
    stream = spark.readStream.schema(DESTINATION_SCHEMA).parquet(destination.path)
    return stream.where(F.col("topic").isin(list(topics))).select(
        "key", "value", "topic", F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"))
