"""Live views and the console preview.

Views write each micro-batch's rows to their own sub-folder, `batch_id=<n>`, replaced if the
batch is retried after a failure, so the written rows never hold a retried batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from bandwatch.operators.windows import averages_from_sums, window_sums
from bandwatch.schemas import AVERAGE_SCALE, METRICS, WINDOW_LENGTH, WINDOW_SLIDE
from bandwatch.session import path_exists
from bandwatch.streaming.feed import distinct_readings
from bandwatch.streaming.triggers import start, with_trigger

LIVE_REFRESH = "5 seconds"


def print_rows(rows: DataFrame) -> None:
    """Print every row, text in full. The driver holds one partition of them at a time."""
    print(" | ".join(rows.columns))
    for row in rows.toLocalIterator():
        print(" | ".join("NULL" if v is None else str(v) for v in row))


def _batch_writer(path: str | None, show: bool = False):
    def write(batch: DataFrame, batch_id: int) -> None:
        if path is None:
            print_rows(batch)
            return
        kept = f"{path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(kept)
        if show:
            print_rows(batch.sparkSession.read.schema(batch.schema).parquet(kept))

    return write


def live_readings(records: DataFrame, horizon: str | None = None, dedupe: bool = True) -> DataFrame:
    """Every decoded reading of a record stream, NULL fields included, one per distinct record;
    lateness removes nothing from this view."""
    return distinct_readings(records, horizon, dedupe).select(
        "id", "temperature", "humidity", "event_time")


def running_window_averages(records: DataFrame, *, length: str = WINDOW_LENGTH,
                            slide: str = WINDOW_SLIDE, scale: int = AVERAGE_SCALE,
                            horizon: str | None = None, dedupe: bool = True) -> DataFrame:
    """Running averages of every window seen so far; in complete mode late readings still
    count and no window is ever dropped."""
    readings = distinct_readings(records, horizon, dedupe)
    windowed = readings.where(F.col("event_time").isNotNull()).select(
        F.window("event_time", length, slide).alias("window"), *[m.reading for m in METRICS])
    return averages_from_sums(window_sums(windowed), scale)


def start_view(view: DataFrame, mode: str, checkpoint: str, *, path: str | None = None,
               every: str | None = LIVE_REFRESH, show_rows: int = 20,
               state_partitions: int | None = None) -> StreamingQuery:
    """Start a view refreshed every `every` in output mode `mode` ("update" or "complete").
    Without a path it prints to the console; with one it writes each refresh under it."""
    writer = view.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if path is None:
        writer = writer.format("console").option("truncate", False).option("numRows", show_rows)
    else:
        writer = writer.foreachBatch(_batch_writer(path))
    return start(with_trigger(writer, every), view.sparkSession, state_partitions)


def start_preview(stream: DataFrame, checkpoint: str, path: str | None = None, *,
                  mode: str = "append", state_partitions: int | None = None) -> StreamingQuery:
    """Print all rows of the current backlog to the console, text not truncated, and stop once
    the backlog is drained. With a path, the rows are also kept under it."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(path, show=True)))
    return start(writer.trigger(availableNow=True), stream.sparkSession, state_partitions)


def read_view(spark: SparkSession, path: str, schema: StructType,
              latest_only: bool = False) -> DataFrame:
    """Rows a view wrote, with the view's schema: all batches, or only the latest batch's (a
    complete-mode table); no rows when no batch has run."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
    df = spark.read.schema(with_batch).parquet(path)
    if latest_only:
        df = df.where(F.col("batch_id") == df.agg(F.max("batch_id")).first()[0])
    return df.select(*[f.name for f in schema.fields if f.name != "batch_id"])
