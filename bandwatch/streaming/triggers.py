"""Trigger choices and query start-up shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "available_now"

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a trigger: None runs micro-batches back to back for as long as the query runs;
    "available_now" drains the input available at start, then stops; any other value is a
    processing-time interval such as "5 seconds"."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start(writer: DataStreamWriter, spark: SparkSession,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query with its state in RocksDB, on the executors' disks rather than in
    their heap. `state_partitions`, when given, is the number of partitions of its state and
    shuffles. Both are fixed in a new checkpoint (a restart keeps the checkpoint's own); the
    session's settings are unchanged afterwards."""
    wanted = {STATE_STORE_CONF: ROCKSDB}
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
