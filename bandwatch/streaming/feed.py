"""Streams that deliver records as they land: the alert listener and the reading replay.

A landed table may hold a record twice (same topic, partition and offset). Records are decoded
first; copies are then removed with narrow state keyed by the record. By default a record is
remembered for good, so none is lost however late it lands. A `horizon` of ingest time bounds the
state of an endless stream; records further behind the newest one are then treated as late and
not delivered. A source that never delivers an offset twice, such as Kafka, needs no state at
all: `dedupe=False`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bandwatch.operators.decode import decode_alert_columns, decode_reading_columns
from bandwatch.operators.encode import encode_readings
from bandwatch.schemas import READINGS_TOPIC, RECORD_KEY
from bandwatch.sources.sinks import Destination, stream_records_to
from bandwatch.streaming.triggers import start, with_trigger

ALERT_FEED_COLUMNS = ["topic", "partition", "offset", "key_text", "win_start", "win_end",
                      "avg_temp", "avg_hum", "code", "message"]


def distinct_readings(records: DataFrame, horizon: str | None = None,
                      dedupe: bool = True) -> DataFrame:
    """Decoded readings of a record stream, one per distinct record."""
    return _distinct(records, decode_reading_columns, horizon, dedupe)


def _distinct(records: DataFrame, decode, horizon: str | None, dedupe: bool) -> DataFrame:
    if not dedupe:
        return decode(records)
    if horizon is None:
        return decode(records).dropDuplicates(RECORD_KEY)
    timed = decode(records.withWatermark("timestamp", horizon), keep=["timestamp"])
    return timed.dropDuplicatesWithinWatermark(RECORD_KEY).drop("timestamp")


def alert_feed(records: DataFrame, horizon: str | None = None, dedupe: bool = True) -> DataFrame:
    """Typed alerts with their topic, partition, offset and key text, one per distinct record.
    A malformed message becomes NULL fields in its row and never stops the feed."""
    return _distinct(records, decode_alert_columns, horizon, dedupe).select(*ALERT_FEED_COLUMNS)


def feed_schema(records: DataFrame):
    """Schema of the alert feed's rows."""
    return alert_feed(records).schema


def start_alert_feed(records: DataFrame, path: str, checkpoint: str, *,
                     trigger: str | None = None, horizon: str | None = None, dedupe: bool = True,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Deliver the alert feed to a Parquet folder; read positions and dedupe state are kept
    at `checkpoint`, so a restart resumes after the last delivered record."""
    writer = (alert_feed(records, horizon, dedupe).writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(with_trigger(writer, trigger), records.sparkSession, state_partitions)


def replay_records(records: DataFrame, topic: str = READINGS_TOPIC,
                   horizon: str | None = None, dedupe: bool = True) -> DataFrame:
    """Canonical keyed reading records of a record stream, one per distinct record with a
    sensor id and an event time."""
    return encode_readings(distinct_readings(records, horizon, dedupe), topic)


def start_reading_replay(records: DataFrame, destination: Destination, checkpoint: str, *,
                         topic: str = READINGS_TOPIC, trigger: str | None = None,
                         horizon: str | None = None, dedupe: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Republish readings as canonical keyed records. Each source record is published once,
    even across a stop and restart from the same checkpoint."""
    writer = stream_records_to(replay_records(records, topic, horizon, dedupe), destination, checkpoint)
    return start(with_trigger(writer, trigger), records.sparkSession, state_partitions)
