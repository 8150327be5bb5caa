"""Streaming jobs over a folder of landed tables.

Each job reads a landed table as a stream, runs the streaming operator to its destination
with a checkpoint in a fresh folder under the shared checkpoint folder, stops once the
available input is drained, and returns what the destination holds. Each new checkpoint gets
one state partition per core of the cluster, or more where one micro-batch takes a large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandwatch.operators.encode import encode_readings
from bandwatch.operators.rules import to_alerts
from bandwatch.operators.windows import WINDOW_AVERAGE_COLUMNS
from bandwatch.plans.backfill import (
    ALERT_TABLE,
    SENSOR_TABLE,
    published_alerts,
    readings_of,
    rules_of,
)
from bandwatch.schemas import (
    ALERT_COLUMNS,
    ALERT_TOPICS,
    COMBINED_ROUTE,
    HUMIDITY_ROUTE,
    READINGS_TOPIC,
    TEMPERATURE_ROUTE,
)
from bandwatch.session import file_splits, run_dir, stored_bytes
from bandwatch.sources.sinks import (
    Destination,
    read_destination,
    stream_destination,
    write_records,
)
from bandwatch.sources.tables import stream_records, table_path
from bandwatch.streaming.alerts import (
    alert_matches,
    closed_window_averages,
    fixed_rules,
    start_alert_job,
)
from bandwatch.streaming.feed import (
    ALERT_FEED_COLUMNS,
    feed_schema,
    start_alert_feed,
    start_reading_replay,
)
from bandwatch.streaming.triggers import AVAILABLE_NOW, start
from bandwatch.streaming.views import (
    live_readings,
    read_view,
    running_window_averages,
    start_preview,
    start_view,
)


#: Bytes of a landed table that one task decodes and collects at once where a micro-batch takes a large
#: part of it, and whose readings share a partition of state.
BACKLOG_BYTES = 16 << 20


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new checkpoint: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def backlog_partitions(spark: SparkSession, tables_dir: str) -> int:
    """State partitions for a new checkpoint whose micro-batches take a large part of the sensor
    table: enough that what one task sorts and keeps doesn't grow with the table."""
    landed = stored_bytes(spark, table_path(tables_dir, SENSOR_TABLE))
    return max(state_partitions(spark), -(-landed // BACKLOG_BYTES))


def _run_alert_job(spark: SparkSession, tables_dir: str, name: str, routes, *,
                   trigger: str | None = AVAILABLE_NOW, with_route: bool = False) -> DataFrame:
    work = run_dir(spark, name)
    destination = Destination.files(f"{work}/destination")
    with file_splits(spark, BACKLOG_BYTES):
        query = start_alert_job(
            stream_records(spark, tables_dir, SENSOR_TABLE), rules_of(spark, tables_dir),
            destination, f"{work}/checkpoint", routes=routes, trigger=trigger,
            state_partitions=backlog_partitions(spark, tables_dir),
        )
        if trigger == AVAILABLE_NOW:
            query.awaitTermination()
        else:
            query.processAllAvailable()
            query.stop()
    return published_alerts(spark, destination, with_route=with_route)


def alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming alert job drained once: alerts of every window closed by the 10 s
    watermark, written once as JSON records to the combined destination."""
    return _run_alert_job(spark, tables_dir, "alert_stream", [COMBINED_ROUTE])


def routed_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three routes from one streaming query, each to its own destination."""
    return _run_alert_job(spark, tables_dir, "routed_alert_stream", ALERT_TOPICS, with_route=True)


def temperature_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming temperature route."""
    return _run_alert_job(spark, tables_dir, "temperature_alerts", [TEMPERATURE_ROUTE])


def humidity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming humidity route."""
    return _run_alert_job(spark, tables_dir, "humidity_alerts", [HUMIDITY_ROUTE])


def alert_stream_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job with no trigger, running micro-batches back to back, stopped once the
    input available is processed."""
    return _run_alert_job(spark, tables_dir, "alert_stream_continuous", [COMBINED_ROUTE],
                          trigger=None)


def closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window averages a streaming run finalizes, each emitted once in append mode."""
    work = run_dir(spark, "closed_windows")
    stream = closed_window_averages(stream_records(spark, tables_dir, SENSOR_TABLE))
    writer = (stream.writeStream.format("parquet").option("path", f"{work}/windows")
              .option("checkpointLocation", f"{work}/checkpoint").outputMode("append")
              .trigger(availableNow=True))
    with file_splits(spark, BACKLOG_BYTES):
        start(writer, spark, backlog_partitions(spark, tables_dir)).awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{work}/windows").select(*WINDOW_AVERAGE_COLUMNS)


def alert_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the alerts of the current backlog to the console and stop; returns every row of
    the preview."""
    work = run_dir(spark, "alert_preview")
    rules = fixed_rules(rules_of(spark, tables_dir), f"{work}/checkpoint")
    matches = alert_matches(stream_records(spark, tables_dir, SENSOR_TABLE), rules)
    alerts = to_alerts(matches)
    with file_splits(spark, BACKLOG_BYTES):
        start_preview(alerts, f"{work}/checkpoint", f"{work}/rows",
                      state_partitions=backlog_partitions(spark, tables_dir)).awaitTermination()
    return read_view(spark, f"{work}/rows", alerts.schema)


def alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert listener: the three alert topics read as one stream, delivered as typed
    alerts with their topic."""
    work = run_dir(spark, "alert_feed")
    records = stream_records(spark, tables_dir, ALERT_TABLE)
    query = start_alert_feed(records, f"{work}/alerts", f"{work}/checkpoint", trigger=AVAILABLE_NOW,
                             state_partitions=state_partitions(spark))
    query.awaitTermination()
    return spark.read.schema(feed_schema(records)).parquet(f"{work}/alerts").select(*ALERT_FEED_COLUMNS)


def reading_replay_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming republish of readings as canonical keyed records."""
    work = run_dir(spark, "reading_replay_stream")
    destination = Destination.files(f"{work}/destination")
    query = start_reading_replay(stream_records(spark, tables_dir, SENSOR_TABLE), destination,
                                 f"{work}/checkpoint", trigger=AVAILABLE_NOW,
                                 state_partitions=state_partitions(spark))
    query.awaitTermination()
    return read_destination(spark, destination).select("topic", "key", "value")


def live_readings_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live parsed readings refreshed every 5 seconds in update mode, stopped once the
    backlog is shown."""
    work = run_dir(spark, "live_readings_view")
    view = live_readings(stream_records(spark, tables_dir, SENSOR_TABLE))
    query = start_view(view, "update", f"{work}/checkpoint", path=f"{work}/rows",
                       state_partitions=state_partitions(spark))
    query.processAllAvailable()
    query.stop()
    return read_view(spark, f"{work}/rows", view.schema)


def live_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running window averages in complete mode refreshed every 5 seconds; the last refresh
    shows every window seen so far."""
    work = run_dir(spark, "live_window_averages")
    view = running_window_averages(stream_records(spark, tables_dir, SENSOR_TABLE))
    query = start_view(view, "complete", f"{work}/checkpoint", path=f"{work}/rows",
                       state_partitions=state_partitions(spark))
    query.processAllAvailable()
    query.stop()
    return read_view(spark, f"{work}/rows", view.schema, latest_only=True)


def alert_topics_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow, each stage reading only what the one before published: readings republished
    to their topic, the alert job from there to the three alert topics, and the listener on
    those. Returns the alerts that the listener delivered, with their topic."""
    work = run_dir(spark, "alert_topics_roundtrip")
    readings, alerts = Destination.files(f"{work}/readings"), Destination.files(f"{work}/alerts")
    write_records(encode_readings(readings_of(spark, tables_dir)), readings)
    options = {"trigger": AVAILABLE_NOW, "dedupe": False, "state_partitions": state_partitions(spark)}
    start_alert_job(stream_destination(spark, readings, [READINGS_TOPIC]), rules_of(spark, tables_dir),
                    alerts, f"{work}/alert-job", **options).awaitTermination()
    listened = stream_destination(spark, alerts, ALERT_TOPICS)
    start_alert_feed(listened, f"{work}/delivered", f"{work}/listener", **options).awaitTermination()
    return spark.read.schema(feed_schema(listened)).parquet(f"{work}/delivered").select(
        "topic", *ALERT_COLUMNS)
