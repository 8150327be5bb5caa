"""The streaming alert job.

Readings are decoded, watermarked 10 s behind the latest event time, assigned to sliding
windows and averaged with state kept per open window. In append mode a window is emitted once,
when the watermark passes its end; readings that arrive later for it are dropped, per window.
Closed windows are matched against the rules (a broadcast stream-static join) and routed:
every alert to the combined route, and to each metric route whose band matched. One query
serves all routes, so the input is read and aggregated once.

Copies of a landed record (same topic, partition and offset) are collapsed per window by an
aggregation whose state expires together with the window, so a late copy is dropped like any
late reading, state stays bounded by the open windows, and copies are combined before the
shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bandwatch.operators.decode import decode_reading_columns
from bandwatch.operators.encode import encode_alerts
from bandwatch.operators.rules import match_rules, route_alerts
from bandwatch.operators.windows import averages_from_sums, window_sums
from bandwatch.schemas import (
    ALERT_TOPICS,
    AVERAGE_SCALE,
    METRICS,
    RECORD_KEY,
    WATERMARK_DELAY,
    WINDOW_LENGTH,
    WINDOW_SLIDE,
)
from bandwatch.sources.sinks import Destination, stream_records_to
from bandwatch.streaming.triggers import start, with_trigger

#: Offsets of a log partition whose readings of one window are kept together.
BLOCK = 1024


def watermarked_windows(records: DataFrame, *, delay: str = WATERMARK_DELAY,
                        length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE,
                        dedupe: bool = True, max_ahead: str | None = None) -> DataFrame:
    """Timed readings of a record stream with an event-time watermark, one row per (reading,
    window): window, topic, partition, offset, temperature, humidity.

    The watermark follows the latest event time, so one reading from a badly set clock far in
    the future would close every open window at once. `max_ahead` (e.g. "1 hour"), when
    given, leaves out readings timed more than that after their record's ingest time.
    """
    readings = decode_reading_columns(records, keep=["timestamp"] if max_ahead else None)
    timed = readings.where(F.col("event_time").isNotNull())
    if max_ahead:
        timed = timed.where(F.col("event_time") <= F.col("timestamp") + F.expr(f"INTERVAL {max_ahead}"))
    timed = timed.withWatermark("event_time", delay)
    windowed = timed.select(
        F.window("event_time", length, slide).alias("window"),
        *RECORD_KEY, *[m.reading for m in METRICS],
    )
    if dedupe:
        # Copies of a record are collapsed by an aggregation, which combines them in each task
        # before the shuffle, so even a record landed a huge number of times sends at most one
        # entry per task; its state expires with the window, like the window's own. Neighbouring
        # records of a log share a row of state, which costs far less than a row for each.
        values = F.struct("offset", *[m.reading for m in METRICS])
        windowed = (windowed.withColumn("block", F.expr(f"offset div {BLOCK}"))
                    .groupBy("window", "topic", "partition", "block")
                    .agg(F.collect_set(values).alias("found"))
                    .select("window", "topic", "partition", F.inline("found")))
    return windowed


def closed_window_averages(records: DataFrame, *, delay: str = WATERMARK_DELAY,
                           length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE,
                           scale: int = AVERAGE_SCALE, dedupe: bool = True,
                           max_ahead: str | None = None) -> DataFrame:
    """Streaming window averages; in append mode each window is emitted once, final, when the
    watermark passes its end. Columns: win_start, win_end, avg_temp, avg_hum."""
    windowed = watermarked_windows(records, delay=delay, length=length, slide=slide,
                                   dedupe=dedupe, max_ahead=max_ahead)
    return averages_from_sums(window_sums(windowed), scale)


def fixed_rules(rules: DataFrame, checkpoint: str) -> DataFrame:
    """A copy of the rules as they are now, kept beside the checkpoint of the job that uses it. A
    running query reads a static table again in every micro-batch, so without a copy it would see
    parts of a file that is edited meanwhile. Each start of a job takes a copy of its own."""
    path = f"{checkpoint.rstrip('/')}-rules/{uuid.uuid4().hex}"
    rules.write.parquet(path)
    return rules.sparkSession.read.schema(rules.schema).parquet(path)


def alert_matches(records: DataFrame, rules: DataFrame, **window_options) -> DataFrame:
    """Streaming (window, firing rule) pairs with their band flags. `rules` is a batch
    DataFrame that must not change while the query runs (see `fixed_rules`)."""
    return match_rules(closed_window_averages(records, **window_options), rules)


def routed_alert_records(matches: DataFrame, routes: Iterable[str] = ALERT_TOPICS) -> DataFrame:
    """JSON alert records of the chosen routes, each with its route as topic."""
    routed = route_alerts(matches)
    routes = list(routes)
    if set(routes) != set(ALERT_TOPICS):
        routed = routed.where(F.col("route").isin(routes))
    return encode_alerts(routed)


def start_alert_job(records: DataFrame, rules: DataFrame, destination: Destination,
                    checkpoint: str, *, routes: Iterable[str] = ALERT_TOPICS,
                    trigger: str | None = None, query_name: str | None = None,
                    state_partitions: int | None = None, **window_options) -> StreamingQuery:
    """Start the alert job: one query delivering the chosen routes to their destinations,
    with offsets and window state at `checkpoint` (a stable path: restarting from it resumes
    where the last run stopped and writes no alert twice). Returns the running query.
    `state_partitions` sizes the state of a new checkpoint (see `triggers.start`)."""
    matches = alert_matches(records, fixed_rules(rules, checkpoint), **window_options)
    out = routed_alert_records(matches, routes)
    writer = stream_records_to(out, destination, checkpoint, query_name)
    return start(with_trigger(writer, trigger), records.sparkSession, state_partitions)


def start_alert_job_with_rule_reload(records: DataFrame, load_rules, destination: Destination,
                                     checkpoint: str, *, routes: Iterable[str] = ALERT_TOPICS,
                                     trigger: str | None = None,
                                     state_partitions: int | None = None,
                                     **window_options) -> StreamingQuery:
    """Start the alert job so that rule edits apply without a restart: each micro-batch's
    closed windows are matched against the rules as `load_rules()` returns them at that
    batch (a cleaned, bounded rule DataFrame). Windows closed before an edit keep the alerts
    they were given.

    Each batch's records are written under `batch=<id>` of each topic folder, replacing any
    earlier attempt of the same batch, so a retried batch is never written twice. A Kafka
    destination receives each batch at least once.
    """
    windows = closed_window_averages(records, **window_options)
    routes = list(routes)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The closed windows of a batch are few; keeping them means a rule join that reads
        # them more than once does not run the batch's stateful steps again.
        batch = batch.persist()
        try:
            out = routed_alert_records(match_rules(batch, load_rules()), routes)
            if destination.kind == "kafka":
                out.write.format("kafka").options(**destination.options).save()
            else:
                (out.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("topic", "batch")
                 .parquet(destination.path))
        finally:
            batch.unpersist()

    writer = (windows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return start(with_trigger(writer, trigger), records.sparkSession, state_partitions)
