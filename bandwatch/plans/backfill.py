"""Batch jobs over a folder of landed tables.

Each job takes the session and the folder holding `sensor_records`, `alert_rules` and
`alert_records` (one Parquet file or folder each) and returns a DataFrame. Jobs that publish
write their records to a destination first and return what they wrote, decoded back, so the
result is exactly what a downstream reader of the destination sees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.wire import utc_timestamp
from bandwatch.operators.counts import alert_code_counts
from bandwatch.operators.decode import decode_alert_columns, decode_alerts, decode_readings
from bandwatch.operators.encode import encode_alerts, encode_readings
from bandwatch.operators.quality import quarantine_records, record_quality
from bandwatch.operators.rules import (
    clean_rules,
    match_rules,
    route_alerts,
    to_alerts,
    validate_rules,
)
from bandwatch.operators.windows import assign_windows, window_averages
from bandwatch.schemas import ALERT_COLUMNS, COMBINED_ROUTE
from bandwatch.session import run_dir
from bandwatch.sources.sinks import DESTINATION_SCHEMA, Destination, read_destination, write_records
from bandwatch.sources.tables import read_records, read_rule_table

SENSOR_TABLE = "sensor_records"
ALERT_TABLE = "alert_records"
HOURLY_LENGTH = "1 hour"
HOURLY_SLIDE = "30 minutes"


# Inputs ------------------------------------------------------------------------------------

def readings_of(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    """Distinct decoded readings; `where`, a condition on decoded columns, is applied before
    copies are removed, so only the rows it keeps are shuffled."""
    return decode_readings(read_records(spark, tables_dir, SENSOR_TABLE), where)


def rules_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_rules(read_rule_table(spark, tables_dir))


def matches_of(spark: SparkSession, tables_dir: str, length: str = "60 seconds",
               slide: str = "30 seconds") -> DataFrame:
    windows = window_averages(readings_of(spark, tables_dir), length, slide)
    return match_rules(windows, rules_of(spark, tables_dir))


def published_alerts(spark: SparkSession, destination: Destination, topic: str | None = None,
                     with_route: bool = False) -> DataFrame:
    """Typed alerts read back from the JSON records of a file destination: those of one topic,
    or of all topics with their route when `with_route` is set."""
    records = read_destination(spark, destination, topic)
    decoded = decode_alert_columns(records.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset")))
    if with_route:
        return decoded.select(F.col("topic").alias("route"), *ALERT_COLUMNS)
    return decoded.select(*ALERT_COLUMNS)


# Jobs --------------------------------------------------------------------------------------

def decoded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct sensor record decoded into a typed reading."""
    return readings_of(spark, tables_dir)


def rules_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table with integer bounds and the -999 sentinel turned into NULL."""
    return rules_of(spark, tables_dir)


def rules_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which bands of each rule are usable and whether the rule can ever fire."""
    return validate_rules(rules_of(spark, tables_dir))


def window_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed reading paired with the two one-minute windows containing it."""
    return assign_windows(readings_of(spark, tables_dir))


def window_averages_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled averages over one-minute windows sliding every 30 seconds."""
    return window_averages(readings_of(spark, tables_dir))


def window_averages_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled averages over one-hour windows sliding every 30 minutes."""
    return window_averages(readings_of(spark, tables_dir), HOURLY_LENGTH, HOURLY_SLIDE)


def rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (window, firing rule) pair with the rule id and which bands matched."""
    return matches_of(spark, tables_dir).select(
        "win_start", "rule_id", "temp_match", "hum_match", "code")


def alert_day() -> Column:
    """The UTC day that an alert's window lies in; a window across midnight belongs to neither
    day and is kept apart, under both."""
    first, last = (F.date_format(F.to_utc_timestamp(t, F.current_timezone()), "yyyy-MM-dd")
                   for t in ("win_start", F.col("win_end") - F.expr("INTERVAL 1 MICROSECOND")))
    return F.when(first == last, first).otherwise(F.concat_ws("_", first, last))


def alert_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the combined alert route: every firing (window, rule) pair as a JSON alert
    record written to the combined destination, returned as read back from it."""
    destination = Destination.files(run_dir(spark, "alert_backfill") + "/destination")
    alerts = to_alerts(matches_of(spark, tables_dir)).withColumn("route", F.lit(COMBINED_ROUTE))
    write_records(encode_alerts(alerts, alert_day().alias("event_day")), destination)
    return published_alerts(spark, destination, COMBINED_ROUTE)


def routed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three routes from one read and one aggregation of the input."""
    return route_alerts(matches_of(spark, tables_dir))


def routed_alert_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of all three routes at once, each written to its own destination, returned
    as read back from them with their route."""
    destination = Destination.files(run_dir(spark, "routed_alert_backfill") + "/destination")
    write_records(encode_alerts(routed_alerts(spark, tables_dir)), destination)
    return published_alerts(spark, destination, with_route=True)


def encoded_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed alerts as the unkeyed JSON records their destinations receive."""
    return encode_alerts(routed_alerts(spark, tables_dir))


def alerts_hourly_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert backfill over one-hour windows sliding every 30 minutes."""
    return to_alerts(matches_of(spark, tables_dir, HOURLY_LENGTH, HOURLY_SLIDE))


def alert_code_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled alerts counted per route and code, with the windows each code fired in."""
    return alert_code_counts(routed_alerts(spark, tables_dir))


def record_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: rows, distinct records and the decoding defects among them."""
    return record_quality(read_records(spark, tables_dir, SENSOR_TABLE))


def bad_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor records without a usable event time, written to their own destination and
    returned as written; the alert output is not affected."""
    path = run_dir(spark, "quarantine") + "/records"
    quarantine_records(read_records(spark, tables_dir, SENSOR_TABLE)).write.parquet(path)
    return spark.read.parquet(path)


def reading_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings republished as canonical keyed records to the readings destination,
    returned as written."""
    destination = Destination.files(run_dir(spark, "reading_replay") + "/destination")
    write_records(encode_readings(readings_of(spark, tables_dir)), destination)
    return read_destination(spark, destination).select("topic", "key", "value")


def decoded_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed alert records of the three alert topics decoded into typed alerts."""
    return decode_alerts(read_records(spark, tables_dir, ALERT_TABLE))


def rebuild_day_alerts(spark: SparkSession, tables_dir: str, destination_path: str,
                       day_start: str, day_end: str) -> DataFrame:
    """Recompute the combined alerts of the windows lying inside [day_start, day_end) (UTC,
    'yyyy-MM-dd HH:mm:ss') and
    replace that day's partition of the combined destination, leaving other days untouched;
    rerunning gives the same destination. Returns the day's alerts as read back.

    The destination holds JSON alert records under topic=<route>/event_day=<yyyy-MM-dd>.
    Only readings timed inside the day can fall in a window inside it, so the rest are
    dropped right after decoding, before any shuffle. Windows crossing either edge are left
    out. A day without any alert leaves an empty folder.
    """
    start, end = utc_timestamp(day_start), utc_timestamp(day_end)
    inside = (F.col("event_time") >= start) & (F.col("event_time") < end)
    windows = window_averages(readings_of(spark, tables_dir, inside)).where(
        (F.col("win_start") >= start) & (F.col("win_end") <= end))
    alerts = to_alerts(match_rules(windows, rules_of(spark, tables_dir)))
    records = encode_alerts(alerts.withColumn("route", F.lit(COMBINED_ROUTE))).withColumn(
        "event_day", F.lit(day_start[:10]))
    # the day's own folder is replaced, also when no alert is left for it
    records.drop("topic", "event_day").write.mode("overwrite").parquet(
        f"{destination_path}/topic={COMBINED_ROUTE}/event_day={day_start[:10]}")
    written = spark.read.schema(f"{DESTINATION_SCHEMA}, event_day STRING").parquet(destination_path).where(
        (F.col("topic") == COMBINED_ROUTE) & (F.col("event_day") == F.lit(day_start[:10])))
    return decode_alert_columns(written.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset")
    )).select(*ALERT_COLUMNS)


# The event-time day rebuilt by `alert_backfill_day`, as [start, end) in UTC.
REBUILD_DAY = ("2025-03-04 00:00:00", "2025-03-05 00:00:00")


def alert_backfill_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the combined alerts of one event-time day in a fresh destination."""
    destination = run_dir(spark, "alert_backfill_day") + "/destination"
    return rebuild_day_alerts(spark, tables_dir, destination, *REBUILD_DAY)
