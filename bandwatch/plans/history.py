"""Jobs that explain past alerts, over the same folders of landed tables as the backfill jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.operators import corrections, sensors, thresholds
from bandwatch.operators.calibration import sensor_offsets
from bandwatch.operators.comparison import backtest_rules, reconcile_alerts
from bandwatch.operators.decode import decode_alerts, decode_readings
from bandwatch.operators.deliveries import delivery_delays
from bandwatch.operators.incidents import INCIDENT_COLUMNS, incidents
from bandwatch.operators.influence import sensor_influence
from bandwatch.operators.lateness import late_readings
from bandwatch.operators.rules import clean_rules, match_rules
from bandwatch.operators.windows import window_averages
from bandwatch.plans.backfill import (
    ALERT_TABLE,
    SENSOR_TABLE,
    decoded_alerts,
    matches_of,
    readings_of,
    routed_alerts,
    rules_of,
)
from bandwatch.schemas import RULE_SOURCE_SCHEMA
from bandwatch.session import run_dir, stored
from bandwatch.sources.tables import read_records

#: Readings whose sums for each sensor and window one task holds in memory.
PARTITION_READINGS = 250_000

# A rule table to try: dry, wet, cold and hot, each with one band. Columns as in the rule table.
PROPOSED_RULES = [
    (1, "0", "40", None, None, 101, "dry"),
    (2, "60", "100", None, None, 102, "wet"),
    (3, None, None, "-30", "30", 103, "cold"),
    (4, None, None, "40", "100", 104, "hot"),
]


def sensor_alert_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the alerts that fire only because of it and those that it keeps from firing."""
    records = read_records(spark, tables_dir, SENSOR_TABLE).count()
    return sensor_influence(readings_of(spark, tables_dir), rules_of(spark, tables_dir),
                            partitions=max(spark.sparkContext.defaultParallelism, records // PARTITION_READINGS))


def late_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest hour, the readings that a 10-second watermark moving with every record drops."""
    records = read_records(spark, tables_dir, SENSOR_TABLE)
    return late_readings(decode_readings(records, F.col("event_time").isNotNull(), ["timestamp"]))


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that a rule repeats window after window, joined into incidents."""
    return incidents(matches_of(spark, tables_dir)).select(*INCIDENT_COLUMNS)


def alert_records_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published alerts against a fresh backfill, per topic, window and code."""
    published = decoded_alerts(spark, tables_dir).where(F.col("win_start").isNotNull())
    return reconcile_alerts(published, routed_alerts(spark, tables_dir).withColumnRenamed("route", "topic"))


def rule_change_backtest(spark: SparkSession, tables_dir: str, proposed: DataFrame | None = None) -> DataFrame:
    """The windows in which each rule would start or stop firing if `proposed`, a rule table as
    edited by hand (by default PROPOSED_RULES), replaced the current one."""
    if proposed is None:
        proposed = spark.createDataFrame(PROPOSED_RULES, RULE_SOURCE_SCHEMA)
    return backtest_rules(window_averages(readings_of(spark, tables_dir)),
                          rules_of(spark, tables_dir), clean_rules(proposed))


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sensor fell silent for more than half an hour, and for how long."""
    return sensors.sensor_outages(readings_of(spark, tables_dir))


def incident_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each incident, the sensors whose own averages lie inside the rule's band."""
    rules = rules_of(spark, tables_dir)
    readings = stored(readings_of(spark, tables_dir, F.col("event_time").isNotNull()), "readings")
    found = incidents(match_rules(window_averages(readings), rules))
    return sensors.incident_sensors(found, readings, rules)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every possible temperature and humidity band would have fired."""
    return thresholds.threshold_sweep(window_averages(readings_of(spark, tables_dir)))


def alert_delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after their window alerts were published, per topic and hour."""
    return delivery_delays(decode_alerts(read_records(spark, tables_dir, ALERT_TABLE), ["timestamp"]))


def alert_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each hourly load of readings changed in the published alerts. The loads of one ingest day
    are applied at a time, as they would be when catching up after a break."""
    records = read_records(spark, tables_dir, SENSOR_TABLE)
    rules, store = rules_of(spark, tables_dir), run_dir(spark, "alert-store")
    day = F.floor(F.unix_seconds("timestamp") / 86_400)
    for (number,) in records.select(day.alias("day")).distinct().orderBy("day").collect():
        start, end = (F.timestamp_seconds(F.lit((number + i) * 86_400)) for i in (0, 1))
        landed = records.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
        corrections.apply_loads(store, decode_readings(landed, F.col("event_time").isNotNull(), ["timestamp"]), rules)
    return corrections.published_corrections(spark, store)


def sensor_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each sensor reads above or below the rest of the building."""
    return sensor_offsets(readings_of(spark, tables_dir, F.col("id").isNotNull() & F.col("event_time").isNotNull()))
