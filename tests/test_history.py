"""Jobs that explain past alerts: against reference SQL, and on small made-up inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bandwatch.operators.comparison import backtest_rules, reconcile_alerts
from bandwatch.operators.incidents import DAY, consecutive_runs, incidents
from bandwatch.operators.influence import sensor_influence
from bandwatch.operators.lateness import late_readings
from bandwatch.operators.rules import clean_rules, match_rules
from bandwatch.operators.sensors import incident_sensors, sensor_outages
from bandwatch.plans import history, history_sql
from helpers import assert_same_rows, duck_rows, spark_rows
from records import BASE, DEFAULT_RULES, at, rules

JOBS = [
    (history.sensor_alert_influence, history_sql.SENSOR_ALERT_INFLUENCE_SQL),
    (history.late_reading_report, history_sql.LATE_READING_REPORT_SQL),
    (history.alert_incidents, history_sql.ALERT_INCIDENTS_SQL),
    (history.alert_records_reconciliation, history_sql.ALERT_RECORDS_RECONCILIATION_SQL),
    (history.rule_change_backtest, history_sql.RULE_CHANGE_BACKTEST_SQL),
    (history.sensor_outages, history_sql.SENSOR_OUTAGES_SQL),
    (history.incident_sensors, history_sql.INCIDENT_SENSORS_SQL),
    (history.threshold_sweep, history_sql.THRESHOLD_SWEEP_SQL),
    (history.alert_delivery_delays, history_sql.ALERT_DELIVERY_DELAYS_SQL),
    (history.alert_corrections, history_sql.ALERT_CORRECTIONS_SQL),
]

WINDOW_TYPES = "win_start timestamp, win_end timestamp, avg_temp double, avg_hum double"
ALERT_TYPES = f"topic string, {WINDOW_TYPES}, code int, message string"


@pytest.mark.parametrize("job,sql", JOBS, ids=[c[0].__name__ for c in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(sql, tables_dir))


def test_runs_equal_a_walk_over_the_slides(spark):
    rnd = random.Random(3)
    # dense stretches around several midnights, also before the epoch
    slides = {(key, day * DAY + step) for key in "ab" for day in range(-2, 4) for step in range(-6, 7)
              if rnd.random() < 0.8}
    expected = set()
    for key, slide in slides:
        if (key, slide - 1) not in slides:
            last = slide
            while (key, last + 1) in slides:
                last += 1
            expected.add((key, slide, last))
    rows = spark.createDataFrame(sorted(slides) + [min(slides)], "key string, slide long")
    found = consecutive_runs(rows, ["key"]).select("key", "first", "last").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_rule_that_always_fires_is_one_incident_found_day_by_day(spark):
    days = 40
    windows = spark.range(days * DAY).select(
        F.timestamp_seconds(BASE + F.col("id") * 30).alias("win_start"),
        F.timestamp_seconds(BASE + F.col("id") * 30 + 60).alias("win_end"),
        (F.col("id") % 7).cast("double").alias("avg_temp"), F.lit(None).cast("double").alias("avg_hum"))
    always = clean_rules(rules(spark, [(9, None, None, -50, 50, 5, "always")]))
    found = incidents(match_rules(windows, always)).collect()
    assert [(r.windows, r.min_temp, r.max_temp, r.min_hum, r.code) for r in found] == [
        (days * DAY, 0.0, 6.0, None, 5)]
    assert (found[0].ended - found[0].started) == dt.timedelta(seconds=30 * (days * DAY + 1))


def timed(spark, rows):
    """Readings of (ingest second, event second) after BASE."""
    return spark.createDataFrame([(float(BASE + i), BASE + e) for i, e in rows], "i double, e long").select(
        F.timestamp_micros((F.col("i") * 1_000_000).cast("long")).alias("timestamp"),
        F.timestamp_seconds("e").alias("event_time"))


def test_readings_landed_together_do_not_make_each_other_late(spark):
    # the readings at 0 landed with the one at 500, so they have no front yet
    first = [(10, 500), (10, 0), (10, 0)]
    # the watermark is now at 490: late for both windows, for one (twice) and for none
    later = [(10.5, 429), (10.5, 459), (11, 479), (11, 480)]
    report = late_readings(timed(spark, first + later)).collect()
    assert [(r.readings, r.late_one, r.late_both, r.max_lag) for r in report] == [(7, 2, 1, 71)]


def test_fronts_carry_over_minutes_days_and_gaps(spark):
    rnd = random.Random(5)
    rows = sorted((float(day * 86_400 + rnd.choice([0, 59, 60, 3599, 3600, 40_000]) + rnd.randint(0, 2)),
                   day * 86_400 + rnd.randint(0, 60_000)) for day in (0, 1, 5) for _ in range(60))
    expected = {}
    for i, e in rows:
        earlier = [x for j, x in rows if j < i]
        front = max(earlier) if earlier else None
        own = expected.setdefault((BASE + int(i)) // 3600 * 3600, [0, 0, 0, 0])
        late = 0 if front is None else sum((BASE + e) // 30 * 30 + end <= BASE + front - 10 for end in (30, 60))
        own[0] += 1
        own[1] += late == 1
        own[2] += late == 2
        own[3] = max(own[3], (front or e) - e)
    report = late_readings(timed(spark, rows)).withColumn("hour", F.unix_seconds("hour")).collect()
    assert {r[0]: list(r[1:]) for r in report} == expected


def test_influence_is_the_same_through_the_interval_index(spark):
    rnd = random.Random(11)
    readings = spark.createDataFrame(
        [(rnd.choice([1, 2, 3, None]), rnd.choice([None, rnd.randint(-40, 60)]), rnd.randint(20, 100),
          at(rnd.randint(0, 600))) for _ in range(150)],
        "id int, temperature int, humidity int, event_time timestamp")
    table = clean_rules(rules(spark, DEFAULT_RULES + [(5, 30, 70, 0, 20, 1, None), (6, 9, 1, None, 3, 1, "off")]))
    tested = spark_rows(sensor_influence(readings, table))
    assert tested == spark_rows(sensor_influence(readings, table, broadcast_limit=0))
    assert tested == spark_rows(sensor_influence(readings, table, partitions=3))
    assert sum(row[2] + row[3] for row in tested) > 0


def test_the_only_sensor_of_a_window_causes_all_its_alerts(spark):
    readings = spark.createDataFrame([(7, 10, None, at(0))],
                                     "id int, temperature int, humidity int, event_time timestamp")
    table = clean_rules(rules(spark, DEFAULT_RULES))
    assert [tuple(r) for r in sensor_influence(readings, table).collect()] == [(7, 2, 2, 0)]


def test_reconciliation_compares_nulls_as_values(spark):
    def alert(t, temp, code, message, topic="output_alerts"):
        return (topic, at(t), at(t + 60), temp, None, code, message)

    same, gone, new = alert(0, 1.0, None, None), alert(30, 1.0, 1, "a"), alert(60, 1.0, 1, "a")
    fresh = spark.createDataFrame([same, gone, alert(90, 2.0, 1, "a"), alert(90, 2.0, 1, None)], ALERT_TYPES)
    published = spark.createDataFrame([same, same, new, new, alert(90, 2.0, 1, "a "), alert(90, 2.0, 1, None)],
                                      ALERT_TYPES)
    found = reconcile_alerts(published, fresh).orderBy("win_start").select("status", "missing", "extra").collect()
    assert [tuple(r) for r in found] == [("missing", 1, 0), ("extra", 0, 1), ("changed", 1, 1)]


def test_backtest_lists_rules_of_either_table(spark):
    windows = spark.createDataFrame([(at(30 * i), at(30 * i + 60), float(t), None) for i, t in
                                     enumerate([5, 5, 15, 15, 15, 25])], WINDOW_TYPES)
    current = clean_rules(rules(spark, [(1, None, None, 0, 20, 1, "a"), (2, None, None, 90, 99, 1, "never")]))
    proposed = clean_rules(rules(spark, [(1, None, None, 10, 30, 1, "b"), (3, None, None, 20, 30, 1, "new")]))
    found = backtest_rules(windows, current, proposed).orderBy("rule_id").collect()
    assert [tuple(r) for r in found] == [(1, 5, 4, 1, 2), (2, 0, 0, 0, 0), (3, 0, 1, 1, 0)]


def test_many_wide_bands_are_spread_over_tasks(spark):
    """100,000 rules that nearly all fire in every window, all of which have one of two averages."""
    table = spark.range(100_000).select(
        F.col("id").cast("int"), F.lit(None).cast("int").alias("humidity_min"),
        F.lit(None).cast("int").alias("humidity_max"), (-20 - F.col("id") % 70).cast("int").alias("temperature_min"),
        (20 + F.col("id") % 50).cast("int").alias("temperature_max"), F.lit(1).alias("code"),
        F.lit("wide").alias("message"))
    windows = spark.createDataFrame([(at(30 * i), at(30 * i + 60), 21.5 if i % 5 else 3.25, None)
                                     for i in range(20)], WINDOW_TYPES)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = match_rules(windows, table).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    sizes = [r[1] for r in tasks]
    assert sum(sizes) == sum(100_000 if i % 5 == 0 else 96_000 for i in range(20))
    assert max(sizes) < sum(sizes) / 2


def test_sensors_of_an_incident_over_whole_days(spark):
    start, days = 86_400 - 90, 3
    incident = spark.createDataFrame([(3, at(start), at(start + days * 86_400))], "rule_id int, started timestamp, ended timestamp")
    table = clean_rules(rules(spark, DEFAULT_RULES))
    inside = [(1, t, None, at(s)) for s, t in ((start, -10), (100_000, 10), (start + days * 86_400 - 1, 20))]
    outside = [(1, 90, None, at(start - 1)), (1, 90, None, at(start + days * 86_400)), (3, 5, None, at(0))]
    hot = [(2, 60, 50, at(200_000)), (None, 0, 50, at(200_000))]
    readings = spark.createDataFrame(inside + outside + hot, "id int, temperature int, humidity int, event_time timestamp")
    found = incident_sensors(incident, readings, table).collect()
    assert [tuple(r) for r in found] == [(3, at(start), 1, 3, 6.67, None, 2)]


def test_outages_of_exactly_half_an_hour_do_not_count(spark):
    times = [(1, 0), (1, 1800), (1, 3601), (1, 3601), (2, 5401), (2, 100), (None, 5402)]
    readings = spark.createDataFrame([(i, at(t)) for i, t in times], "id int, event_time timestamp")
    found = sensor_outages(readings).orderBy("id", "silent_from").collect()
    assert [tuple(r) for r in found] == [(1, at(1800), at(3601), 1801), (1, at(3601), None, 1801),
                                         (2, at(100), at(5401), 5301)]
