"""Publishing jobs: one-day rebuilds of a partitioned destination and the console preview."""

import json
import os

from pyspark.sql import functions as F

from bandwatch.operators.rules import clean_rules, to_alerts
from bandwatch.plans.backfill import rebuild_day_alerts
from bandwatch.sources.tables import stream_record_folder
from bandwatch.streaming.alerts import alert_matches
from bandwatch.streaming.views import read_view, start_preview
from records import DEFAULT_RULES, reading_pairs, record_rows, rules
from test_streams import _land


def _partition_rows(spark, path, day):
    df = spark.read.parquet(path).where((F.col("event_day") == day))
    return sorted(r.value for r in df.collect())


def test_day_rebuild_replaces_only_its_day(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/odd"
    dest = str(tmp_path / "alerts")
    day4 = rebuild_day_alerts(spark, tables_dir, dest, "2025-03-04 00:00:00", "2025-03-05 00:00:00")
    day5 = rebuild_day_alerts(spark, tables_dir, dest, "2025-03-05 00:00:00", "2025-03-06 00:00:00")
    n4, n5 = day4.count(), day5.count()
    before4 = _partition_rows(spark, dest, "2025-03-04")
    before5 = _partition_rows(spark, dest, "2025-03-05")
    assert n4 > 0 and n5 > 0 and len(before4) == n4 and len(before5) == n5
    again = rebuild_day_alerts(spark, tables_dir, dest, "2025-03-04 00:00:00", "2025-03-05 00:00:00")
    assert again.count() == n4
    assert _partition_rows(spark, dest, "2025-03-04") == before4
    assert _partition_rows(spark, dest, "2025-03-05") == before5
    inside = again.where((F.col("win_start") < F.lit("2025-03-04").cast("timestamp"))
                         | (F.col("win_end") > F.lit("2025-03-05").cast("timestamp")))
    assert inside.count() == 0


def test_preview_prints_the_backlog(spark, tmp_path, capsys):
    source = str(tmp_path / "source")
    # Made-up readings, hot enough for rule 104 in every closed window.
    _land(source, "a.parquet", record_rows(reading_pairs([(t, 1, 50, 50) for t in range(0, 200, 5)])),
          1_700_000_000)
    matches = alert_matches(stream_record_folder(spark, source), clean_rules(rules(spark, DEFAULT_RULES)))
    rows_path = str(tmp_path / "rows")
    start_preview(to_alerts(matches), str(tmp_path / "chk"), rows_path).awaitTermination()
    printed = capsys.readouterr().out
    assert "It's too hot" in printed and "win_start" in printed
    shown = read_view(spark, rows_path, to_alerts(matches).schema)
    assert shown.count() > 0 and {r.code for r in shown.collect()} == {104}
    assert os.path.isdir(rows_path)
    # Without a folder the preview is Spark's console sink, which prints from the JVM.
    start_preview(to_alerts(matches), str(tmp_path / "chk2")).awaitTermination()


def test_rule_edit_applies_to_windows_closed_after_it(spark, tmp_path):
    from bandwatch.sources.sinks import Destination
    from bandwatch.streaming.alerts import start_alert_job_with_rule_reload

    source = str(tmp_path / "source")
    # Made-up readings at 50 degrees throughout: rule 104 fires before the edit; after it the
    # hot band is moved above 50 and the cold band widened to take it.
    _land(source, "a.parquet", record_rows(reading_pairs([(t, 1, 50, 50) for t in range(0, 300, 5)])),
          1_700_000_000)
    current = {"rules": DEFAULT_RULES}
    query = start_alert_job_with_rule_reload(
        stream_record_folder(spark, source), lambda: clean_rules(rules(spark, current["rules"])),
        Destination.files(str(tmp_path / "dest")), str(tmp_path / "chk"),
        routes=["output_alerts"], trigger="1 second")
    try:
        query.processAllAvailable()
        current["rules"] = [
            (1, 0, 40, -999, -999, 101, "It's too dry"),
            (2, 60, 100, -999, -999, 102, "It's too wet"),
            (3, -999, -999, -30, 60, 103, "Cold or mild"),
            (4, -999, -999, 60, 100, 104, "It's too hot"),
        ]
        _land(source, "b.parquet",
              record_rows(reading_pairs([(t, 1, 50, 50) for t in range(300, 600, 5)]), start_offset=60),
              1_700_000_100)
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.read.parquet(str(tmp_path / "dest")).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch, set()).add(json.loads(r.value)["code"])
    batches = sorted(by_batch)
    assert by_batch[batches[0]] == {104}
    assert by_batch[batches[-1]] == {103}


def test_day_rebuild_does_not_depend_on_the_session_time_zone(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/odd"
    day = ("2025-03-04 00:00:00", "2025-03-05 00:00:00")

    def rows(folder):
        df = rebuild_day_alerts(spark, tables_dir, str(tmp_path / folder), *day)
        picked = df.select(F.unix_seconds("win_start").alias("start"), "code")
        return sorted((r.start, r.code) for r in picked.collect())

    utc = rows("utc")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows("kolkata")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc and utc == shifted
