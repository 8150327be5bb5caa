"""Tables that are folders of files, records that land late, and rules edited while a job runs.
All records are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from bandwatch.operators.rules import clean_rules
from bandwatch.plans import backfill, streams
from bandwatch.schemas import RECORD_SCHEMA
from bandwatch.sources.sinks import Destination, read_destination
from bandwatch.sources.tables import read_rules, stream_record_folder
from bandwatch.streaming.alerts import start_alert_job
from bandwatch.streaming.feed import start_reading_replay
from bandwatch.streaming.views import print_rows


def _land(spark, folder, hours, first):
    """One more file of the landed table, with a reading for each hour given."""
    start = dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc)
    rows = []
    for i, hour in enumerate(hours, first):
        at = start + dt.timedelta(hours=hour)
        value = json.dumps({"temperature": 50, "humidity": 50, "event_time": at.timestamp()})
        rows.append((b'"1"', value.encode(), "building_sensors", 0, i, at, 0))
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _rules(path, count):
    with open(path, "w") as out:
        out.write("id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\n")
        out.writelines(f"{i},-999,-999,0,100,{i},rule {i} of {count}\n" for i in range(1, count + 1))


def test_streams_read_folder_tables(spark, sf0001, tmp_path):
    for table in ("sensor_records", "alert_records", "alert_rules"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(
            f"{tmp_path}/{table}.parquet")
    for job in (streams.alert_stream, streams.alert_feed, streams.live_readings_view):
        one, many = job(spark, sf0001), job(spark, str(tmp_path))
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()


def test_very_late_records_are_delivered(spark, tmp_path):
    landed, out = f"{tmp_path}/landed", Destination.files(f"{tmp_path}/out")
    for first, hour in ((0, 40), (5, 41), (10, 20)):
        _land(spark, landed, [hour] * 5, first)
        query = start_reading_replay(stream_record_folder(spark, landed), out,
                                     f"{tmp_path}/checkpoint", trigger="available_now")
        query.awaitTermination()
    assert read_destination(spark, out).count() == 15


def test_running_job_keeps_its_rules(spark, tmp_path):
    landed, rules, out = f"{tmp_path}/landed", f"{tmp_path}/rules.csv", Destination.files(f"{tmp_path}/out")
    _rules(rules, 1)
    _land(spark, landed, [1, 2], 0)
    query = start_alert_job(stream_record_folder(spark, landed), clean_rules(read_rules(spark, rules, "csv")),
                            out, f"{tmp_path}/checkpoint", routes=["output_alerts"])
    try:
        query.processAllAvailable()
        _rules(rules, 3)
        _land(spark, landed, [3, 4], 2)
        query.processAllAvailable()
    finally:
        query.stop()
    values = [json.loads(r.value) for r in read_destination(spark, out).collect()]
    assert len(values) == 6 and {v["message"] for v in values} == {"rule 1 of 1"}


def test_day_is_rebuilt_inside_a_backfilled_destination(spark, tmp_path, monkeypatch):
    tables, out = f"{tmp_path}/tables", f"{tmp_path}/out"
    _land(spark, f"{tables}/sensor_records.parquet", [-1, 0, 5, 23.999, 30], 0)
    _rules(f"{tmp_path}/rules.csv", 1)
    rules = read_rules(spark, f"{tmp_path}/rules.csv", "csv")
    rules.write.parquet(f"{tables}/alert_rules.parquet")
    monkeypatch.setattr(backfill, "run_dir", lambda spark, name: out)
    written = backfill.alert_backfill(spark, tables).count()
    day = ("2025-03-04 00:00:00", "2025-03-05 00:00:00")
    rebuilt = backfill.rebuild_day_alerts(spark, tables, f"{out}/destination", *day)
    assert 0 < rebuilt.count() < written
    assert spark.read.parquet(f"{out}/destination").count() == written
    rules.limit(0).write.mode("overwrite").parquet(f"{tables}/alert_rules.parquet")
    gone = rebuilt.count()
    assert backfill.rebuild_day_alerts(spark, tables, f"{out}/destination", *day).count() == 0
    assert spark.read.parquet(f"{out}/destination").count() == written - gone


def test_preview_prints_every_row(spark, capsys):
    print_rows(spark.range(100).select(F.concat(F.lit("row "), "id").alias("message")))
    assert capsys.readouterr().out.count("row ") == 100
