"""Streaming behaviour on small made-up inputs: late data per window, restarts, encoding and
the shape of the physical plans."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bandwatch.operators.decode import decode_readings
from bandwatch.operators.encode import encode_alerts, encode_readings
from bandwatch.operators.rules import clean_rules, match_rules, route_alerts
from bandwatch.operators.windows import window_averages
from bandwatch.plans import backfill
from bandwatch.sources.sinks import Destination
from bandwatch.sources.tables import stream_record_folder
from bandwatch.streaming.alerts import closed_window_averages, start_alert_job
from records import BASE, DEFAULT_RULES, at, reading_pairs, record_rows, records, rules

ARROW_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
    ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def _land(folder, name, rows, mtime):
    """Write one Parquet file of records with a chosen modification time."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table([list(c) for c in cols], schema=ARROW_SCHEMA)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _batch(readings, first_offset):
    # Made-up readings whose temperature is their time, so averages show the members.
    pairs = reading_pairs([(t, 1, t, 50) for t in readings])
    return record_rows(pairs, start_offset=first_offset)


def test_late_readings_are_dropped_per_window(spark, tmp_path):
    source = str(tmp_path / "source")
    batches = [[5, 20], [100], [10], [15, 45, 70], [130]]
    offset = 0
    for i, ts in enumerate(batches):
        _land(source, f"b{i}.parquet", _batch(ts, offset), 1_700_000_000 + i)
        offset += len(ts)
    stream = closed_window_averages(stream_record_folder(spark, source, max_files_per_trigger=1))
    out = str(tmp_path / "out")
    (stream.writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", str(tmp_path / "chk")).outputMode("append")
     .trigger(availableNow=True).start().awaitTermination())
    got = {(r.win_start, r.avg_temp) for r in spark.read.parquet(out).collect()}
    assert got == {(at(-30), 11.67), (at(0), 11.67), (at(60), 85.0)}


def test_neighbouring_records_share_state(spark, tmp_path):
    source = str(tmp_path / "source")
    rows = _batch(range(300), 0)
    _land(source, "a.parquet", rows + rows[:100], 1_700_000_000)
    query = (closed_window_averages(stream_record_folder(spark, source)).writeStream
             .format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "chk")).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    held = [s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]]
    assert max(held) == 11  # one row for each window, not for each reading
    got = {r.win_start: r.avg_temp for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got[at(0)] == 29.5 and got[at(30)] == 59.5


def test_restart_resumes_without_repeating_alerts(spark, tmp_path):
    source = str(tmp_path / "source")
    # Made-up readings: hot at first (rule 104), then cold (rule 103).
    first = reading_pairs([(t, 1, 50, 50) for t in range(0, 300, 7)])
    second = reading_pairs([(t, 1, 0, 50) for t in range(300, 600, 7)])
    _land(source, "a.parquet", record_rows(first), 1_700_000_000)
    destination = Destination.files(str(tmp_path / "dest"))
    cleaned = clean_rules(rules(spark, DEFAULT_RULES))

    def run():
        start_alert_job(stream_record_folder(spark, source), cleaned, destination,
                        str(tmp_path / "chk"), trigger="available_now").awaitTermination()

    def written():
        return sorted((r.topic, r.value) for r in spark.read.parquet(destination.path).collect())

    run()
    after_first = written()
    _land(source, "b.parquet", record_rows(second, start_offset=len(first)), 1_700_000_100)
    run()
    after_second = written()
    # Nothing written by the first run is written again, and nothing is lost: the union equals
    # the batch alerts of the windows the final watermark (10 s behind t = 594) has closed.
    assert after_first and set(after_first) < set(after_second)
    assert len(after_second) == len(set(after_second))
    everything = records(spark, first + [(k, v) for k, v in second])
    batch = route_alerts(match_rules(window_averages(decode_readings(everything)), cleaned))
    closed = batch.where(F.col("win_end") <= F.lit(at(594 - 10)))
    expected = sorted((r.topic, r.value) for r in encode_alerts(closed).collect())
    assert after_second == expected


def test_alert_json_format(spark):
    alerts = spark.createDataFrame(
        [("output_alerts", at(0), at(60), 46.5, 51.67, 104, "It's too hot"),
         ("humidity_alerts", at(30), at(90), None, 30.0, 1, 'say "hi"\\ é\n')],
        "route string, win_start timestamp, win_end timestamp, avg_temp double, avg_hum double, "
        "code int, message string")
    got = [(r.topic, r.key, r.value) for r in encode_alerts(alerts).collect()]
    assert got[0] == ("output_alerts", None,
                      '{"win_start":"2024-01-01T00:00:00.000Z","win_end":"2024-01-01T00:01:00.000Z",'
                      '"avg_temp":46.5,"avg_hum":51.67,"code":104,"message":"It\'s too hot"}')
    assert got[1][2] == ('{"win_start":"2024-01-01T00:00:30.000Z","win_end":"2024-01-01T00:01:30.000Z",'
                         '"avg_hum":30.0,"code":1,"message":"say \\"hi\\"\\\\ é\\n"}')


def test_averages_are_written_as_shortest_decimals(spark):
    df = spark.range(-10000, 10001).select(
        F.lit("output_alerts").alias("route"), F.lit(None).cast("timestamp").alias("win_start"),
        F.lit(None).cast("timestamp").alias("win_end"), (F.col("id") / 100).alias("avg_temp"),
        F.lit(None).cast("double").alias("avg_hum"), F.lit(None).cast("int").alias("code"),
        F.lit(None).cast("string").alias("message"), F.col("id"))
    encoded = encode_alerts(df).withColumn("id", F.col("value")).collect()
    for r in encoded:
        text = r.value[len('{"avg_temp":'):-1]
        assert text == repr(float(text)), text


def test_reading_replay_round_trip(spark):
    # Made-up readings, including a negative id and missing measurements.
    pairs = [(b'"-5"', b'{"temperature":3,"event_time":%d.75}' % BASE),
             (b'"123456"', b'{"temperature":-100,"humidity":100,"event_time":"%d"}' % (BASE + 1)),
             (b'"7"', b'{"temperature":1,"humidity":2}')]
    original = decode_readings(records(spark, pairs))
    replayed = encode_readings(original)
    values = [r.value for r in replayed.orderBy("value").collect()]
    assert values[0] == '{"id":"-5","temperature":3,"event_time":1704067200.000000}'
    back = decode_readings(replayed.select(
        F.col("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")))
    key = lambda df: sorted(tuple(r) for r in df.select("id", "temperature", "humidity", "event_time").collect())
    assert key(back) == key(original.where("id IS NOT NULL AND event_time IS NOT NULL"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plan_shape(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    plan = _plan(backfill.routed_alerts(spark, tables_dir))
    assert "BroadcastNestedLoopJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "EvalPython" not in plan
    scan = [line for line in plan.splitlines() if "sensor_records" in line][0]
    assert "key:" not in scan.split("ReadSchema")[-1]


def test_streaming_plan_shape(spark, tmp_path, capsys, data_root):
    destination = Destination.files(str(tmp_path / "dest"))
    _land(str(tmp_path / "src"), "a.parquet", _batch([5, 20, 100], 0), 1_700_000_000)
    src = stream_record_folder(spark, str(tmp_path / "src"))
    query = start_alert_job(src, clean_rules(rules(spark, DEFAULT_RULES)), destination,
                            str(tmp_path / "chk"), trigger="available_now")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "BroadcastNestedLoopJoin" in plan
    # Copies are collapsed per (window, record) and windows aggregated: two stateful steps,
    # each combined partially before its shuffle.
    assert plan.count("StateStoreSave") == 2
    assert "EvalPython" not in plan


def test_far_future_reading_can_be_kept_from_closing_windows(spark, tmp_path):
    source = str(tmp_path / "source")
    # Made-up readings; the last has a clock set decades ahead.
    pairs = reading_pairs([(t, 1, t, 50) for t in (5, 20, 100)] + [(10**9, 1, 0, 50)])
    _land(source, "a.parquet", record_rows(pairs, ingest=[at(t) for t in (5, 20, 100, 100)]),
          1_700_000_000)

    def closed(**options):
        out = str(tmp_path / f"out{len(options)}")
        stream = closed_window_averages(stream_record_folder(spark, source), **options)
        (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", out + "-chk").outputMode("append")
         .trigger(availableNow=True).start().awaitTermination())
        return {r.win_start for r in spark.read.parquet(out).collect()}

    assert at(60) in closed()
    guarded = closed(max_ahead="1 hour")
    assert guarded == {at(-30), at(0)}
