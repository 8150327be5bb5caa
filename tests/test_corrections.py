"""Corrections of published alerts, on small made-up loads of readings."""

import datetime as dt

from bandwatch.operators.corrections import apply_loads, published_corrections, standing_alerts
from bandwatch.operators.rules import clean_rules, match_rules
from bandwatch.operators.windows import window_averages
from bandwatch.session import run_dir
from helpers import spark_rows
from records import at, rules

READINGS = "timestamp timestamp, temperature int, humidity int, event_time timestamp"


def _load(spark, hour, readings):
    return spark.createDataFrame([(at(3600 * hour + 60), t, h, at(s)) for t, h, s in readings], READINGS)


def _corrections(spark, store):
    rows = published_corrections(spark, store).where("win_start >= '2024-01-01'").orderBy("loaded", "win_start", "rule_id")
    return [((r.loaded - at(0)) // dt.timedelta(hours=1), r.win_start, r.rule_id, r.action, r.avg_temp, r.avg_hum)
            for r in rows.collect()]


def test_late_readings_raise_revise_and_withdraw(spark):
    table = clean_rules(rules(spark, [(1, None, None, 0, 10, 7, "cool"), (2, None, None, 8, 30, 8, None)]))
    loads = [_load(spark, 0, [(4, None, 10)]), _load(spark, 1, [(8, None, 10)]),
             _load(spark, 3, [(6, None, 10), (None, None, 10)]), _load(spark, 4, [(30, None, 10)])]
    store = run_dir(spark, "alert-store")
    for load in loads:
        apply_loads(store, load, table)
    # the third load leaves the average at 6, so it changes nothing
    expected = [(0, at(0), 1, "raised", 4.0, None), (1, at(0), 1, "revised", 6.0, None),
                (4, at(0), 1, "withdrawn", 12.0, None), (4, at(0), 2, "raised", 12.0, None)]
    assert _corrections(spark, store) == expected

    for load in loads:
        apply_loads(store, load, table)
    assert _corrections(spark, store) == expected, "repeating loads changes nothing"

    everything = loads[0].union(loads[1]).union(loads[2]).union(loads[3])
    at_once = run_dir(spark, "alert-store")
    apply_loads(at_once, everything, table)
    assert _corrections(spark, at_once) == expected, "loads may come several at a time"

    columns = ["win_start", "rule_id", "avg_temp", "avg_hum", "code", "message"]
    fresh = match_rules(window_averages(everything), table).select(*columns)
    assert spark_rows(standing_alerts(published_corrections(spark, store))) == spark_rows(fresh)


def test_loads_without_timed_readings_leave_no_store(spark):
    store = run_dir(spark, "alert-store")
    apply_loads(store, spark.createDataFrame([(at(0), 1, 1, None)], READINGS), clean_rules(rules(spark, [(1, 0, 9, 0, 9, 1, "a")])))
    assert published_corrections(spark, store).count() == 0
