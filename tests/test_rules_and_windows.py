"""Windows, exact rounding, rule cleaning, band matching and routing."""

import random

import pytest
from pyspark.sql import functions as F

from bandwatch.operators.decode import decode_readings
from bandwatch.operators.rules import (
    clean_rules,
    match_rules,
    route_alerts,
    validate_rules,
)
from bandwatch.operators.windows import assign_windows, window_averages
from bandwatch.sources.tables import RuleSourceError, read_rules
from records import DEFAULT_RULES, at, reading_pairs, records, rules

# Readings at t seconds: (t, sensor, temperature, humidity); made up for the tests.
READINGS = [(5, 1, 20, 30), (20, 2, 25, 35), (35, 1, 80, 90), (50, 2, 61, None),
            (65, 1, -90, 70), (200, 2, 35, 50)]


def _windows(spark, readings=READINGS, length="60 seconds", slide="30 seconds"):
    return window_averages(decode_readings(records(spark, reading_pairs(readings))), length, slide)


def test_window_averages_pool_all_sensors(spark):
    got = {(r.win_start, r.win_end): (r.avg_temp, r.avg_hum) for r in _windows(spark).collect()}
    assert got == {
        (at(-30), at(30)): (22.5, 32.5),
        (at(0), at(60)): (46.5, 51.67),
        (at(30), at(90)): (17.0, 80.0),
        (at(60), at(120)): (-90.0, 70.0),
        (at(150), at(210)): (35.0, 50.0),
        (at(180), at(240)): (35.0, 50.0),
    }


def test_each_timed_reading_is_in_two_windows(spark):
    df = assign_windows(decode_readings(records(spark, reading_pairs(READINGS))))
    starts = sorted((r.offset, r.win_start) for r in df.collect())
    assert len(starts) == 2 * len(READINGS)
    assert starts[:2] == [(0, at(-30)), (0, at(0))]


@pytest.mark.parametrize("values,expected", [
    ([5999] + [0] * 199, 30.0),   # exact mean 29.995 rounds up
    ([1, 2], 1.5),
    ([-1, -2], -1.5),
    ([41] + [0] * 39, 1.03),      # exact mean 1.025
    ([-41] + [0] * 39, -1.03),
    ([1, 0, 0], 0.33),
    ([-1] + [0] * 299, 0.0),
])
def test_mean_is_exact_and_rounds_half_away_from_zero(spark, values, expected):
    rows = [(i % 20, 1, v, 50) for i, v in enumerate(values)]
    got = _windows(spark, rows).where(F.col("win_start") == F.lit(at(0))).collect()[0].avg_temp
    assert got == expected
    assert str(got) != "-0.0"


def test_rule_cleaning(spark):
    src = rules(spark, [
        (1, " 40", "50 ", "-999", "-999", 1, "Comfort  "),
        (2, "", None, "10.5", "60.0", 2, None),
        (3, "x", "+7", "-0999", "2147483648", 3, "Température"),
    ])
    got = [tuple(r) for r in clean_rules(src).orderBy("id").collect()]
    assert got == [(1, 40, 50, None, None, 1, "Comfort  "),
                   (2, None, None, None, None, 2, None),
                   (3, None, 7, None, None, 3, "Température")]
    valid = {r.id: (r.temperature_band, r.humidity_band, r.can_fire)
             for r in validate_rules(clean_rules(src)).collect()}
    assert valid == {1: (False, True, True), 2: (False, False, False), 3: (False, False, False)}


EDGE_RULES = [
    (10, 45, 55, 10, 30, 201, "both"),
    (11, 80, 90, 10, 30, 202, "one of two"),
    (12, -999, -999, 10, -999, 203, "one bound"),
    (13, -999, -999, -999, -999, 204, "no bounds"),
    (14, -999, -999, 30, 10, 205, "inverted"),
    (15, -999, -999, "10.5", 30, 206, "fractional"),
]


def test_band_edge_cases_and_routes(spark):
    windows = spark.createDataFrame([(at(0), at(60), 20.0, 50.0)],
                                    "win_start timestamp, win_end timestamp, avg_temp double, avg_hum double")
    routed = route_alerts(match_rules(windows, clean_rules(rules(spark, EDGE_RULES))))
    got = sorted((r.route, r.code) for r in routed.collect())
    assert got == [("humidity_alerts", 201), ("output_alerts", 201), ("output_alerts", 202),
                   ("temperature_alerts", 201), ("temperature_alerts", 202)]


@pytest.mark.parametrize("avg_temp,avg_hum,codes", [
    (-29.99, 50.0, [103]), (40.01, 50.0, [104]), (-75.0, 50.0, []), (-30.0, 50.0, []),
    (30.0, 50.0, []), (35.0, 50.0, []), (40.0, 50.0, []), (100.0, 50.0, []), (None, 50.0, []),
    (35.0, 39.99, [101]), (35.0, 60.01, [102]), (35.0, 0.0, []), (35.0, 40.0, []),
    (35.0, 60.0, []), (35.0, 100.0, []), (None, 20.0, [101]),
])
def test_band_edges_are_strict(spark, avg_temp, avg_hum, codes):
    windows = spark.createDataFrame([(at(0), at(60), avg_temp, avg_hum)],
                                    "win_start timestamp, win_end timestamp, avg_temp double, avg_hum double")
    got = sorted(r.code for r in match_rules(windows, clean_rules(rules(spark, DEFAULT_RULES))).collect())
    assert got == codes


def test_alerts_of_default_rules(spark):
    matches = match_rules(_windows(spark), clean_rules(rules(spark, DEFAULT_RULES)))
    got = sorted((r.win_start, r.code) for r in matches.collect())
    assert got == [(at(-30), 101), (at(-30), 103), (at(0), 104), (at(30), 102), (at(30), 103),
                   (at(60), 102)]
    routes = sorted(r.route for r in route_alerts(matches).collect())
    assert routes.count("output_alerts") == 6
    assert routes.count("temperature_alerts") == 3 and routes.count("humidity_alerts") == 3


def test_indexed_join_equals_broadcast_join(spark):
    rnd = random.Random(7)
    bound = lambda: rnd.choice([None, -999, rnd.randint(-120, 120), rnd.randint(-2**31, 2**31 - 1)])
    rule_rows = [(i, bound(), bound(), bound(), bound(), rnd.randint(1, 5), rnd.choice(["a", "b"]))
                 for i in range(300)]
    rule_rows += [rule_rows[0], rule_rows[1]]
    value = lambda: rnd.choice([None, round(rnd.uniform(-120, 120), 2), float(rnd.randint(-100, 100))])
    windows = spark.createDataFrame(
        [(at(30 * i), at(30 * i + 60), value(), value()) for i in range(400)],
        "win_start timestamp, win_end timestamp, avg_temp double, avg_hum double")
    cleaned = clean_rules(rules(spark, rule_rows))
    broadcast = match_rules(windows, cleaned)
    indexed = match_rules(windows, cleaned, broadcast_limit=0)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(indexed) == key(broadcast)
    assert broadcast.count() > 0


def test_rule_source_with_other_columns_is_refused(spark, tmp_path):
    good = tmp_path / "rules.csv"
    good.write_text("id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\n"
                    "1,0,40,-999,-999,101,dry\n")
    assert read_rules(spark, str(good), "csv").count() == 1
    reordered = tmp_path / "reordered.csv"
    reordered.write_text("id,temperature_min,temperature_max,humidity_min,humidity_max,code,message\n"
                         "1,-999,-999,0,40,101,dry\n")
    with pytest.raises(RuleSourceError):
        read_rules(spark, str(reordered), "csv")
    renamed = rules(spark, DEFAULT_RULES).withColumnRenamed("code", "alert_code")
    renamed.write.parquet(str(tmp_path / "renamed"))
    with pytest.raises(RuleSourceError):
        read_rules(spark, str(tmp_path / "renamed"))
