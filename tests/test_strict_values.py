"""Values that look right at a glance and are not. All records are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bandwatch.functions.wire import epoch_seconds_to_timestamp, strict_int
from bandwatch.operators.decode import decode_alert_columns, decode_reading_columns
from bandwatch.operators.encode import alert_json
from bandwatch.schemas import RECORD_SCHEMA


def _records(spark, *values):
    return spark.createDataFrame(
        [(b'"1"', v.encode(), "t", 0, i, dt.datetime(2025, 3, 3), 0) for i, v in enumerate(values)],
        RECORD_SCHEMA)


@pytest.mark.parametrize("value", [
    '{"temperature": 1} x', '{"temperature": 1}{"temperature": 2}', "{'temperature': 1}",
    '{"temperature": 1}, {"temperature": 2}', '{"temperature": 1', "[1]", "5", "", "null",
])
def test_malformed_payloads_give_null(spark, value):
    row = decode_reading_columns(_records(spark, value)).first()
    assert (row.temperature, row.humidity, row.event_time) == (None, None, None)


def test_only_the_bad_field_is_null(spark):
    row = decode_reading_columns(_records(spark, '{"temperature": 21.5, "humidity": 40}')).first()
    assert (row.temperature, row.humidity) == (None, 40)


def test_alert_fields_of_the_wrong_type_are_null(spark):
    rows = decode_alert_columns(_records(
        spark, '{"avg_temp": "NaN", "message": 5, "code": 1}',
        '{"message": {"message": "inner"}, "code": 2}', '{"message": "kept ", "code": 3}')).collect()
    assert {r.code: (r.avg_temp, r.message) for r in rows} == {
        1: (None, None), 2: (None, None), 3: (None, "kept ")}


def test_white_space_around_bounds(spark):
    df = spark.createDataFrame([("\t40",), ("40\t",), (" 40\n",), ("4 0",)], "t string")
    assert [r[0] for r in df.select(strict_int("t")).collect()] == [40, 40, 40, None]


def test_event_time_is_truncated_exactly(spark):
    df = spark.createDataFrame([("1704067200.99999999",), ("1.7040672e9",)], "t string")
    seconds = df.select(F.unix_seconds(epoch_seconds_to_timestamp("t"))).collect()
    assert [r[0] for r in seconds] == [1704067200, 1704067200]


def test_averages_have_no_exponent(spark):
    df = spark.createDataFrame(
        [(12345678.9, -30.0, 'a "avg_temp":1.500, b')], "avg_temp double, avg_hum double, message string")
    text = df.select(alert_json("avg_temp", "avg_hum", "message")).first()[0]
    assert text == r'{"avg_temp":12345678.9,"avg_hum":-30.0,"message":"a \"avg_temp\":1.500, b"}'
