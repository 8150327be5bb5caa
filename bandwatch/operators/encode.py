"""Encoding of alerts and readings into the JSON text records the destinations receive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.schemas import ALERT_COLUMNS, METRICS, READINGS_TOPIC

# Window bounds are written as UTC ISO-8601 with milliseconds and 'Z'.
ALERT_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}

# Averages are written as plain decimals: large ones would get an exponent as doubles.
AVERAGES = [m.average for m in METRICS]
AVERAGE_DECIMAL = "decimal(38,6)"
_TRAILING_ZEROS = rf'("(?:{"|".join(AVERAGES)})":-?[0-9]+\.[0-9]+?)0+(?=[,}}])'

# Epoch seconds of a reading, written with exactly six decimals.
EPOCH_DECIMAL = "decimal(18,6)"


def alert_json(*columns: str):
    """The alert as one JSON object: fields in publishing order, no white space, NULL fields
    left out, strings escaped and written as UTF-8."""
    cols = [F.col(c).cast(AVERAGE_DECIMAL).alias(c) if c in AVERAGES else F.col(c)
            for c in columns or ALERT_COLUMNS]
    # quotes inside a message are escaped, so only the averages' own members match
    return F.regexp_replace(F.to_json(F.struct(*cols), ALERT_JSON_OPTIONS), _TRAILING_ZEROS, "$1")


def encode_alerts(routed: DataFrame, *more: Column) -> DataFrame:
    """Unkeyed JSON records of routed alerts. Columns: topic (the route), key (NULL), value and
    those of `more`."""
    return routed.select(
        F.col("route").alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        alert_json().alias("value"), *more,
    )


def encode_readings(readings: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Canonical keyed records of decoded readings with both a sensor id and an event time.

    key: the id's decimal text in double quotes, as UTF-8 bytes. value: a JSON object with id
    (the same text), temperature and humidity (integers, left out when NULL) and event_time
    (epoch seconds with six decimals). Columns: topic, key, value.
    """
    timed = readings.where(F.col("id").isNotNull() & F.col("event_time").isNotNull())
    id_text = F.col("id").cast("string")
    payload = F.struct(
        id_text.alias("id"),
        F.col("temperature"),
        F.col("humidity"),
        F.unix_seconds("event_time").cast(EPOCH_DECIMAL).alias("event_time"),
    )
    return timed.select(
        F.lit(topic).alias("topic"),
        F.concat(F.lit('"'), id_text, F.lit('"')).cast("binary").alias("key"),
        F.to_json(payload).alias("value"),
    )
