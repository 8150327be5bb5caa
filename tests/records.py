"""Small record and rule tables built by the tests.

All readings, keys and rules here are made up for the tests, except the default rules at the end.
"""

from __future__ import annotations

import datetime as dt
import json

from bandwatch.schemas import RECORD_SCHEMA, RULE_SOURCE_SCHEMA

BASE = 1704067200  # 2024-01-01T00:00:00Z
UTC = dt.timezone.utc


def at(t: int) -> dt.datetime:
    """Naive UTC datetime t seconds after BASE."""
    return dt.datetime.fromtimestamp(BASE + t, UTC).replace(tzinfo=None)


def record_rows(pairs, topic="building_sensors", start_offset=0, ingest=None):
    """Records from (key bytes, value bytes) pairs, one offset each."""
    rows = []
    for i, (key, value) in enumerate(pairs):
        ts = ingest[i] if ingest else dt.datetime(2024, 1, 1, tzinfo=UTC)
        rows.append((key, value, topic, 0, start_offset + i, ts, 0))
    return rows


def records(spark, pairs, **kw):
    return spark.createDataFrame(record_rows(pairs, **kw), RECORD_SCHEMA)


def reading_pairs(readings):
    """Well-formed wire records of (t, sensor id, temperature, humidity) readings."""
    out = []
    for t, sid, temp, hum in readings:
        payload = {"id": str(sid), "temperature": temp, "humidity": hum, "event_time": BASE + t}
        out.append((json.dumps(str(sid)).encode(), json.dumps(payload).encode()))
    return out


def rules(spark, rows):
    """Rule source rows: (id, humidity_min, humidity_max, temperature_min, temperature_max,
    code, message), bounds given as numbers or text."""
    def text(v):
        return None if v is None else str(v)
    data = [(r[0], text(r[1]), text(r[2]), text(r[3]), text(r[4]), r[5], r[6]) for r in rows]
    return spark.createDataFrame(data, RULE_SOURCE_SCHEMA)


# The four rules that an alert job starts with by default.
DEFAULT_RULES = [
    (1, 0, 40, -999, -999, 101, "It's too dry"),
    (2, 60, 100, -999, -999, 102, "It's too wet"),
    (3, -999, -999, -30, 30, 103, "It's too cold"),
    (4, -999, -999, 40, 100, 104, "It's too hot"),
]
