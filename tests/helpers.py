"""Comparison of Spark results with DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("sensor_records", "alert_rules", "alert_records")


def _norm(value):
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def spark_rows(df: DataFrame) -> Counter:
    """Rows of a Spark result, timestamps as naive UTC."""
    cols = [F.col(f"`{f.name}`").cast("timestamp_ntz").alias(f.name)
            if isinstance(f.dataType, T.TimestampType) else F.col(f"`{f.name}`")
            for f in df.schema.fields]
    return Counter(tuple(_norm(v) for v in row) for row in df.select(*cols).collect())


def duck_rows(sql: str, tables_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:limit]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:limit]}"
    )
