"""Summaries of routed alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alert_code_counts(routed: DataFrame) -> DataFrame:
    """Per (route, code): the number of alerts, identical rows each counted, and the number of
    distinct windows (win_start) the code fired in. A NULL code forms its own group."""
    return routed.groupBy("route", "code").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("win_start").alias("windows"),
    )
