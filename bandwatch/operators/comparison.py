"""Comparisons of alerts: published ones with fresh ones, and one rule table with another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.operators.rules import match_rules
from bandwatch.schemas import ALERT_COLUMNS


def reconcile_alerts(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Groups of (topic, win_start, code) in which published and fresh alerts differ: how many
    fresh ones were not published (missing) and how many published ones are not fresh (extra).

    Both inputs have topic and the alert columns. Alerts are the same when all columns agree, NULL
    with NULL; copies on one side count once. Each task first combines the copies it holds, so
    an alert delivered very often sends one row per task.
    Columns: topic, win_start, code, status ('missing', 'extra' or 'changed'), missing, extra."""
    columns = ["topic", *ALERT_COLUMNS]
    sides = fresh.select(*columns, F.lit(True).alias("is_fresh")).unionByName(
        published.select(*columns, F.lit(False).alias("is_fresh")))
    alerts = sides.groupBy(*columns).agg(
        F.bool_or("is_fresh").alias("fresh"), F.bool_or(~F.col("is_fresh")).alias("published"))
    groups = alerts.groupBy("topic", "win_start", "code").agg(
        F.count_if("fresh").alias("all_fresh"), F.count_if("published").alias("all_published"),
        F.count_if(F.col("fresh") & ~F.col("published")).alias("missing"),
        F.count_if(F.col("published") & ~F.col("fresh")).alias("extra"))
    status = F.when(F.col("all_published") == 0, "missing").when(F.col("all_fresh") == 0, "extra")
    return groups.where("missing > 0 OR extra > 0").select(
        "topic", "win_start", "code", status.otherwise("changed").alias("status"), "missing", "extra")


def backtest_rules(windows: DataFrame, current: DataFrame, proposed: DataFrame) -> DataFrame:
    """For each rule id of either table, the number of windows in which its current and its proposed
    rule fire (before, after), and in which only the proposed or only the current one does (gained,
    lost). A rule absent from one table fires nowhere under it.

    Windows with the same averages fire the same rules, so they are tested once, with their number."""
    alike = windows.groupBy("avg_temp", "avg_hum").agg(F.count("*").alias("n"))
    both = current.withColumn("is_proposed", F.lit(False)).unionByName(
        proposed.withColumn("is_proposed", F.lit(True)))
    fired = match_rules(alike, both).groupBy("rule_id", "avg_temp", "avg_hum").agg(
        F.first("n").alias("n"), F.bool_or(~F.col("is_proposed")).alias("before"),
        F.bool_or("is_proposed").alias("after"))
    counts = fired.unionByName(both.select(F.col("id").alias("rule_id")), allowMissingColumns=True)

    def windows_where(condition: str, name: str):
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0)).alias(name)

    return counts.groupBy("rule_id").agg(
        windows_where("before", "before"), windows_where("after", "after"),
        windows_where("after AND NOT before", "gained"), windows_where("before AND NOT after", "lost"))
