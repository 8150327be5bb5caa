"""Incidents: the alerts that a rule repeats window after window, joined into one.

Consecutive windows are found in two steps, so that a rule that fires all the time is not the work
of one task. First every day of a rule is searched by itself. Then only the stretches that touch
midnight, at most two a day, are joined to those of the neighbouring days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INCIDENT_COLUMNS = ["rule_id", "started", "ended", "windows", "min_temp", "max_temp", "min_hum",
                    "max_hum", "code", "message"]

# Length and slide of the alert windows in seconds, and the slides of a day.
LENGTH = 60
SLIDE = 30
DAY = 86_400 // SLIDE


def consecutive_runs(rows: DataFrame, keys: list[str], *merged) -> DataFrame:
    """Longest possible runs of consecutive slides in `rows`, per combination of `keys`.

    `rows` has a BIGINT column `slide`, the number of a window's slide since the epoch. `merged`
    are aggregates that may be taken twice over, such as a minimum, written as functions of a
    column name and named by it: (F.min, "min_temp"). Returns keys, first, last (slides) and
    the merged columns. A slide that occurs twice for its keys counts once."""
    day = F.expr(f"slide div {DAY}") - F.when(F.expr(f"slide % {DAY} < 0"), 1).otherwise(0)
    within_day = Window.partitionBy(*keys, "day").orderBy("slide")
    # consecutive slides stay at the same distance from their rank
    ranked = rows.withColumn("day", day).withColumn(
        "run", F.col("slide") - F.dense_rank().over(within_day))
    parts = ranked.groupBy(*keys, "day", "run").agg(
        F.min("slide").alias("first"), F.max("slide").alias("last"),
        *[merge(name).alias(name) for merge, name in merged])
    # parts that end with their day may go on in the next one; the others are complete
    touches = (F.col("first") == F.col("day") * DAY) | (F.col("last") == F.col("day") * DAY + DAY - 1)
    placed = parts.withColumn("own_day", F.when(~touches, F.col("day")))
    across = Window.partitionBy(*keys, "own_day").orderBy("first")
    begins = F.coalesce(F.lag("last").over(across) + 1 != F.col("first"), F.lit(True))
    numbered = placed.withColumn("begins", begins.cast("long")).withColumn(
        "run", F.sum("begins").over(across))
    return numbered.groupBy(*keys, "own_day", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[merge(name).alias(name) for merge, name in merged]).drop("own_day", "run")


def incidents(matches: DataFrame) -> DataFrame:
    """One row per incident: a longest possible run of windows, each starting one slide after the
    one before, in which the same rule, by id, fires. `matches` are the firing (window, rule)
    pairs of `match_rules`; a window without readings ends an incident like one in which the
    rule does not fire. Extremes ignore NULL averages."""
    fired = matches.select(
        "rule_id", F.expr(f"unix_seconds(win_start) div {SLIDE}").alias("slide"),
        F.col("avg_temp").alias("min_temp"), F.col("avg_temp").alias("max_temp"),
        F.col("avg_hum").alias("min_hum"), F.col("avg_hum").alias("max_hum"), "code", "message")
    runs = consecutive_runs(
        fired, ["rule_id"], (F.min, "min_temp"), (F.max, "max_temp"), (F.min, "min_hum"),
        (F.max, "max_hum"), (F.first, "code"), (F.first, "message"))
    return runs.select(
        "rule_id", F.timestamp_seconds(F.col("first") * SLIDE).alias("started"),
        F.timestamp_seconds(F.col("last") * SLIDE + LENGTH).alias("ended"),
        (F.col("last") - F.col("first") + 1).alias("windows"),
        "min_temp", "max_temp", "min_hum", "max_hum", "code", "message")
