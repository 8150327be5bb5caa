"""How long alerts took to be published, and how often they were published again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_delays(alerts: DataFrame) -> DataFrame:
    """Per topic and clock hour of win_end: the number of different alerts, the records that repeat
    one, and the median, 95th percentile and largest delay in seconds.

    `alerts` are decoded alert records with their publish `timestamp`. Records with the same topic,
    window, code and message deliver the same alert, whatever their averages; its delay runs from
    win_end to its first record. Percentiles are delays that occurred, not interpolated.
    Columns: topic, hour, alerts, repeats, median_delay, p95_delay, max_delay."""
    first = alerts.where(F.col("win_end").isNotNull()).groupBy(
        "topic", "win_start", "win_end", "code", "message").agg(
        F.min("timestamp").alias("published"), F.count("*").alias("records"))
    delayed = first.withColumn(
        "delay", (F.unix_micros("published") - F.unix_micros("win_end")) / F.lit(1_000_000.0))
    hour = F.floor(F.unix_seconds("win_end") / 3600) * 3600
    return delayed.groupBy("topic", F.timestamp_seconds(hour).alias("hour")).agg(
        F.count("*").alias("alerts"), (F.sum("records") - F.count("*")).alias("repeats"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_delay"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay)").alias("p95_delay"),
        F.max("delay").alias("max_delay"))
