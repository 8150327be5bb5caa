"""How late readings are against a watermark that moves with every record.

A reading's front is the latest event time among the readings that landed strictly before it. That
is a running maximum over the whole table. It is taken by ranges of ingest time: within each
minute, over the minutes of each day, and over the days; a reading's front is the largest of
the three. So no task orders more than one minute's readings, one day's minutes or all days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.operators.incidents import LENGTH, SLIDE
from bandwatch.session import stored

DELAY = 10
_EARLIER = (Window.unboundedPreceding, -1)


def with_front(readings: DataFrame) -> DataFrame:
    """`readings` (landed, in microseconds since the epoch; event, in seconds) with their `front`,
    NULL for the first ones. Readings that landed at the same time don't count for each other."""
    rows = readings.withColumn("minute", F.floor(F.col("landed") / 60_000_000)).withColumn(
        "day", F.floor(F.col("minute") / 1440))
    minutes = rows.groupBy("day", "minute").agg(F.max("event").alias("latest"))
    days = minutes.groupBy("day").agg(F.max("latest").alias("latest"))

    def before(order: str, value: str, *ranges: str) -> Column:
        return F.max(value).over(Window.partitionBy(*ranges).orderBy(order).rangeBetween(*_EARLIER))

    # one row a day: a single task orders all days
    days = days.select("day", before("day", "latest").alias("by_day"))
    minutes = minutes.select("day", "minute", before("minute", "latest", "day").alias("by_minute"))
    carried = minutes.join(days, "day").select(
        "day", "minute", F.greatest("by_day", "by_minute").alias("carried"))
    inside = rows.withColumn("inside", before("landed", "event", "day", "minute"))
    return inside.join(carried, ["day", "minute"]).withColumn(
        "front", F.greatest("inside", "carried")).drop("day", "minute", "inside", "carried")


def late_readings(readings: DataFrame, delay: int = DELAY) -> DataFrame:
    """Per clock hour of ingest time: how many timed readings landed, how many came too late for
    one and for both of their windows, and how far the furthest lay behind its front.

    `readings` has event_time and the record's ingest `timestamp`. A reading is too late for a
    window that ended `delay` seconds or more before its front.
    Columns: hour, readings, late_one, late_both, max_lag (seconds)."""
    counted = (readings.where(F.col("event_time").isNotNull())
               .select(F.unix_micros("timestamp").alias("landed"),
                       F.unix_seconds("event_time").alias("event"))
               # readings alike in both times are one row from here on
               .groupBy("landed", "event").agg(F.count("*").alias("n")))
    counted = stored(counted, "landed-readings")
    watermark = F.col("front") - delay
    last_end = F.floor(F.col("event") / SLIDE) * SLIDE + LENGTH
    late_both = F.coalesce(last_end <= watermark, F.lit(False))
    late = F.coalesce(last_end - SLIDE <= watermark, F.lit(False))
    return with_front(counted).groupBy(F.floor(F.col("landed") / 3_600_000_000).alias("hour")).agg(
        F.sum("n").alias("readings"),
        F.sum(F.when(late & ~late_both, F.col("n")).otherwise(0)).alias("late_one"),
        F.sum(F.when(late_both, F.col("n")).otherwise(0)).alias("late_both"),
        F.max(F.greatest(F.col("front") - F.col("event"), F.lit(0))).alias("max_lag"),
    ).withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600))
