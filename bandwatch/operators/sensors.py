"""What single sensors do: when they fall silent, and which of them an incident comes from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.functions.stats import rounded_mean
from bandwatch.operators.incidents import DAY, SLIDE
from bandwatch.operators.rules import fires
from bandwatch.schemas import METRICS
from bandwatch.session import stored

SILENCE = 1800


def sensor_outages(readings: DataFrame, silence: int = SILENCE) -> DataFrame:
    """Stretches of more than `silence` seconds without a reading of a sensor, between two event times
    or from its last one to the latest of all sensors (silent_until is then NULL). `readings` has id
    and event_time; order of arrival and repeated readings don't matter.

    Within a slot as long as the permitted silence there can be no outage, so only the first and last
    reading of each slot are kept, and a very busy sensor has as few rows as any other.
    Columns: id, silent_from, silent_until, seconds."""
    timed = readings.where(F.col("event_time").isNotNull()).select(
        "id", F.unix_seconds("event_time").alias("t"))
    slots = stored(timed.groupBy("id", F.floor(F.col("t") / silence).alias("slot")).agg(
        F.min("t").alias("first"), F.max("t").alias("last")), "sensor-slots")
    # readings without an id belong to no sensor, but show how late it is
    latest = F.lit(slots.agg(F.max("last")).first()[0]).cast("bigint")
    following = F.lead("first").over(Window.partitionBy("id").orderBy("slot"))
    gaps = slots.where(F.col("id").isNotNull()).withColumn("next", following).withColumn(
        "seconds", F.coalesce("next", latest) - F.col("last"))
    return gaps.where(F.col("seconds") > silence).select(
        "id", F.timestamp_seconds("last").alias("silent_from"),
        F.timestamp_seconds("next").alias("silent_until"), "seconds")


def _parts(start: Column, end: Column) -> Column:
    """Slides from `start` up to, but not including, `end` as an array of (whole_day, part): days that
    lie wholly inside count as one part."""
    first_day, last_day = F.ceil(start / DAY), F.floor(end / DAY)
    def numbers(low: Column, high: Column, whole_day: bool) -> Column:
        found = F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(found, lambda n: F.struct(F.lit(whole_day).alias("whole_day"), n.alias("part")))

    split = F.concat(numbers(start, first_day * DAY, False), numbers(first_day, last_day, True),
                     numbers(last_day * DAY, end, False))
    return F.when(first_day < last_day, split).otherwise(numbers(start, end, False))


def incident_sensors(incidents: DataFrame, readings: DataFrame, rules: DataFrame) -> DataFrame:
    """The sensors whose own averages over an incident's time make its rule fire, with their number of
    readings in it and the number of all sensors that reported in it.

    Readings are summed per sensor and slide, and per day, before they meet the incidents; a long
    incident takes whole days at once. Columns: rule_id, started, id, readings, avg_temp, avg_hum,
    reporting."""
    by_slide = readings.where(F.col("id").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        "id", F.floor(F.unix_seconds("event_time") / SLIDE).alias("part")).agg(
        F.count("*").alias("readings"), *[aggregate(m.reading).alias(f"{m.name}_{kind}") for m in METRICS
                                          for kind, aggregate in (("sum", F.sum), ("count", F.count))])
    sums = ["readings", *[f"{m.name}_{kind}" for m in METRICS for kind in ("sum", "count")]]
    by_day = by_slide.groupBy("id", F.floor(F.col("part") / DAY).alias("part")).agg(
        *[F.sum(c).alias(c) for c in sums])
    known = by_slide.withColumn("whole_day", F.lit(False)).unionByName(by_day.withColumn("whole_day", F.lit(True)))
    spans = incidents.select("rule_id", "started", F.inline(_parts(
        F.expr(f"unix_seconds(started) div {SLIDE}"), F.expr(f"unix_seconds(ended) div {SLIDE}"))))
    reported = spans.join(known, ["whole_day", "part"]).groupBy("rule_id", "started", "id").agg(
        *[F.sum(c).alias(c) for c in sums])
    averaged = reported.select("rule_id", "started", "id", "readings", *[
        rounded_mean(f"{m.name}_sum", f"{m.name}_count").alias(m.average) for m in METRICS])
    judged = averaged.join(rules.withColumnRenamed("id", "rule_id"), "rule_id").withColumn("fires", fires())
    reporting = F.count("*").over(Window.partitionBy("rule_id", "started"))
    return judged.withColumn("reporting", reporting).where("fires").select(
        "rule_id", "started", "id", "readings", "avg_temp", "avg_hum", "reporting")
