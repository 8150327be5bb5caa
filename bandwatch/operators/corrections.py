"""Published alerts that stay right while late readings still land.

Readings land in hourly loads. A load adds to the sums of the windows that its readings fall in, and
only those windows can gain, lose or change alerts. So the store keeps, per load, its share of each
window's sums and the corrections that it led to. Both are small: they grow with time, not with the
number of readings, and no earlier reading is ever read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwatch.functions.stats import rounded_mean
from bandwatch.operators.rules import match_rules
from bandwatch.operators.windows import sliding_window
from bandwatch.schemas import AVERAGE_SCALE, METRICS
from bandwatch.session import path_exists, stored

_SUMS = [f"{m.name}_{part}" for m in METRICS for part in ("sum", "count")]
_AVERAGES = [m.average for m in METRICS]
CORRECTION_COLUMNS = ["loaded", "win_start", "rule_id", "action", *_AVERAGES, "code", "message"]

# Rows of a store are of two kinds, each with its own columns filled. `load` counts the hours since
# the epoch; as a number it reads the same in every session time zone.
_STORE_SCHEMA = ("win_start timestamp, temperature_sum long, temperature_count long, humidity_sum long, "
                 "humidity_count long, rule_id int, action string, avg_temp double, avg_hum double, "
                 "code int, message string, kind string, load long")


def _read(spark: SparkSession, store: str, kind: str) -> DataFrame:
    rows = (spark.read.schema(_STORE_SCHEMA).parquet(store) if path_exists(spark, store)
            else spark.createDataFrame([], _STORE_SCHEMA))
    return rows.where(F.col("kind") == kind)


def load_sums(readings: DataFrame) -> DataFrame:
    """What each load adds to each window: load, win_start, and a sum and count per metric.
    `readings` have their ingest time in `timestamp`."""
    hour = F.floor(F.unix_seconds("timestamp") / 3600).cast("long")
    windowed = sliding_window(readings.withColumn("load", hour), keep=["load", *[m.reading for m in METRICS]])
    return windowed.groupBy("load", F.col("window.start").alias("win_start")).agg(*[
        aggregate(m.reading).alias(f"{m.name}_{part}")
        for m in METRICS for part, aggregate in (("sum", F.sum), ("count", F.count))])


def corrections_of(sums: DataFrame, rules: DataFrame) -> DataFrame:
    """Corrections of the loads whose `sums` are marked `is_new`; the others came before and are
    needed for the same windows only."""
    by_load = Window.partitionBy("win_start").orderBy("load")
    landed = sums.select("load", "win_start", "is_new", *[F.sum(c).over(by_load).alias(c) for c in _SUMS])
    averages = landed.select("load", "win_start", "is_new", *[
        rounded_mean(f"{m.name}_sum", f"{m.name}_count", AVERAGE_SCALE).alias(m.average) for m in METRICS])
    moved = averages.select("*", *[F.lag(a).over(by_load).alias(f"old_{a}") for a in _AVERAGES]).where(
        F.col("is_new") & ~(F.col("avg_temp").eqNullSafe(F.col("old_avg_temp"))
                            & F.col("avg_hum").eqNullSafe(F.col("old_avg_hum"))))
    # the window as it was and as it is look up their rules together
    versions = moved.select("load", "win_start", F.struct(*_AVERAGES).alias("now"), F.explode(F.array(*[
        F.struct(F.lit(is_now).alias("is_now"), *[F.col(prefix + a).alias(a) for a in _AVERAGES])
        for is_now, prefix in ((True, ""), (False, "old_"))])).alias("version")).select(
        "load", "win_start", "now", "version.*")
    fired = match_rules(versions, rules).groupBy("load", "win_start", "rule_id").agg(
        F.bool_or("is_now").alias("fires"), F.bool_or(~F.col("is_now")).alias("fired"),
        *[F.first(c).alias(c) for c in ("now", "code", "message")])
    action = F.when(~F.col("fired"), "raised").when(~F.col("fires"), "withdrawn").otherwise("revised")
    return fired.select("load", "win_start", "rule_id", action.alias("action"), "now.*", "code", "message")


def apply_loads(store: str, readings: DataFrame, rules: DataFrame) -> None:
    """Bring the alerts of `store`, a folder that need not exist yet, up to date with the hourly
    loads that `readings` (with `timestamp`, their ingest time) come from.

    Loads must be whole and come in order, one or many at a time. Those that the store already has
    are passed over, so a load may be repeated. What a run adds is written at once: a run that is
    stopped leaves nothing behind and can be started again."""
    spark = readings.sparkSession
    past = _read(spark, store, "sums").select("load", "win_start", *_SUMS)
    new = stored(load_sums(readings).join(past.select("load").distinct(), "load", "left_anti"), "load-sums")
    first, last = new.agg(F.min("win_start"), F.max("win_start")).first()
    if first is None:
        return
    sums = past.where(F.col("win_start").between(first, last)).withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True)))
    added = new.withColumn("kind", F.lit("sums")).unionByName(
        corrections_of(sums, rules).withColumn("kind", F.lit("corrections")), allowMissingColumns=True)
    (added.repartition("kind", "load").sortWithinPartitions("kind", "load", "win_start")
     .write.mode("append").partitionBy("kind", "load").parquet(store))


def published_corrections(spark: SparkSession, store: str) -> DataFrame:
    """All corrections of a store, one row per load (`loaded`, the start of its hour), window and
    rule whose alert was 'raised', 'withdrawn' or 'revised' (its averages changed).

    Columns: loaded, win_start, rule_id, action, avg_temp, avg_hum (after the load), code, message."""
    return _read(spark, store, "corrections").withColumn(
        "loaded", F.timestamp_seconds(F.col("load") * 3600)).select(*CORRECTION_COLUMNS)


def standing_alerts(corrections: DataFrame) -> DataFrame:
    """The alerts that hold after all `corrections`: win_start, rule_id, avg_temp, avg_hum, code, message."""
    columns = ["action", *_AVERAGES, "code", "message"]
    return corrections.groupBy("win_start", "rule_id").agg(
        F.max_by(F.struct(*columns), "loaded").alias("latest")).where("latest.action <> 'withdrawn'").select(
        "win_start", "rule_id", *[f"latest.{c}" for c in columns[1:]])
