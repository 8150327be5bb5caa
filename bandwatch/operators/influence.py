"""Which sensors alone cause or hide building-wide alerts.

Averages without a sensor come from the windows' exact sums and counts, by subtracting the sensor's
own share. So all sensors are left out in one pass over the readings, and no window is ever
averaged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.bands import in_band
from bandwatch.functions.stats import rounded_mean
from bandwatch.operators.rules import BROADCAST_RULE_LIMIT, can_broadcast, match_rules
from bandwatch.operators.windows import sliding_window
from bandwatch.schemas import AVERAGE_SCALE, METRICS, WINDOW_LENGTH, WINDOW_SLIDE

_SUMS = [f"{m.name}_{part}" for m in METRICS for part in ("sum", "count")]


def averages_without_each_sensor(readings: DataFrame, length: str = WINDOW_LENGTH,
                                 slide: str = WINDOW_SLIDE, scale: int = AVERAGE_SCALE,
                                 partitions: int | None = None) -> DataFrame:
    """One row per window and sensor with readings in it: id, win_start, the window's rounded
    averages, and the same without that sensor (`<average>_without`), NULL if no value remains.
    Readings without an id belong to no sensor and always stay in.

    A sensor seldom reports twice in a window, so there are about as many sums as readings.
    `partitions`, when given, is the number of partitions that they are dealt to."""
    windowed = sliding_window(readings, length, slide, keep=["id", *[m.reading for m in METRICS]])
    if partitions:
        windowed = windowed.repartition(partitions, "window", "id")
    own = windowed.groupBy("window", "id").agg(*[
        aggregate(m.reading).alias(f"{m.name}_{part}")
        for m in METRICS for part, aggregate in (("sum", F.sum), ("count", F.count))])
    total = own.groupBy("window").agg(*[F.sum(c).alias(f"all_{c}") for c in _SUMS])
    left = own.where(F.col("id").isNotNull()).join(total, "window").select("*", *[
        (F.col(f"all_{c}") - F.coalesce(c, F.lit(0))).alias(f"left_{c}") for c in _SUMS])
    return left.select(
        "id", F.col("window.start").alias("win_start"),
        *[rounded_mean(f"{side}_{m.name}_sum", f"{side}_{m.name}_count", scale).alias(m.average + suffix)
          for m in METRICS for side, suffix in (("all", ""), ("left", "_without"))])


def _fires(suffix: str):
    temperature, humidity = (in_band(m.average + suffix, m.low, m.high) for m in METRICS)
    return temperature | humidity


def sensor_influence(readings: DataFrame, rules: DataFrame,
                     broadcast_limit: int = BROADCAST_RULE_LIMIT,
                     partitions: int | None = None) -> DataFrame:
    """Per sensor id: the windows holding its readings, and among them the (window, rule) pairs
    that fire only with the sensor (caused) and only without it (hidden). Rules count by id.
    `partitions` as in `averages_without_each_sensor`.

    Columns: id, windows, caused, hidden."""
    pairs = averages_without_each_sensor(readings, partitions=partitions)
    if can_broadcast(rules, broadcast_limit):
        # One more row, the only one without an id, goes with every pair. So the same pass counts
        # the windows of sensors that change nothing.
        every = rules.limit(0).unionByName(rules.sparkSession.range(1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in rules.schema.fields]))
        tested = rules.unionByName(every).withColumnRenamed("id", "rule_id")
        changed = pairs.join(F.broadcast(tested), F.col("rule_id").isNull() | (_fires("") != _fires("_without")))
        windows, caused = F.col("rule_id").isNull(), F.col("rule_id").isNotNull() & _fires("")
        hidden = F.col("rule_id").isNotNull() & _fires("_without")
    else:
        # both versions of each window look up their rules; what only one of them finds is a change
        versions = pairs.select("id", "win_start", F.explode(F.array(*[
            F.struct(F.lit(with_sensor).alias("with_sensor"),
                     *[F.col(m.average + suffix).alias(m.average) for m in METRICS])
            for with_sensor, suffix in ((True, ""), (False, "_without"))])).alias("version")).select(
            F.col("id").alias("sensor"), "win_start", "version.*")
        fired = match_rules(versions, rules, broadcast_limit=broadcast_limit).groupBy("sensor", "win_start", "rule_id").agg(
            F.max("with_sensor").alias("fires"), F.min("with_sensor").alias("fires_always"))
        one_sided = fired.where("fires = fires_always").select(
            F.col("sensor").alias("id"), "rule_id", "fires")
        changed = one_sided.unionByName(pairs.select("id"), allowMissingColumns=True)
        windows, caused = F.col("fires").isNull(), F.col("fires")
        hidden = ~F.col("fires")
    return changed.groupBy("id").agg(
        F.count_if(windows).alias("windows"), F.count_if(caused).alias("caused"),
        F.count_if(hidden).alias("hidden"))
