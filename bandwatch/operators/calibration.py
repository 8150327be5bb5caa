"""How far each sensor reads above or below the others, whenever it happened to report.

A value is explained as the level of its minute, which all sensors share, plus its sensor's offset.
The levels follow from the offsets, which leaves one linear equation per sensor. These are solved
by the conjugate gradient method: a step takes the offsets to the minutes and back, as two joins
and two aggregations over one row per sensor and minute, and only five sums reach the driver.
Temperature and humidity are solved together, as sensors of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.schemas import METRICS
from bandwatch.session import stored

#: The solution is reached when no equation asks for a larger change of its sensor's offset.
TOLERANCE = 1e-10

_SENSOR, _MINUTE = ["metric", "id"], ["metric", "minute"]


def _shared_minutes(readings: DataFrame) -> DataFrame:
    """One row per metric, sensor and minute in which other sensors have values too: the number of its
    values (n) and how far they lie above the minute's mean in total (above), and the minute's number
    of values (all_n)."""
    values = readings.select(
        "id", F.floor(F.unix_seconds("event_time") / 60).alias("minute"),
        F.explode(F.array(*[F.struct(F.lit(m.name).alias("metric"), F.col(m.reading).alias("value"))
                            for m in METRICS])).alias("of")).select("id", "minute", "of.*")
    own = values.where("value IS NOT NULL").groupBy(*_SENSOR, "minute").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"))
    minutes = own.groupBy(*_MINUTE).agg(
        F.count("*").alias("sensors"), F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    return own.join(minutes.where("sensors > 1"), _MINUTE).select(
        *_SENSOR, "minute", "n", "all_n", F.expr("(total * all_n - n * all_total) / all_n").alias("above"))


def _linked_groups(cells: DataFrame) -> DataFrame:
    """The group of each sensor (metric, id, linked): the smallest id it is linked to by shared minutes,
    directly or through others. Sensors take over the smallest group they meet, and then that group's
    own, so long chains shorten quickly."""
    groups = cells.select(*_SENSOR).distinct().withColumn("linked", F.col("id")).withColumn("moved", F.lit(True))
    while True:
        groups = stored(groups, "linked-sensors")
        if groups.where("moved").isEmpty():
            return groups.drop("moved")
        met = cells.join(groups, _SENSOR).groupBy(*_MINUTE).agg(F.min("linked").alias("least"))
        nearest = cells.join(met, _MINUTE).groupBy(*_SENSOR).agg(F.min("least").alias("least"))
        further = groups.select("metric", F.col("id").alias("least"), F.col("linked").alias("beyond"))
        groups = groups.join(nearest, _SENSOR).join(further, ["metric", "least"]).select(
            *_SENSOR, F.least("least", "beyond").alias("new"), "linked").select(
            *_SENSOR, F.col("new").alias("linked"), (F.col("new") < F.col("linked")).alias("moved"))


def _solved(cells: DataFrame) -> DataFrame:
    """Least-squares offsets (metric, id, x), up to a constant in each group of linked sensors."""
    state = cells.groupBy(*_SENSOR).agg(F.sum("n").alias("n"), F.sum("above").alias("r")).select(
        *_SENSOR, "n", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("n")).alias("p"))
    while True:
        # q is what the equations make of the direction p
        levels = cells.join(state.select(*_SENSOR, "p"), _SENSOR).groupBy(*_MINUTE).agg(
            (F.sum(F.col("n") * F.col("p")) / F.first("all_n")).alias("level"))
        taken = cells.join(levels, _MINUTE).groupBy(*_SENSOR).agg(
            F.sum(F.col("n") * F.col("level")).alias("taken"))
        state = stored(state.join(taken, _SENSOR).select(
            *_SENSOR, "n", "x", "r", "p", F.expr("n * p - taken").alias("q")), "offsets")
        largest, rr, rq, qq, pq = state.agg(*map(F.expr, (
            "max(abs(r) / n)", "sum(r * r / n)", "sum(r * q / n)", "sum(q * q / n)", "sum(p * q)"))).first()
        if largest is None or largest <= TOLERANCE or pq <= 0:
            return state.select(*_SENSOR, "x")
        step = rr / pq
        turn = max(rr - 2 * step * rq + step * step * qq, 0.0) / rr
        state = state.select(*_SENSOR, "n", (F.col("x") + step * F.col("p")).alias("x"),
                             (F.col("r") - step * F.col("q")).alias("r"), "p").select(
            *_SENSOR, "n", "x", "r", (F.col("r") / F.col("n") + turn * F.col("p")).alias("p"))


def sensor_offsets(readings: DataFrame) -> DataFrame:
    """Offsets of each sensor in `readings` (id, event_time and the metrics) that explain its values
    best, by least squares over all readings with a sensor id and a time.

    Within a group of sensors linked by minutes in which both have values, offsets have a mean of 0. A
    sensor linked to no other has the offset 0, one without values of a metric NULL.
    Columns: id, readings (its number), temp_offset, hum_offset."""
    timed = stored(readings.where("id IS NOT NULL AND event_time IS NOT NULL").select(
        "id", "event_time", *[m.reading for m in METRICS]), "readings")
    cells = stored(_shared_minutes(timed), "shared-minutes")
    found = _solved(cells).join(_linked_groups(cells), _SENSOR)
    means = found.groupBy("metric", "linked").agg(F.avg("x").alias("mean"))
    offsets = found.join(means, ["metric", "linked"]).groupBy("id").agg(*[
        F.max(F.when(F.col("metric") == m.name, F.col("x") - F.col("mean"))).alias(f"{m.name}_offset")
        for m in METRICS])
    sensors = timed.groupBy("id").agg(F.count("*").alias("readings"), *[
        F.count(m.reading).alias(f"{m.name}_count") for m in METRICS])
    return sensors.join(offsets, "id", "left").select("id", "readings", *[
        F.when(F.col(f"{m.name}_count") > 0, F.coalesce(f"{m.name}_offset", F.lit(0.0))).alias(name)
        for m, name in zip(METRICS, ("temp_offset", "hum_offset"), strict=True)])
