"""How often every possible band would have fired, to choose new rules by.

A band's incidents are its firing windows less its firing pairs of consecutive windows. Both follow
from counts: a window lies in a band if the band's bounds leave room for its average, a pair if they
do for both. So the windows are counted once by the whole numbers next to their averages, and the
bands are summed up from that small table, whatever the length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.operators.incidents import SLIDE
from bandwatch.schemas import METRICS

# The whole numbers that a candidate band's bounds are chosen from.
BOUNDS = {"temperature": (-100, 100), "humidity": (0, 100)}


def threshold_sweep(windows: DataFrame, bounds: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """For every band of whole numbers low < high within each metric's `bounds`, the number of windows
    whose average lies strictly inside it, and of incidents: longest runs of such windows, each
    starting one slide after the one before. Columns: metric, low, high, windows, incidents."""
    bounds = bounds or BOUNDS
    averages = F.array(*[F.struct(F.lit(m.name).alias("metric"), F.col(m.average).alias("value"))
                         for m in METRICS])
    values = windows.select(F.expr(f"unix_seconds(win_start) div {SLIDE}").alias("slide"),
                            F.inline(averages)).where("value IS NOT NULL")
    # every average is also brought to the slide after its own, where it meets the next one
    met = values.select("metric", "value", F.explode(F.array("slide", F.col("slide") + 1)).alias("at"), "slide")
    slides = met.groupBy("metric", "at").agg(
        F.min("value").alias("least"), F.max("value").alias("most"), F.count("*").alias("n"),
        F.max(F.when(F.col("at") == F.col("slide"), F.col("value"))).alias("own"))
    # one count for each window and one, to subtract, for each pair
    def one(least: Column, most: Column, windows: int) -> Column:
        return F.struct(least.alias("least"), most.alias("most"), F.lit(windows).alias("windows"))

    is_pair = F.col("n") == 2
    counted = slides.select("metric", F.inline(F.array(
        one(F.col("own"), F.col("own"), 1),
        one(F.when(is_pair, F.col("least")), F.when(is_pair, F.col("most")), 0)))).where("least IS NOT NULL")
    cells = counted.groupBy("metric", (F.ceil("least") - 1).alias("highest_low"),
                            (F.floor("most") + 1).alias("lowest_high")).agg(
        F.sum("windows").alias("windows"), F.sum(2 * F.col("windows") - 1).alias("incidents"))
    limits = F.create_map(*[F.lit(x) for name, (low, high) in bounds.items()
                            for x in (name, low)]), F.create_map(
        *[F.lit(x) for name, (low, high) in bounds.items() for x in (name, high)])
    low, high = (limit[F.col("metric")].cast("bigint") for limit in limits)
    sums = [F.sum(c).alias(c) for c in ("windows", "incidents")]
    # every band starts from nothing, so those that never fire are listed too
    bands = windows.sparkSession.createDataFrame([(name,) for name in bounds], "metric string").select(
        "metric", F.explode(F.sequence(low, high - 1)).alias("low"), high.alias("top")).select(
        "metric", "low", F.explode(F.sequence(F.col("low") + 1, "top")).alias("high"),
        F.lit(0).cast("bigint").alias("windows"), F.lit(0).cast("bigint").alias("incidents"))
    fitting = cells.where((F.col("highest_low") >= low) & (F.col("lowest_high") <= high))
    by_high = fitting.select("metric", "highest_low", F.explode(F.sequence("lowest_high", high)).alias("high"),
                             "windows", "incidents").groupBy("metric", "highest_low", "high").agg(*sums)
    fired = by_high.select("metric", F.explode(F.sequence(low, "highest_low")).alias("low"), "high",
                           "windows", "incidents")
    return bands.unionByName(fired).groupBy("metric", "low", "high").agg(*sums).select(
        "metric", F.col("low").cast("int"), F.col("high").cast("int"), "windows", "incidents")
