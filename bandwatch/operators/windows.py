"""Sliding event-time windows and their pooled averages.

Windows are epoch-aligned and half-open, [start, start + length), with start a multiple of
the slide; with length = 2 * slide each timed reading falls in two windows. Averages pool all
sensors: the sensor id is not a grouping key. Aggregation keeps an exact LONG sum and a count
per metric, which Spark combines partially before the shuffle, so a window holding a third of
all readings still costs one small row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.stats import rounded_mean
from bandwatch.schemas import AVERAGE_SCALE, METRICS, WINDOW_LENGTH, WINDOW_SLIDE

WINDOW_AVERAGE_COLUMNS = ["win_start", "win_end", "avg_temp", "avg_hum"]


def sliding_window(readings: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE,
                   time_column: str = "event_time", keep: list[str] | None = None) -> DataFrame:
    """Pair each timed reading with every window containing its time, as a `window` struct
    column (start, end). Readings with a NULL time belong to no window."""
    keep = keep if keep is not None else [c for c in readings.columns if c != time_column]
    return readings.where(F.col(time_column).isNotNull()).select(
        F.window(time_column, length, slide).alias("window"), *keep
    )


def assign_windows(readings: DataFrame, length: str = WINDOW_LENGTH,
                   slide: str = WINDOW_SLIDE) -> DataFrame:
    """One row per (reading, window containing its event time): topic, partition, offset,
    win_start, win_end."""
    windowed = sliding_window(readings, length, slide, keep=["topic", "partition", "offset"])
    return windowed.select(
        "topic", "partition", "offset",
        F.col("window.start").alias("win_start"),
        F.col("window.end").alias("win_end"),
    )


def window_sums(windowed: DataFrame) -> DataFrame:
    """Exact per-window sums and counts of each metric over a `window`-keyed input."""
    aggs = []
    for m in METRICS:
        aggs.append(F.sum(m.reading).alias(f"{m.name}_sum"))
        aggs.append(F.count(m.reading).alias(f"{m.name}_count"))
    return windowed.groupBy("window").agg(*aggs)


def averages_from_sums(sums: DataFrame, scale: int = AVERAGE_SCALE) -> DataFrame:
    """Window bounds and rounded averages from exact sums and counts."""
    return sums.select(
        F.col("window.start").alias("win_start"),
        F.col("window.end").alias("win_end"),
        *[rounded_mean(f"{m.name}_sum", f"{m.name}_count", scale).alias(m.average) for m in METRICS],
    )


def window_averages(readings: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE,
                    scale: int = AVERAGE_SCALE) -> DataFrame:
    """Average temperature and humidity over all sensors per sliding window holding at least
    one timed reading, each the exact mean of its non-NULL values rounded half away from zero
    to `scale` decimals (NULL when there are none).

    Columns: win_start, win_end, avg_temp, avg_hum.
    """
    windowed = sliding_window(readings, length, slide, keep=[m.reading for m in METRICS])
    return averages_from_sums(window_sums(windowed), scale)
