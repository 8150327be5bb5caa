"""Exact rounded means.

A window average is rounded half away from zero to a fixed number of decimals. Computing it
from the exact integer sum and count avoids any dependence on floating-point summation
order, so partial aggregates may be combined in any order across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: str, count: str, scale: int = 2) -> Column:
    """Mean of integers given the names of their LONG sum and count columns, rounded half away
    from zero to `scale` decimals, as a DOUBLE; NULL when the count is zero.

    round(|s| / n, scale) = ((2 * 10^scale * |s| + n) div (2 * n)) / 10^scale, with the sign of
    s put back afterwards; `div` is exact LONG division.
    """
    unit = 10**scale
    magnitude = F.expr(f"(abs(`{total}`) * {2 * unit} + `{count}`) div (`{count}` * 2)")
    signed = F.when(F.col(total) < 0, -magnitude).otherwise(magnitude)
    return F.when(F.col(count) > 0, signed.cast("double") / F.lit(float(unit)))
