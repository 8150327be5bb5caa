"""Band tests of a window average against a rule's bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_band(value: Column | str, low: Column | str, high: Column | str) -> Column:
    """True when `value` lies strictly inside (low, high); false otherwise, including when the
    value or either bound is NULL. So one-sided, bound-less and inverted bands never match."""
    v = F.col(value) if isinstance(value, str) else value
    lo = F.col(low) if isinstance(low, str) else low
    hi = F.col(high) if isinstance(high, str) else high
    return F.coalesce((v > lo) & (v < hi), F.lit(False))
