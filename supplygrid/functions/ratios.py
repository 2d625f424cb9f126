"""Ratio helpers.

Every KPI is a ratio of sums, never a mean of ratios.  Sums stay exact
(decimal) and are cast to double once, right before the single division.
A null or zero denominator gives null instead of an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when either is null or den is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def complement_ratio(num: Column | str, den: Column | str) -> Column:
    """1 - num / den; unclamped, so it is negative when num exceeds den."""
    return F.lit(1.0) - safe_ratio(num, den)


def share(part: Column | str, total: Column | str) -> Column:
    """part / total as double, 0 when undefined (no target, or a zero or null total)."""
    return F.coalesce(safe_ratio(part, total), F.lit(0.0))
