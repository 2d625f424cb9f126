"""Report periods of a month and how fact days map onto them.

A month's reports are: one per day that has facts (``2024-02-05``), month
to date (``2024-02-MTD``) and three ten-day periods (``2024-02-TDP1`` ..
``TDP3``; the last runs from day 21 to month end, so 8 to 11 days), each cut
at the report date.  Instead of slicing the facts once per period in a
driver loop, every daily cell row is tagged with all period labels it
belongs to and exploded, so one aggregation keyed by ``period`` produces all
of them.  The label list is bounded by the month (at most 31 + 4), whatever
the data volume.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplygrid.functions import day_label, month_start, mtd_name, tdp_bounds, tdp_name


@dataclass(frozen=True)
class Periods:
    """Named periods over fact days.

    ``fixed`` periods always appear (with target-only rows when they hold no
    facts); daily periods appear only for days in ``daily`` that have facts.
    """

    fixed: tuple[tuple[str, dt.date, dt.date], ...] = ()
    daily: tuple[dt.date, dt.date] | None = None
    skip_days: frozenset[str] = frozenset()  # daily labels already stored, not recomputed

    def without_days(self, labels) -> "Periods":
        return Periods(self.fixed, self.daily, frozenset(labels))

    def fact_range(self) -> tuple[dt.date, dt.date]:
        spans = [(a, b) for _, a, b in self.fixed if a <= b]
        if self.daily:
            spans.append(self.daily)
        if not spans:
            return dt.date.max, dt.date.min
        return min(a for a, _ in spans), max(b for _, b in spans)

    def labels_of(self, day: Column) -> Column:
        """Array of the labels a fact day belongs to."""
        parts = [F.when(day.between(F.lit(a), F.lit(b)), F.lit(name)) for name, a, b in self.fixed]
        if self.daily:
            a, b = self.daily
            in_range = day.between(F.lit(a), F.lit(b))
            if self.skip_days:
                in_range = in_range & ~day_label(day).isin(sorted(self.skip_days))
            parts.append(F.when(in_range, day_label(day)))
        if not parts:
            return F.array().cast("array<string>")
        return F.filter(F.array(*parts), lambda x: x.isNotNull())

    def candidate_labels(self) -> Column:
        """Every label that can appear: fixed ones plus each day of the daily range."""
        fixed = F.array(*[F.lit(name) for name, _, _ in self.fixed]).cast("array<string>")
        if not self.daily:
            return fixed
        a, b = self.daily
        days = F.transform(F.sequence(F.lit(a), F.lit(b)), lambda d: F.date_format(d, "yyyy-MM-dd"))
        if self.skip_days:
            skipped = F.array(*[F.lit(x) for x in sorted(self.skip_days)])
            days = F.array_except(days, skipped)
        return F.concat(fixed, days) if self.fixed else days

    def fixed_names(self) -> list[str]:
        return [name for name, _, _ in self.fixed]

    def is_daily(self, period: Column) -> Column:
        return ~period.isin(self.fixed_names()) if self.fixed else F.lit(True)


def month_periods(as_of: dt.date, daily: bool = True, rolling: bool = True) -> Periods:
    """Daily, month-to-date and ten-day periods of as_of's month, cut at as_of."""
    first = month_start(as_of)
    fixed: list[tuple[str, dt.date, dt.date]] = []
    if rolling:
        fixed.append((mtd_name(first), first, as_of))
        fixed.extend((tdp_name(first, n), a, b) for n, a, b in tdp_bounds(as_of))
    return Periods(tuple(fixed), (first, as_of) if daily else None)


def single_period(start: dt.date, end: dt.date, label: str | None = None) -> Periods:
    return Periods(((label or f"{start:%Y-%m-%d}..{end:%Y-%m-%d}", start, end),))


def label_days(daily_cells: DataFrame, periods: Periods, day_col: str = "day") -> DataFrame:
    """Tag daily rows with each period they fall in (one output row per period)."""
    return daily_cells.withColumn("period", F.explode(periods.labels_of(F.col(day_col))))


def month_days(as_of: dt.date, lag_days: int = 0) -> Column:
    """Array of all days from the start of the month through ``as_of - lag_days``."""
    end = as_of - dt.timedelta(days=lag_days)
    return F.sequence(F.lit(month_start(end)), F.lit(end))
