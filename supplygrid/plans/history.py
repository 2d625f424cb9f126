"""Whole months of all four KPIs: the initial load of a report store, and the month's sheets.

Each feed's sheet lines are read once and reduced to daily cell sums, from which all KPIs, periods
and months follow.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.functions import month_start, month_text, trend_name
from supplygrid.operators import flags, months, sheets
from supplygrid.operators.frame import frames_from_cells, period_cells
from supplygrid.operators.kpi import ACH, QMIX, SCCF, STOCK, Kpi, cell_sums
from supplygrid.operators.periods import month_periods
from supplygrid.operators.trend import kpi_trend
from supplygrid.plans.context import materialize, resolve_as_of, work_path
from supplygrid.plans.jobs import report_outputs
from supplygrid.plans.trends import TREND_COLUMNS
from supplygrid.sinks.store import Output, ReportStore
from supplygrid.sources.facts import load_fulfilment, load_replenishment, load_targets
from supplygrid.sources.tables import Tables

ALL_KPIS = (SCCF, QMIX, ACH, STOCK)
MEASURES = {"fill": ("ord_qty", "inv_qty"), "replenishment": ("proposed_qty", "norm_qty", "stock")}


def daily_sums(tables: Tables, first: dt.date | None = None, last: dt.date | None = None) -> dict[str, DataFrame]:
    """Each feed's daily cell sums as the monthly jobs count them, stored.

    A replenishment line counts in its own month only, from a sheet sent within it: a month's job
    sees no later mail.  Copies of a fill sheet share a name and so a day, which makes the latest
    copy the same for all months.
    """
    fill = load_fulfilment(tables, first, last)
    rpl = load_replenishment(tables, first, last, with_sent_day=True).where(
        F.trunc("sent_day", "month") == F.trunc("day", "month"))
    if last is not None:
        rpl = rpl.where(F.col("day") <= F.lit(last))
    return {feed: materialize(cell_sums(facts, MEASURES[feed], ["day", "basepack", "town"]))
            for feed, facts in (("fill", fill), ("replenishment", rpl))}


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def all_frames(rs: ReportStore) -> DataFrame:
    """Stored frames of all KPIs and months with the KPI as ``value``."""
    def of(kpi: Kpi) -> DataFrame | None:
        rows = rs.read(kpi.name, "frames")
        return None if rows is None else rows.select(
            F.lit(kpi.name).alias("kpi"), "period", "basepack", "category", "town", F.col(kpi.name).cast("double").alias("value"),
            "bp_bc", "town_bc", (F.col("below") if kpi.flagged else F.lit(False)).alias("below"))
    return _stack([rows for kpi in ALL_KPIS if (rows := of(kpi)) is not None])


def backfill_kpi_history(spark: SparkSession, tables_dir: str, store: str | None = None,
                         facts_dir: str | None = None) -> DataFrame:
    """Reports and trends of every month with facts or targets, as its monthly jobs would store them.

    Stored days stay as they are.  All months become visible together, and the monthly jobs can go
    on with the same ``store``.
    """
    tables = Tables(spark, tables_dir, facts_dir=facts_dir)
    rs = ReportStore(spark, store or work_path(spark, "reports"))
    sums, targets = daily_sums(tables), materialize(months.monthly_targets(load_targets(tables)))
    names = [r[0] for r in _stack([d.select(month_text("day").alias("month")) for d in sums.values()] + [targets.select("month")])
             .distinct().collect()]  # bounded by the calendar
    outputs = []
    for kpi in ALL_KPIS:
        daily = sums[kpi.feed]
        frames = months.frames_of_months(daily, targets, kpi, rs.stored_days(kpi.name))
        trend = months.trends_of_months(daily, targets, kpi).select(*TREND_COLUMNS[kpi.name])
        if kpi.flagged:
            benchmarks = months.month_benchmarks(daily, targets, kpi)
            frames = months.flag_months(frames, kpi, benchmarks, months.month_of("period"))
            trend = months.flag_months(trend, kpi, benchmarks, month_text("day"))
        rolling = [] if kpi.daily_only else [f"{m}-{end}" for m in names for end in ("MTD", "TDP1", "TDP2", "TDP3")]
        outputs += report_outputs(materialize(frames), kpi, rolling)
        outputs.append(Output(kpi.name, "trend", trend.withColumn("period", F.concat(month_text("day"), F.lit("-trends"))),
                              tuple(f"{m}-trends" for m in names)))
    rs.publish(*outputs)
    return all_frames(rs)


# ---------------------------------------------------------------- sheets of a month

def monthly_matrix_sheets(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Every cell of the month's matrix sheets: products by towns for each KPI and period.

    The sheets are stored as text with one column for each of their towns: a day's sheet once, those
    of month to date and of ten-day periods anew with every run.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    month = month_start(as_of)
    rs = ReportStore(spark, store or work_path(spark, "sheets"))
    sums, targets = daily_sums(tables, month, as_of), load_targets(tables, month)
    kept, found, outputs = rs.current().where("kind = 'matrix_sheets'"), [], []
    for kpi in ALL_KPIS:
        periods = month_periods(as_of, daily=True, rolling=not kpi.daily_only)
        frames = materialize(frames_from_cells(period_cells(sums[kpi.feed], kpi, periods), targets, kpi, periods))
        cells = materialize(sheets.matrix_cells(frames, kpi))
        found.append(cells.select(F.lit(kpi.name).alias("kpi"), *cells.columns))
        stored = kept.where((F.col("kpi") == kpi.name) & (F.length("period") == len("yyyy-MM-dd"))).select("period")
        outputs.append(Output(kpi.name, "matrix_sheets", sheets.matrix_lines(cells.join(stored, "period", "left_anti")),
                              tuple(periods.fixed_names()), text=True))
    rs.publish(*outputs)
    return _stack(found)


def monthly_trend_sheets(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Every cell of the month's trend sheets: towns and products by days for each KPI, weak days marked.

    The sheets are stored as text with one column for each day and replace those of the same month.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    month = month_start(as_of)
    rs = ReportStore(spark, store or work_path(spark, "sheets"))
    sums, targets = daily_sums(tables, month, as_of), load_targets(tables, month)
    found, outputs, name = [], [], trend_name(month)
    for kpi in ALL_KPIS:
        trend = materialize(kpi_trend(sums[kpi.feed], kpi, targets))
        benchmark = flags.benchmark_row(sums[kpi.feed], kpi, targets).select("benchmark").scalar() if kpi.flagged else None
        cells = materialize(sheets.trend_cells(trend, kpi, benchmark))
        found.append(cells.select(F.lit(kpi.name).alias("kpi"), *cells.columns))
        outputs.append(Output(kpi.name, "trend_sheets", sheets.trend_lines(cells, name), (name,), text=True))
    rs.publish(*outputs)
    return _stack(found)
