"""Contribution frames, margins, national lines and benchmarks, as jobs over a folder of tables.

Every function takes the session and the folder holding the input tables
(``mail_attachments``, ``rpl_sheet_rows``, ``fill_sheet_rows``,
``town_sku_targets``) and returns a DataFrame.  Dates default to the report month
of ``plans.context``, through its last day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.functions import as_date, month_start, mtd_name, share
from supplygrid.operators import flags, margins
from supplygrid.operators.frame import daily_cells, frames_from_cells, period_cells, public
from supplygrid.operators.kpi import ACH, QMIX, SCCF, STOCK, Kpi, cell_sums, fill_measures
from supplygrid.operators.periods import Periods, month_periods, single_period
from supplygrid.operators.targets import cell_targets, total_target_value, town_totals
from supplygrid.plans.context import STOCK_DAY, materialize, resolve_as_of, resolve_range, work_path
from supplygrid.sinks.store import ReportStore
from supplygrid.sources.facts import load_fulfilment, load_replenishment, load_targets
from supplygrid.sources.tables import Tables

MATRIX_TYPES = {"ord_qty": "decimal(28,2)", "inv_qty": "decimal(28,2)", "proposed_qty": "decimal(28,2)",
                "norm_qty": "decimal(28,2)", "stock": "decimal(28,2)", "tgt_cs": "decimal(28,2)"}


def typed(df: DataFrame) -> DataFrame:
    """Cast summed measures to their documented decimal types."""
    return df.select(*[F.col(c).cast(MATRIX_TYPES[c]).alias(c) if c in MATRIX_TYPES else F.col(c)
                       for c in df.columns])


# ---------------------------------------------------------------- facts of a period

def fill_facts(tables: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Fill lines of sheets dated in [start, end]."""
    return load_fulfilment(tables, start, end).where(F.col("day").between(F.lit(start), F.lit(end)))


def rpl_facts(tables: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Replenishment lines of sheets sent from the month start through ``end``, dated in [start, end]."""
    return (load_replenishment(tables, month_start(start), end)
            .where(F.col("day").between(F.lit(start), F.lit(end))))


def kpi_facts(tables: Tables, kpi: Kpi, start: dt.date, end: dt.date) -> DataFrame:
    return fill_facts(tables, start, end) if kpi.feed == "fill" else rpl_facts(tables, start, end)


def kpi_frames(tables: Tables, kpi: Kpi, periods: Periods, month: dt.date, facts_end: dt.date,
               category_fanout: bool = False, null_fill: float | None = None) -> DataFrame:
    """Frames (with helper columns) of a KPI over the given periods of one month."""
    lo, _ = periods.fact_range()
    facts = kpi_facts(tables, kpi, min(lo, month), facts_end)
    cells = period_cells(daily_cells(fill_measures(facts, kpi.measures, null_fill), kpi, periods), kpi, periods)
    if periods.daily:  # read twice: for the days that have facts, and for the frames
        cells = materialize(cells)
    return frames_from_cells(cells, load_targets(tables, month), kpi, periods, category_fanout)


def matrix(spark: SparkSession, tables_dir: str, kpi: Kpi, start=None, end=None,
           category_fanout: bool = False, null_fill: float | None = None,
           facts_dir: str | None = None) -> DataFrame:
    """A KPI's frame of one period [start, end] (default: the report month)."""
    tables = Tables(spark, tables_dir, facts_dir=facts_dir)
    a, b = resolve_range(tables, start, end)
    frames = kpi_frames(tables, kpi, single_period(a, b), month_start(a), b, category_fanout, null_fill)
    return typed(public(frames, kpi, with_period=False))


def sccf_matrix(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Case-fill frame of one period [start, end] (default: the report month)."""
    return matrix(spark, tables_dir, SCCF, start, end)


def sccf_matrix_null_fill(spark: SparkSession, tables_dir: str, start=None, end=None,
                          value: float = -0.01) -> DataFrame:
    """Case-fill frame where blank quantities count as ``value`` before summing (sheet behaviour)."""
    return matrix(spark, tables_dir, SCCF, start, end, null_fill=value)


def sccf_matrix_category_fanout(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Case-fill frame repeating a product's cells once per target category it is listed in."""
    return matrix(spark, tables_dir, SCCF, start, end, category_fanout=True)


def qmix_matrix(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Quality-of-mix frame of one period (sheets sent from the month start through the period end)."""
    return matrix(spark, tables_dir, QMIX, start, end)


def ach_matrix(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Sales-achievement frame: invoiced cases over each sold cell's full monthly case target."""
    return matrix(spark, tables_dir, ACH, start, end)


def stock_matrix(spark: SparkSession, tables_dir: str, day=None, as_of=None) -> DataFrame:
    """Stock per cell on one day (default: the snapshot day), from sheets seen by as_of; no lines, no rows."""
    tables = Tables(spark, tables_dir)
    d = as_date(day) if day is not None else STOCK_DAY
    frames = kpi_frames(tables, STOCK, Periods(daily=(d, d)), month_start(d), resolve_as_of(tables, as_of))
    return typed(public(frames, STOCK, with_period=False))


def period_frames(spark: SparkSession, tables_dir: str, kpi: Kpi, as_of=None,
                  facts_dir: str | None = None) -> DataFrame:
    """Frames of every non-empty day, MTD and the three ten-day periods of as_of's month."""
    tables = Tables(spark, tables_dir, facts_dir=facts_dir)
    as_of = resolve_as_of(tables, as_of)
    periods = month_periods(as_of, daily=True, rolling=not kpi.daily_only)
    return kpi_frames(tables, kpi, periods, month_start(as_of), as_of)


def sccf_period_reports(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Case-fill frames of all periods of a month in one result, keyed by period."""
    return typed(public(period_frames(spark, tables_dir, SCCF, as_of), SCCF))


# ---------------------------------------------------------------- margins and national

def _one_period(spark: SparkSession, tables_dir: str, kpi: Kpi, start=None, end=None) -> DataFrame:
    tables = Tables(spark, tables_dir)
    a, b = resolve_range(tables, start, end)
    return kpi_frames(tables, kpi, single_period(a, b), month_start(a), b)


def town_margins(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Per town: position, share of target value, Pareto cumulative share and fill rate."""
    frames = _one_period(spark, tables_dir, SCCF, start, end)
    return margins.town_margins(frames, SCCF).drop("period")


def basepack_margins(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Per category and product: position, share, cumulative share (across categories), fill rate."""
    frames = _one_period(spark, tables_dir, SCCF, start, end)
    return margins.basepack_margins(frames, SCCF).select(
        "category", "basepack", "position", "share", "cum_share", "sccf")


def national_summary(spark: SparkSession, tables_dir: str, start=None, end=None,
                     excluded: Sequence[str] = margins.SPECIAL_CHANNELS) -> DataFrame:
    """National fill rate with and without the special channel towns; one row, also without any facts."""
    frames = _one_period(spark, tables_dir, SCCF, start, end)
    return margins.national_summary(frames, SCCF, excluded, by=())


# ---------------------------------------------------------------- benchmarks and flags

def benchmarks(tables: Tables, as_of: dt.date) -> DataFrame:
    """Month benchmarks of the four KPIs over all facts loaded for [month start, as_of]."""
    first = month_start(as_of)
    # One row a feed, so each is read once for both of its KPIs.
    fill = materialize(cell_sums(fill_facts(tables, first, as_of), SCCF.measures, []))
    rpl = materialize(cell_sums(rpl_facts(tables, first, as_of), QMIX.measures + STOCK.measures, []))
    targets = load_targets(tables, first)
    return (flags.benchmark_row(fill, SCCF)
            .unionByName(flags.benchmark_row(rpl, QMIX))
            .unionByName(flags.benchmark_row(fill, ACH, targets))
            .unionByName(flags.benchmark_row(rpl, STOCK)))


def kpi_benchmarks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row per KPI: its value over all facts of the month to as_of."""
    tables = Tables(spark, tables_dir)
    return benchmarks(tables, resolve_as_of(tables, as_of))


def kpi_benchmark(tables: Tables, kpi: Kpi, as_of: dt.date) -> DataFrame:
    first = month_start(as_of)
    facts = kpi_facts(tables, kpi, first, as_of)
    targets = load_targets(tables, first) if kpi.uses_cell_target else None
    return flags.benchmark_row(facts, kpi, targets)


def flag_below_benchmark(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Case-fill cells at or below the month benchmark (as of the period end), zero excluded."""
    tables = Tables(spark, tables_dir)
    a, b = resolve_range(tables, start, end)
    frames = kpi_frames(tables, SCCF, single_period(a, b), month_start(a), b)
    flagged = flags.flag_below(frames, SCCF, kpi_benchmark(tables, SCCF, b))
    return flagged.select("basepack", "town", "sccf", "below")


def display_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form matrix values for display: undefined fill rates read -0.01, stock -1."""
    fill = sccf_matrix(spark, tables_dir)
    stock = stock_matrix(spark, tables_dir)
    return (fill.select(F.lit("sccf").alias("kpi"), "basepack", "town",
                        flags.with_sentinel(F.col("sccf"), SCCF.sentinel).alias("value"))
            .unionByName(stock.select(F.lit("stock").alias("kpi"), "basepack", "town",
                                      flags.with_sentinel(F.col("stock"), STOCK.sentinel).alias("value"))))


# ---------------------------------------------------------------- reconciliation and rollups

def reconcile(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """Invoiced cases to date next to the case target, per cell on either side (full join)."""
    actual = facts.groupBy("basepack", "town").agg(F.sum("inv_qty").alias("inv_qty_till_date"))
    target = targets.groupBy("basepack", "town").agg(F.sum("tgt_cs").alias("tgt_cs"))
    cond = (actual["basepack"] == target["basepack"]) & (actual["town"] == target["town"])
    both = actual.alias("a").join(target.alias("t"), cond, "full")
    # In an unmatched row the other side is entirely null, so coalesce picks the present keys.
    return both.select(
        F.coalesce(F.col("a.basepack"), F.col("t.basepack")).alias("basepack"),
        F.coalesce(F.col("a.town"), F.col("t.town")).alias("town"),
        F.col("a.inv_qty_till_date").cast("decimal(28,2)").alias("inv_qty_till_date"),
        F.col("t.tgt_cs").cast("decimal(28,2)").alias("tgt_cs"))


def reconcile_targets(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Month-to-date invoiced cases and the monthly case target for every cell on either side.

    The rows replace the month's reconciliation in ``store``.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    first = month_start(as_of)
    return ReportStore(spark, store or work_path(spark, "reports")).replace_period(
        reconcile(fill_facts(tables, first, as_of), load_targets(tables, first)), "ach", "reconciliation", mtd_name(first))


def sccf_by_category_period(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Case-fill rate per category for the month to date and each ten-day period."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    frames = kpi_frames(tables, SCCF, month_periods(as_of, daily=False), month_start(as_of), as_of)
    g = frames.groupBy("period", "category").agg(F.sum("ord_qty").alias("ord_qty"),
                                                  F.sum("inv_qty").alias("inv_qty"))
    return typed(g.withColumn("sccf", SCCF.value()))



# ---------------------------------------------------------------- cross-KPI summaries

def monthly_national_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National fill rate, quality of mix and achievement for every month with facts or targets."""
    tables = Tables(spark, tables_dir)
    month = F.trunc("day", "month").alias("month")
    fill = load_fulfilment(tables).groupBy(month).agg(
        F.sum("ord_qty").alias("ord_qty"), F.sum("inv_qty").alias("inv_qty"),
        F.count(F.lit(1)).alias("n_fill_lines"))
    rpl = load_replenishment(tables).groupBy(month).agg(
        F.sum("proposed_qty").alias("proposed_qty"), F.sum("norm_qty").alias("norm_qty"),
        F.count(F.lit(1)).alias("n_rpl_lines"))
    tgt = load_targets(tables).groupBy(F.trunc("target_month", "month").alias("month")).agg(
        F.sum("tgt_cs").alias("tgt_cs"))
    allm = fill.join(rpl, "month", "full").join(tgt, "month", "full")
    return allm.select(
        "month",
        SCCF.value().alias("sccf"), QMIX.value().alias("qmix"), ACH.value().alias("ach"),
        F.coalesce(F.col("n_fill_lines"), F.lit(0)).cast("bigint").alias("n_fill_lines"),
        F.coalesce(F.col("n_rpl_lines"), F.lit(0)).cast("bigint").alias("n_rpl_lines"))


def town_kpi_scorecard(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per town: month-to-date fill rate, quality of mix, achievement, latest stock and target share.

    Achievement divides by the targets of the town's cells that have fill
    facts in the month.  Latest stock is the town's stock summed over its
    latest report day, picked with a max-by aggregate rather than a sort.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    first = month_start(as_of)
    fill = fill_facts(tables, first, as_of).where(F.col("town").isNotNull())
    rpl = rpl_facts(tables, first, as_of).where(F.col("town").isNotNull())
    targets = load_targets(tables, first)
    f = fill.groupBy("town").agg(F.sum("ord_qty").alias("ord_qty"), F.sum("inv_qty").alias("inv_qty"))
    sold = fill.where(F.col("basepack").isNotNull()).select("basepack", "town").distinct()
    t_sold = (cell_targets(targets).join(sold, ["basepack", "town"], "left_semi")
              .groupBy("town").agg(F.sum("tgt_cs").alias("tgt_cs")))
    q = rpl.groupBy("town").agg(F.sum("proposed_qty").alias("proposed_qty"),
                                F.sum("norm_qty").alias("norm_qty"))
    per_day = rpl.groupBy("town", "day").agg(F.sum("stock").alias("stock"))
    s = per_day.groupBy("town").agg(F.max(F.struct("day", "stock")).alias("_last")).select(
        "town", F.col("_last.stock").alias("stock"), F.col("_last.day").alias("stock_day"))
    tw = town_totals(targets)
    allt = (f.join(q, "town", "full").join(s, "town", "full").join(tw, "town", "full")
            .join(t_sold, "town", "left"))
    return allt.select(
        "town", SCCF.value().alias("sccf"), QMIX.value().alias("qmix"), ACH.value().alias("ach"),
        F.col("stock").cast("decimal(28,2)").alias("stock"), "stock_day",
        share("town_tgt_cr", total_target_value(targets)).alias("share"))


# ---------------------------------------------------------------- the other KPIs' period reports

def qmix_period_reports(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Quality-of-mix frames of every non-empty day, MTD and the ten-day periods of a month."""
    return typed(public(period_frames(spark, tables_dir, QMIX, as_of), QMIX))


def ach_period_reports(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sales-achievement frames of all periods of a month (full monthly targets in every period)."""
    return typed(public(period_frames(spark, tables_dir, ACH, as_of), ACH))


def stock_period_reports(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stock frames of every report day of a month (stock is a snapshot: no MTD or TDP)."""
    return typed(public(period_frames(spark, tables_dir, STOCK, as_of), STOCK))


def _all_kpis(spark: SparkSession, tables_dir: str, as_of, build) -> DataFrame:
    out = None
    for kpi in (SCCF, QMIX, ACH, STOCK):
        part = build(period_frames(spark, tables_dir, kpi, as_of), kpi).withColumnRenamed(kpi.name, "value")
        part = part.select(F.lit(kpi.name).alias("kpi"), *part.columns)
        out = part if out is None else out.unionByName(part)
    return out


def kpi_town_margins(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Town margins of every KPI and period of a month: position, share, cumulative share, value."""
    return _all_kpis(spark, tables_dir, as_of,
                     lambda f, k: margins.town_margins(f, k).withColumn(k.name, F.col(k.name).cast("double")))


def kpi_national_summary(spark: SparkSession, tables_dir: str, as_of=None,
                         excluded: Sequence[str] = margins.SPECIAL_CHANNELS) -> DataFrame:
    """National value of every KPI and period of a month, with and without the special channels."""
    def build(f, k):
        n = margins.national_summary(f, k, excluded)
        return n.select("period", F.col(f"national_{k.name}").cast("double").alias(k.name),
                        F.col(f"national_{k.name}_excl").cast("double").alias("value_excl"))
    return _all_kpis(spark, tables_dir, as_of, build)
