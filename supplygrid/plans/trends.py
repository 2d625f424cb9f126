"""Daily trends, shortage streaks, alerts and wide views, as jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplygrid.functions import month_start
from supplygrid.operators import alerts, wide
from supplygrid.operators.frame import daily_cells
from supplygrid.operators.kpi import ACH, QMIX, SCCF, STOCK, Kpi, cell_sums
from supplygrid.operators.margins import town_margins as town_margin_rows
from supplygrid.operators.trend import kpi_trend
from supplygrid.plans.context import materialize, resolve_as_of, resolve_range, work_path
from supplygrid.plans.frames import kpi_facts, kpi_frames
from supplygrid.operators.periods import single_period
from supplygrid.sinks.store import ReportStore
from supplygrid.sources.facts import load_fulfilment, load_targets
from supplygrid.sources.tables import Tables

TREND_COLUMNS = {
    "sccf": ["day", "basepack", "town", "ord_qty", "inv_qty", "sccf"],
    "qmix": ["day", "basepack", "town", "proposed_qty", "norm_qty", "qmix"],
    "ach": ["day", "basepack", "town", "inv_qty", "tgt_cs", "ach"],
    "stock": ["day", "basepack", "town", "stock"],
}


def month_trend(tables: Tables, kpi: Kpi, as_of: dt.date) -> DataFrame:
    """The KPI trend from the month start to as_of."""
    first = month_start(as_of)
    daily = daily_cells(kpi_facts(tables, kpi, first, as_of), kpi)
    targets = load_targets(tables, first) if kpi.uses_cell_target else None
    return kpi_trend(daily, kpi, targets).select(*TREND_COLUMNS[kpi.name])


def _trend(spark: SparkSession, tables_dir: str, kpi: Kpi, as_of=None) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return month_trend(tables, kpi, resolve_as_of(tables, as_of))


def sccf_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily fill rate per cell with per-town and per-product subtotals, month to date."""
    return _trend(spark, tables_dir, SCCF, as_of)


def qmix_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily quality of mix per cell with subtotals, month to date."""
    return _trend(spark, tables_dir, QMIX, as_of)


def ach_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each day's invoiced cases over the full monthly target of cells that have one."""
    return _trend(spark, tables_dir, ACH, as_of)


def stock_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily stock per cell with per-town and per-product totals (never summed across days)."""
    return _trend(spark, tables_dir, STOCK, as_of)


def _streaks(tables: Tables, as_of: dt.date, threshold: float, days: int) -> DataFrame:
    """Current streaks; the trend is read twice, for its latest day and for the streaks, so it is stored."""
    return alerts.trailing_streak(materialize(month_trend(tables, SCCF, as_of)), "sccf", threshold, days)


def trailing_streak(spark: SparkSession, tables_dir: str, as_of=None, threshold: float = 0.90,
                    days: int = 5) -> DataFrame:
    """Trend keys below ``threshold`` on each of the last ``days`` days up to the latest trend day."""
    tables = Tables(spark, tables_dir)
    return _streaks(tables, resolve_as_of(tables, as_of), threshold, days)


def next_bad_dates(spark: SparkSession, tables_dir: str, as_of=None, threshold: float = 0.90,
                   n: int = 4) -> DataFrame:
    """For each below-threshold trend row, the next ``n`` below-threshold days of the same key."""
    bad = alerts.below_threshold(sccf_trend(spark, tables_dir, as_of), "sccf", threshold)
    return alerts.next_dates(bad, n)


def _streak_alerts(tables: Tables, as_of: dt.date, threshold: float, days: int, k: int,
                   town: str | None, excluded: Sequence[str]) -> DataFrame:
    streaks = _streaks(tables, as_of, threshold, days)
    return alerts.streak_alerts(streaks, load_targets(tables, month_start(as_of)), k, town, excluded)


def streak_alerts(spark: SparkSession, tables_dir: str, as_of=None, threshold: float = 0.90,
                  days: int = 5, k: int = 5, town: str | None = None,
                  excluded: Sequence[str] = alerts.ALERT_EXCLUDED) -> DataFrame:
    """Per town, the k most valuable products with a current fill-rate streak below threshold."""
    tables = Tables(spark, tables_dir)
    return _streak_alerts(tables, resolve_as_of(tables, as_of), threshold, days, k, town, excluded)


def alert_messages(spark: SparkSession, tables_dir: str, as_of=None, threshold: float = 0.90,
                   days: int = 5, k: int = 5, town: str | None = None, store: str | None = None) -> DataFrame:
    """One alert text per town with streak products, listed in rank order.

    The messages replace those of the same ``as_of`` in the outbox of ``store``.
    """
    found = streak_alerts(spark, tables_dir, as_of, threshold, days, k, town)
    sent = resolve_as_of(Tables(spark, tables_dir), as_of)
    return ReportStore(spark, store or work_path(spark, "reports")).replace_period(
        alerts.alert_messages(found, threshold, days), "sccf", "outbox", f"{sent:%Y-%m-%d}")


def enrich_alerts(spark: SparkSession, tables_dir: str, as_of=None, threshold: float = 0.90,
                  days: int = 5) -> DataFrame:
    """Streak rows joined to the raw target rows of the month (repeated rows repeat)."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    streaks = _streaks(tables, as_of, threshold, days)
    return alerts.enrich_alerts(streaks, load_targets(tables, month_start(as_of)))


def shortage_episodes(spark: SparkSession, tables_dir: str, threshold: float = 0.90) -> DataFrame:
    """Maximal runs of consecutive bad days (fill rate below threshold) per cell, whole history.

    Gaps-and-islands: within a cell, consecutive bad days share ``day -
    row_number``.  The window is partitioned by cell and each cell holds at
    most one row per calendar day, so partitions are bounded by the history
    length, not by line volume.
    """
    tables = Tables(spark, tables_dir)
    daily = cell_sums(load_fulfilment(tables).where(F.col("basepack").isNotNull() & F.col("town").isNotNull()),
                      SCCF.measures, ["day", "basepack", "town"])
    bad = daily.where(SCCF.value() < F.lit(threshold))
    w = Window.partitionBy("basepack", "town").orderBy("day")
    islands = bad.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(w)))
    g = islands.groupBy("basepack", "town", "_grp").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"),
        F.sum("ord_qty").alias("ord_qty"), F.sum("inv_qty").alias("inv_qty"))
    return g.select("basepack", "town", "start_day", "end_day",
                    (F.datediff("end_day", "start_day") + 1).cast("int").alias("n_days"),
                    F.col("ord_qty").cast("decimal(28,2)").alias("ord_qty"),
                    F.col("inv_qty").cast("decimal(28,2)").alias("inv_qty"),
                    SCCF.value().alias("sccf"))


# ---------------------------------------------------------------- wide views

def _period_frame(spark: SparkSession, tables_dir: str, kpi: Kpi, start=None, end=None) -> DataFrame:
    """One period's frame, checkpointed: wide views read it several times (order, margins, pivot)."""
    tables = Tables(spark, tables_dir)
    a, b = resolve_range(tables, start, end)
    return materialize(kpi_frames(tables, kpi, single_period(a, b), month_start(a), b))


def pivot_matrix(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Product rows x town columns (contribution order) of the fill rate; absent cells read -0.01."""
    frame = _period_frame(spark, tables_dir, SCCF, start, end)
    towns = wide.ordered_towns(town_margin_rows(frame, SCCF))
    return wide.pivot_matrix(frame, SCCF, towns)


def margin_header(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Town margins as three header rows (cumulative share, share, fill rate), one column per town."""
    frame = _period_frame(spark, tables_dir, SCCF, start, end)
    tm = town_margin_rows(frame, SCCF)
    return wide.margin_header(tm, SCCF, wide.ordered_towns(tm))


def matrix_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """The monthly matrix sheet: product margins then one fill-rate column per town."""
    return wide.matrix_report(_period_frame(spark, tables_dir, SCCF, start, end), SCCF)


def pivot_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Fill-rate trend rows per town and product with one column per day that has data."""
    return wide.pivot_trend(materialize(sccf_trend(spark, tables_dir, as_of)), SCCF)
