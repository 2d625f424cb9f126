"""Monthly report jobs and their daily reruns.

A job run for ``as_of`` computes, for as_of's month, the KPI frames of every
new report day, month to date and the three ten-day periods, flags weak
cells against the month benchmark, derives town and product margins (flagged
against the period's national value) and the national line per period, the
daily trend (flagged against the benchmark), and KPI-specific extras (the
fill-rate streak alert, the achievement reconciliation), and stores them in
a :class:`~supplygrid.sinks.store.ReportStore`.

Raw lines are read once per run: they are reduced to daily cell sums, which
are checkpointed and feed the frames, trend, benchmark and reconciliation.
Days already in the store are left out of the computation, not only out of
the write.  All outputs of a run become visible together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplygrid.functions import month_start, mtd_name, trend_name
from supplygrid.operators import alerts, flags, margins
from supplygrid.operators.frame import daily_cells, frame_columns, frames_from_cells, period_cells
from supplygrid.operators.kpi import ACH, QMIX, SCCF, STOCK, Kpi
from supplygrid.operators.periods import month_periods
from supplygrid.operators.trend import kpi_trend
from supplygrid.plans.context import materialize, resolve_as_of, work_path
from supplygrid.plans.frames import kpi_facts, reconcile, typed
from supplygrid.plans.trends import TREND_COLUMNS
from supplygrid.sinks.store import Output, ReportStore
from supplygrid.sources.facts import load_targets, quarantine_replenishment
from supplygrid.sources.joins import join_attachments
from supplygrid.sources.mail import fill_candidates
from supplygrid.sources.tables import Tables


def report_outputs(frames: DataFrame, kpi: Kpi, replaces: list[str]) -> list[Output]:
    """Frames (with their target sums), margins and national lines of all periods, for the store."""
    national = margins.national_summary(frames, kpi)
    axes = {"town_margins": margins.town_margins(frames, kpi), "basepack_margins": margins.basepack_margins(frames, kpi)}
    if kpi.flagged:
        axes = {kind: flag_against_national(rows, national, kpi) for kind, rows in axes.items()}
    columns = frame_columns(kpi) + (["below"] if kpi.flagged else [])
    kinds = {**axes, "national": national, "frames": typed(frames.select(*columns))}
    return [Output(kpi.name, kind, rows, tuple(replaces)) for kind, rows in kinds.items()]


def run_report(spark: SparkSession, tables_dir: str, kpi: Kpi, as_of=None, store: str | None = None,
               sent_before: dt.datetime | None = None, with_extras: bool = True,
               facts_dir: str | None = None) -> ReportStore:
    """One run of a KPI's monthly report job into ``store``; returns the store.

    ``facts_dir`` points at the curated day-partitioned fact tables kept by
    the incremental jobs; the run then reads only its month's partitions
    instead of scanning every sheet line.
    """
    tables = Tables(spark, tables_dir, sent_before, facts_dir)
    as_of = resolve_as_of(tables, as_of)
    month = month_start(as_of)
    rs = ReportStore(spark, store or work_path(spark, "reports"))

    # Stored days are left out of the computation, so they are never written again.
    periods = month_periods(as_of, daily=True, rolling=not kpi.daily_only).without_days(
        rs.stored_days(kpi.name, f"{month:%Y-%m}"))
    targets = load_targets(tables, month)

    daily = materialize(daily_cells(kpi_facts(tables, kpi, month, as_of), kpi))
    frames = frames_from_cells(period_cells(daily, kpi, periods), targets, kpi, periods)
    bench = flags.benchmark_row(daily, kpi, targets)
    trend = kpi_trend(daily, kpi, targets if kpi.uses_cell_target else None).select(*TREND_COLUMNS[kpi.name])
    if kpi.flagged:
        frames, trend = flags.flag_below(frames, kpi, bench), flags.flag_below(trend, kpi, bench)
    trend, name = materialize(trend), trend_name(month)
    outputs = report_outputs(materialize(frames), kpi, periods.fixed_names())
    outputs.append(Output(kpi.name, "trend", trend.withColumn("period", F.lit(name)), (name,)))

    def extra(kind: str, rows: DataFrame, period: str) -> None:
        outputs.append(Output(kpi.name, kind, rows.withColumn("period", F.lit(period)), (period,)))

    if with_extras and kpi is SCCF:
        found = alerts.streak_alerts(alerts.trailing_streak(trend, "sccf"), targets)
        extra("outbox", alerts.alert_messages(found), f"{as_of:%Y-%m-%d}")
    if with_extras and kpi is ACH:
        extra("reconciliation", reconcile(daily, targets), mtd_name(month))
    if with_extras and kpi is QMIX:
        extra("quarantine", quarantine_replenishment(tables, month, as_of).where("reason = 'date'"), mtd_name(month))
    rs.publish(*outputs)
    return rs


def flag_against_national(rows: DataFrame, national: DataFrame, kpi: Kpi) -> DataFrame:
    """Flag margin rows whose KPI is at or below the national value of the same period."""
    nat = national.select("period", F.col(f"national_{kpi.name}").alias("_national"))
    return (rows.join(nat, "period", "left")
            .withColumn("below", flags.below_benchmark(F.col(kpi.name), F.col("_national")))
            .drop("_national"))


def stored_frames(rs: ReportStore, kpi: Kpi, month: dt.date, flagged: bool | None = None) -> DataFrame:
    cols = frame_columns(kpi) + (["below"] if (kpi.flagged if flagged is None else flagged) else [])
    return rs.read(kpi.name, "frames", f"{month:%Y-%m}").select(*cols)


def _job(spark: SparkSession, tables_dir: str, kpi: Kpi, as_of=None, store: str | None = None,
         facts_dir: str | None = None) -> DataFrame:
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    rs = run_report(spark, tables_dir, kpi, as_of, store, facts_dir=facts_dir)
    return stored_frames(rs, kpi, month_start(as_of))


def sccf_report_job(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None,
                    facts_dir: str | None = None) -> DataFrame:
    """Monthly case-fill job; returns the stored frames of the month with the below-benchmark flag."""
    return _job(spark, tables_dir, SCCF, as_of, store, facts_dir)


def qmix_report_job(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None,
                    facts_dir: str | None = None) -> DataFrame:
    """Monthly quality-of-mix job (sheets chosen by sent date); returns the stored frames."""
    return _job(spark, tables_dir, QMIX, as_of, store, facts_dir)


def ach_report_job(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None,
                   facts_dir: str | None = None) -> DataFrame:
    """Monthly sales-achievement job, with the target reconciliation; returns the stored frames."""
    return _job(spark, tables_dir, ACH, as_of, store, facts_dir)


def stock_report_job(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None,
                     facts_dir: str | None = None) -> DataFrame:
    """Daily stock job: a stock frame per report day of the month and the stock trend."""
    return _job(spark, tables_dir, STOCK, as_of, store, facts_dir)


def list_stored_reports(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Run the four jobs into one store and list the stored (kpi, month, period)."""
    rs_path = store or work_path(spark, "reports")
    for kpi in (SCCF, QMIX, ACH, STOCK):
        run_report(spark, tables_dir, kpi, as_of, rs_path)
    return ReportStore(spark, rs_path).list_reports()


def replay_daily_runs(spark: SparkSession, tables_dir: str, kpi: Kpi, days: list[dt.date],
                      store: str) -> ReportStore:
    """Rerun the job for each day in order, each run seeing only mail sent by the end of its day.

    This is what a daily schedule does over a month; every run is the same
    job as a single run and skips the days it already stored.
    """
    rs = ReportStore(spark, store)
    for d in days:
        cutoff = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        rs = run_report(spark, tables_dir, kpi, d, store, sent_before=cutoff, with_extras=False)
    return rs


def first_stored_fill_facts(tables: Tables, as_of: dt.date, stored: list[str] = ()) -> DataFrame:
    """Fill lines behind each day's stored frame if the job had run daily through the month, without ``stored`` days.

    A run on day r sees mail sent before r + 1 and uses the latest visible copy
    of each file name.  So a copy is current for runs in
    ``[max(sent day, file day), sent day of the next copy - 1]``, and day d is
    stored by the first run at which a current copy of a day-d sheet has
    lines.  All of this is computed per attachment with one window over the
    copies of each file name (a handful of resends) and two aggregates, so
    the whole month is one plan instead of one job per day.
    """
    first = month_start(as_of)
    copies = fill_candidates(tables.mail).where(F.col("file_day").between(F.lit(first), F.lit(as_of))
                                                & ~F.col("file_day").cast("string").isin(list(stored)))
    order = Window.partitionBy("file_name").orderBy("sent_at", "attachment_id")
    copies = copies.select(
        "attachment_id", "file_day",
        F.greatest(F.to_date("sent_at"), F.col("file_day")).alias("lo"),
        F.least(F.coalesce(F.date_sub(F.lead(F.to_date("sent_at")).over(order), 1), F.lit(as_of)),
                F.lit(as_of)).alias("hi"))
    copies = copies.where(F.col("lo") <= F.col("hi"))
    with_lines = tables.fill_lines.select("attachment_id").distinct()
    first_run = (copies.join(with_lines, "attachment_id", "left_semi")
                 .groupBy("file_day").agg(F.min("lo").alias("run")))
    current = (copies.join(first_run, "file_day")
               .where(F.col("run").between(F.col("lo"), F.col("hi")))
               .select("attachment_id", F.col("file_day").alias("day")))
    return join_attachments(tables.fill_lines, current).select(
        "attachment_id", "day",
        F.upper("local_sales_region_4").alias("town"), F.upper("pack_size").alias("basepack"),
        F.col("cs").alias("ord_qty"), F.col("cs_1").alias("inv_qty"))


def backfill_daily_store(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> ReportStore:
    """Store the daily fill reports of as_of's month as daily runs would have, in one plan.

    Days already stored are kept as they are, and their sheets aren't read.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    month = month_start(as_of)
    rs = ReportStore(spark, store or work_path(spark, "refresh"))
    stored = rs.stored_days("sccf", f"{month:%Y-%m}")
    periods = month_periods(as_of, daily=True, rolling=False).without_days(stored)
    facts = first_stored_fill_facts(tables, as_of, stored)
    daily, targets = materialize(daily_cells(facts, SCCF)), load_targets(tables, month)
    frames = frames_from_cells(period_cells(daily, SCCF, periods), targets, SCCF, periods)
    frames = materialize(flags.flag_below(frames, SCCF, flags.benchmark_row(daily, SCCF, targets)))
    rs.publish(*report_outputs(frames, SCCF, []))
    return rs


def refresh_daily_store(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Daily fill frames of a month as stored by daily runs: each day by the first run with its lines."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    rs = backfill_daily_store(spark, tables_dir, as_of, store)
    frames = stored_frames(rs, SCCF, month_start(as_of), flagged=False)
    return frames.where(F.length("period") == len("yyyy-MM-dd"))


def restate_daily_reports(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Cells of stored daily fill reports that later mail made wrong, after replacing those days.

    Each row has the stored and the new quantities; rows on one side only are 'removed' or 'added'.  Changed
    days get new frames, margins and national lines, all visible at once; other days stay as they are, and a
    day whose lines are gone reads as empty.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    month = month_start(as_of)
    rs = backfill_daily_store(spark, tables_dir, as_of, store)
    keys = ["period", "basepack", "town"]
    old = stored_frames(rs, SCCF, month).where(F.length("period") == len("yyyy-MM-dd"))

    periods, targets = month_periods(as_of, daily=True, rolling=False), load_targets(tables, month)
    daily = materialize(daily_cells(kpi_facts(tables, SCCF, month, as_of), SCCF))
    frames = frames_from_cells(period_cells(daily, SCCF, periods), targets, SCCF, periods)
    frames = materialize(flags.flag_below(frames, SCCF, flags.benchmark_row(daily, SCCF, targets)))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return typed(rows).select(*keys, F.col("ord_qty").alias(f"{name}_ord"), F.col("inv_qty").alias(f"{name}_inv"),
                                  F.lit(True).alias(f"is_{name}"))

    both = side(old, "old").join(side(frames.select(*frame_columns(SCCF)), "new"), keys, "full")
    change = (F.when(F.col("is_old").isNull(), "added").when(F.col("is_new").isNull(), "removed")
              .when(~(F.col("old_ord").eqNullSafe(F.col("new_ord")) & F.col("old_inv").eqNullSafe(F.col("new_inv"))), "changed"))
    changes = materialize(both.withColumn("change", change).where("change is not null")
                          .select(*keys, "change", "old_ord", "new_ord", "old_inv", "new_inv"))
    days = [r["period"] for r in changes.select("period").distinct().collect()]
    if days:
        rs.publish(*report_outputs(frames.where(F.col("period").isin(days)), SCCF, days))
    return changes


def replace_rolling_reports(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Month-to-date and ten-day fill frames after the month's daily runs.

    Daily runs replace these partitions each time, so after the run of
    ``as_of`` (seeing mail sent before the next day) they reflect every file
    seen; the daily partitions are backfilled first and left untouched.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    path = store or work_path(spark, "refresh")
    backfill_daily_store(spark, tables_dir, as_of, path)
    cutoff = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    rs = run_report(spark, tables_dir, SCCF, as_of, path, sent_before=cutoff, with_extras=False)
    frames = stored_frames(rs, SCCF, month_start(as_of), flagged=False)
    return frames.where(F.length("period") != len("yyyy-MM-dd"))
