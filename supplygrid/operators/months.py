"""Contribution frames, benchmarks and trends of many months in one plan.

The same outputs as for a single month, keyed by month as well: every period's name starts with its
month, targets and benchmarks join on it, and each month's daily cell sums are read once for all of
its periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplygrid.functions import day_label, month_text, tdp_label
from supplygrid.operators.flags import below_benchmark
from supplygrid.operators.frame import frame_values, with_members
from supplygrid.operators.kpi import Kpi, cell_sums
from supplygrid.operators.targets import level, member_rollups
from supplygrid.operators.trend import with_subtotals


def month_of(period: str) -> Column:
    return F.left(period, F.lit(7))


def monthly_targets(targets: DataFrame) -> DataFrame:
    """Targets by month name; rows that aren't for the first of a month belong to none."""
    return (targets.where(F.col("target_month") == F.trunc("target_month", "month"))
            .withColumn("month", month_text("target_month")))


def _rolling(month: Column) -> list[Column]:
    return [F.concat(month, F.lit(name)) for name in ("-MTD", "-TDP1", "-TDP2", "-TDP3")]


def frames_of_months(daily: DataFrame, targets: DataFrame, kpi: Kpi, stored: Sequence[str] = ()) -> DataFrame:
    """Frames of all periods of every month with facts or targets, without ``stored`` days.

    ``daily`` holds cell sums by day and ``targets`` those of ``monthly_targets``.  Columns as of
    ``frames_from_cells``.
    """
    labels = [day_label("day")]
    if not kpi.daily_only:
        labels += [F.concat(month_text("day"), F.lit("-MTD")), tdp_label("day")]
    labelled = daily.withColumn("period", F.explode(F.array(*labels))).where(~F.col("period").isin(list(stored)))
    cells = cell_sums(labelled, kpi.measures, ["period", "basepack", "town"]).withColumn("month", month_of("period"))
    periods = labelled.select("period")
    if not kpi.daily_only:
        months = daily.select(month_text("day").alias("month")).union(targets.select("month")).distinct()
        periods = periods.union(months.select(F.explode(F.array(*_rolling(F.col("month"))))))
    periods = periods.distinct().withColumn("month", month_of("period"))

    rollups = member_rollups(targets, "month")
    bp = level(rollups, 1).select("month", "basepack", "category", F.col("tgt_cr").alias("bp_tgt_cr"))
    tw = level(rollups, 2).select("month", "town", F.col("tgt_cr").alias("town_tgt_cr"))
    frame = cells
    if kpi.uses_cell_target:
        cell = level(rollups, 0).select("month", "basepack", "town", "tgt_cs")
        frame = frame.join(cell, ["month", "basepack", "town"], "left")
    frame = with_members(frame, labelled, {"basepack": bp, "town": tw}, lambda sums: sums.join(periods, "month"), "month")
    totals = targets.groupBy("month").agg(F.sum("tgt_cr").alias("tot_tgt_cr"))
    frame = frame.join(F.broadcast(totals), "month", "left")
    return frame_values(frame, kpi)


def month_benchmarks(daily: DataFrame, targets: DataFrame, kpi: Kpi) -> DataFrame:
    """(month, benchmark): the KPI over all facts of each month."""
    sums = cell_sums(daily.withColumn("month", month_text("day")), kpi.measures, ["month"])
    if kpi.uses_cell_target:
        sums = sums.join(targets.groupBy("month").agg(F.sum("tgt_cs").alias("tgt_cs")), "month", "left")
    return sums.select("month", kpi.value().cast("double").alias("benchmark"))


def flag_months(rows: DataFrame, kpi: Kpi, benchmarks: DataFrame, month: Column) -> DataFrame:
    """Adds ``below`` to rows against the benchmark of their month."""
    marked = rows.withColumn("month", month).join(F.broadcast(benchmarks), "month", "left")
    return marked.withColumn("below", below_benchmark(F.col(kpi.name), F.col("benchmark"))).drop("month", "benchmark")


def trends_of_months(daily: DataFrame, targets: DataFrame, kpi: Kpi) -> DataFrame:
    """Daily trend rows with subtotals; achievement is against the cell's target of the day's month."""
    if kpi.uses_cell_target:
        cell = level(member_rollups(targets, "month"), 0).select("month", "basepack", "town", "tgt_cs")
        daily = daily.withColumn("month", month_text("day")).join(cell, ["month", "basepack", "town"])
    return with_subtotals(daily, kpi)
