"""Contribution frames: the KPI of every product x town cell with target shares.

For each period a frame holds one row per fact cell (basepack, town), plus
one row per target product without facts (town 'unspecified') and one per
target town without facts (product 'unspecified').  Each row carries the
summed measures, the KPI, and both axes' shares of the month's value target
(``bp_bc``, ``town_bc``).  The product's category comes from the targets.

Plan shape, for any number of periods at once:

1. daily cell sums of the facts (the only aggregation over raw lines; it
   combines map-side, so hot towns or products cost one row per task);
2. each daily row exploded to the periods it belongs to, then summed per
   ``(period, basepack, town)`` -- input here is already cell-sized;
3. target rollups per basepack (with its category) and per town, which are
   dimension-sized and broadcast, so the cells stay where they are;
4. the same rollups exploded over the candidate period labels (at most 35 per
   month) and kept for periods that exist, without the members that have
   facts there: the target-only rows; the total target value enters as a
   scalar subquery, so no cross join is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplygrid.functions import label_unspecified, share
from supplygrid.operators.kpi import Kpi, cell_sums
from supplygrid.operators.periods import Periods, label_days
from supplygrid.operators.targets import level, member_rollups, total_target_value

HIDDEN = ["bp_tgt_cr", "town_tgt_cr", "tot_tgt_cr"]


def frame_columns(kpi: Kpi, with_period: bool = True) -> list[str]:
    cols = ["period"] if with_period else []
    return cols + ["basepack", "category", "town", *kpi.frame_value_columns(), "bp_bc", "town_bc"]


def daily_cells(facts: DataFrame, kpi: Kpi, periods: Periods | None = None) -> DataFrame:
    """Measures summed per (day, basepack, town), restricted to the periods' days."""
    if periods is not None:
        lo, hi = periods.fact_range()
        facts = facts.where(F.col("day").between(F.lit(lo), F.lit(hi)))
    return cell_sums(facts, kpi.measures, ["day", "basepack", "town"])


def period_cells(daily: DataFrame, kpi: Kpi, periods: Periods) -> DataFrame:
    """Cell sums per (period, basepack, town) from daily cell sums."""
    return cell_sums(label_days(daily, periods), kpi.measures, ["period", "basepack", "town"])


def _present_periods(cells: DataFrame, periods: Periods) -> DataFrame:
    """Labels of periods that exist: fixed ones always, daily ones when they have facts."""
    spark = cells.sparkSession
    fixed = spark.range(1).select(
        F.explode(F.array(*[F.lit(n) for n in periods.fixed_names()]).cast("array<string>")).alias("period"))
    if periods.daily is None:
        return fixed
    return cells.select("period").where(periods.is_daily(F.col("period"))).union(fixed).distinct()


def with_members(cells: DataFrame, present: DataFrame, members: dict[str, DataFrame], in_periods: Callable[[DataFrame], DataFrame],
                 *also_by: str) -> DataFrame:
    """Cells with the target sums of their basepack and town, and a row for each member without facts in a period.

    ``members`` has the target sums by axis, also keyed by ``also_by``; ``in_periods`` gives them each ``period``
    that exists.  ``present`` holds the periods, basepacks and towns of the cells.
    """
    frame, absent = cells, []
    for axis, sums in members.items():
        frame = frame.join(F.broadcast(sums), [*also_by, axis], "left")
        absent.append(in_periods(sums).join(present.select("period", axis).distinct(), ["period", axis], "left_anti"))
    for rows in absent:
        frame = frame.unionByName(rows, allowMissingColumns=True)
    return frame


def frame_values(frame: DataFrame, kpi: Kpi) -> DataFrame:
    """The frame's columns from joined cells and target sums: labelled keys, measures, KPI and shares."""
    values = [F.col(c) for c in kpi.summed]
    if kpi.has_own_column:
        values.append(kpi.value().alias(kpi.name))
    return frame.select(
        "period",
        label_unspecified("basepack").alias("basepack"),
        label_unspecified("category").alias("category"),
        label_unspecified("town").alias("town"),
        *values,
        share("bp_tgt_cr", "tot_tgt_cr").alias("bp_bc"),
        share("town_tgt_cr", "tot_tgt_cr").alias("town_bc"),
        *HIDDEN,
    )


def frames_from_cells(cells: DataFrame, targets: DataFrame, kpi: Kpi, periods: Periods,
                      category_fanout: bool = False) -> DataFrame:
    """Contribution frames of every period from per-period cell sums.

    Returns the public frame columns plus ``HIDDEN`` target sums used by the
    margin operators.
    """
    candidates = periods.candidate_labels()

    def per_period(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("period", F.explode(candidates))
        if periods.daily is None:
            return exploded  # fixed periods always exist
        return exploded.join(_present_periods(cells, periods), "period", "left_semi")

    rollups = member_rollups(targets)
    bp = level(rollups, 1).select("basepack", F.col("tgt_cr").alias("bp_tgt_cr"), *([] if category_fanout else ["category"]))
    tw = level(rollups, 2).select("town", F.col("tgt_cr").alias("town_tgt_cr"))
    frame = cells
    if kpi.uses_cell_target:
        frame = frame.join(level(rollups, 0).select("basepack", "town", "tgt_cs"), ["basepack", "town"], "left")
    frame = with_members(frame, cells, {"basepack": bp, "town": tw}, per_period)
    if category_fanout:
        categories = (targets.where(F.col("basepack").isNotNull() & F.col("category").isNotNull())
                      .select("basepack", "category").distinct())
        frame = frame.join(F.broadcast(categories), "basepack", "left")
    frame = frame.withColumn("tot_tgt_cr", total_target_value(targets))
    return frame_values(frame, kpi)


def contribution_frames(facts: DataFrame, targets: DataFrame, kpi: Kpi, periods: Periods,
                        category_fanout: bool = False) -> DataFrame:
    """Frames of all periods from fact lines (day, basepack, town, measures)."""
    cells = period_cells(daily_cells(facts, kpi, periods), kpi, periods)
    return frames_from_cells(cells, targets, kpi, periods, category_fanout)


def public(frame: DataFrame, kpi: Kpi, with_period: bool = True) -> DataFrame:
    """Drop helper columns, keeping the frame's documented columns in order."""
    return frame.select(*frame_columns(kpi, with_period))
