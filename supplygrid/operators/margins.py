"""Axis margins and the national line of a contribution frame.

Margins re-aggregate a frame to one axis (town, or category x basepack):
the member's share of the value target, its Pareto cumulative share, its
rank and its KPI (again a ratio of sums).  The running total uses a RANGE
frame ordered by descending share, so tied members get the same value; it
accumulates exact decimal target sums and divides once.  Windows are
partitioned by ``period`` and run on margin rows (one per member), never on
facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplygrid.functions import share
from supplygrid.operators.kpi import Kpi

# Town names that are sales channels rather than places; excluded from the
# national line "without special channels".
SPECIAL_CHANNELS = ("KEY ACCOUNTS CHAIN", "E-COMMERCE DESK", "INSTITUTIONAL SALES", "DUTY FREE & EXPORT")


def _axis_margins(frame: DataFrame, kpi: Kpi, keys: list[str], share_col: str, tgt_col: str,
                  order_keys: list[str]) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in kpi.summed]
    g = frame.groupBy("period", *keys).agg(
        F.max(share_col).alias("share"),
        F.max(tgt_col).alias("_tgt"),
        F.max("tot_tgt_cr").alias("_tot"),
        *sums)
    ranked = Window.partitionBy("period").orderBy(F.col("share").desc())
    running = ranked.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    position = Window.partitionBy("period").orderBy(F.col("share").desc(), *[F.col(k).asc() for k in order_keys])
    value = [kpi.value().alias(kpi.name)]
    return g.select(
        "period", *keys,
        F.row_number().over(position).cast("int").alias("position"),
        "share",
        share(F.sum(F.coalesce(F.col("_tgt"), F.lit(0))).over(running), F.col("_tot")).alias("cum_share"),
        *value,
    )


def town_margins(frame: DataFrame, kpi: Kpi) -> DataFrame:
    """Per period and town: position, share, cum_share and the KPI."""
    return _axis_margins(frame, kpi, ["town"], "town_bc", "town_tgt_cr", ["town"])


def basepack_margins(frame: DataFrame, kpi: Kpi) -> DataFrame:
    """Per period, category and basepack; the running share spans all categories."""
    return _axis_margins(frame, kpi, ["category", "basepack"], "bp_bc", "bp_tgt_cr",
                         ["basepack", "category"])


def national_summary(frame: DataFrame, kpi: Kpi,
                     excluded: Sequence[str] = SPECIAL_CHANNELS, by: Sequence[str] = ("period",)) -> DataFrame:
    """One row per period: the KPI over all rows and over rows outside ``excluded`` towns.

    Rows whose town reads 'unspecified' count in both; matching is exact, so a
    channel name with a trailing space is not excluded.
    """
    keep = ~F.col("town").isin(list(excluded)) if excluded else F.lit(True)
    aggs = []
    for c in kpi.summed:
        aggs.append(F.sum(c).alias(c))
        aggs.append(F.sum(F.when(keep, F.col(c))).alias(f"{c}__excl"))
    g = frame.groupBy(*by).agg(*aggs)
    return g.select(
        *by,
        kpi.value().alias(f"national_{kpi.name}"),
        kpi.value(lambda c: F.col(f"{c}__excl")).alias(f"national_{kpi.name}_excl"),
    )
