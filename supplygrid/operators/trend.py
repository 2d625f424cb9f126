"""Daily trends with per-town and per-product subtotals.

A trend has three kinds of rows per day: one per cell, one per town with
basepack 'overall', one per basepack with town 'overall' (no day-only
total).  They come from one grouping-sets aggregation over daily cell sums,
so the raw lines are scanned and shuffled once; the expansion runs on
cell-sized input.  Null keys stay null and group together; ``grouping()``
tells a collapsed key from a null one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplygrid.functions import OVERALL
from supplygrid.operators.kpi import Kpi
from supplygrid.operators.targets import cell_targets

SUM_TYPES = {"tgt_cs": "decimal(38,2)"}
DEFAULT_SUM_TYPE = "decimal(28,2)"


def with_subtotals(daily: DataFrame, kpi: Kpi) -> DataFrame:
    """Day x cell, day x town and day x basepack rows from daily cell sums."""
    g = (daily.groupingSets([["day", "basepack", "town"], ["day", "town"], ["day", "basepack"]],
                            "day", "basepack", "town")
         .agg(*[F.sum(c).alias(c) for c in kpi.summed],
              F.grouping("basepack").alias("_gb"), F.grouping("town").alias("_gt")))
    cols = [F.col(c).cast(SUM_TYPES.get(c, DEFAULT_SUM_TYPE)).alias(c) for c in kpi.summed]
    out = g.select(
        "day",
        F.when(F.col("_gb") == 1, F.lit(OVERALL)).otherwise(F.col("basepack")).alias("basepack"),
        F.when(F.col("_gt") == 1, F.lit(OVERALL)).otherwise(F.col("town")).alias("town"),
        *cols)
    return out.withColumn(kpi.name, kpi.value()) if kpi.has_own_column else out


def kpi_trend(daily: DataFrame, kpi: Kpi, targets: DataFrame | None = None) -> DataFrame:
    """The KPI trend of a month from daily cell sums.

    For sales achievement only cells with a target are kept, each day's sales
    are set against the full monthly case target (never cumulated or
    prorated), and subtotals cover the kept cells of that day only.
    """
    if kpi.uses_cell_target:
        if targets is None:
            raise ValueError(f"{kpi.name} trend needs the month's targets")
        daily = daily.join(cell_targets(targets), ["basepack", "town"], "inner")
    return with_subtotals(daily, kpi)
