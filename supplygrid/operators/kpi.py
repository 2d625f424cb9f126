"""KPI definitions.

The four report families share one computation and differ only in the
fields below: which feed they read, which measures they sum, how the KPI
follows from the sums, whether the cell's monthly case target joins in, the
display sentinel, the period kinds, and whether weak values are flagged.

* ``sccf`` case fill rate      = sum(inv_qty) / sum(ord_qty)
* ``qmix`` quality of mix      = 1 - sum(proposed_qty) / sum(norm_qty)
* ``ach``  sales achievement   = sum(inv_qty) / sum(tgt_cs of the cells sold)
* ``stock`` distributor stock  = sum(stock), a daily snapshot
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplygrid.functions import complement_ratio, safe_ratio

ColumnGetter = Callable[[str], Column]


@dataclass(frozen=True)
class Kpi:
    name: str
    feed: str  # 'fill' or 'replenishment'
    measures: tuple[str, ...]
    formula: Callable[[ColumnGetter], Column]
    uses_cell_target: bool = False
    sentinel: float = -0.01
    daily_only: bool = False
    flagged: bool = True

    def value(self, col: ColumnGetter = F.col) -> Column:
        """The KPI from (summed) columns named like the measures."""
        return self.formula(col)

    @property
    def summed(self) -> tuple[str, ...]:
        """Columns that are summed when rows are re-aggregated."""
        return self.measures + (("tgt_cs",) if self.uses_cell_target else ())

    @property
    def has_own_column(self) -> bool:
        """False when the KPI is itself a measure column (stock)."""
        return self.name not in self.measures

    def frame_value_columns(self) -> list[str]:
        cols = list(self.summed)
        if self.has_own_column:
            cols.append(self.name)
        return cols


SCCF = Kpi("sccf", "fill", ("ord_qty", "inv_qty"),
           lambda c: safe_ratio(c("inv_qty"), c("ord_qty")))
QMIX = Kpi("qmix", "replenishment", ("proposed_qty", "norm_qty"),
           lambda c: complement_ratio(c("proposed_qty"), c("norm_qty")))
ACH = Kpi("ach", "fill", ("inv_qty",),
          lambda c: safe_ratio(c("inv_qty"), c("tgt_cs")), uses_cell_target=True)
STOCK = Kpi("stock", "replenishment", ("stock",), lambda c: c("stock"),
            sentinel=-1.0, daily_only=True, flagged=False)

KPIS = {k.name: k for k in (SCCF, QMIX, ACH, STOCK)}

# Display value of an undefined cell in wide outputs.
FILL_SENTINEL = -0.01
STOCK_SENTINEL = -1.0


def fill_measures(facts: DataFrame, measures: Sequence[str], value: float | None) -> DataFrame:
    """Replace missing measures by ``value`` before summing (the sheets' blank-as-value rule)."""
    if value is None:
        return facts
    out = facts
    for m in measures:
        dtype = dict(facts.dtypes)[m]
        out = out.withColumn(m, F.coalesce(F.col(m), F.lit(value).cast(dtype)))
    return out


def cell_sums(facts: DataFrame, measures: Sequence[str], by: Sequence[str],
              count_col: str | None = None) -> DataFrame:
    """Sum measures per group (null when all are null); optionally count lines.

    A plain hash aggregate: Spark combines rows map-side before the shuffle,
    so a key holding a large part of the lines costs one row per task.
    """
    aggs = [F.sum(m).alias(m) for m in measures]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return facts.groupBy(*by).agg(*aggs)


def kpi_by(df: DataFrame, kpi: Kpi, by: Sequence[str]) -> DataFrame:
    """The KPI at any grain: a ratio of sums, never a mean of ratios."""
    sums = cell_sums(df, kpi.summed, by)
    return sums.withColumn(kpi.name, kpi.value()) if kpi.has_own_column else sums
