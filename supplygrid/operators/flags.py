"""Month benchmarks and the below-benchmark flag.

The benchmark of a KPI is its value over all facts loaded for the month.
A cell (or trend row) is flagged when ``floor <= KPI <= benchmark``: zero
and undefined values are not flagged.  For sales achievement the benchmark
divides by the targets of every cell of the month, sold or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplygrid.operators.kpi import Kpi

FLAG_FLOOR = 0.001


def benchmark_row(facts: DataFrame, kpi: Kpi, targets: DataFrame | None = None) -> DataFrame:
    """One row ``(kpi, benchmark)`` over all given facts."""
    sums = facts.agg(*[F.sum(m).alias(m) for m in kpi.measures])
    if kpi.uses_cell_target:
        if targets is None:
            raise ValueError(f"{kpi.name} benchmark needs the month's targets")
        sums = sums.withColumn("tgt_cs", targets.agg(F.sum("tgt_cs")).scalar())
    return sums.select(F.lit(kpi.name).alias("kpi"), kpi.value().cast("double").alias("benchmark"))


def below_benchmark(value: Column, benchmark: Column, floor: float = FLAG_FLOOR) -> Column:
    """True when floor <= value <= benchmark; false when either is null."""
    return F.coalesce(value.between(F.lit(floor), benchmark), F.lit(False))


def flag_below(df: DataFrame, kpi: Kpi, benchmark: DataFrame, floor: float = FLAG_FLOOR) -> DataFrame:
    """Add ``below`` to rows carrying the KPI column, against a one-row benchmark table."""
    bench = benchmark.select("benchmark").scalar()
    return df.withColumn("below", below_benchmark(F.col(kpi.name), bench, floor))


def with_sentinel(value: Column, sentinel: float) -> Column:
    """The value for display: the sheet sentinel where it is undefined."""
    return F.coalesce(value.cast("double"), F.lit(float(sentinel)))
