"""Wide (pivoted) views of frames and trends, for sheets and dashboards.

Long form is the stored form; these views pivot it on request.  The pivot
value lists are passed explicitly: they are the towns (in contribution
order) or the trend days, both dimension-sized, so collecting them to the
driver is bounded by the number of towns or days, never by volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplygrid.operators.kpi import Kpi
from supplygrid.operators.margins import basepack_margins, town_margins


def ordered_towns(town_margin_rows: DataFrame) -> list[str]:
    """Town names in contribution order (by position)."""
    return [r["town"] for r in town_margin_rows.orderBy("position").select("town").collect()]


def pivot_matrix(frame: DataFrame, kpi: Kpi, towns: list[str]) -> DataFrame:
    """Basepack rows x one KPI column per town; absent cells read the sentinel."""
    g = frame.groupBy("basepack").pivot("town", towns).agg(F.avg(F.col(kpi.name).cast("double")))
    return g.select("basepack", *[F.coalesce(F.col(f"`{t}`"), F.lit(kpi.sentinel)).alias(t) for t in towns])


def pivot_trend(trend: DataFrame, kpi: Kpi) -> DataFrame:
    """Town and basepack rows x one KPI column per trend day that has data."""
    days = [r["d"] for r in trend.select(F.date_format("day", "yyyy-MM-dd").alias("d"))
            .distinct().orderBy("d").collect()]
    g = (trend.withColumn("d", F.date_format("day", "yyyy-MM-dd"))
         .groupBy("town", "basepack").pivot("d", days).agg(F.first(F.col(kpi.name).cast("double"))))
    return g.select("town", "basepack",
                    *[F.coalesce(F.col(f"`{d}`"), F.lit(kpi.sentinel)).alias(d) for d in days])


def margin_header(town_margin_rows: DataFrame, kpi: Kpi, towns: list[str]) -> DataFrame:
    """Three rows (cum_share, share, KPI) x one column per town in contribution order."""
    long = town_margin_rows.select(
        "town",
        F.col("cum_share").cast("double").alias("cum_share"),
        F.col("share").cast("double").alias("share"),
        F.col(kpi.name).cast("double").alias(kpi.name))
    melted = long.unpivot("town", ["cum_share", "share", kpi.name], "measure", "value")
    order = {"cum_share": 1, "share": 2, kpi.name: 3}
    g = melted.groupBy("measure").pivot("town", towns).agg(F.first("value"))
    line = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])[F.col("measure")]
    return g.select(line.alias("line"), "measure", *[F.col(f"`{t}`").alias(t) for t in towns])


def matrix_report(frame: DataFrame, kpi: Kpi) -> DataFrame:
    """Basepack margins followed by one KPI column per town in contribution order.

    ``frame`` holds one period.  Margin rows are joined on the basepack key,
    not pasted by position.
    """
    tm = town_margins(frame, kpi)
    towns = ordered_towns(tm)
    bm = basepack_margins(frame, kpi).select(
        "category", "basepack", "position", "share", "cum_share",
        F.col(kpi.name).cast("double").alias(f"{kpi.name}_all_towns"))
    wide = pivot_matrix(frame, kpi, towns)
    return bm.join(wide, "basepack", "left").select(
        "position", "category", "basepack", "share", "cum_share", f"{kpi.name}_all_towns",
        *[F.col(f"`{t}`") for t in towns])
