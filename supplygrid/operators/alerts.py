"""Shortfall streaks and alerts on a daily trend.

A streak is a trend key (basepack, town; 'overall' rows included) whose KPI
stayed strictly below a threshold on each of the last N calendar days up to
the latest trend day L.  Because trend rows are unique per (day, key), that
is simply "N qualifying rows in [L - N + 1, L]": a filter plus a grouped
count, with L as a scalar subquery -- no self-join, no sort of the facts.
The alert keeps, per town, the k most valuable products (by summed target
value) with a current streak.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplygrid.functions import OVERALL
from supplygrid.operators.margins import SPECIAL_CHANNELS
from supplygrid.operators.targets import cell_targets

# The alert also drops this second spelling of the export channel.
ALERT_EXCLUDED = SPECIAL_CHANNELS + ("DUTY FREE & EXPORTS",)


def below_threshold(trend: DataFrame, value_col: str, threshold: float, town: str | None = None) -> DataFrame:
    """Trend rows with the KPI strictly below ``threshold`` (null never passes)."""
    out = trend.where(F.col(value_col) < F.lit(threshold))
    if town is not None:
        out = out.where(F.col("town") == F.lit(town))
    return out


def next_dates(bad: DataFrame, n: int = 4) -> DataFrame:
    """For each row, the next 1..n days of the same (basepack, town) key, in day order.

    Each key holds at most one row per day of the trend's month, so the
    window partitions are bounded by the calendar.
    """
    w = Window.partitionBy("basepack", "town").orderBy("day")
    return bad.select("basepack", "town", "day",
                      *[F.lead("day", i).over(w).alias(f"next_{i}") for i in range(1, n + 1)])


def trailing_streak(trend: DataFrame, value_col: str, threshold: float = 0.90, days: int = 5) -> DataFrame:
    """Keys below ``threshold`` on every one of the last ``days`` calendar days up to the latest trend day."""
    latest = trend.select(F.max("day")).scalar()
    window_start = F.date_sub(latest, days - 1)
    hits = (trend.where(F.col("day").between(window_start, latest) & (F.col(value_col) < F.lit(threshold)))
            .groupBy("basepack", "town").agg(F.count(F.lit(1)).alias("_n")))
    return hits.where(F.col("_n") == days).select("basepack", "town", latest.alias("run_end"))


def streak_alerts(streaks: DataFrame, targets: DataFrame, k: int = 5, town: str | None = None,
                  excluded: Sequence[str] = ALERT_EXCLUDED) -> DataFrame:
    """Per town, the k streak products with the largest summed target value.

    Rows are ranked by ``tgt_cr`` descending (null last), then basepack; a
    repeated target row adds to the sum and never repeats a product.  The
    top-k runs as a per-town window limit, computed before the final shuffle.
    """
    cand = streaks.where(F.col("town").isNotNull() & (F.col("town") != F.lit(OVERALL))
                         & (F.col("basepack") != F.lit(OVERALL)))
    if excluded:
        cand = cand.where(~F.col("town").isin(list(excluded)))
    if town is not None:
        cand = cand.where(F.col("town") == F.lit(town))
    valued = cand.join(cell_targets(targets, ("tgt_cr",)), ["basepack", "town"], "inner")
    w = Window.partitionBy("town").orderBy(F.col("tgt_cr").desc_nulls_last(), F.col("basepack").asc())
    return (valued.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("town", "rank", "basepack", F.col("tgt_cr").cast("decimal(38,10)").alias("tgt_cr")))


def alert_messages(alerts: DataFrame, threshold: float = 0.90, days: int = 5,
                   kpi_text: str = "case fill") -> DataFrame:
    """One message per town listing its alert products in rank order."""
    pct = f"{round(threshold * 100):d}%"
    g = alerts.groupBy("town").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.array_sort(F.collect_list(F.struct("rank", "basepack"))).alias("_items"))
    listed = F.array_join(F.transform(F.col("_items"), lambda x: x["basepack"]), "; ")
    msg = F.concat(F.lit("Town "), F.col("town"), F.lit(": "), F.col("n").cast("string"),
                   F.lit(f" pack(s) below {pct} {kpi_text} on each of the last {days} days: "),
                   listed, F.lit("."))
    return g.select("town", "n", msg.alias("message"))


def enrich_alerts(streaks: DataFrame, targets: DataFrame) -> DataFrame:
    """Streak rows joined to the raw target rows, one output row per matching target row."""
    return (streaks.select("basepack", "town")
            .join(targets.select("basepack", "town", "category", "tgt_cr"), ["basepack", "town"], "inner")
            .select("basepack", "town", "category", "tgt_cr"))
