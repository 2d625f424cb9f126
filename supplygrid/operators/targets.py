"""Monthly target rollups and contribution shares.

Targets are one row per town x product (category, case target ``tgt_cs``,
value target ``tgt_cr``).  They grow with the number of towns and products,
not with sales volume, so every table here is dimension-sized.  Shares of
the total value target ("contribution") rank products and towns in every
report.  Null keys never match a fact row; target rows with a null key only
count in the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplygrid.functions import share


def total_target_value(targets: DataFrame) -> Column:
    """Sum of all non-null tgt_cr as a scalar subquery (null-key rows included)."""
    return targets.agg(F.sum("tgt_cr")).scalar()


def member_rollups(targets: DataFrame, *also_by: str) -> DataFrame:
    """Per-basepack, per-town and per-cell target sums in one grouping-sets aggregation.

    Columns in ``also_by`` keep the groups apart.

    Columns: ``_gid`` (0 cell, 1 basepack, 2 town), basepack, town, tgt_cr,
    tgt_cs, category (smallest of the basepack).  Frames read all three
    levels from this one result, so the targets are scanned and shuffled once
    and Spark reuses the exchange for each consumer.  Null keys are dropped
    here: they only count in the total.
    """
    sets = [[*also_by, *keys] for keys in (["basepack", "town"], ["basepack"], ["town"])]
    g = targets.groupingSets(sets, *also_by, "basepack", "town").agg(
        F.sum("tgt_cr").alias("tgt_cr"), F.sum("tgt_cs").alias("tgt_cs"),
        F.min("category").alias("category"), F.grouping_id().alias("_gid"))
    keyed = ((F.col("_gid") == 0) & F.col("basepack").isNotNull() & F.col("town").isNotNull()) \
        | ((F.col("_gid") == 1) & F.col("basepack").isNotNull()) \
        | ((F.col("_gid") == 2) & F.col("town").isNotNull())
    return g.where(keyed)


def level(rollups: DataFrame, gid: int) -> DataFrame:
    return rollups.where(F.col("_gid") == gid)


def basepack_totals(targets: DataFrame) -> DataFrame:
    return (targets.where(F.col("basepack").isNotNull())
            .groupBy("basepack").agg(F.sum("tgt_cr").alias("bp_tgt_cr")))


def town_totals(targets: DataFrame) -> DataFrame:
    return (targets.where(F.col("town").isNotNull())
            .groupBy("town").agg(F.sum("tgt_cr").alias("town_tgt_cr")))


def cell_targets(targets: DataFrame, measures: tuple[str, ...] = ("tgt_cs",)) -> DataFrame:
    """Targets summed per (basepack, town); repeated target rows both count."""
    return (targets.where(F.col("basepack").isNotNull() & F.col("town").isNotNull())
            .groupBy("basepack", "town").agg(*[F.sum(m).alias(m) for m in measures]))


def category_map(targets: DataFrame) -> DataFrame:
    """Distinct basepack-category pairs with the number of categories of the basepack."""
    keyed = targets.where(F.col("basepack").isNotNull())
    counts = keyed.groupBy("basepack").agg(F.countDistinct("category").cast("int").alias("n_categories"))
    return keyed.select("basepack", "category").distinct().join(counts, "basepack")


def target_rollups(targets: DataFrame) -> DataFrame:
    """Target sums per basepack, per town, per cell and overall, in one pass (grouping sets)."""
    g = (targets.groupingSets([["basepack"], ["town"], ["basepack", "town"], []], "basepack", "town")
         .agg(F.sum("tgt_cs").alias("tgt_cs"), F.sum("tgt_cr").alias("tgt_cr"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("cell"))
             .when(F.col("_gid") == 1, F.lit("basepack"))
             .when(F.col("_gid") == 2, F.lit("town"))
             .otherwise(F.lit("total")))
    return g.select(level.alias("level"), "basepack", "town",
                    F.col("tgt_cs").cast("decimal(28,2)").alias("tgt_cs"),
                    F.col("tgt_cr").cast("decimal(38,10)").alias("tgt_cr"))


def contribution_share(targets: DataFrame) -> DataFrame:
    """Each basepack's and town's share of the total value target."""
    total = total_target_value(targets)
    bp = basepack_totals(targets).select(F.lit("basepack").alias("axis"),
                                         F.col("basepack").alias("member"),
                                         share("bp_tgt_cr", total).alias("share"))
    tw = town_totals(targets).select(F.lit("town").alias("axis"),
                                     F.col("town").alias("member"),
                                     share("town_tgt_cr", total).alias("share"))
    return bp.unionByName(tw)
