"""Supply questions that need both feeds or several months: lost sales, stock cover, transfers, drivers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplygrid.functions import as_date, is_blank, month_end, month_start, safe_ratio, strip_spaces
from supplygrid.operators.kpi import SCCF, cell_sums
from supplygrid.operators.targets import cell_targets
from supplygrid.plans.context import OUTLOOK_DAY, materialize, resolve_as_of
from supplygrid.plans.frames import rpl_facts
from supplygrid.sources.facts import load_fulfilment, load_replenishment, load_targets
from supplygrid.sources.mail import select_fulfilment
from supplygrid.sources.tables import Tables

QTY = "decimal(28,2)"
CELL = ["basepack", "town"]


def lost_sales_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfilled orders per day, product and town, their value, and whether the stock would have covered them.

    Each feed is summed to one row per day and cell before they meet, and targets to one per month and
    product, so no side repeats the rows of another.
    """
    tables = Tables(spark, tables_dir)
    keyed = F.col("basepack").isNotNull() & F.col("town").isNotNull()
    keys = ["day", *CELL]
    unfilled = (cell_sums(load_fulfilment(tables).where(keyed), SCCF.measures, keys).where("inv_qty < ord_qty")
                .select(*keys, F.trunc("day", "month").alias("target_month"), (F.col("ord_qty") - F.col("inv_qty")).cast(QTY).alias("unfilled")))
    stock = cell_sums(load_replenishment(tables).where(keyed), ["stock"], keys)
    values = (load_targets(tables).where("tgt_cr is not null and tgt_cs is not null and basepack is not null")
              .groupBy("target_month", "basepack").agg(safe_ratio(F.sum("tgt_cr"), F.sum("tgt_cs")).alias("per_case")))
    cause = (F.when(F.col("stock").isNull(), "unknown").when(F.col("stock") >= F.col("unfilled"), "in_stock").otherwise("short"))
    return unfilled.join(stock, keys, "left").join(values, ["target_month", "basepack"], "left").select(
        *keys, "unfilled", F.col("stock").cast(QTY).alias("stock"), cause.alias("cause"),
        (F.col("unfilled").cast("double") * F.col("per_case")).alias("lost_cr"))


def stock_cover_days(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Days that each cell's stock lasts: its latest known stock over its average daily norm of the month.

    Stock is a daily snapshot, so it is read on one day and never summed over days.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    daily = cell_sums(rpl_facts(tables, month_start(as_of), as_of), ["stock", "norm_qty"], ["day", *CELL])
    cells = daily.groupBy(*CELL).agg(
        F.max(F.when(F.col("stock").isNotNull(), F.struct("day", "stock"))).alias("last"),
        safe_ratio(F.sum("norm_qty"), F.count("norm_qty")).alias("norm_per_day"))
    return cells.select(*CELL, F.col("last.day").alias("stock_day"), F.col("last.stock").cast(QTY).alias("stock"), "norm_per_day",
                        safe_ratio("last.stock", "norm_per_day").alias("cover_days"))


def stock_transfer_plan(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Transfers that bring spare stock of each product to towns below their norm.

    Spare stock of all towns laid end to end, and the needs beside it, are cut wherever either changes
    town; each piece goes from the town on one side to the town on the other.  So no town gives or
    gets more than it can, and a product has fewer transfers than towns.  A product's towns are sorted
    together, one row each.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    lines = rpl_facts(tables, month_start(as_of), as_of).where(
        F.col("stock").isNotNull() & F.col("norm_qty").isNotNull() & ~is_blank("basepack") & ~is_blank("town"))
    daily = (lines.groupBy(strip_spaces("basepack").alias("basepack"), strip_spaces("town").alias("town"), "day")
             .agg(F.sum("stock").alias("stock"), F.sum("norm_qty").alias("norm")))
    latest = daily.groupBy(*CELL).agg(F.max_by(F.col("stock") - F.col("norm"), "day").cast(QTY).alias("over"))
    side = Window.partitionBy("basepack", F.col("over") > 0).orderBy("town")
    ends = latest.where("over <> 0").select(
        "*", F.sum(F.abs("over")).over(side).cast(QTY).alias("end"), F.struct("town", F.abs("over").alias("qty")).alias("member"))
    along = Window.partitionBy("basepack").orderBy("end", F.col("over") > 0)
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    pieces = ends.select(
        "basepack", (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).cast(QTY).alias("qty"),
        F.first(F.when(F.col("over") > 0, F.col("member")), ignorenulls=True).over(onward).alias("giver"),
        F.first(F.when(F.col("over") < 0, F.col("member")), ignorenulls=True).over(onward).alias("taker"))
    return pieces.where("qty > 0 and giver is not null and taker is not null").select(
        "basepack", F.col("giver.town").alias("from_town"), F.col("taker.town").alias("to_town"), "qty",
        F.col("giver.qty").cast(QTY).alias("from_spare"), F.col("taker.qty").cast(QTY).alias("to_need"))


def fill_rate_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each cell added to the change of the national fill rate since the month before.

    ``mix_effect`` is due to the cell's weight in all orders, ``rate_effect`` to its own fill rate.  Every
    cell's month counts once as the present and once as the next month's past, so months and their
    predecessors meet in one grouping.
    """
    month = F.trunc("day", "month").alias("month")
    cells = load_fulfilment(Tables(spark, tables_dir)).groupBy(month, *CELL).agg(*[
        F.coalesce(F.sum(m), F.lit(0)).cast("double").alias(name) for m, name in (("ord_qty", "o"), ("inv_qty", "i"))])

    def beside(rows: DataFrame, keys: list[str]) -> DataFrame:
        zero = F.lit(0.0)
        now = F.struct("month", F.col("o").alias("o1"), F.col("i").alias("i1"), zero.alias("o0"), zero.alias("i0"))
        past = F.struct(F.add_months("month", 1).alias("month"), zero.alias("o1"), zero.alias("i1"), F.col("o").alias("o0"), F.col("i").alias("i0"))
        return (rows.select(*keys, F.inline(F.array(now, past))).groupBy("month", *keys)
                .agg(*[F.sum(c).alias(c) for c in ("o1", "i1", "o0", "i0")]))

    totals = beside(cells.groupBy("month").agg(F.sum("o").alias("o"), F.sum("i").alias("i")), []).where("o0 <> 0 and o1 <> 0").select(
        "month", F.col("o1").alias("all1"), F.col("o0").alias("all0"), (F.col("i0") / F.col("o0")).alias("rate"))
    change = F.expr("(i1 - rate * o1) / all1 - (i0 - rate * o0) / all0")
    mix = F.expr("if(o0 = 0, 0D, (o1 / all1 - o0 / all0) * (try_divide(i0, o0) - rate))")
    return (beside(cells, CELL).join(totals, "month").select("month", *CELL, change.alias("change"), mix.alias("mix_effect"))
            .withColumn("rate_effect", F.col("change") - F.col("mix_effect")))


HISTORY_DAYS = 40  # days of the current month that a cell's history weighs as much as


def month_end_outlook(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Invoiced cases to expect by the end of as_of's month for every cell with a target, from mail up to as_of.

    What is missing is a daily rate times the days not covered yet.  The rate is the cell's own of this
    month, drawn towards that of its history at this month's national pace, since few days say
    little about a small cell.  Days are covered as far as their usual number of sheets has come, so
    sheets that are late count as still to come.
    """
    end = as_date(as_of) if as_of is not None else OUTLOOK_DAY
    first, last = month_start(end), month_end(end)
    tables = Tables(spark, tables_dir, sent_before=dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))
    now, past = F.col("day").between(F.lit(first), F.lit(end)), F.col("day") < F.lit(first)

    sheets = select_fulfilment(tables.mail).withColumnRenamed("file_day", "day")
    sent, usual, start = sheets.agg(F.count_if(now), F.count_if(past), F.min("day")).first()
    days_before = (first - start).days if usual else 0
    covered = min(sent * days_before / usual, last.day) if usual else end.day

    facts = load_fulfilment(tables).groupBy(*CELL).agg(
        F.sum(F.when(now, F.col("inv_qty"))).alias("inv"), F.sum(F.when(past, F.col("inv_qty"))).alias("before"))
    facts = materialize(facts)
    pace = safe_ratio(F.sum("inv"), F.sum("before"))  # this month's cases for each one of the history
    pace = F.coalesce(facts.agg(pace).scalar(), F.lit(0.0))
    own, history = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("inv", "before"))
    # History at this month's pace is what an average month to date would hold, over the days covered.
    rate = (own + HISTORY_DAYS * history * pace / max(covered, 1)) / (covered + HISTORY_DAYS)
    targets = cell_targets(load_targets(tables, first))
    return targets.join(facts, CELL, "left").select(
        *CELL, F.col("tgt_cs").cast(QTY).alias("tgt_cs"), F.coalesce("inv", F.lit(0)).cast(QTY).alias("inv_to_date"),
        (own + rate * (last.day - covered)).alias("expected_inv"))
