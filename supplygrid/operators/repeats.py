"""Sheets that repeat the lines of an earlier one.

Sheets with the same lines form a class, and classes are compared, so any number of copies costs no
more than two.  Lines of one class only can't be shared and are dropped at once, and so are classes that
have too few others to repeat anything.  A class has to share at least one of its rarest lines with what
it repeats: if it shares a half of its lines, it can't miss all of the rarest half and one more.  Only
those lines look for partners, so lines that nearly every sheet has don't bring all sheets together.

A line goes by a 64-bit hash of its values, which keeps the rows that are shuffled small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplygrid.plans.context import materialize
from supplygrid.sources.joins import MAX_BROADCAST_ATTACHMENTS


def line_keys(lines: DataFrame, sheet: str, qty: str) -> DataFrame:
    """(sheet, line, n, qty): each line by its hash, with ``n`` = 1; nulls are values like others."""
    values = [F.col(c) for c in lines.columns if c != sheet]
    return lines.select(F.col(sheet).alias("sheet"), F.xxhash64(*values, *[v.isNull() for v in values]).alias("line"),
                        F.lit(1).cast("long").alias("n"), F.col(qty).alias("qty"))


def line_counts(lines: DataFrame, sheet: str, qty: str) -> DataFrame:
    """(sheet, line, n, qty): how often each sheet holds each distinct line."""
    return line_keys(lines, sheet, qty).groupBy("sheet", "line").agg(F.sum("n").alias("n"), F.max("qty").alias("qty"))


def sheet_classes(lines: DataFrame, sent: DataFrame) -> DataFrame:
    """(sheet, at, class, n_lines, qty): sheets with the same lines have the same class, its first sheet.

    ``lines`` comes from either function above; ``qty`` sums all of a sheet's.  ``sent`` has each
    ``sheet`` and when it was sent (``sent_at``); ``at`` orders sheets.
    """
    def total(*key):
        return F.sum(F.xxhash64(*key, "line").cast("decimal(20,0)") * F.col("n"))

    sheets = lines.groupBy("sheet").agg(F.sum("n").alias("n_lines"), F.sum(F.col("qty") * F.col("n")).alias("qty"),
                                        total().alias("lines"), total(F.lit(1)).alias("check"))
    sheets = sheets.join(sent, "sheet").withColumn("at", F.struct("sent_at", "sheet"))
    first = F.min("at").over(Window.partitionBy("n_lines", "lines", "check"))
    return sheets.select("sheet", "at", first.alias("class"), "n_lines", "qty")


def repeated_sheets(counts: DataFrame, sheets: DataFrame, min_share: float) -> DataFrame:
    """(sheet, repeats, n_lines, n_shared, qty): each sheet of which an earlier one holds ``min_share`` or more.

    ``repeats`` is the earlier sheet that shares most lines, the first of equals; ``qty`` sums the shared
    lines' quantities.  ``counts`` comes from ``line_counts`` and ``sheets``, which is read several times,
    from ``sheet_classes``.
    """
    few = sheets.count() <= MAX_BROADCAST_ATTACHMENTS

    def per_sheet(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df

    firsts = sheets.where("at = class").select("sheet", "class", "n_lines")
    held = materialize(counts.join(per_sheet(firsts.select("sheet")), "sheet", "left_semi")
                       .withColumn("n_classes", F.count("*").over(Window.partitionBy("line"))).where("n_classes > 1"))
    last = sheets.groupBy("class").agg(F.max("at").alias("last"))
    able = (held.groupBy("sheet").agg(F.sum("n").alias("n_held")).join(firsts, "sheet").join(last, "class")
            .where(F.col("n_held") >= F.col("n_lines") * F.lit(min_share)))
    own = materialize(held.join(per_sheet(able), "sheet").drop("sheet"))
    rarest = Window.partitionBy("class").orderBy("n_classes", "line").rowsBetween(Window.unboundedPreceding, -1)
    telling = (own.withColumn("before", F.col("n_lines") - F.col("n_held") + F.coalesce(F.sum("n").over(rarest), F.lit(0)))
               .where(F.col("before") <= F.col("n_lines") - F.ceil(F.col("n_lines") * F.lit(min_share))))
    pairs = (telling.select("class", "line", "last").join(held.select("line", "sheet"), "line")
             .join(per_sheet(firsts.select("sheet", F.col("class").alias("of"))), "sheet")
             .where((F.col("of") < F.col("last")) & (F.col("of") != F.col("class"))).select("class", "of", "sheet").distinct())
    shared = F.least("n", "of_n")
    common = (pairs.join(own.select("class", "line", "n", "qty", "n_lines"), "class")
              .join(held.select("sheet", "line", F.col("n").alias("of_n")), ["sheet", "line"])
              .groupBy("class", "of").agg(F.first("n_lines").alias("least"), F.sum(shared).alias("n_shared"),
                                          F.sum(F.col("qty") * shared).alias("qty")))
    copies = sheets.where("at = class").select("class", F.col("class").alias("of"), F.col("n_lines").alias("least"),
                                               F.col("n_lines").alias("n_shared"), "qty")
    common = common.union(copies).where(F.col("n_shared") >= F.col("least") * F.lit(min_share))
    best = F.min(F.struct((-F.col("n_shared")).alias("less"), "of", "qty"))
    return (sheets.drop("qty").join(common, "class").where(F.col("of") < F.col("at")).groupBy("sheet", "n_lines").agg(best.alias("best"))
            .select("sheet", F.col("best.of.sheet").alias("repeats"), "n_lines", (-F.col("best.less")).alias("n_shared"), "best.qty"))
