"""What each region sent: fill rates by sender, missing sheets, and what resent sheets changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplygrid.functions import as_date, region_from_file_name, safe_ratio
from supplygrid.operators.periods import month_days
from supplygrid.operators.repeats import line_counts, line_keys, repeated_sheets, sheet_classes
from supplygrid.plans.context import materialize, resolve_as_of
from supplygrid.sources.facts import load_fulfilment, load_replenishment
from supplygrid.sources.joins import join_attachments
from supplygrid.sources.mail import fill_candidates, select_fulfilment
from supplygrid.sources.tables import Tables


def fill_rate_by_sender(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Sheets, quantities and case-fill rate for each region code; sheets without one form a row.

    Sheets and their line sums meet in one grouping, so regions without lines keep their row.
    """
    tables = Tables(spark, tables_dir)
    bounds = [as_date(d) if d is not None else None for d in (start, end)]
    sheets = select_fulfilment(tables.mail, *bounds).select("attachment_id", region_from_file_name("file_name").alias("region"))
    sums = join_attachments(tables.fill_lines, sheets).groupBy("region").agg(F.sum("cs").alias("ord"), F.sum("cs_1").alias("inv"))
    both = sums.withColumn("n", F.lit(0)).unionByName(sheets.groupBy("region").agg(F.count("*").alias("n")), allowMissingColumns=True)
    total = both.groupBy("region").agg(
        F.sum("n").alias("n_sheets"), F.sum("ord").cast("decimal(28,2)").alias("ord_qty"), F.sum("inv").cast("decimal(28,2)").alias("inv_qty"))
    return total.withColumn("sccf", safe_ratio("inv_qty", "ord_qty"))


def missing_fill_sheets(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Days of the month to as_of for which a region has no fill sheet, with its latest earlier day.

    Sheet days and the calendar of each region are sorted together, so every gap sees the last sheet
    before it; a region has one row a day at most.
    """
    tables = Tables(spark, tables_dir)
    sheets = select_fulfilment(tables.mail).select(
        region_from_file_name("file_name").alias("region"), F.col("file_day").alias("day")).where("region is not null")
    wanted = sheets.select("region").distinct().select("region", F.explode(month_days(resolve_as_of(tables, as_of))).alias("day"))
    days = (sheets.withColumns({"sent": F.lit(True), "due": F.lit(False)})
            .union(wanted.withColumns({"sent": F.lit(False), "due": F.lit(True)}))
            .groupBy("region", "day").agg(F.max("sent").alias("sent"), F.max("due").alias("due")))
    earlier = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("last_day", F.max(F.when(F.col("sent"), F.col("day"))).over(earlier))
            .where("due and not sent").select("region", "day", "last_day"))


def late_sheet_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's fill rate from the first copies of its sheets and from the final ones.

    Lines are read once, each marked with the version of history that its copy belongs to.
    """
    tables = Tables(spark, tables_dir)
    copy = F.struct("sent_at", "attachment_id")
    names = (fill_candidates(tables.mail).where("file_day is not null")
             .groupBy(F.trunc("file_day", "month").alias("month"), "file_name")
             .agg(F.min(copy)["attachment_id"].alias("first"), F.max(copy)["attachment_id"].alias("final"), F.count("*").alias("copies")))
    copies = names.select("month", F.explode(F.array_distinct(F.array("first", "final"))).alias("attachment_id"), "first", "final")
    marked = copies.select("attachment_id", "month", (F.col("attachment_id") == F.col("first")).alias("first"),
                           (F.col("attachment_id") == F.col("final")).alias("final"))
    sums = join_attachments(tables.fill_lines, marked).groupBy("month").agg(*[
        F.sum(F.when(F.col(version), F.col(measure))).alias(f"{version}_{measure}")
        for version in ("first", "final") for measure in ("cs", "cs_1")])
    return (names.groupBy("month").agg(F.count("*").alias("n_sheets"), F.count_if(F.col("copies") > 1).alias("n_resent"))
            .join(sums, "month", "left")
            .select("month", "n_sheets", "n_resent", safe_ratio("first_cs_1", "first_cs").alias("sccf_first"),
                    safe_ratio("final_cs_1", "final_cs").alias("sccf_final"))
            .withColumn("change", F.col("sccf_final") - F.col("sccf_first")))


def double_counted_sheets(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Loaded sheets of which an earlier sheet of the feed holds ``min_share`` or more, so reports count lines twice.

    Such sheets were mailed again under another name or on another day; copies under the same name
    are replaced when sheets are chosen.
    """
    tables = Tables(spark, tables_dir)
    sent = tables.mail.groupBy(F.col("attachment_id").alias("sheet")).agg(F.min("sent_at").alias("sent_at"))

    def repeats(feed: str, lines: DataFrame, qty: str) -> DataFrame:
        classes = materialize(sheet_classes(line_keys(lines, "attachment_id", qty), sent))
        found = repeated_sheets(line_counts(lines, "attachment_id", qty), classes, min_share)
        return found.select(F.lit(feed).alias("feed"), F.col("sheet").alias("attachment_id"), F.col("repeats").alias("repeats_id"),
                            "n_lines", "n_shared", F.col("qty").cast("decimal(28,2)").alias("extra_qty"))

    return repeats("fill", load_fulfilment(tables), "ord_qty").union(repeats("replenishment", load_replenishment(tables), "stock"))
