"""Loading, validating and auditing the mailed sheets, as jobs over a folder of tables.

Load jobs write their facts to tables partitioned by ``day`` (and the
unusable lines to a quarantine table) under an output folder -- by default
a fresh folder under the session's checkpoint root -- and return the facts
read back from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.functions import as_date, month_end, normalize_key, strip_spaces, ten_day_period
from supplygrid.operators import targets as tgt
from supplygrid.operators.kpi import SCCF, cell_sums
from supplygrid.plans.context import resolve_month, work_path
from supplygrid.sources import facts as src
from supplygrid.sources import mail
from supplygrid.sources.joins import join_attachments
from supplygrid.sources.tables import Tables


def _dates(start, end):
    return (as_date(start) if start is not None else None, as_date(end) if end is not None else None)


# ---------------------------------------------------------------- attachment choice

def select_replenishment_attachments(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Replenishment sheets to load: sent in [start, end], latest copy per stored name."""
    a, b = _dates(start, end)
    return mail.select_replenishment(Tables(spark, tables_dir).mail, a, b).select(
        "attachment_id", "sent_day", "stored_name")


def select_fulfilment_attachments(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Fill sheets to load: file-name date in [start, end], latest copy per file name."""
    a, b = _dates(start, end)
    return mail.select_fulfilment(Tables(spark, tables_dir).mail, a, b)


def skipped_fill_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-report attachments left out: no date in the name, or superseded by a later copy."""
    return mail.skipped_fulfilment(Tables(spark, tables_dir).mail)


# ---------------------------------------------------------------- loads

def write_by_day(df: DataFrame, path: str) -> DataFrame:
    """Write a fact table partitioned by day to a new folder and read it back with its own schema."""
    schema = df.schema
    df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)


def load_replenishment(spark: SparkSession, tables_dir: str, start=None, end=None,
                       out: str | None = None) -> DataFrame:
    """Replenishment facts of sheets sent in [start, end], stored by day; undated lines quarantined.

    One pass over the sheet lines: every counted line is written once to
    ``<out>/lines`` partitioned by ``day``; lines whose date does not parse
    land in the null-``day`` partition with their raw text, which is then
    copied to the ``<out>/quarantine`` table.  The facts are the other
    partitions, read back with a partition filter.  ``out`` must not hold an earlier load.
    """
    a, b = _dates(start, end)
    tables = Tables(spark, tables_dir)
    out = out or work_path(spark, "replenishment")
    lines = src.replenishment_lines(tables, a, b).select(
        *src.RPL_FACT_COLUMNS, F.when(F.col("day").isNull(), F.col("raw_date")).alias("raw_date"))
    stored = write_by_day(lines, f"{out}/lines")
    (stored.where(F.col("day").isNull()).select("attachment_id", "raw_date")
     .write.parquet(f"{out}/quarantine"))
    return stored.where(F.col("day").isNotNull()).select(*src.RPL_FACT_COLUMNS)


def load_fulfilment(spark: SparkSession, tables_dir: str, start=None, end=None,
                    out: str | None = None) -> DataFrame:
    """Fill facts of sheets dated (by file name) in [start, end], stored by day in ``out``, which must not hold an earlier load."""
    a, b = _dates(start, end)
    out = out or work_path(spark, "fulfilment")
    return write_by_day(src.load_fulfilment(Tables(spark, tables_dir), a, b), f"{out}/facts")


def load_targets(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """Targets of one month (default: the report month) with upper-cased keys, repeated rows kept."""
    tables = Tables(spark, tables_dir)
    return src.load_targets(tables, resolve_month(tables, month)).select(*src.TARGET_FACT_COLUMNS)


def quarantine_replenishment_lines(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Counted replenishment lines that cannot be used: date, key, measure or negative."""
    a, b = _dates(start, end)
    return src.quarantine_replenishment(Tables(spark, tables_dir), a, b)


def quarantine_fulfilment_lines(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Chosen fill lines with a null key, a missing or negative measure, or invoiced above ordered."""
    a, b = _dates(start, end)
    return src.quarantine_fulfilment(Tables(spark, tables_dir), a, b)


# ---------------------------------------------------------------- basic rollups

def daily_fill_cell_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered and invoiced sums and line counts per (day, basepack, town), whole history."""
    facts = src.load_fulfilment(Tables(spark, tables_dir))
    g = cell_sums(facts, SCCF.measures, ["day", "basepack", "town"], count_col="n_lines")
    return g.select("day", "basepack", "town",
                    F.col("ord_qty").cast("decimal(28,2)").alias("ord_qty"),
                    F.col("inv_qty").cast("decimal(28,2)").alias("inv_qty"),
                    F.col("n_lines").cast("bigint").alias("n_lines"))


def ten_day_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fill fact day with its ten-day period and line count."""
    facts = src.load_fulfilment(Tables(spark, tables_dir))
    g = facts.groupBy("day").agg(F.count(F.lit(1)).alias("n_lines"))
    return g.select("day", ten_day_period("day").alias("tdp"),
                    F.concat(F.date_format("day", "yyyy-MM"), F.lit("-TDP"),
                             ten_day_period("day").cast("string")).alias("label"),
                    "n_lines")


def target_rollups(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """Target sums per basepack, per town, per cell and in total, for one month."""
    return tgt.target_rollups(load_targets(spark, tables_dir, month))


def category_map(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """Distinct product-category pairs of a month's targets, with the product's category count."""
    return tgt.category_map(load_targets(spark, tables_dir, month)).select(
        "basepack", "category", "n_categories")


def contribution_share(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """Each product's and town's share of the month's total target value."""
    return tgt.contribution_share(load_targets(spark, tables_dir, month))


# ---------------------------------------------------------------- audits

def repeated_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet (chosen or not): line count and how many lines repeat an earlier identical line.

    Identical lines are counted with a grouped count over all columns (nulls
    equal), which combines map-side; no per-sheet collection of lines.
    """
    tables = Tables(spark, tables_dir)

    def audit(lines: DataFrame, feed: str) -> DataFrame:
        per_line = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
        return per_line.groupBy("attachment_id").agg(
            F.sum("_n").cast("bigint").alias("n_lines"),
            (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("n_repeats")).select(
            "attachment_id", F.lit(feed).alias("feed"), "n_lines", "n_repeats")

    return audit(tables.rpl_lines, "replenishment").unionByName(audit(tables.fill_lines, "fill"))


def _key_values(tables: Tables) -> DataFrame:
    """Every non-null town and basepack of both fact feeds and all target months."""
    rpl = src.load_replenishment(tables).select("town", "basepack")
    fill = src.load_fulfilment(tables).select("town", "basepack")
    targets = src.load_targets(tables).select("town", "basepack")
    rows = rpl.unionByName(fill).unionByName(targets)
    return rows.select(F.explode(F.array(
        F.struct(F.lit("town").alias("axis"), F.col("town").alias("value")),
        F.struct(F.lit("basepack").alias("axis"), F.col("basepack").alias("value")))).alias("k")
    ).select("k.axis", "k.value").where(F.col("value").isNotNull())


def key_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only by surrounding white space, with their variant and row counts."""
    values = _key_values(Tables(spark, tables_dir))
    per_value = values.groupBy("axis", "value").agg(F.count(F.lit(1)).alias("_n"))
    g = per_value.groupBy("axis", strip_spaces("value").alias("trimmed")).agg(
        F.count(F.lit(1)).cast("int").alias("n_variants"), F.sum("_n").cast("bigint").alias("n_rows"))
    return g.where(F.col("n_variants") >= 2)


def unmatched_keys(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """Towns and products present in some but not all of: targets, fill facts, replenishment facts."""
    tables = Tables(spark, tables_dir)
    m = resolve_month(tables, month)
    last = month_end(m)

    def members(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.explode(F.array(
            F.struct(F.lit("town").alias("axis"), F.col("town").alias("member")),
            F.struct(F.lit("basepack").alias("axis"), F.col("basepack").alias("member")))).alias("k")
        ).select("k.axis", "k.member").where(F.col("member").isNotNull()).distinct().withColumn(source, F.lit(True))

    in_day = F.col("day").between(F.lit(m), F.lit(last))
    t = members(src.load_targets(tables, m), "in_targets")
    f = members(src.load_fulfilment(tables, m, last).where(in_day), "in_fill")
    r = members(src.load_replenishment(tables).where(in_day), "in_rpl")
    allm = t.join(f, ["axis", "member"], "full").join(r, ["axis", "member"], "full")
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ["in_targets", "in_fill", "in_rpl"]]
    out = allm.select("axis", "member", *flags)
    return out.where(~(F.col("in_targets") & F.col("in_fill") & F.col("in_rpl")))


def replenishment_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (report day, days between report day and sent day)."""
    facts = src.load_replenishment(Tables(spark, tables_dir), with_sent_day=True)
    lag = F.datediff("sent_day", "day").cast("int").alias("lag_days")
    return facts.groupBy("day", lag).agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))


def resent_sheet_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose invoiced sum differs between the first and the chosen copy of a resent fill sheet."""
    tables = Tables(spark, tables_dir)
    cands = mail.fill_candidates(tables.mail).where(F.col("file_day").isNotNull())
    order = F.struct("sent_at", "attachment_id")
    firsts = cands.groupBy("file_name").agg(
        F.min(order).alias("_first"), F.max(order).alias("_last"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") >= 2)
    copies = firsts.select("file_name", F.col("_first.attachment_id").alias("first_id"),
                           F.col("_last.attachment_id").alias("last_id"))
    resent = copies.select(F.explode(F.array("first_id", "last_id")).alias("attachment_id"))
    lines = join_attachments(tables.fill_lines, resent).select("attachment_id", normalize_key("pack_size").alias("basepack"),
                                     normalize_key("local_sales_region_4").alias("town"), "cs_1")
    per_copy = lines.groupBy("attachment_id", "basepack", "town").agg(F.sum("cs_1").alias("inv"))
    first = copies.join(per_copy.withColumnRenamed("attachment_id", "first_id"), "first_id").select(
        "file_name", "basepack", "town", F.col("inv").alias("first_inv"))
    last = copies.join(per_copy.withColumnRenamed("attachment_id", "last_id"), "last_id").select(
        "file_name", "basepack", "town", F.col("inv").alias("last_inv"))
    cond = ((first["file_name"] == last["file_name"]) & first["basepack"].eqNullSafe(last["basepack"])
            & first["town"].eqNullSafe(last["town"]))
    both = first.alias("f").join(last.alias("l"), cond, "full")
    out = both.select(
        F.coalesce(F.col("f.file_name"), F.col("l.file_name")).alias("file_name"),
        F.when(F.col("f.file_name").isNotNull(), F.col("f.basepack")).otherwise(F.col("l.basepack")).alias("basepack"),
        F.when(F.col("f.file_name").isNotNull(), F.col("f.town")).otherwise(F.col("l.town")).alias("town"),
        F.col("f.first_inv").cast("decimal(28,2)").alias("first_inv"),
        F.col("l.last_inv").cast("decimal(28,2)").alias("last_inv"))
    return out.where(~F.col("first_inv").eqNullSafe(F.col("last_inv")))

