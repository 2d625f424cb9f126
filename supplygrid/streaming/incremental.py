"""Incremental fact tables fed by arriving mail.

Each load takes the sheets that were mailed since the last one, reads their lines once and appends
them by ``day``; then it logs the sheets.  Nothing stored is rewritten.  Readers keep the latest
logged copy of each sheet (see ``sources.curated``):

* fill sheets are known by file name: a later copy replaces every line of the earlier one, also
  when it has none itself, and an older copy arriving late is ignored;
* replenishment sheets are known by stored name (sent day + file name); late lines count under
  their own date, and lines with an unparsable date are in the quarantine only.

A load that stops before its log entry leaves nothing that readers see, and the next one takes the
same sheets again.  Loads of one table must not overlap in time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.functions import normalize_key, parse_report_date
from supplygrid.plans.context import materialize, work_path
from supplygrid.sources import curated
from supplygrid.sources import mail as mail_rules
from supplygrid.sources.facts import FILL_FACT_COLUMNS, RPL_FACT_COLUMNS
from supplygrid.sources.joins import join_attachments
from supplygrid.sources.tables import Tables


@dataclass(frozen=True)
class IncrementalFacts:
    """One feed's fact table in a curated folder."""

    spark: SparkSession
    folder: str
    feed: str
    sheets: Callable[[DataFrame], DataFrame]  # mail to (sheet, attachment_id, sent_at, sheet_day)
    lines_of: Callable[[Tables, DataFrame], DataFrame]
    columns: list[str]

    def facts(self) -> DataFrame:
        return curated.read_lines(self.spark, self.folder, self.feed).where("day is not null").select(*self.columns)

    def merge(self, tables: Tables, sent_from: dt.datetime | None = None, sent_to: dt.datetime | None = None) -> None:
        """Load the sheets sent in [sent_from, sent_to), by default all, that are not logged yet."""
        sent = F.col("sent_at").isNotNull()
        if sent_from is not None:
            sent &= F.col("sent_at") >= F.lit(sent_from)
        if sent_to is not None:
            sent &= F.col("sent_at") < F.lit(sent_to)
        logged = curated.read_log(self.spark, self.folder, self.feed).select("attachment_id")
        new = materialize(self.sheets(tables.mail.where(sent)).join(logged, "attachment_id", "left_anti"))
        latest = (new.groupBy("sheet").agg(F.max(F.struct("sent_at", "attachment_id", "sheet_day")).alias("copy"))
                  .select("copy.attachment_id", "copy.sheet_day"))
        load, path = F.lit(uuid.uuid4().hex), f"{self.folder.rstrip('/')}/{self.feed}"
        (self.lines_of(tables, latest).withColumn("load", load).hint("rebalance", "day")
         .write.mode("append").partitionBy("day").parquet(f"{path}/lines"))
        self.log(new.select("sheet", "attachment_id", "sent_at", load.alias("load")), path)

    def log(self, sheets: DataFrame, path: str) -> None:
        """The last step of a load: from here on its lines count."""
        sheets.write.mode("append").parquet(f"{path}/log")


# ---------------------------------------------------------------- the two feeds

def _fill_sheets(mail: DataFrame) -> DataFrame:
    return mail_rules.fill_candidates(mail).where(F.col("file_day").isNotNull()).select(
        F.col("file_name").alias("sheet"), "attachment_id", "sent_at", F.col("file_day").alias("sheet_day"))


def _fill_lines(tables: Tables, chosen: DataFrame) -> DataFrame:
    return join_attachments(tables.fill_lines, chosen).select(
        "attachment_id", F.col("sheet_day").alias("day"),
        normalize_key("local_sales_region_4").alias("town"), normalize_key("pack_size").alias("basepack"),
        F.col("cs").alias("ord_qty"), F.col("cs_1").alias("inv_qty"))


def _replenishment_sheets(mail: DataFrame) -> DataFrame:
    return mail_rules.replenishment_candidates(mail).select(
        F.col("stored_name").alias("sheet"), "attachment_id", "sent_at", F.to_date("sent_at").alias("sheet_day"))


def _replenishment_lines(tables: Tables, chosen: DataFrame) -> DataFrame:
    day = parse_report_date("report_date")
    return join_attachments(tables.rpl_lines, chosen).select(
        "attachment_id", day.alias("day"), normalize_key("town").alias("town"),
        normalize_key("basepack").alias("basepack"), "proposed_qty", "norm_qty", F.col("stock_on_hand").alias("stock"),
        F.when(day.isNull(), F.col("report_date")).alias("raw_date"), F.col("sheet_day").alias("sent_day"))


def fill_fact_table(spark: SparkSession, folder: str) -> IncrementalFacts:
    return IncrementalFacts(spark, folder, "fill", _fill_sheets, _fill_lines, FILL_FACT_COLUMNS)


def replenishment_fact_table(spark: SparkSession, folder: str) -> IncrementalFacts:
    return IncrementalFacts(spark, folder, "replenishment", _replenishment_sheets, _replenishment_lines, RPL_FACT_COLUMNS)


def replenishment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of counted replenishment sheets whose date does not parse, with its text."""
    return curated.read_lines(spark, folder, "replenishment").where("day is null").select("attachment_id", "raw_date")


def upsert_fill_facts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fill facts after loading all mail that arrived since the last run.

    ``out`` is the curated facts folder (``Tables(facts_dir=out)`` reads it back).
    """
    table = fill_fact_table(spark, out or work_path(spark, "curated"))
    table.merge(Tables(spark, tables_dir))
    return table.facts()


def append_replenishment_facts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Replenishment facts after loading all mail that arrived since the last run, late lines included.

    ``out`` is the curated facts folder, which also keeps undated lines (``replenishment_quarantine``).
    """
    table = replenishment_fact_table(spark, out or work_path(spark, "curated"))
    table.merge(Tables(spark, tables_dir))
    return table.facts()
