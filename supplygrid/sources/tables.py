"""Access to the four input tables of a reporting folder.

The tables are the mail manifest (one row per attachment), the lines of the
replenishment and fill sheets, and the monthly town x product targets.  Each
is read with an explicit column list so Parquet scans prune columns, and a
missing source column fails fast before any job runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.sources.curated import read_lines

MAIL_COLUMNS = ("attachment_id", "message_id", "sent_at", "subject", "file_name", "size_bytes")
RPL_COLUMNS = ("attachment_id", "report_date", "town", "basepack",
               "proposed_qty", "norm_qty", "stock_on_hand")
FILL_COLUMNS = ("attachment_id", "local_sales_region_4", "pack_size", "cs", "cs_1")
TARGET_COLUMNS = ("target_month", "category", "town_name", "sku_name", "allocation_cs", "tgt_tp_cr")


class MissingColumnError(ValueError):
    """A source table lacks a column the job needs."""


def conform(df: DataFrame, columns: tuple[str, ...] | list[str], source: str = "table") -> DataFrame:
    """Select the expected source columns, failing on any that is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{source} lacks column(s) {missing}; has {df.columns}")
    return df.select(*[df[f"`{c}`"] for c in columns])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Tables:
    """The input tables of one reporting folder, read lazily.

    Each table is listed and its schema read once per instance, so a job that
    uses a table several times does not list its files again.
    """

    spark: SparkSession
    tables_dir: str
    sent_before: dt.datetime | None = None  # only mail sent strictly before this moment is visible
    facts_dir: str | None = None  # curated day-partitioned fact tables kept by the incremental jobs

    def curated(self, feed: str) -> DataFrame | None:
        """The dated lines of a feed ('fill' or 'replenishment') in ``facts_dir``, when that is set."""
        if self.facts_dir is None:
            return None
        return read_lines(self.spark, self.facts_dir, feed).where("day is not null")

    def read(self, name: str, columns: tuple[str, ...]) -> DataFrame:
        return conform(self.spark.read.parquet(table_path(self.tables_dir, name)), columns, name)

    @cached_property
    def mail(self) -> DataFrame:
        df = self.read("mail_attachments", MAIL_COLUMNS)
        if self.sent_before is not None:
            df = df.where(F.col("sent_at") < F.lit(self.sent_before))
        return df

    @cached_property
    def rpl_lines(self) -> DataFrame:
        return self.read("rpl_sheet_rows", RPL_COLUMNS)

    @cached_property
    def fill_lines(self) -> DataFrame:
        return self.read("fill_sheet_rows", FILL_COLUMNS)

    @cached_property
    def targets_raw(self) -> DataFrame:
        return self.read("town_sku_targets", TARGET_COLUMNS)
