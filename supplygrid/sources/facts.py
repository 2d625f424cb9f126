"""Fact and target tables in the reporting vocabulary.

* replenishment facts: ``attachment_id, day, town, basepack, proposed_qty,
  norm_qty, stock`` -- the day comes from the sheet's ``Date`` cell;
* fill facts: ``attachment_id, day, town, basepack, ord_qty, inv_qty`` -- the
  day comes from the attachment's file name, the first ``CS`` column is the
  ordered quantity and the second (``CS.1``) the invoiced one;
* targets of a month: ``target_month, category, town, basepack, tgt_cs, tgt_cr``.

Keys are upper-cased and otherwise kept as typed; repeated lines stay, since
the sheets are the system of record and every line counts.  Lines joined to
the chosen attachments is the one join that sees raw volume; see
``sources.joins`` for its size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplygrid.functions import is_blank, normalize_key, parse_report_date
from supplygrid.sources.joins import join_attachments
from supplygrid.sources.mail import select_fulfilment, select_replenishment
from supplygrid.sources.tables import Tables

RPL_FACT_COLUMNS = ["attachment_id", "day", "town", "basepack", "proposed_qty", "norm_qty", "stock"]
FILL_FACT_COLUMNS = ["attachment_id", "day", "town", "basepack", "ord_qty", "inv_qty"]
TARGET_FACT_COLUMNS = ["target_month", "category", "town", "basepack", "tgt_cs", "tgt_cr"]


def targets_of(raw: DataFrame, month: dt.date | None = None) -> DataFrame:
    """Targets with reporting names; one month when given, repeated rows kept."""
    df = raw if month is None else raw.where(F.col("target_month") == F.lit(month))
    return df.select(
        "target_month",
        normalize_key("category").alias("category"),
        normalize_key("town_name").alias("town"),
        normalize_key("sku_name").alias("basepack"),
        F.col("allocation_cs").alias("tgt_cs"),
        F.col("tgt_tp_cr").alias("tgt_cr"),
    )


def load_targets(tables: Tables, month: dt.date | None = None) -> DataFrame:
    return targets_of(tables.targets_raw, month)


def replenishment_lines(tables: Tables, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Every line of the counted replenishment sheets, date parsed (null when invalid).

    Keeps ``raw_date`` and ``sent_day`` next to the fact columns.
    """
    chosen = select_replenishment(tables.mail, start, end).select("attachment_id", "sent_day")
    return (join_attachments(tables.rpl_lines, chosen)
            .select("attachment_id",
                    parse_report_date("report_date").alias("day"),
                    normalize_key("town").alias("town"),
                    normalize_key("basepack").alias("basepack"),
                    "proposed_qty", "norm_qty",
                    F.col("stock_on_hand").alias("stock"),
                    F.col("report_date").alias("raw_date"),
                    "sent_day"))


def _between(col: str, start: dt.date | None, end: dt.date | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return cond


def load_replenishment(tables: Tables, start: dt.date | None = None,
                       end: dt.date | None = None, with_sent_day: bool = False) -> DataFrame:
    """Replenishment facts of sheets sent in [start, end]; undated lines are left out.

    With curated fact tables the lines come from there (same rows); filters
    on ``day`` downstream then prune its partitions.
    """
    cols = RPL_FACT_COLUMNS + (["sent_day"] if with_sent_day else [])
    curated = tables.curated("replenishment")
    if curated is not None:
        return curated.where(_between("sent_day", start, end)).select(*cols)
    return replenishment_lines(tables, start, end).where(F.col("day").isNotNull()).select(*cols)


def _any_negative(cols):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(c < 0, F.lit(False))
    return cond


def quarantine_replenishment(tables: Tables, start: dt.date | None = None,
                             end: dt.date | None = None) -> DataFrame:
    """Counted replenishment lines that cannot be used, with the first failing check."""
    chosen = select_replenishment(tables.mail, start, end).select("attachment_id")
    lines = join_attachments(tables.rpl_lines, chosen)
    measures = [F.col("proposed_qty"), F.col("norm_qty"), F.col("stock_on_hand")]
    reason = (F.when(parse_report_date("report_date").isNull(), F.lit("date"))
              .when(is_blank("town") | is_blank("basepack"), F.lit("key"))
              .when(measures[0].isNull() & measures[1].isNull() & measures[2].isNull(), F.lit("measure"))
              .when(_any_negative(measures), F.lit("negative")))
    return (lines
            .select("attachment_id", F.col("report_date").alias("raw_date"),
                    normalize_key("town").alias("town"), normalize_key("basepack").alias("basepack"),
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def fulfilment_lines(tables: Tables, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Lines of the chosen fill sheets with the source measures and the file day."""
    chosen = select_fulfilment(tables.mail, start, end).select("attachment_id", "file_day")
    return join_attachments(tables.fill_lines, chosen)


def load_fulfilment(tables: Tables, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Fill facts of sheets whose file-name date lies in [start, end].

    With curated fact tables the range is a partition filter on ``day``.
    """
    curated = tables.curated("fill")
    if curated is not None:
        return curated.where(_between("day", start, end)).select(*FILL_FACT_COLUMNS)
    return fulfilment_lines(tables, start, end).select(
        "attachment_id",
        F.col("file_day").alias("day"),
        normalize_key("local_sales_region_4").alias("town"),
        normalize_key("pack_size").alias("basepack"),
        F.col("cs").alias("ord_qty"),
        F.col("cs_1").alias("inv_qty"),
    )


def quarantine_fulfilment(tables: Tables, start: dt.date | None = None,
                          end: dt.date | None = None) -> DataFrame:
    """Chosen fill lines failing a check: key, measure, negative or over (invoiced > ordered)."""
    cs, cs1 = F.col("cs"), F.col("cs_1")
    reason = (F.when(is_blank("local_sales_region_4") | is_blank("pack_size"), F.lit("key"))
              .when(cs.isNull() | cs1.isNull(), F.lit("measure"))
              .when(_any_negative([cs, cs1]), F.lit("negative"))
              .when(cs1 > cs, F.lit("over")))
    return (fulfilment_lines(tables, start, end)
            .select("attachment_id", F.col("file_day").alias("day"),
                    normalize_key("local_sales_region_4").alias("town"),
                    normalize_key("pack_size").alias("basepack"),
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
