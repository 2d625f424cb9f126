"""Choosing which mailed sheets to load.

The mail folder holds every attachment the distributors sent: sheets,
logos, signatures and unrelated mail.  Two feeds are picked out of it:

* replenishment sheets, chosen by the day they were sent; the stored name is
  the sent day plus the file name, and a resend with the same stored name
  replaces the earlier copy;
* fill sheets, chosen by the report day written in the file name; the
  latest copy of each exact file name wins.

"Latest copy" is an aggregate (max of ``(sent_at, attachment_id)``), not a
sort of each group, so a file name with very many copies is still combined
map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplygrid.functions import contains_ci, date_from_file_name

RPL_SUBJECT = "replenishment report"
RPL_FILE_NAME = "replenishment repot"  # the sheets are named with this misspelling
FILL_SUBJECT = "secondary ccfot"


def _within(col, start: dt.date | None, end: dt.date | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(start))
    if end is not None:
        cond = cond & (col <= F.lit(end))
    return cond


def latest_per(df: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """One row per ``key``: the row with the latest sent_at, ties to the larger attachment_id."""
    best = F.max(F.struct(F.col("sent_at"), F.col("attachment_id"), *[F.col(c) for c in keep]))
    return df.groupBy(key).agg(best.alias("_best")).select(
        F.col(key), *[F.col(f"_best.{c}").alias(c) for c in ["sent_at", "attachment_id", *keep]])


def replenishment_candidates(mail: DataFrame, start: dt.date | None = None,
                             end: dt.date | None = None, subject: str = RPL_SUBJECT,
                             name: str = RPL_FILE_NAME) -> DataFrame:
    """Replenishment attachments sent within [start, end] whose subject and name contain the patterns."""
    sent_day = F.to_date("sent_at")
    return (mail
            .where(F.col("sent_at").isNotNull()
                   & contains_ci("subject", subject)
                   & contains_ci("file_name", name)
                   & _within(sent_day, start, end))
            .withColumn("sent_day", sent_day)
            .withColumn("stored_name",
                        F.concat(F.date_format("sent_day", "yyyy-MM-dd"), F.lit(" "), F.col("file_name"))))


def select_replenishment(mail: DataFrame, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """Counted replenishment attachments: the latest copy per stored name.

    Columns: attachment_id, sent_day, stored_name, sent_at.
    """
    cands = replenishment_candidates(mail, start, end)
    chosen = latest_per(cands, "stored_name", ["sent_day"])
    return chosen.select("attachment_id", "sent_day", "stored_name", "sent_at")


def fill_candidates(mail: DataFrame, subject: str = FILL_SUBJECT) -> DataFrame:
    """Fill-report mail attachments (subject match, readable sent time) with their file day."""
    return (mail
            .where(F.col("sent_at").isNotNull() & contains_ci("subject", subject))
            .withColumn("file_day", date_from_file_name("file_name")))


def select_fulfilment(mail: DataFrame, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Chosen fill attachments: dated by file name within [start, end], latest copy per name.

    Columns: attachment_id, file_name, file_day, sent_at.
    """
    cands = fill_candidates(mail).where(F.col("file_day").isNotNull()
                                        & _within(F.col("file_day"), start, end))
    chosen = latest_per(cands, "file_name", ["file_day"])
    return chosen.select("attachment_id", "file_name", "file_day", "sent_at")


def skipped_fulfilment(mail: DataFrame) -> DataFrame:
    """Fill-report attachments that are not loaded, with the reason.

    'no_date' when the file name yields no date (images and logos included),
    'superseded' when a later copy of the same file name was chosen.
    """
    cands = fill_candidates(mail)
    chosen = select_fulfilment(mail).select("attachment_id")
    return (cands.join(chosen, "attachment_id", "left_anti")
            .select("attachment_id", "file_name",
                    F.when(F.col("file_day").isNull(), F.lit("no_date"))
                    .otherwise(F.lit("superseded")).alias("reason")))
