"""Joining sheet lines to the chosen attachments.

This is the one join over raw line volume.  The chosen-attachment list
grows with senders and days, not with lines, and holds a few small columns
per attachment, so it is broadcast -- after counting it -- while it stays
under a row bound, which keeps the lines unshuffled until their map-side
aggregation.  Past the bound the join falls back to a sort-merge join, where
AQE splits a skewed attachment (a very large sheet) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 4 million (id, date) pairs: tens of MB per executor once built as a hash table.
MAX_BROADCAST_ATTACHMENTS = 4_000_000


def join_attachments(lines: DataFrame, chosen: DataFrame, how: str = "inner",
                     max_rows: int = MAX_BROADCAST_ATTACHMENTS) -> DataFrame:
    """``lines`` joined on attachment_id to ``chosen``, broadcasting it when its size is proven small.

    An inner join also hands the range of chosen ids to the scan of ``lines``.  Ids ascend with time, so
    loading the newest sheets skips the files and row groups of older ones.
    """
    n, low, high = chosen.agg(F.count("*"), F.min("attachment_id"), F.max("attachment_id")).first()
    if n <= max_rows:
        chosen = F.broadcast(chosen)
    if how == "inner" and n:
        lines = lines.where(F.col("attachment_id").between(low, high))
    return lines.join(chosen, "attachment_id", how)
