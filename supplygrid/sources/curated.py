"""Reading the curated fact tables that the incremental jobs keep.

``<folder>/<feed>/lines`` holds sheet lines by day, each marked with the load that wrote it, and
``<folder>/<feed>/log`` one row for each sheet copy whose lines are complete.  Both only grow.  A
line counts if the log names its load and no later copy of the same sheet is logged, so the lines
of a stopped load and those of replaced copies are never seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.sources.joins import join_attachments

LOG = "sheet string, attachment_id bigint, sent_at timestamp_ntz, load string"
LINES = {
    "fill": "attachment_id bigint, town string, basepack string, ord_qty decimal(18,2), inv_qty decimal(18,2), "
            "load string, day date",
    "replenishment": "attachment_id bigint, town string, basepack string, proposed_qty decimal(18,2), "
                     "norm_qty decimal(18,2), stock decimal(18,2), raw_date string, sent_day date, load string, day date",
}


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return _read(spark, f"{folder.rstrip('/')}/{feed}/log", LOG)


def read_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Lines of the latest copy of every sheet; lines without a valid date have a null ``day``."""
    latest = (read_log(spark, folder, feed).groupBy("sheet")
              .agg(F.max(F.struct("sent_at", "attachment_id", "load")).alias("copy"))
              .select("copy.attachment_id", F.col("copy.load").alias("_load")))
    lines = _read(spark, f"{folder.rstrip('/')}/{feed}/lines", LINES[feed])
    return join_attachments(lines, latest).where("load = _load").drop("load", "_load")
