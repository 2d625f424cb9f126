"""Job parameters and working locations.

Report jobs default to REPORT_MONTH, through its last day, whatever the tables
hold; pass a date for any other month.  Output and
lineage-cutting locations live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless the caller passes a path; a session
without one only gets a private folder when it runs in local mode.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from supplygrid.functions import as_date, month_end, month_start
from supplygrid.sources.tables import Tables


REPORT_MONTH = dt.date(2024, 6, 1)
STOCK_DAY = dt.date(2024, 6, 29)  # of the stock snapshot
OUTLOOK_DAY = dt.date(2024, 6, 20)  # of the month-end outlook


def resolve_month(tables: Tables, month: dt.date | str | None) -> dt.date:
    return month_start(as_date(month)) if month is not None else REPORT_MONTH


def resolve_as_of(tables: Tables, as_of: dt.date | str | None) -> dt.date:
    return as_date(as_of) if as_of is not None else month_end(REPORT_MONTH)


def resolve_range(tables: Tables, start: dt.date | str | None,
                  end: dt.date | str | None) -> tuple[dt.date, dt.date]:
    """A period [start, end]; by default the whole report month."""
    if start is None and end is None:
        return REPORT_MONTH, month_end(REPORT_MONTH)
    a = as_date(start) if start is not None else month_start(as_date(end))
    b = as_date(end) if end is not None else month_end(a)
    return a, b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up privately only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="supplygrid-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an output path")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/supplygrid/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
