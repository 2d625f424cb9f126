"""Reading corpus tables and sharing small files with the executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.plans.context import work_path

SLICE_ROWS = 256  # texts that a worker has as Python objects at once

_made: list[str] = []  # folders of this process's stored tables


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The given columns of ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read again, few of them in few partitions."""
    path = work_path(df.sparkSession, "stored")
    _made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def deleted_after(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that ``stored`` makes within the block, once their results are written elsewhere."""
    before = len(_made)
    try:
        yield
    finally:
        for path in _made[before:]:
            where = spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
        del _made[before:]


def slices(batches: Iterator[pa.Array | pa.RecordBatch]) -> Iterator[pa.Array | pa.RecordBatch]:
    """The batches in parts of a few rows, so that a worker never holds all texts of a batch and all results beside it."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or with underscores before it, so that ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_bucket(doc_id: str = "doc_id", n: int = 10):
    """A stable share of documents: crc32 of the id's decimal text, modulo ``n`` (null id: 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % n, F.lit(0))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows evenly over as many tasks as the session's shuffles use."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)
