"""Near duplicates among embeddings: every pair of a label, compared first in a small subspace.

Unit vectors with cosine c are sqrt(2 - 2c) apart, and no further apart in any subspace.  The vectors of
a label are dealt to blocks, and a task compares two blocks tile by tile: first a few coordinates after a
random rotation, which rule out nearly all pairs, then the exact cosine of what is left.

A vector is sent once for each block of its label, as it is stored, so few and large blocks keep the
shuffle small.  Pairs are never stored: a task reports each vector's links and one vector that it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.llm import tables
from supplygrid.llm.links import blocks, compare, components, each_group, group_sizes
from supplygrid.plans.context import materialize

COSINE = 0.98
BLOCK_ROWS = 65536
TILE_ROWS = 1024
SUBSPACE = 16  # coordinates compared first
_SLACK = 1e-4  # for rounding to single precision, in squared distance
_KEYS = ["label", "width"]


@cache
def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def join_links(best: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``best``, the smallest row that each row reaches, after adding links between the rows ``a`` and ``b``."""
    while (apart := best[a] != best[b]).any():
        a, b = a[apart], b[apart]
        low = np.minimum(best[a], best[b])
        np.minimum.at(best, best[a], low)
        np.minimum.at(best, best[b], low)
        while (best != best[best]).any():
            best = best[best]
    return best


def _links(vectors: np.ndarray, lower: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number of links and the smallest row that it reaches; with ``lower``, links from these rows to the others only."""
    n, turn = len(vectors), rotation(vectors.shape[1])[:, :SUBSPACE]
    tiles = [rows[i:i + TILE_ROWS] for rows in ([np.arange(n)] if lower is None else [np.flatnonzero(lower), np.flatnonzero(~lower)])
             for i in range(0, len(rows), TILE_ROWS)]
    some = [(units(vectors[rows]) @ turn).astype(np.float32) for rows in tiles]
    square = [(x ** 2).sum(axis=1, keepdims=True) for x in some]
    left = [np.hstack([-2 * x, s, np.ones_like(s)]) for x, s in zip(some, square)]  # left @ right: squared distances
    right = [np.hstack([x, np.ones_like(s), s]).T for x, s in zip(some, square)]
    counts, best = np.zeros(n, dtype=np.int64), np.arange(n)
    for i, mine in enumerate(tiles):
        for j in range(i, len(tiles)):
            if lower is not None and lower[mine[0]] == lower[tiles[j][0]]:
                continue
            near = left[i] @ right[j] <= 2 - 2 * cosine + _SLACK
            if i == j:
                np.fill_diagonal(near, False)
            if not near.any():
                continue
            a, b = mine[near.any(axis=1)], tiles[j][near.any(axis=0)]
            linked = (units(vectors[a]) @ units(vectors[b]).T >= cosine - 1e-14) & (a[:, None] != b[None, :])
            counts[a] += linked.sum(axis=1)
            if i != j:
                counts[b] += linked.sum(axis=0)
            rows, columns = np.nonzero(linked)
            best = join_links(best, a[rows], b[columns])
    return counts, best


def _find(cosine: float):
    def run(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for group, lower in each_group(part, _KEYS):
            ids = group["id"].to_numpy()
            counts, best = _links(np.stack(group["vector"]), lower, cosine)
            yield pd.DataFrame({"id": ids, "n_links": counts, "root": ids[best]})[counts > 0]

    return run


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row for each vec_id of ``vectors``.

    Links join vectors of one label and one length whose cosine is ``cosine`` or more.  A vector
    that is null, empty, zero or has null or non-finite components links with nothing, nor does
    one without a label.  Rows that repeat a vec_id count once, by their smallest values.
    """
    once = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    usable = ("v.label is not null and size(v.embedding) > 0 and exists(v.embedding, x -> x <> 0) and "
              "forall(v.embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = once.where(usable).select(F.col("vec_id").alias("id"), F.col("v.label").cast("string").alias("label"),
                                     F.size("v.embedding").alias("width"), F.col("v.embedding").alias("vector"))
    sizes = group_sizes(vectors.select(F.col("label").cast("string").alias("label"), F.size("embedding").alias("width")), _KEYS)
    found = materialize(compare(blocks(rows, _KEYS, "id", BLOCK_ROWS, BLOCK_ROWS // 8, sizes), _find(cosine)))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return (once.select("vec_id").join(counts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .join(components(found).withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings of a folder."""
    return near_duplicates(tables.read(spark, folder, "embeddings", "vec_id", "label", "embedding"))
