"""Comparing the members of groups in bounded blocks, and joining links to components.

Both similarity joins of this package find groups whose members may be alike.  ``blocks`` deals
any group, however large, to tasks that compare at most two blocks of it with each other, so
every pair of members meets once.  A task reports each member's number of links and one link
to the smallest member that it reached, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplygrid.llm.tables import stored


def group_sizes(rows: DataFrame, keys: list[str], size: Column | None = None) -> DataFrame:
    """Keys and ``size`` of each group of two rows or more: the sum of its rows' sizes (1 each, unless given)."""
    return stored(rows.groupBy(*keys).agg(F.count("*").alias("_rows"), F.sum(F.lit(1) if size is None else size).alias("size"))
                  .where("_rows > 1").drop("_rows"))


def blocks(rows: DataFrame, keys: list[str], member: str, block_size: int, task_size: int, groups: DataFrame) -> DataFrame:
    """Rows of ``groups`` (as of ``group_sizes``) with block numbers ``mine``, ``low`` and ``high`` and a ``part``.

    A group has a block for each ``block_size`` of its size, and each row goes to one group (low, high) for each of them.  A part gathers groups of about ``task_size`` together.
    """
    sizes = groups.select(*keys, F.col("size").alias("_n"), F.ceil(F.col("size") / block_size).alias("_blocks"))
    total = sizes.agg(F.sum(F.col("_n") * F.col("_blocks"))).first()[0] or 0
    mine = F.pmod(F.xxhash64(member), F.col("_blocks"))
    return (rows.join(sizes, keys).withColumn("mine", mine)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("mine", "_other")).withColumn("high", F.greatest("mine", "_other"))
            .withColumn("part", F.pmod(F.xxhash64(*keys, "low", "high"), F.lit(total // task_size + 1)))
            .drop("_n", "_blocks", "_other"))


def each_group(part: pd.DataFrame, keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray | None]]:
    """Groups of a part and, where two different blocks meet, which rows are of the lower one."""
    for _, group in part.groupby([*keys, "low", "high"], sort=False, dropna=False):
        if len(group) > 1:
            across = group["low"].iat[0] != group["high"].iat[0]
            yield group, (group["mine"] == group["low"]).to_numpy() if across else None


def meeting(n: int, lower: np.ndarray | None) -> np.ndarray:
    """Which of n x n pairs are compared here: all but a row with itself, or those across two blocks."""
    return ~np.eye(n, dtype=bool) if lower is None else lower[:, None] != lower[None, :]


def reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through a symmetric matrix of links."""
    best = ids
    while True:
        nearest = np.where(linked, best[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (new := np.minimum(best, nearest)).tolist() == best.tolist():
            return best
        best = new


def report(ids: np.ndarray, linked: np.ndarray, weights: np.ndarray | None = None) -> pd.DataFrame:
    """(id, n_links, root) of the rows with links; ``weights`` says how many each row counts for."""
    some = linked.any(axis=1)
    count = linked @ (np.ones(len(ids)) if weights is None else weights.astype(float))
    return pd.DataFrame({"id": ids, "n_links": count.astype(np.int64), "root": reached(linked, ids)})[some]


def compare(rows: DataFrame, find: Callable[[pd.DataFrame], Iterator[pd.DataFrame]]) -> DataFrame:
    """Reports (id, n_links, root) of all parts."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"id": [], "n_links": [], "root": []}, dtype=np.int64), *find(part)])

    return rows.groupBy("part").applyInPandas(run, "id long, n_links long, root long")


def components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each id of ``edges`` (id, root) reaches.

    Alternates two steps until every id has one link, to an id without any: each id hands its larger
    neighbours, and then its smaller ones, to the smallest of them.  That takes about log(longest
    chain) rounds, and links never gather at more than the tasks of their ids.
    """
    def smallest(links: DataFrame) -> DataFrame:
        """Links (a, b) with the smallest of a and its neighbours."""
        low = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return links.join(low, "a")

    links = stored(edges.where("id <> root").select(
        F.greatest("id", "root").alias("a"), F.least("id", "root").alias("b")).distinct())
    while True:
        ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("b", F.lit(0), F.lit(1)))
        if not ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").count():
            break
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = smallest(smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = stored(down.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(down.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
    return links.select("a", "b").union(links.select("b", "b").distinct()).toDF("id", "component")
