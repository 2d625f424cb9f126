"""A Merkle manifest of a dataset: one hash for all rows, and for each row a proof that it is part of it.

Rows are the leaves of one tree for each source, in a fixed order, and the roots of these trees are
the leaves of a last one.  Every FAN consecutive nodes have their joint hash as parent, until one
node is left.  A row's proof lists the other nodes of each run on its way up, so whoever holds the
root can check the row alone.

Proofs are made for a block of leaves at a time.  A block works out which nodes its proofs need
that its own leaves don't give (each node once, however many proofs share it), fetches those, hashes
the nodes in between once, and reads all proofs off the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplygrid.llm.tables import stored

FAN = 3
BLOCK_LEVELS = 8  # levels that one task builds: from 6,561 nodes to one
PROOF = "array<struct<place int, siblings array<string>>>"  # for each level, the row's place among its siblings
TOP = ""  # the tree of all sources; theirs have longer names
_NODE = "tree string, width long, level int, place long, hash string"


def record_hash(*values: Column) -> Column:
    """Hash of a row's values, each with its length in UTF-8, so that no two rows read alike; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def tree_of(source: Column) -> Column:
    """The name of a source's tree: null sources have one as well, which comes first."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("-"))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's ``place`` in its ``tree`` and the tree's ``width``, its number of rows.

    Rows are sorted over all tasks, so a tree may be of any size: only its row counts, one for each
    task, are added up together.
    """
    keys = ["tree", *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_task", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("tree", "_task").agg(F.count("*").alias("_n"), F.min("_row").alias("_first")).select(
        "tree", "_task", F.sum("_n").over(tree).alias("width"),
        (F.sum("_n").over(tree.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return (placed.join(runs, ["tree", "_task"]).withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_task", "_row", "_shift"))


def joint(hashes: list[str]) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


def _climb(nodes: pd.DataFrame) -> pd.DataFrame:
    """All nodes above a block of one level's nodes, BLOCK_LEVELS up or to the root."""
    nodes = nodes.sort_values("place")
    tree, width, level, place = nodes[["tree", "width", "level", "place"]].iloc[0]
    hashes, out = nodes["hash"].tolist(), []
    for level in range(level + 1, level + BLOCK_LEVELS + 1):
        hashes, place = [joint(hashes[i:i + FAN]) for i in range(0, len(hashes), FAN)], place // FAN
        out += [(tree, width, level, place + i, h) for i, h in enumerate(hashes)]
        if width <= FAN ** level:
            break
    return pd.DataFrame(out, columns=nodes.columns)


def grown(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, width, place, hash), leaves included."""
    nodes = leaves.select("tree", "width", F.lit(0).alias("level"), "place", "hash")
    level, open_ = 0, nodes.where("width > 1")
    while open_.head(1):
        above = stored(open_.groupBy("tree", F.floor(F.col("place") / FAN ** BLOCK_LEVELS)).applyInPandas(_climb, _NODE))
        nodes, level = nodes.union(above), level + BLOCK_LEVELS
        open_ = above.where((F.col("level") == level) & (F.col("width") > FAN ** level))
    return nodes


def missing(places: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """(level, place) of every node that the proofs of these leaves need and their own hashes don't give."""
    level, known = 0, np.unique(places)
    while width > 1:
        parents = np.unique(known // FAN)
        children = (parents[:, None] * FAN + np.arange(FAN)).ravel()
        for place in np.setdiff1d(children[children < width], known):
            yield level, int(place)
        level, known, width = level + 1, parents, -(-width // FAN)


def _wanted(leaves: pd.DataFrame) -> pd.DataFrame:
    tree, block, width, at, trees = leaves[["tree", "block", "width", "at", "trees"]].iloc[0]
    wanted = [(tree, block, tree, *node) for node in missing(leaves["place"].to_numpy(), width)]
    wanted += [(tree, block, TOP, *node) for node in missing(np.array([at]), trees)]
    return pd.DataFrame(wanted, columns=["tree", "block", "of", "level", "place"])


class _Known:
    """Hashes of one tree's nodes by level and place, from leaves and fetched nodes upwards."""

    def __init__(self, leaves: dict[int, str], width: int, fetched: pd.DataFrame):
        self.levels, self.steps = [leaves], {}
        others = {}
        for level, place, node in zip(fetched["level"], fetched["place"], fetched["hash"]):
            others.setdefault(level, {})[place] = node
        while width > 1:
            here = self.levels[-1]
            parents = {place // FAN for place in here}
            here.update(others.get(len(self.levels) - 1, {}))
            runs = {p: [here[i] for i in range(p * FAN, min(p * FAN + FAN, width))] for p in parents}
            self.levels.append({p: joint(run) for p, run in runs.items()})
            width = -(-width // FAN)
        self.root = self.levels[-1][0]

    def proof(self, place: int) -> list[dict]:
        return [self.step(level, place // FAN ** level) for level in range(len(self.levels) - 1)]

    def step(self, level: int, place: int) -> dict:
        if (level, place) not in self.steps:
            run = range(place - place % FAN, place - place % FAN + FAN)
            self.steps[level, place] = {"place": place % FAN, "siblings": [
                self.levels[level][i] for i in run if i != place and i in self.levels[level]]}
        return self.steps[level, place]


def _proved(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    width, at, trees = (int(v) for v in leaves[["width", "at", "trees"]].iloc[0])
    inner = _Known(dict(zip(leaves["place"], leaves["leaf"])), width, fetched[fetched["of"] != TOP])
    outer = _Known({at: inner.root}, trees, fetched[fetched["of"] == TOP])
    above = outer.proof(at)
    return leaves.drop(columns=["block", "width", "place", "at", "trees"]).assign(
        subroot=inner.root, root=outer.root, proof=[inner.proof(p) + above for p in leaves["place"]])


def with_proofs(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with ``subroot`` (of their tree), ``root`` (of all) and ``proof``.

    ``leaves`` has a ``tree`` (see ``tree_of``) and a ``leaf`` (see ``record_hash``); leaves of a tree are
    sorted by ``order``, then by hash.  Further columns stay, if their names aren't width, place,
    block, at or trees.  Repeated rows are leaves of their own.  No rows have no proofs.
    """
    rows = numbered(stored(leaves), *order, "leaf")
    names = numbered(rows.select(F.col("tree").alias("name")).distinct().withColumn("tree", F.lit(TOP)), "name").select(
        F.col("name").alias("tree"), F.col("place").alias("at"), F.col("width").alias("trees"))
    rows = stored(rows.join(names, "tree").withColumn("block", F.floor(F.col("place") / FAN ** BLOCK_LEVELS)))
    nodes = grown(rows.select("tree", "width", "place", F.col("leaf").alias("hash")))
    subroots = nodes.where(F.col("width") <= F.pow(F.lit(float(FAN)), "level")).join(names, "tree").select(
        F.lit(TOP).alias("tree"), F.col("trees").alias("width"), F.col("at").alias("place"), "hash")
    nodes = nodes.union(grown(stored(subroots))).select(F.col("tree").alias("of"), "level", "place", "hash")
    block = ["tree", "block"]
    wanted = rows.select(*block, "width", "place", "at", "trees").groupBy(*block).applyInPandas(
        _wanted, "tree string, block long, of string, level int, place long")
    fetched = wanted.join(nodes, ["of", "level", "place"])
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("block", "width", "place", "at", "trees").schema)
    return rows.groupBy(*block).cogroup(fetched.groupBy(*block)).applyInPandas(
        _proved, f"{kept}, subroot string, root string, proof {PROOF}")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to: the dataset's, if the row is as it was."""
    def up(node: Column, step: Column) -> Column:
        before, after = F.slice(step["siblings"], F.lit(1), step["place"]), F.slice(step["siblings"], step["place"] + 1, F.lit(FAN))
        return F.sha2(F.concat(F.array_join(before, ""), node, F.array_join(after, "")), 256)

    return F.aggregate(proof, leaf, up)


def proof_hash(proof: Column) -> Column:
    """Hash of all siblings of a proof, from the row upwards."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda step: step["siblings"])), ""), 256)
