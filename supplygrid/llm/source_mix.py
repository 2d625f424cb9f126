"""Mixing sources to target weights by dependent rounding.

A source's target over its size says how often each of its documents should be taken, usually
not a whole number.  The whole part is taken for certain.  The fractions are settled in pairs:
one document's chance rises and the other's falls by the same number of words, by a fair draw
that keeps every document's expected copies, until one of the two is a whole number.  So the
words taken stay the same through every step, and a source misses its target only by what its
last open document is short of.

A document that is large for its source is settled first, each against all smaller ones as if they were
one document, so that what stays open at the end is small.  The others' pairing runs as a reduction
tree: a source's documents are dealt at random to groups of bounded size, each of which settles all but
one; what stays open meets in ever fewer groups until one open document is left for each source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplygrid.llm import tables
from supplygrid.plans.context import materialize

GROUP_ROWS = 2000  # documents that meet in one group of the first level
FAN_IN = 64  # groups that a group of the next level takes up
LARGE = 1 / 500  # share of its source's words from which a document is settled first: at most 500 a source
MOST_COPIES = 3.0
WEIGHTS = (5.0, 2.0, 1.0)
_OPEN = "source string, size double, chance double, seed long"


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, n_docs, target) from rows with source and size.

    Sources in code-point order, null last, take ``weights`` in turn and share the total size by
    them.  No target exceeds ``most_copies`` times its source; what is over goes to the others by
    weight.  Were the sources that are full soonest to stop at their caps, the others would rise to
    some level a weight; the highest such level is the one at which everything is shared out.  The
    windows run over one row a source.
    """
    w = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy("full_at", "place")
    everything = Window.partitionBy(F.lit(0))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
            .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("w", w).withColumn("cap", most_copies * F.col("source_size"))
            .withColumn("full_at", F.col("cap") / F.col("w"))
            .withColumn("capped", F.sum("cap").over(by_fill) - F.col("cap"))
            .withColumn("open", F.sum("w").over(everything) - F.sum("w").over(by_fill) + F.col("w"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.col("capped")) / F.col("open"))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "n_docs", F.least("cap", F.col("level") * F.col("w")).alias("target")))


def settle(size: np.ndarray, chance: np.ndarray, draw: np.random.Generator, last: bool = False) -> np.ndarray:
    """Chances after pairing documents of one source from large to small; at most one stays open.

    ``last`` settles that one too, up or down by its chance.
    """
    chance = np.where(np.abs(chance - chance.round()) < 1e-9, chance.round(), chance)
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    sizes, chances, draws = size.tolist(), chance.tolist(), draw.random(len(open_) + 1).tolist()
    held = -1
    for i, u in zip(open_.tolist(), draws):
        if held < 0:
            held = i
            continue
        up = min(sizes[held] * (1 - chances[held]), sizes[i] * chances[i])  # words that may go to `held`
        down = min(sizes[held] * chances[held], sizes[i] * (1 - chances[i]))
        moved = up if u * (up + down) < down else -down
        for k, words in ((held, moved), (i, -moved)):
            x = chances[k] + words / sizes[k]
            chances[k] = float(round(x)) if abs(x - round(x)) < 1e-9 else x
        held = held if 0 < chances[held] < 1 else i if 0 < chances[i] < 1 else -1
    if last and held >= 0:
        chances[held] = float(draws[-1] < chances[held])
    return np.array(chances)


def settle_large(size: np.ndarray, chance: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Chances after settling each document in turn against all that follow it, whose chances move together.

    Each step ends with a whole number for that document or for one that follows it.  Every expected
    number of copies and the total of words stay.  A document stays open only if all that follow it
    are settled by then.
    """
    chance = chance.astype(float)
    for i in range(len(size) - 1):
        while 0 < chance[i] < 1:
            open_ = i + 1 + np.flatnonzero((chance[i + 1:] > 0) & (chance[i + 1:] < 1))
            if not len(open_):
                break
            own, rest = chance[i], chance[open_]
            pace = rest * (1 - rest)  # how fast the others move, in either direction
            words = float(size[open_] @ pace)
            up = min(size[i] * (1 - own), words * (rest / pace).min())  # words that may come to i
            down = min(size[i] * own, words * ((1 - rest) / pace).min())
            moved = up if draw.random() * (up + down) < down else -down
            chance[i], chance[open_] = own + moved / size[i], rest - pace * moved / words
            chance = np.where(np.abs(chance - chance.round()) < 1e-9, chance.round(), chance)
    return chance


def _settle_large_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Large documents of a source from large to small, then the one row that stands for all others."""
    rows = rows.sort_values(["others", "size", "seed"], ascending=[True, False, True], kind="stable", ignore_index=True)
    draw = np.random.default_rng(int(np.bitwise_xor.reduce(rows["seed"].to_numpy())) & (2 ** 63 - 1))
    rows["chance"] = settle_large(rows["size"].to_numpy(), rows["chance"].to_numpy(), draw)
    return rows


def _settle_group(last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "seed"], ascending=[False, True], kind="stable", ignore_index=True)
        draw = np.random.default_rng(int(np.bitwise_xor.reduce(rows["seed"].to_numpy())) & (2 ** 63 - 1))
        rows["chance"] = settle(rows["size"].to_numpy(), rows["chance"].to_numpy(), draw, last)
        return rows

    return run


def copies(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """How often the mix takes each document: (doc_id, seed, size, source, source_size, target, copies, n_rows).

    Rows that are repeated in full count as one document of their joint size, with ``n_rows`` of
    them, and each is taken as often as the others.  ``seed`` is a hash of id, source and text: a
    rerun gives the same mix however the rows are dealt.  Documents without words are never taken.
    """
    seed = F.xxhash64(doc_id, source, text)
    sized = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                    word_count(text).alias("size"), seed.alias("seed"))
                        .groupBy("doc_id", "source", "size", "seed").agg(F.count("*").alias("n_rows")))
    targets = materialize(source_targets(sized.select("source", (F.col("size") * F.col("n_rows")).alias("size"))))
    few = targets.count() <= 100_000  # sources: a few MB at most once broadcast
    rated = sized.join(F.broadcast(targets) if few else targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sized["source"], "size", "seed", "n_rows", "n_docs", "source_size", "target",
        F.least(F.lit(MOST_COPIES), F.col("target") / F.greatest("source_size", F.lit(1))).alias("rate"))
    groups = -(-(targets.agg(F.max("n_docs")).first()[0] or 1) // GROUP_ROWS)  # of the largest source
    part = F.pmod(F.xxhash64("seed"), F.ceil(F.col("n_docs") / GROUP_ROWS))
    open_ = rated.where("size > 0 and rate > floor(rate)").select(
        "source", (F.col("size") * F.col("n_rows")).cast("double").alias("size"),
        (F.col("rate") - F.floor("rate")).alias("chance"), "seed", part.alias("part"),
        (F.col("size") * F.col("n_rows") >= LARGE * F.col("source_size")).alias("large"))
    others = open_.where("not large").groupBy("source").agg(F.sum("size").alias("size"), F.first("chance").alias("chance"))
    first = materialize(open_.where("large").select("source", "size", "chance", "seed", F.lit(False).alias("others"))
                        .union(others.select("source", "size", "chance", F.lit(0).cast("long"), F.lit(True)))
                        .groupBy("source").applyInPandas(_settle_large_group, f"{_OPEN}, others boolean"))
    left = first.where("others").select(F.col("source").alias("of"), F.col("chance").alias("now"))
    open_ = (open_.where("not large").join(F.broadcast(left) if few else left, F.col("source").eqNullSafe(F.col("of")))
             .select("source", "size", F.col("now").alias("chance"), "seed", "part")
             .union(first.where("not others").select("source", "size", "chance", "seed", F.lit(0).cast("long")))
             .where("chance > 0"))
    settled = []
    while True:
        last = groups == 1
        done = materialize(open_.groupBy("source", "part").applyInPandas(_settle_group(last), f"{_OPEN}, part long"))
        settled.append(done.where("chance = 1").select("seed"))
        if last:
            break
        groups = -(-groups // FAN_IN)
        open_ = done.where("chance > 0 and chance < 1").withColumn("part", F.floor(F.col("part") / FAN_IN))
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.union(more)
    return (rated.join(extra.withColumn("more", F.lit(1)), "seed", "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.floor("rate") + F.coalesce("more", F.lit(0)))
                        .otherwise(0).cast("int"))
            .select("doc_id", "seed", "size", "source", "source_size", "target", "copies", "n_rows"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, each as often as the mix takes it."""
    seed, times, id_, copy = (tables.unused(docs, c) for c in ("mix_seed", "mix_times", "mix_id", "mix_copy"))
    taken = copies(docs, text, source, doc_id).where("copies > 0").select(
        F.col("seed").alias(seed), F.col("copies").alias(times), F.col("doc_id").alias(id_))
    same = (F.xxhash64(doc_id, source, text) == F.col(seed)) & F.col(doc_id).eqNullSafe(F.col(id_))
    return docs.join(taken, same).withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, its source's size and target, and the words that the mix takes of it."""
    docs = tables.read(spark, folder, "documents", "doc_id", "text", "source")
    return (copies(docs).withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))
