"""Near-duplicate documents by a chosen-path join on word n-grams.

Documents link when the Jaccard similarity of their sets of five-word runs is high enough.  Sets
are split on tokens that similar sets are likely to share: from the path so far, a hash chooses
one token of each set, and sets that chose the same stay together.  A pair of similarity J stays
together with probability J at every step, so small buckets, whose sets are compared by brute
force, soon hold little else than near duplicates.  Runs with other hashes repeat this until a
pair at the threshold is found with the target recall.

Buckets compare sketches of the sets, with a threshold low enough to lose none.  The groups that
these links make are then compared by exact similarity.  Equal sets count once throughout.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.llm import tables
from supplygrid.llm.links import blocks, compare, components, each_group, group_sizes, meeting, report

WORDS = 5
JACCARD = 0.8
RECALL = 0.999  # of all runs together, for pairs at the threshold that every level splits
LEVELS = 4
SKETCH = 128  # one byte each; the estimate's deviation at 0.8 is 0.035
SKETCH_SLACK = 0.17
BUCKET_ROWS = 500  # compared by brute force; a larger bucket is split further
BLOCK_ROWS = 8000  # sketches of one block, where the last level leaves more
BLOCK_BYTES = 4 << 20  # texts of one block when groups are verified
ROW_BYTES = 4096  # counted for a shorter text, so that a block has 1,024 rows at most on average
_ODD = np.random.default_rng(7).integers(1, 2 ** 63, 4000, dtype=np.uint64) | np.uint64(1)


def runs_needed(jaccard: float, recall: float = RECALL) -> int:
    """Runs that find a pair of this similarity even if its buckets are split down to the last level."""
    return math.ceil(math.log(1 - recall) / math.log(1 - jaccard ** LEVELS))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words; a shorter text is one run."""
    tokens = (text or "").encode("utf-8", "replace").split()
    if not tokens:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(zlib.crc32, tokens), dtype=np.uint64, count=len(tokens))
    n = max(len(codes) - words + 1, 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(min(words, len(codes))):
        out = (out ^ codes[i:i + n]) * _ODD[i]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _smallest(tokens: np.ndarray, salts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each salt, the smallest salted hash among the tokens (in pieces, for long texts)."""
    best = None
    for start in range(0, len(tokens), 4096):
        mixed = (tokens[None, start:start + 4096] ^ salts[:, None]) * factors[:, None]
        mixed ^= mixed >> np.uint64(32)
        mixed *= _ODD[9]
        low = mixed.min(axis=1)
        best = low if best is None else np.minimum(best, low)
    return best


def describe(tokens: np.ndarray, runs: int) -> tuple[bytes, np.ndarray]:
    """A set's sketch and its chosen path in every run: LEVELS hashes, each of the path so far."""
    sketch = _smallest(tokens, _ODD[10:10 + SKETCH], _ODD[150:150 + SKETCH])
    path, paths = _ODD[300:300 + runs], []
    for level in range(LEVELS):
        path = _smallest(tokens, path, np.full(runs, _ODD[290 + level]))
        paths.append(path)
    return (sketch * _ODD[8] >> np.uint64(56)).astype(np.uint8).tobytes(), np.stack(paths, axis=1).view(np.int64)


def _describe_texts(runs: int, words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, version, text in zip(batch["id"], batch["version"], batch["text"]):
                tokens = shingles(text, words)
                if len(tokens):
                    digest = blake2b(tokens.tobytes(), digest_size=16).digest()
                    sketch, paths = describe(tokens, runs)
                    out.append((i, version, digest, sketch, paths.ravel()))
            yield pd.DataFrame(out, columns=["id", "version", "digest", "sketch", "paths"])

    return run


def smallest_reached(sketches: np.ndarray, least: float) -> np.ndarray:
    """For each row, the first row that it reaches by steps between rows with ``least`` equal bytes.

    Rows that were reached are not compared again, so a group of near copies takes few comparisons.
    """
    root, left = np.arange(len(sketches)), np.arange(len(sketches))
    while len(left) > 1:
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            near = np.count_nonzero(sketches[left] == sketches[waiting.pop()], axis=1) >= least
            if near.any():
                root[left[near]] = first
                waiting += left[near].tolist()
                left = left[~near]
    return root


def _similar_sketches(threshold: float):
    def run(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for group, _ in each_group(part, ["run", "path"]):
            sketches = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint8).reshape(len(group), SKETCH)
            ids, root = group["id"].to_numpy(), smallest_reached(sketches, threshold * SKETCH)
            linked = root != np.arange(len(ids))
            if linked.any():
                yield pd.DataFrame({"id": ids[linked], "n_links": 1, "root": ids[root[linked]]})

    return run


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of token tables of bounded width."""
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(column) > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        table = np.zeros((len(sets), 8192), dtype=np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        out += table @ table.T
    return out


def _similar_texts(jaccard: float, words: int):
    def run(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for group, lower in each_group(part, ["component"]):
            sets = [shingles(t, words) for t in group["text"]]
            size = np.array([len(s) for s in sets], dtype=float)
            both = intersections(sets)
            linked = both >= jaccard * (size[:, None] + size[None, :] - both) - 1e-6
            linked &= meeting(len(group), lower)
            if linked.any():
                yield report(group["id"].to_numpy(), linked, group["copies"].to_numpy())

    return run


def candidate_links(sets: DataFrame, runs: int, threshold: float) -> DataFrame:
    """Links (id, root) between sets whose sketches agree, found along the chosen paths.

    ``sets`` has id, sketch and paths.  Buckets over BUCKET_ROWS are split by the next token of
    the path, which a row takes along; what the last level leaves is compared block by block, so no
    pair is given up.  Sketches join only the rows that share a bucket.
    """
    run = F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))
    found, placed = [], sets.select("id", run.alias("run"), "paths").select(
        "id", "run", F.slice("paths", F.col("run") * LEVELS + 1, LEVELS).alias("ahead"))
    for level in range(LEVELS):
        placed = placed.withColumn("path", F.get("ahead", F.lit(level)))
        buckets = group_sizes(placed, ["run", "path"])
        full = buckets.where(F.col("size") > BUCKET_ROWS).select("run", "path")
        last = level == LEVELS - 1 or not full.head(1)
        small = buckets if last else buckets.where(F.col("size") <= BUCKET_ROWS)
        dealt = blocks(placed.drop("ahead"), ["run", "path"], "id", BLOCK_ROWS, 20 * BUCKET_ROWS, small)
        found.append(tables.stored(compare(dealt.join(sets.select("id", "sketch"), "id"), _similar_sketches(threshold))
                                 .select("id", "root").distinct()))
        if last:
            break
        placed = tables.stored(placed.join(full, ["run", "path"], "left_semi").drop("path"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def near_duplicates(docs: DataFrame, jaccard: float = JACCARD, words: int = WORDS, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links, component_id), one row for each doc_id.

    ``class_id`` is the smallest doc_id with the same set of word runs, ``n_links`` the number of other
    documents that are similar enough, and ``component_id`` the smallest doc_id that links reach.
    Documents without words link with nothing.  Rows that repeat a doc_id count once, with the
    text of the smallest hash.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    runs = runs_needed(jaccard)
    described = tables.stored(
        rows.mapInPandas(_describe_texts(runs, words), "id long, version long, digest binary, sketch binary, paths array<long>")
        .groupBy("id").agg(F.min(F.struct("version", "digest", "sketch", "paths")).alias("d")).select("id", "d.*"))
    classes = described.groupBy("digest").agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))
    members = tables.stored(described.select("id", "version", "digest").join(classes, "digest").drop("digest"))
    sets = described.join(members.where("id = class_id").select("id"), "id").select("id", "sketch", "paths")
    groups = tables.stored(components(candidate_links(sets, runs, jaccard - SKETCH_SLACK)))
    few = groups.count() <= 1_000_000  # ids and numbers: tens of MB at most once broadcast
    grouped = groups.join(members, "id").select("id", "version", "component", "copies")
    texts = rows.join(F.broadcast(grouped) if few else grouped, ["id", "version"]).dropDuplicates(["id"])
    sizes = group_sizes(texts, ["component"], F.greatest(F.octet_length("text"), F.lit(ROW_BYTES)))
    dealt = blocks(texts, ["component"], "id", BLOCK_BYTES, BLOCK_BYTES, sizes)
    found = tables.stored(compare(dealt, _similar_texts(jaccard, words)))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links")).withColumnRenamed("id", "class_id")
    joined = components(found).withColumnRenamed("id", "class_id")
    linked = members.join(counts, "class_id", "left").join(joined, "class_id", "left").select(
        F.col("id").alias(doc_id), "class_id",
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"))
    alone = docs.select(doc_id).distinct().join(linked.select(doc_id), doc_id, "left_anti")
    return linked.union(alone.select(doc_id, doc_id, F.lit(0).cast("long"), doc_id))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents of a folder."""
    return near_duplicates(tables.read(spark, folder, "documents", "doc_id", "text"))
