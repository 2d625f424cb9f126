"""Spelling variants, dataset manifests and exact search against brute force (all rows made up)."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplygrid.llm import merkle_manifest, spelling_variants


# ---------------------------------------------------------------- spelling variants

def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return rows


def test_variants_equal_brute_force(spark):
    rnd, counts = random.Random(3), Counter()
    for _ in range(60):
        word = "".join(rnd.choice("abcéÿ") for _ in range(rnd.randint(6, 9)))
        counts[word] += rnd.choice([5, 700, 4000])
        for _ in range(12):
            i, other = rnd.randrange(len(word)), rnd.choice(["", "a", "bc", "é"])
            counts[word[:i] + other[:1] + word[i + len(other[1:]):]] += rnd.choice([5, 30, 150])
    counts = {w: n for w, n in counts.items() if len(w) >= 6}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants.variants(df).select(
        "word", "form", "root", "n", "n_near", "form_n").collect()}
    expected = expected_variants(counts)
    assert got == expected
    assert any(e[1] != e[0] and e[0] for e in expected.values())  # chains of several steps


def test_words_of_odd_texts(spark):
    long = "Zebras " * 4 + "x" * 50_000 + " zebras! nebras" + " nebras" * 30
    df = spark.createDataFrame([(None,), ("",), ("1 2",), (long,), ("Élan Élanés",)] + [("ÉLANÉS",)] * 9, "text string")
    rows = {r["word"]: (r["n"], r["root"]) for r in spelling_variants.spelling_variants(df).collect()}
    assert rows == {"zebras": (5, "nebras"), "nebras": (31, "nebras"), "ÉlanÉs": (9, "ÉlanÉs")}
    assert spelling_variants.spelling_variants(df.limit(0)).count() == 0


# ---------------------------------------------------------------- manifest

def h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def climb(hashes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some hashes and every one's siblings, by hand."""
    groups, paths = [[i] for i in range(len(hashes))], [[] for _ in hashes]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    paths[leaf] += [hashes[j] for j in run if j != i]
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
        hashes = [h(*[hashes[i] for i in run]) for run in runs]
    return hashes[0], paths


@pytest.mark.parametrize("levels", [1, 8])
def test_proofs_equal_trees_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    sizes = {"a": 29, None: 4, "": 1, "é": 3, "-": 10}
    rows = [(i, s, None if i % 7 == 0 else f"text {i}\n") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = df.select("doc_id", merkle_manifest.tree_of(F.col("source")).alias("tree"),
                       merkle_manifest.record_hash(F.col("doc_id"), F.col("text")).alias("leaf"))
    got = {r["doc_id"]: r for r in merkle_manifest.with_proofs(leaves, "doc_id").select(
        "*", merkle_manifest.folded(F.col("leaf"), F.col("proof")).alias("folded"),
        merkle_manifest.folded(F.lit("0" * 64), F.col("proof")).alias("forged")).collect()}
    leaf = {i: h(f"{len(str(i))}:{i}", "-" if t is None else f"{len(t)}:{t}") for i, _, t in rows}
    members = {s: sorted(i for i, source, _ in rows if source == s) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: climb([leaf[i] for i in members[s]]) for s in sizes}
    root, above = climb([subtrees[s][0] for s in order])
    assert len(got) == len(rows)
    for s in sizes:
        for place, i in enumerate(members[s]):
            siblings = [x for step in got[i]["proof"] for x in step["siblings"]]
            assert siblings == subtrees[s][1][place] + above[order.index(s)]
            assert (got[i]["leaf"], got[i]["subroot"], got[i]["root"], got[i]["folded"]) == (leaf[i], subtrees[s][0], root, root)
            assert got[i]["forged"] != root
    assert merkle_manifest.with_proofs(leaves.limit(0), "doc_id").count() == 0


def test_one_row_and_repeated_rows(spark):
    one = spark.createDataFrame([("=a", "f" * 64, 1)], "tree string, leaf string, extra int")
    row = merkle_manifest.with_proofs(one).first()
    assert (row["subroot"], row["root"], row["proof"], row["extra"]) == ("f" * 64, "f" * 64, [], 1)
    twice = merkle_manifest.with_proofs(one.union(one)).collect()
    assert [r["root"] for r in twice] == [h("f" * 128)] * 2


# ---------------------------------------------------------------- search

def best_by_brute_force(vectors: dict[int, list[int]], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)
