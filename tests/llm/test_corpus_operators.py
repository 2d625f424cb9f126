"""Operators across rows: joins against brute force, mixing and chat events (all rows made up)."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from supplygrid.llm import chat_format, shingle_join, source_mix, vector_dedup
from supplygrid.llm.links import compare, components


def linked(ids: list[int], pairs: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """Number of links and smallest id reached, for each id."""
    root, count = {i: i for i in ids}, dict.fromkeys(ids, 0)
    for a, b in pairs:
        count[a], count[b] = count[a] + 1, count[b] + 1
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (count[i], root[i]) for i in ids}


def test_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BUCKET_ROWS", 10)  # splits buckets and blocks of this small table
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 7)
    rnd, rows = random.Random(4), {}
    for group in range(12):
        base = [rnd.choice("abcdefghijklmnopqrstuvwxyz") + str(rnd.randint(0, 99)) for _ in range(150)]
        for _ in range(rnd.choice([1, 2, 30])):
            text = base[:]
            for _ in range(rnd.randint(0, 5)):
                text[rnd.randrange(150)] = "edit"
            rows[len(rows)] = " ".join(text)
    rows |= {900: None, 901: "", 902: "two words", 903: "two words"}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} for i, t in rows.items() if (w := (t or "").split())}
    pairs = [(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = shingle_join.near_duplicates(df.union(df.limit(5))).collect()
    assert {r["doc_id"]: (r["n_links"], r["component_id"]) for r in got} == linked([*rows], pairs) and len(got) == len(rows)
    assert shingle_join.near_duplicates(df.limit(0)).count() == 0


def test_corpus_keeps_one_row_of_each_group(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(100)) for c in "ab")
    rows = [(5, first), (5, first), (3, first + " end"), (7, first), (7, second), (8, None), (8, None), (9, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert corpus_pipeline.one_of_each(spark, df.withColumn("row", F.lit("x")), "").where("row = 'x'").count() == 4
    kept = corpus_pipeline.one_of_each(spark, df, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(3, first + " end"), (7, second), (8, None), (9, "")]


def test_corpus_drops_noise_of_any_length(spark):
    """Noise goes, also where few texts are labelled, and a labelled noise text doesn't save it (made-up words)."""
    rnd = random.Random(9)
    words = {lang: ["".join(rnd.choice(letters) for _ in range(rnd.randint(2, 8))) for _ in range(80)]
             for lang, letters in (("aa", "aeioulmnrst"), ("bb", "aeoudgkvzhj"))}
    rows = [(i, " ".join(rnd.choice(words[lang]) for _ in range(rnd.choice([8, 40, 300]))), lang)
            for i, lang in enumerate(["aa", "bb"] * 600)]
    noise = [(5000 + i, " ".join("".join(rnd.choice("qwxyfpbç") for _ in range(6)) for _ in range(n)), None)
             for i, n in enumerate([8, 40, 3000] * 5)]
    odd = [(7000, "wyqx pfçb qqyw", "aa"), (7001, None, "aa"), (7002, "12 3", "bb"), (7003, "", None)]
    schema = "doc_id long, text string, lang string"
    kept = {r[0] for r in corpus_pipeline.known_language(spark, spark.createDataFrame(rows + noise + odd, schema), "").collect()}
    assert kept - {7000} == {r[0] for r in rows}
    unlabelled = spark.createDataFrame([(i, t, None) for i, t, _ in (rows + odd)[-10:]], schema)
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 7


def test_pairs_at_the_threshold_meet_in_the_deepest_buckets():
    draw, missed = np.random.default_rng(8), 0
    runs = shingle_join.runs_needed(0.8)
    for _ in range(4000):
        tokens = draw.integers(1, 2 ** 63, 100, dtype=np.uint64)  # 80 in both sets, 10 in each alone
        a, b = (shingle_join.describe(t, runs)[1] for t in (tokens[:90], tokens[10:]))
        missed += not (a == b).all(axis=1).any()
    assert missed <= 12
    assert len(shingle_join.describe(tokens, shingle_join.runs_needed(0.4))[1]) == shingle_join.runs_needed(0.4)


@pytest.mark.parametrize("block, tile", [(65536, 1024), (30, 7)])
def test_vectors_equal_brute_force(spark, monkeypatch, block, tile):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", tile)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((8, 16))
    rows = [(i, (centres[i % 8] + draw.standard_normal(16) * 0.17).tolist(), i % 2) for i in range(200)]
    units = np.array([r[1] / np.linalg.norm(r[1]) for r in rows])
    pairs = [(a, b) for a, b in combinations(range(200), 2) if a % 2 == b % 2 and units[a] @ units[b] >= 0.98]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, rows[1][1], None), (304, [None, 1.0], 1), (305, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_duplicates(df).collect()}
    assert pairs and got == linked([r[0] for r in rows + odd], pairs)


def test_vectors_are_sent_once_for_each_block(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(vector_dedup, "compare", lambda rows, find: sent.append(rows.count()) or compare(rows, find))
    rows = [(i, np.random.default_rng(i).standard_normal(16).tolist(), i % 2) for i in range(400)]
    vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sent == [400]


def test_mix_meets_targets_and_repeats_itself(spark):
    rnd = random.Random(6)
    rows = [(i, "w " * rnd.randint(1, 60), rnd.choice(["a", "a", "a", "b", "c", None])) for i in range(5000)]
    df = spark.createDataFrame(rows + [(9000, None, "a"), (9001, "", None)] + rows[:3], "doc_id long, text string, source string")
    taken = source_mix.copies(df)
    sums = taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies") * F.col("n_rows")).alias("taken"),
                                       F.first("target").alias("target")).collect()
    assert len(sums) == 4 and all(abs(r["taken"] - r["target"]) <= 61 for r in sums)
    assert taken.agg(F.max("copies")).first()[0] <= 3
    assert source_mix.copies(df.repartition(7)).exceptAll(taken).count() == 0
    assert source_mix.mix(df).count() == taken.agg(F.sum(F.col("copies") * F.col("n_rows"))).first()[0]
    assert source_mix.copies(df.limit(0)).count() == 0


def test_mix_settles_large_documents_first(spark):
    rows = [(i, "w " * (400 if i % 75 == 0 else 3 + i % 7), "ab"[i % 2], i, i) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_seed long, copies long")
    taken = source_mix.copies(df).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) <= 10 for r in taken.collect())
    assert source_mix.mix(df).columns == df.columns
    size, chance = np.array([900, 50, 50, 20, 7]), np.array([0.3, 0.3, 0.6, 0.5, 0.5])
    runs = np.array([source_mix.settle_large(size, chance, np.random.default_rng(i)) for i in range(4000)])
    assert np.allclose(runs @ size, chance @ size) and np.abs(runs.mean(axis=0) - chance).max() < 0.04


def test_events_fold_into_final_messages(spark):
    log = [(1, 1, 0, "delta", "user", "Hel"), (1, 2, 0, "delta", None, "lo </turn> \\s"), (1, 3, 1, "delta", "assistant", "bad"),
           (1, 4, 2, "delta", "user", "thanks"), (1, 5, 1, "regenerate", "assistant", "go"), (1, 6, 1, "delta", None, "od"),
           (1, 7, 2, "delta", "user", "ok"), (1, 8, 2, "edit", "user", "<fine>"), (2, 1, 0, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq int, turn int, kind string, role string, text string")
    done = chat_format.format_events(events)
    rows = {r["conv_id"]: r for r in done.select("*", chat_format.read_turns(F.col("formatted")).alias("t")).collect()}
    assert [tuple(t) for t in rows[1]["t"]] == [("user", "Hello </turn> \\s"), ("assistant", "good"), ("user", "<fine>")]
    assert [rows[1]["formatted"][s["start"]:s["end"]] for s in rows[1]["loss_spans"]] == ["good"]
    assert [tuple(t) for t in rows[2]["t"]] == [("", "")] and rows[2]["loss_spans"] == []


def test_components_of_chains_stars_and_loose_links(spark):
    rnd = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    star = [(i, 2000) for i in range(2001, 2300)] + [(2000, 7)]
    loose = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(160)]
    edges = [(a, b) for a, b in chain + star + loose if a != b]
    expected = {i: root for i, (_, root) in linked(sorted({i for e in edges for i in e}), edges).items()}
    found = components(spark.createDataFrame(edges + chain + [(5, 5)], "id long, root long")).collect()
    assert len(found) == len(expected) and {r["id"]: r["component"] for r in found} == expected
    assert components(spark.createDataFrame([], "id long, root long")).count() == 0
