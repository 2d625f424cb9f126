"""A corpus from raw documents to model input, in stages that each write a table.

Documents without a recognisable language go, one of each group of near duplicates stays,
credentials are blanked out, sources are mixed to their target weights, and what is left is
encoded to piece ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.llm import language_id, pieces, secret_scan, shingle_join, source_mix, tables
from supplygrid.plans.context import work_path

ENOUGH = 100  # recognised texts of a length that set its least score
LOW = 0.01  # share of those that may lie below the reference score
LENIENT = 4  # the least score is so many times below the reference


def length_class(text: str) -> Column:
    """Texts by powers of 4 of their characters: shorter ones score lower."""
    return F.floor(F.log(4.0, F.char_length(text))).cast("int")


def least_score(recognised: DataFrame) -> Column:
    """The score that a document needs by its length, from ``recognised`` (length, score) texts.

    A reference is the score that nearly all recognised texts of a length reach, so a few odd ones don't
    move it.  Where no length has enough of them, all together stand for the most common length.
    Other lengths follow the nearest longer one, halved for each step down, since a text's score falls
    about so with a quarter of its letters; beyond the longest it stays.  Without any recognised texts
    nothing is needed.
    """
    low = F.percentile_approx("score", LOW, 10_000) / LENIENT
    found = recognised.groupBy("length").agg(F.count("*").alias("n"), low.alias("least")).collect()  # a row for each power of 4
    known = {r["length"]: r["least"] for r in found if r["n"] >= ENOUGH}
    if found and not known:
        known = {max(found, key=lambda r: r["n"])["length"]: recognised.agg(low).first()[0]}

    def least(length: int) -> float:
        longer = min((n for n in known if n >= length), default=None)
        return known[longer] / 2 ** (longer - length) if longer is not None else known[max(known)]

    if not known:
        return F.lit(0.0)
    longest = max(known)
    return F.get(F.array(*[F.lit(least(n)) for n in range(longest + 1)]), F.least(length_class("text"), F.lit(longest)))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters that are about as near to a language as texts known to be in one.

    Profiles are learned from two thirds of the labelled documents.  The others, where they are recognised
    rightly, show what real texts score.  Texts of under four characters say too little to be rejected.
    Tables without labels keep every document with letters.
    """
    held_out = tables.text_bucket(n=3) == 1
    found = language_id.identify("text", language_id.learn_profiles(docs.where(~held_out)))
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    tried = lettered.where(held_out & F.col("lang").isNotNull()).select("lang", length_class("text").alias("length"), found.alias("found"))
    tried = tables.stored(tried)  # else the filter identifies texts by itself, with a second Python worker for each task
    least = least_score(tried.where("found.lang = lang").select("length", "found.score"))
    return lettered.where((length_class("text") == 0) | (found["score"] >= least))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest doc_id in each group of near duplicates.

    Rows are told apart by doc_id and text: two texts under one doc_id are compared each for itself,
    and of rows that repeat both one stays.
    """
    row = tables.unused(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    alike = tables.stored(shingle_join.near_duplicates(rows, doc_id=row).where("n_links > 0").select(row, "component_id"))
    first = (rows.select(row, "doc_id").join(alike, row).groupBy("component_id")
             .agg(F.min(F.struct("doc_id", row)).alias("first")).select(f"first.{row}"))
    others = alike.select(row).join(first, row, "left_anti")
    return rows.join(others, row, "left_anti").dropDuplicates([row]).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    clean = docs.withColumn("text", secret_scan.redact("text", secret_scan.learn_models(docs)))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encoded(docs)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("secret scans", without_secrets),
    ("mixing sources", mixed),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written as Parquet and read again."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        with tables.deleted_after(spark):
            stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
