"""Spelling variants: frequent words and the more frequent ones that they differ from by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  As sets of
numbered letters (the second "e" of a word is an element of its own) such words differ in two
elements at most.  Every element belongs to one of PARTS parts, so near words agree entirely on at
least PARTS - 2 of them: each word has a signature for every such choice of parts, and near words
share one.  They also share their first or their last letters, which each signature includes, so
few words meet by chance.  Words join where signatures are equal, and only near pairs leave the join.

Corpus-sized work ends with the count of words; from there on rows are distinct words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplygrid.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
LENGTH = 6  # letters of a word at least; the signatures need twice END
COUNT = 5  # occurrences of a word at least
RATIO = 5  # a word's form occurs so many times as often, at least
PARTS = 5
END = 3  # letters at either end of which near words share one


def word_counts(docs: DataFrame, text: str = "text", length: int = LENGTH, count: int = COUNT) -> DataFrame:
    """(word, n) of the runs of letters in all texts that are long and frequent enough, A-Z as a-z.

    Null and empty texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{length},}}"), F.lit(0))).alias("run"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (runs.groupBy("run").count().groupBy(F.translate("run", upper, upper.lower()).alias("word"))
            .agg(F.sum("count").alias("n")).where(F.col("n") >= count))


def signatures(word: str) -> list[int]:
    """Hashes of which two words of LENGTH letters or more have one in common if they are near."""
    parts, seen = [""] * PARTS, Counter()
    for letter in sorted(word):
        seen[letter] += 1
        element = f"{letter}{seen[letter]}"
        parts[zlib.crc32(element.encode()) % PARTS] += element
    return [hash_of(f"{chosen}{[parts[p] for p in chosen]}{end}")
            for chosen in combinations(range(PARTS), PARTS - 2) for end in (word[:END] + "-", "-" + word[-END:])]


def hash_of(text: str) -> int:
    data = text.encode()
    return zlib.crc32(data) << 31 | zlib.adler32(data) >> 1


@F.pandas_udf(T.ArrayType(T.LongType()))
def _signatures(words: pd.Series) -> pd.Series:
    return words.map(signatures)


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every near pair of ``words`` (word, n), in both directions."""
    signed = stored(words.select("word", "n", F.explode(_signatures("word")).alias("signature")))
    a, b = signed.alias("a"), signed.alias("b")
    near = (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & near).select(
        F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()
    ways = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(ways))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of every word's chain of ``forms`` (word, form).

    Each round doubles the steps taken.  A form is RATIO times as frequent as its word, so chains
    are short and never closed.
    """
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(ahead, "root", "left")
        if not moved.where("further is not null").head(1):
            return links
        links = stored(moved.select("word", F.coalesce("further", "root").alias("root")))


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row for each of ``words`` (word, n).

    ``form`` is the most frequent near word, the first in code-point order among equals, if it occurs
    ``ratio`` times as often; ``root`` is where following forms ends, the word itself without one.
    """
    best = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    known = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("best")))
    ends = roots(known.where("best is not null").select("word", F.col("best.other").alias("form")))
    return known.join(ends, "word", "left").select(
        "word", F.col("best.other").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        (-F.col("best.less")).alias("form_n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the frequent words of all texts."""
    return variants(stored(word_counts(docs)))
