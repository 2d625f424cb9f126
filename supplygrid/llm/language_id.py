"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1, drawn from its code point.  Three letters in a
row are bound into one vector by multiplying their vectors, each permuted by its place; a text
is the bundle (sum) of its bound trigrams, and so is a language, over its labelled documents.
A text gets the language whose profile is nearest by cosine.  Anything between letters counts
as one gap, which marks where words begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.llm import tables

DIMENSIONS = 1024
UNKNOWN = "und"
CHUNK_CHARS = 1 << 20  # letters counted at once


def letter_vectors(code_points: np.ndarray) -> np.ndarray:
    """A fixed +1/-1 vector for each code point (0, the gap, included)."""
    return np.stack([np.random.default_rng(int(c)).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1
                     for c in code_points]).astype(np.int8)


class TrigramProfiles:
    """Bundles of bound letter trigrams for groups of texts."""

    def __init__(self):
        self.vectors: dict[int, np.ndarray] = {}
        self.is_letter: dict[int, bool] = {}

    def _letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Code points of the texts in lower case with gaps as 0, and each one's text number."""
        joined = [f" {t.lower()} " for t in texts]
        points = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in joined])
        used = np.flatnonzero(np.bincount(points))
        for c in used.tolist():
            if c not in self.is_letter:
                self.is_letter[c] = chr(c).isalpha()
        table = np.zeros(int(used[-1]) + 1, dtype=np.uint32)
        kept = [c for c in used.tolist() if self.is_letter[c]]
        table[kept] = kept
        letters = table[points]
        keep = np.r_[True, (letters[1:] != 0) | (letters[:-1] != 0) | (owner[1:] != owner[:-1])]
        return letters[keep], owner[keep]

    def __call__(self, texts: list[str], groups: np.ndarray, n: int) -> np.ndarray:
        """An ``n`` x DIMENSIONS matrix: the bundle of the texts of each group."""
        out = np.zeros((n, DIMENSIONS), dtype=np.float32)
        letters, owner = self._letters(texts)
        alphabet, index = np.unique(letters, return_inverse=True)
        size = len(alphabet)
        if len(letters) < 3 or size < 2:
            return out
        inside = (owner[2:] == owner[:-2]) & (letters[1:-1] != 0)
        code = (index[:-2].astype(np.int64) * size + index[1:-1]) * size + index[2:]
        code, owner = code[inside], groups[owner[1:-1][inside]]
        if size ** 3 <= 1 << 23:
            present = np.flatnonzero(np.bincount(code, minlength=size ** 3))
            place = np.zeros(size ** 3, dtype=np.int64)
            place[present] = np.arange(len(present))
            code = place[code]
        else:
            present, code = np.unique(code, return_inverse=True)
        for c in alphabet.tolist():
            if c not in self.vectors:
                self.vectors[c] = letter_vectors(np.array([c]))[0]
        base = np.stack([self.vectors[c] for c in alphabet.tolist()])
        first, second = np.roll(base, 2, axis=1), np.roll(base, 1, axis=1)
        for start in range(0, len(present), 4096):  # bounds the memory of a rich alphabet
            some = present[start:start + 4096]
            bound = first[some // size ** 2] * second[some // size % size] * base[some % size]
            mine = (code >= start) & (code < start + len(some)) if len(present) > 4096 else slice(None)
            counts = np.bincount(owner[mine] * len(some) + code[mine] - start, minlength=n * len(some))
            out += counts.reshape(n, -1).astype(np.float32) @ bound.astype(np.float32)
        return out


def chunks(texts: list[str], most: int = 256) -> Iterator[slice]:
    """Slices of at most ``most`` texts that hold about CHUNK_CHARS together."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK_CHARS or i + 1 - start >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Unit profile of every language, from all rows of ``labelled`` (null labels are left out).

    Each task bundles its rows to one vector a language; Spark adds those up.  There are as
    many results as languages, which is what the driver receives.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, sums = TrigramProfiles(), {}
        for batch in tables.slices(batches):
            texts = [t or "" for t in batch.column(0).to_pylist()]
            names, groups = np.unique(np.array(batch.column(1).to_pylist(), dtype=object), return_inverse=True)
            for part in chunks(texts):
                found = profiles(texts[part], groups[part], len(names))
                for name, vector in zip(names, found.astype(np.float64)):
                    sums[name] = sums.get(name, 0) + vector
        yield pa.RecordBatch.from_pydict({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]},
                                         pa.schema([("lang", pa.string()), ("vector", pa.list_(pa.float64()))]))

    rows = (labelled.where(F.col(lang).isNotNull()).select(text, lang)
            .mapInArrow(bundle, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector").alias("i", "x"))
            .groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v"))
            .select("lang", "v.x").collect())
    found = {r["lang"]: np.array(r["x"]) for r in rows}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if v.any()}


def identify(text: Column | str, profiles: dict[str, np.ndarray]) -> Column:
    """Struct (lang, score) of a text: nearest profile and its cosine, from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0; equal cosines go to the
    first language by name.
    """
    names = [*profiles, UNKNOWN]
    matrix = np.array([*profiles.values()], dtype=np.float32).reshape(len(profiles), DIMENSIONS)

    @F.arrow_udf("lang string, score double")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bundles = TrigramProfiles()
        for batch in tables.slices(batches):
            texts = [t or "" for t in batch.to_pylist()]
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for part in chunks(texts):
                n = len(texts[part])
                docs = bundles(texts[part], np.arange(n), n)
                length = np.linalg.norm(docs, axis=1)
                if len(matrix):
                    cosine = docs @ matrix.T / np.maximum(length, 1e-9)[:, None]
                    best[part] = np.where(length > 0, cosine.argmax(axis=1), len(names) - 1)
                    score[part] = np.where(length > 0, cosine.max(axis=1).clip(0, 1), 0)
            yield pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(score)],
                                             ["lang", "score"])

    return nearest(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them and held out from the rest."""
    docs = tables.read(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = tables.text_bucket(n=3) == 1
    profiles = learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify("text", profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
