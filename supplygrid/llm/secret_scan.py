"""Finding credentials in texts.

Three patterns find assigned secrets, access keys and long hexadecimal strings.  Beyond them,
every long run of credential characters is scored by two Markov models of characters, one of
random strings and one of ordinary identifiers and words: where the log-likelihood ratio
speaks clearly for the random one, the run is a secret too.  The models are trained from
labelled samples, by default from what the patterns matched and did not match in a corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.llm import tables

KINDS = ("assign", "access", "hex", "random")
MIN_SECRET = 12
MARGIN = 8.0  # log-likelihood ratio from which a run counts as random
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_KEYWORD = re.compile(rb"passw|secret|token|api_?key")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CODE = np.zeros(128, dtype=np.int64)  # digits, letters and signs count from 1; 0 begins a run
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-."
_CODE[[ord(c) for c in _ALPHABET]] = range(1, len(_ALPHABET) + 1)
STATES = len(_ALPHABET) + 1


def pattern_spans(text: str, runs: list[re.Match]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns match; ``runs`` are the text's long runs.

    Access keys and hexadecimal strings lie within long runs, so only those are searched.
    """
    found = []
    if _KEYWORD.search(text.encode("utf-8", "replace").lower()):
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_SECRET]
    for run in runs:
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, run.start(), run.end())]
    return sorted(found)


def transitions(run: str) -> np.ndarray:
    """The run's steps from character to character, as cells of a STATES x STATES table."""
    codes = _CODE[np.frombuffer(run.encode("ascii"), dtype=np.uint8)]
    return np.r_[0, codes[:-1]] * STATES + codes


def labelled_runs(text: str) -> Iterator[tuple[str, bool]]:
    """Long runs of a text: credentials that a pattern found, and those that none touched."""
    runs = list(_RUN.finditer(text))
    spans = pattern_spans(text, runs)
    for run in runs:
        inside = [s for s in spans if s[0] < run.end() and run.start() < s[2]]
        for start, kind, end in inside:
            if kind:
                yield text[max(start, run.start()):min(end, run.end())], True
            elif secret := _RUN.search(text, max(start, run.start()), min(end, run.end())):
                yield secret[0].split("=")[-1] or secret[0], True
        if not inside:
            yield run[0], False


def learn_models(samples: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of every step between two characters.

    ``samples`` has texts, whose runs are labelled by the patterns, or with a boolean column
    ``is_secret`` one labelled string a row.  Every row counts.  Tasks send counts of steps,
    at most two tables of STATES x STATES each.
    """
    given = "is_secret" in samples.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.zeros((2, STATES * STATES), dtype=np.int64)
        for batch in tables.slices(batches):
            texts = batch.column(0).to_pylist()
            if given:
                pairs = ((m[0], bool(label)) for t, label in zip(texts, batch.column(1).to_pylist())
                         for m in re.finditer(r"[A-Za-z0-9+/_=.-]+", t or ""))
            else:
                pairs = (pair for t in texts if t for pair in labelled_runs(t))
            for run, secret in pairs:
                np.add.at(steps[int(secret)], transitions(run), 1)
        secret, cell = np.nonzero(steps)
        yield pa.RecordBatch.from_arrays([pa.array(secret), pa.array(cell), pa.array(steps[secret, cell])],
                                         ["secret", "cell", "n"])

    columns = [F.col(text)] + ([F.col("is_secret")] if given else [])
    rows = (samples.select(*columns).mapInArrow(count, "secret long, cell long, n long")
            .groupBy("secret", "cell").agg(F.sum("n").alias("n")).collect())
    steps = np.full((2, STATES, STATES), 0.05)
    for r in rows:
        steps[r["secret"], r["cell"] // STATES, r["cell"] % STATES] += r["n"]
    # Random strings draw each character by itself, so their few samples are smoothed towards that.
    for table, strength in zip(steps, (2, 40)):
        table += strength * table.sum(axis=0) / table.sum()
    chance = np.log(steps / steps.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def find_spans(text: str, ratio: np.ndarray, margin: float = MARGIN) -> list[tuple[int, int, int]]:
    """All secrets of a text as sorted (start, kind, end); those of the patterns stay as they are."""
    runs = list(_RUN.finditer(text))
    spans = pattern_spans(text, runs)
    for run in runs:
        if all(run.end() <= s[0] or s[2] <= run.start() for s in spans):
            if ratio[transitions(run[0])].sum() >= margin:
                spans.append((run.start(), 3, run.end()))
    return sorted(spans)


def secret_spans(text: Column | str, ratio: np.ndarray, margin: float = MARGIN) -> Column:
    """Array of (kind, start, end) in code points, end exclusive, by start and then kind; null text: empty."""
    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in tables.slices(batches):
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t, ratio, margin)]
                            if t else [] for t in texts.to_pylist()], kind)

    return find(text)


def redact(text: Column | str, ratio: np.ndarray, margin: float = MARGIN, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mark`` (overlapping ones by a single mark)."""
    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in tables.slices(batches):
            out = []
            for t in texts.to_pylist():
                pieces, at = [], 0
                for start, _, end in find_spans(t, ratio, margin) if t else []:
                    if start >= at:
                        pieces += [t[at:start], mark]
                    at = max(at, end)
                out.append("".join([*pieces, t[at:]]) if pieces else t)
            yield pa.array(out, pa.string())

    return clean(text)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: numbers by pattern, a digest of the patterns' spans, and all spans."""
    docs = tables.read(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", secret_spans("text", learn_models(docs)).alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"), F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("found")).alias("spans"), number("random").alias("n_random"))
