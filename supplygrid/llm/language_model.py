"""Scoring documents with a small gated recurrent language model trained on the corpus itself.

The chance of a word is factored by classes: P(word | before) = P(class | before) * P(word | class, before).
The most frequent words form classes by rank, and the network also chooses the word within such a class.
All others are classed by how they end, which says much about their language and role; within these
classes words keep their share of the corpus counts, and 0.1 is added to every count, an unseen word's
included.  The gated recurrent network, in numpy, reads documents in windows, learns by
backpropagation that stops at a window's start, and carries its state on to the next, so a score is the
log-likelihood of the complete document.

Texts are split into words twice: to count them, and to store each document as numbers, which training
and scoring read.  Training passes once over all training documents: every task trains on its share from
common weights, and the average of their results is the start of the next round.  Word counts stay in
a table.  Tasks know the frequent words, a bounded number; a join looks up the others.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.llm import tables
from supplygrid.plans.context import materialize

END = b""  # the token that closes a document; no word is empty
ADDED = 0.1
GROUPS, MEMBERS, ENDINGS = 16, 32, 48  # classes of frequent words, words in each, classes of endings
HEAD = GROUPS * MEMBERS  # words that the network knows; a token's kind is its rank, or HEAD + its ending's class
STATE = 16
WINDOW, STREAMS = 16, 512  # steps learned at once, documents read side by side
RATE = 0.08
VOCABULARY = 200_000  # most words that tasks keep in memory
ROUNDS = ((0, 1), (1, 3), (3, 8))  # eighths of the training documents
GROUP_TOKENS = 1 << 22  # of the documents that are read side by side
_COUNTED = 400_000  # distinct words that a task counts before it hands them on


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def ending_kind(word: bytes) -> int:
    return HEAD + zlib.crc32(word.rstrip(b".,;:!?|")[-3:]) % ENDINGS


def _log_softmax(score: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-probability of each column's target; ``score`` becomes the probabilities."""
    score -= score.max(axis=0)
    chosen = score[target, np.arange(len(target))]
    np.exp(score, out=score)
    total = score.sum(axis=0)
    score /= total
    return chosen - np.log(total)


class Network:
    """A gated recurrent network from kinds of tokens to the next one's; its weights are one flat vector."""

    def __init__(self, weights: np.ndarray | None = None):
        h, classes = STATE, GROUPS + ENDINGS
        shapes = [(HEAD + ENDINGS, 3 * h), (h, 3 * h), (classes, h), (classes, 1), (GROUPS, MEMBERS, h), (GROUPS, MEMBERS, 1)]
        sizes = [int(np.prod(s)) for s in shapes]
        if weights is None:
            weights = np.random.default_rng(1).normal(0, 0.2, sum(sizes))
        self.flat = weights.astype(np.float32)
        self.grown = np.full(len(self.flat), 1e-6, dtype=np.float32)
        self.of = lambda flat: [p.reshape(s) for p, s in zip(np.split(flat, np.cumsum(sizes)[:-1]), shapes)]
        self.embed, self.recur, self.out, self.bias, self.word_out, self.word_bias = self.of(self.flat)

    @classmethod
    def from_counts(cls, mass: np.ndarray) -> Network:
        """A new network that starts from the training counts of each kind."""
        network, mass = cls(), np.maximum(mass, 1e-3)
        groups = mass[:HEAD].reshape(GROUPS, MEMBERS)
        network.bias[:, 0] = np.log(np.concatenate([groups.sum(axis=1), mass[HEAD:]]) / mass.sum())
        network.word_bias[:, :, 0] = np.log(groups / groups.sum(axis=1, keepdims=True))
        return network

    def window(self, x: np.ndarray, y: np.ndarray, first: np.ndarray, valid: np.ndarray, state: np.ndarray,
               learn: bool) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probability of each target, and the state after the window (all steps x streams)."""
        h, steps, width = STATE, *x.shape
        before, gates, new, states = [], [], [], np.empty((steps, width, h), dtype=np.float32)
        given, opened = self.embed[x], first.any(axis=1)
        for t in range(steps):
            if opened[t]:
                state = state * ~first[t][:, None]
            gate = 1 / (1 + np.exp(-(given[t, :, :2 * h] + state @ self.recur[:, :2 * h])))
            fresh = np.tanh(given[t, :, 2 * h:] + (gate[:, h:] * state) @ self.recur[:, 2 * h:])
            before.append(state), gates.append(gate), new.append(fresh)
            state = states[t] = fresh + gate[:, :h] * (state - fresh)
        flat, target = states.reshape(-1, h), y.ravel()
        kind = np.where(target < HEAD, target // MEMBERS, target - (HEAD - GROUPS))
        score = self.out @ flat.T + self.bias
        found = _log_softmax(score, kind)

        listed = np.flatnonzero(target < HEAD)
        listed = listed[np.argsort(kind[listed], kind="stable")]  # tokens of one class side by side
        ends = np.searchsorted(kind[listed], np.arange(GROUPS + 1)).tolist()
        spans = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        inner, within = flat[listed].T, np.empty((MEMBERS, len(listed)), dtype=np.float32)
        for g, span in spans:
            within[:, span] = self.word_out[g] @ inner[:, span] + self.word_bias[g]
        member = target[listed] % MEMBERS
        found[listed] += _log_softmax(within, member)

        if learn and valid.any():
            share = (valid.ravel() / valid.sum()).astype(np.float32)
            score[kind, np.arange(len(kind))] -= 1
            score *= share
            within[member, np.arange(len(member))] -= 1
            within *= share[listed]
            slope = np.zeros_like(self.flat)
            _, _, out, bias, word_out, word_bias = self.of(slope)
            out += score @ flat
            bias += score.sum(axis=1, keepdims=True)
            from_out, from_word = score.T @ self.out, np.empty((len(listed), h), dtype=np.float32)
            for g, span in spans:
                word_out[g] = within[:, span] @ inner[:, span].T
                word_bias[g] = within[:, span].sum(axis=1, keepdims=True)
                from_word[span] = within[:, span].T @ self.word_out[g]
            from_out[listed] += from_word
            self._learn(x, first, before, gates, new, from_out.reshape(steps, width, h), slope)
        return found.reshape(steps, width), state

    def _learn(self, x, first, before, gates, new, from_out, slope) -> None:
        h, (steps, width) = STATE, x.shape
        embed, recur = self.of(slope)[:2]
        inputs, later = np.empty((steps, width, 3 * h), dtype=np.float32), 0
        for t in reversed(range(steps)):
            d, gate, fresh, state = from_out[t] + later, gates[t], new[t], before[t]
            z, r = gate[:, :h], gate[:, h:]
            step = inputs[t]
            step[:, 2 * h:] = d * (1 - z) * (1 - fresh * fresh)
            reset = step[:, 2 * h:] @ self.recur[:, 2 * h:].T
            step[:, :h] = d * (state - fresh) * z * (1 - z)
            step[:, h:2 * h] = reset * state * r * (1 - r)
            recur[:, :2 * h] += state.T @ step[:, :2 * h]
            recur[:, 2 * h:] += (r * state).T @ step[:, 2 * h:]
            later = (d * z + reset * r + step[:, :2 * h] @ self.recur[:, :2 * h].T) * ~first[t][:, None]
        order = np.argsort(x.ravel(), kind="stable")
        used, starts = np.unique(x.ravel()[order], return_index=True)
        embed[used] += np.add.reduceat(inputs.reshape(-1, 3 * h)[order], starts)
        self.grown += slope * slope
        self.flat -= RATE * slope / np.sqrt(self.grown)

    def read(self, docs: list[np.ndarray], learn: bool) -> np.ndarray:
        """Log-probability of each document, a list of kinds that ends with the end's kind 0."""
        lengths = np.array([len(d) for d in docs])
        width = int(np.clip(lengths.sum() // lengths.max(), 1, STREAMS))
        free, place = [(0, s) for s in range(width)], []
        for i in np.argsort(-lengths, kind="stable").tolist():  # the next longest goes to the shortest stream
            start, stream = heapq.heappop(free)
            place.append((i, start, stream))
            heapq.heappush(free, (start + len(docs[i]), stream))
        steps = max(free)[0]
        x, y = np.zeros((2, steps, width), dtype=np.int16)
        owner, first = np.full((steps, width), len(docs), dtype=np.int32), np.zeros((steps, width), dtype=bool)
        for i, start, stream in place:
            end = start + len(docs[i])
            x[start + 1:end, stream], y[start:end, stream] = docs[i][:-1], docs[i]
            owner[start:end, stream], first[start, stream] = i, True
        state, total = np.zeros((width, STATE), dtype=np.float32), np.zeros(len(docs) + 1)
        for t in range(0, steps, WINDOW):
            some = slice(t, t + WINDOW)
            found, state = self.window(x[some], y[some], first[some], owner[some] < len(docs), state, learn)
            total += np.bincount(owner[some].ravel(), found.ravel(), len(docs) + 1)
        return total[:-1]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of one text column; every row adds an END."""
    def table(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                               ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(words(text))
                counts[END] += 1
                if len(counts) > _COUNTED:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """Words above the lowest count that leaves at most VOCABULARY of them, most frequent first."""
    steps = Counter()
    # One row for each power of 1.1 that a count reaches: a few hundred at most.
    for r in counts.groupBy(F.floor(F.log(1.1, "n")).alias("p")).agg(F.count("*").alias("k"), F.min("n").alias("low")).collect():
        steps[r["low"]] = r["k"]
    least, kept = max(steps, default=0) + 1, 0
    for low in sorted(steps, reverse=True):
        kept += steps[low]
        if kept > VOCABULARY:
            break
        least = low
    found = [(bytes(r["word"]), r["n"]) for r in counts.where(F.col("n") >= least).collect()]
    return sorted(found, key=lambda w: (-w[1], w[0]))


class _Kinds:
    """Kinds of tokens in tasks: frequent words by a dictionary, others by their ending."""

    def __init__(self, frequent: list[tuple[bytes, int]]):
        ranked = sorted(frequent, key=lambda w: w[0] != END)  # the end first, then by frequency
        self.place = {w: i for i, (w, _) in enumerate(ranked)}
        self.kinds = np.array([i if i < HEAD else ending_kind(w) for i, (w, _) in enumerate(ranked)] + [0], dtype=np.int16)
        self.counts = np.array([n for _, n in ranked] + [0])

    def __call__(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Kind and place in the vocabulary of each token (unlisted: last), and the unlisted words."""
        at = np.fromiter(map(self.place.get, tokens, [len(self.place)] * len(tokens)), np.int64, len(tokens))
        kinds = self.kinds[at]
        rare = np.flatnonzero(at == len(self.place))
        unlisted = [tokens[i] for i in rare.tolist()]
        if unlisted:
            kinds[rare] = [ending_kind(w) if w else 0 for w in unlisted]
        return kinds, at, unlisted


def _in_worker(shared) -> _Kinds:
    """The kinds that a worker process builds once from the broadcast words."""
    state = shared.value
    if "kinds" not in state:
        state["kinds"] = _Kinds(state["frequent"])
    return state["kinds"]


def kind_mass(counts: DataFrame, shared) -> np.ndarray:
    """Training count of each kind, with 0.1 for each of its words and, in classes of endings, for an unseen one."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(HEAD + ENDINGS)
        for batch in batches:
            kinds, _, _ = _in_worker(shared)(batch.column(0).to_pylist())
            mass += np.bincount(kinds, batch.column(1).to_numpy() + ADDED, len(mass))
        yield pa.record_batch([pa.array(range(len(mass)), pa.int32()), pa.array(mass)], ["kind", "mass"])

    mass = np.zeros(HEAD + ENDINGS)
    mass[HEAD:] = ADDED
    for r in counts.select("word", "n").mapInArrow(weigh, "kind int, mass double").groupBy("kind").agg(F.sum("mass")).collect():
        mass[r[0]] += r[1]
    return mass


def numbered(docs: DataFrame, shared, mass: np.ndarray) -> DataFrame:
    """Documents (text, id, in_training, part) as the kinds of their tokens and what word counts say of them.

    ``counted`` adds up the log10 counts of listed words, ``shares`` the log10 shares that words have in
    their classes of endings; both lack the counts of ``unlisted`` words.
    """
    log_mass = np.log10(np.maximum(mass, ADDED))
    pair = pa.struct([("_1", pa.binary()), ("_2", pa.int64())])
    schema = pa.schema([("id", pa.int64()), ("in_training", pa.bool_()), ("part", pa.int64()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("counted", pa.float64()), ("shares", pa.float64()),
                        ("unlisted", pa.list_(pair)), ("kinds", pa.binary())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _in_worker(shared)
        log_count = np.log10(known.counts + ADDED)
        log_count[-1] = 0  # looked up by a join
        for batch in batches:
            rows = []
            for text, *other in zip(*(c.to_pylist() for c in batch.columns)):
                kinds, at, unlisted = known([*words(text), END])
                by_share = (kinds >= HEAD) | (at == len(known.place))
                counted = log_count[at]
                rows.append((*other, len(kinds), len(kinds) - len(unlisted), float(counted.sum()),
                             float((counted - log_mass[kinds])[by_share].sum()), list(Counter(unlisted).items()), kinds.tobytes()))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
                                  [pa.array([], f.type) for f in schema], schema=schema)

    return docs.mapInArrow(number, "id long, in_training boolean, part long, n_tokens long, n_known long, counted double, "
                                   "shares double, unlisted array<struct<_1:binary,_2:long>>, kinds binary")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], list[tuple]]]:
    """Kinds of documents, about GROUP_TOKENS together, and their other columns."""
    docs, others, size = [], [], 0
    for batch in batches:
        rest = list(zip(*(c.to_pylist() for c in batch.columns[1:]))) or [()] * batch.num_rows
        for kinds, other in zip(batch.column(0).to_pylist(), rest):
            docs.append(np.frombuffer(kinds, dtype=np.int16))
            others.append(other)
            size += len(docs[-1])
            if size >= GROUP_TOKENS:
                yield docs, others
                docs, others, size = [], [], 0
    if docs:
        yield docs, others


def train(docs: DataFrame, mass: np.ndarray) -> np.ndarray:
    """Weights after one pass over all numbered ``docs``, whose ``part`` (0 to 7) says in which round each counts."""
    weights = Network.from_counts(mass).flat.astype(float)
    for low, high in ROUNDS:
        def fit(batches: Iterator[pa.RecordBatch], start=weights) -> Iterator[pa.RecordBatch]:
            network, seen = Network(start), 0
            for group, _ in _groups(batches):
                network.read(group, learn=True)
                seen += sum(map(len, group))
            if seen:
                yield pa.record_batch([pa.array(range(len(start)), pa.int32()), pa.array(network.flat.astype(float) * seen),
                                       pa.array([seen] * len(start), pa.int64())], ["i", "x", "seen"])

        found = (docs.where((F.col("part") >= low) & (F.col("part") < high)).select("kinds")
                 .mapInArrow(fit, "i int, x double, seen long")
                 .groupBy("i").agg((F.sum("x") / F.sum("seen")).alias("x")).toArrow())  # one row for each weight
        weights = weights.copy()
        weights[found["i"].to_numpy()] = found["x"].to_numpy()
    return weights


def score(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each of ``docs``, scored by a model of those that ``training`` selects.

    Columns: doc_id, in_training, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (of word counts alone) and score, both log10 probabilities of the whole text.
    A null text counts as an empty one, whose only token is the end.  Without training rows both
    scores rest on the added 0.1 alone.
    """
    counts = materialize(count_words(docs.where(training).select(text)))
    n_train, n_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = docs.sparkSession.sparkContext.broadcast({"frequent": frequent_words(counts)})
    mass = kind_mass(counts, shared)
    chosen = F.coalesce(training, F.lit(False))
    texts = docs.select(text, F.col(doc_id).cast("long"), chosen.alias("t"),
                        F.when(chosen, F.pmod(F.xxhash64(doc_id, text), F.lit(8))).alias("part"))
    known = materialize(numbered(texts, shared, mass).withColumn("row", F.monotonically_increasing_id()))
    weights = train(known, mass)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights)
        for group, others in _groups(batches):
            found = network.read(group, learn=False) / np.log(10)
            yield pa.record_batch([*(pa.array(c) for c in zip(*others)), pa.array(found)], names)

    facts = ["row", "id", "in_training", "n_tokens", "n_known", "counted", "shares"]
    names = [*facts, "chosen"]
    scored = known.select("kinds", *facts).mapInArrow(
        read, "row long, id long, in_training boolean, n_tokens long, n_known long, counted double, shares double, chosen double")
    n = F.coalesce("n", F.lit(0))
    rare = (known.select("row", F.explode("unlisted").alias("u")).select("row", F.col("u._1").alias("word"), F.col("u._2").alias("k"))
            .join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.col("k") * F.log10(n + ADDED)).alias("rare"), F.sum(F.when(n > 0, F.col("k")).otherwise(0)).alias("seen")))
    unlisted = F.coalesce("rare", F.lit(0.0))
    whole = float(np.log10(n_train + ADDED * (n_types + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(doc_id), "in_training", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("counted") + unlisted - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("chosen") + F.col("shares") + unlisted).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them; the rest is held out."""
    docs = tables.read(spark, folder, "documents", "doc_id", "text")
    return (score(docs, tables.text_bucket(n=10) != 0).withColumn("held_out", ~F.col("in_training"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
