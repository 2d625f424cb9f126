"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file compiles to one machine.  Each vocabulary piece is an arc, weighted with its negative
score, that reads the raw characters which the normaliser turns into the piece: a space where the
piece has ``▁``.  Characters that no piece reads have an arc that writes their UTF-8 bytes, or the
unknown piece if the model has no bytes.  Composed with a text, the machine gives a lattice, whose
shortest path in the tropical semiring (weights add along a path, the smallest sum wins) is the
encoding.

In a model of merged pairs (BPE), two pieces may follow each other only if merging their joint
text gives those same two pieces; other steps weigh infinity.  Exactly one finite path is then left
for a text and for each of its beginnings, so the search goes on from the first that it finds.

No piece reaches across the start of a word or between two characters that no piece holds side by
side, so the path of a text is the path of such parts, one after the other, and a worker
remembers those it has met.
"""

from __future__ import annotations

import math
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.llm import tables

SPACE = "▁"
REMEMBERED = 300_000  # results of one kind kept by a worker; beyond it the memory starts anew
SHORT = 64  # characters of a text whose result is worth keeping: a worker keeps about 200 MB at most
FALLBACK = 1e6  # weight of characters that no piece reads
NORMAL, UNKNOWN, BYTE, UNIGRAM, BPE = 1, 2, 6, 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, object]]:
    """(number, value) of each field of a serialised protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            b = message[at]
            at += 1
            value |= (b & 127) << shift
            shift += 7
            if b < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        length = {1: 8, 5: 4}.get(kind) or varint()
        yield number, message[at:at + length]
        at += length


class Arc(NamedTuple):
    reads: str
    length: int
    writes: bytes  # piece ids as 32-bit integers
    weight: float


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"={len(ids)}i", *ids)


class _Memory(dict):
    """Results of a function by its argument, worked out when first asked for."""

    def __init__(self, work: Callable):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        result = self.work(key)
        if len(key) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = result
        return result


class Transducer:
    """A compiled model: ``encode`` finds the shortest path of a text, ``decode`` reads pieces back."""

    def __init__(self, model: bytes):
        self.arcs: dict[str, Arc] = {}
        self.texts: list[bytes] = []
        byte_ids, self.kind, self.unknown = {}, UNIGRAM, 0
        normalizer = {}
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                text, kind, i = piece[1].decode(), piece.get(3, NORMAL), len(self.texts)
                if kind == BYTE:
                    byte_ids[int(text[3:5], 16)] = i
                    self.texts.append(bytes([int(text[3:5], 16)]))
                elif kind == NORMAL:
                    reads = text.replace(SPACE, " ")
                    self.arcs[reads] = Arc(reads, len(reads), _packed([i]), -struct.unpack("<f", piece.get(2, bytes(4)))[0])
                    self.texts.append(reads.encode())
                else:
                    self.unknown = i if kind == UNKNOWN else self.unknown
                    self.texts.append(" ⁇ ".encode() if kind == UNKNOWN else b"")
            elif number == 2:
                self.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                normalizer = dict(_fields(value))
        if normalizer.get(2) or normalizer.get(4, 1) or self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models that keep all characters and spaces are supported")
        self.front = " " if normalizer.get(3, 1) else ""
        self.byte_ids = [byte_ids[b] for b in range(256)] if len(byte_ids) == 256 else None
        self.pieces = ahocorasick.Automaton()  # finds all piece arcs that fit a text
        for reads, arc in self.arcs.items():
            self.pieces.add_word(reads, arc)
        self.pieces.make_automaton()
        self.neighbours = {p[i:i + 2] for p in self.arcs for i in range(len(p) - 1)}
        joined = {c for pair in self.neighbours for c in pair}
        across = any(re.search("[^ ] ", p) for p in self.arcs)
        alone = "".join(re.escape(c) for c in "\n\t" if c not in joined)
        self.words = (re.compile(f" +[^ {alone}]*|[^ {alone}]+|[{alone or ' '}]", re.DOTALL)
                      if not across else re.compile(".+", re.DOTALL))
        self.follows = _Memory(lambda pair: self._merge(pair[0] + pair[1]) == [*pair])
        self.parts = _Memory(self._shortest_path)
        self.known = _Memory(self._word)

    def _merge(self, text: str) -> list[str]:
        """Pieces that BPE makes of a text: join the neighbours of lowest weight, leftmost first."""
        arcs, none = self.arcs, Arc("", 0, b"", math.inf)
        parts = list(text)
        costs = [arcs.get(a + b, none).weight for a, b in zip(parts, parts[1:])]
        while costs and (cost := min(costs)) < math.inf:
            i = costs.index(cost)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = arcs.get(parts[i - 1] + parts[i], none).weight
            if i < len(costs):
                costs[i] = arcs.get(parts[i] + parts[i + 1], none).weight
        return parts

    def _composed(self, part: str) -> Iterable[tuple[int, Arc]]:
        """The lattice of a part of a text: (position of its last character, arc) of every arc that fits, by position."""
        if part[0] in self.arcs:
            return self.pieces.iter(part)
        ids = [self.byte_ids[b] for b in part.encode()] if self.byte_ids else [self.unknown]
        return [(len(part) - 1, Arc(part, len(part), _packed(ids), FALLBACK))]

    def _shortest_path(self, part: str) -> bytes:
        """What the best path of a part writes; pieces read either all of its characters or none."""
        merged, follows = self.kind == BPE, self.follows
        cost, last = [0.0] + [math.inf] * len(part), [Arc("", 0, b"", 0.0)] * (len(part) + 1)
        for end, arc in self._composed(part):
            end += 1
            if merged and cost[end] < math.inf:
                continue  # no second path leads here
            start = end - arc[1]
            if merged and start and not follows[last[start][0], arc[0]]:
                continue
            total = cost[start] + arc[3]
            if total < cost[end]:
                cost[end], last[end] = total, arc
        written, at = [], len(part)
        while at:
            written.append(last[at][2])
            at -= last[at][1]
        return b"".join(written[::-1])

    def _word(self, word: str) -> bytes:
        """What the best path of a word writes, cut where no piece reads both neighbours (characters without pieces stay together)."""
        arcs, neighbours, start, path = self.arcs, self.neighbours, 0, []
        for i in range(1, len(word)):
            if word[i - 1:i + 1] not in neighbours and (word[i - 1] in arcs or word[i] in arcs):
                path.append(self.parts[word[start:i]])
                start = i
        return b"".join([*path, self.parts[word[start:]]])

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.int32)
        words = self.words.findall(self.front + text.replace(SPACE, " "))  # the normaliser writes both alike
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.front and text.startswith(" ") else text


def _shared_transducer(model_path: str) -> Callable[[], Transducer]:
    """A function for tasks: a worker process compiles the model once and keeps what it remembers.

    The broadcast holds the content of a model file, under a megabyte.
    """
    with open(model_path, "rb") as file:
        content = file.read()
    Transducer(content)  # reports an unsupported model before any task runs
    shared = SparkSession.active().sparkContext.broadcast({"model": content})

    def transducer() -> Transducer:
        state = shared.value
        if "compiled" not in state:
            state["compiled"] = Transducer(state["model"])
        return state["compiled"]

    return transducer


def encode(text: Column | str, model_path: str) -> Column:
    """Piece ids of each text (null or empty: no pieces).

    ``model_path`` names a ``.model`` file that the submitting process can read.
    """
    compiled = _shared_transducer(model_path)

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = compiled()
        for texts in tables.slices(batches):
            yield _lists([transducer.encode(t or "") for t in texts.to_pylist()])

    return run(text)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))


def round_trip(text: Column | str, model_path: str) -> Column:
    """Struct of a text's piece ``ids`` and what they decode to (``decoded``), by one worker with one memory."""
    compiled = _shared_transducer(model_path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = compiled()
        for texts in tables.slices(batches):
            ids = [transducer.encode(t or "") for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([_lists(ids), pa.array(map(transducer.decode, ids), pa.string())], ["ids", "decoded"])

    return run(text)


def decode(ids: Column | str, model_path: str) -> Column:
    """The text of piece ids (null: null); bytes that are no valid UTF-8 become replacement characters."""
    compiled = _shared_transducer(model_path)

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = compiled()
        for lists in tables.slices(batches):
            values, at = lists.flatten().to_numpy(zero_copy_only=False), 0
            out = []
            for n in lists.value_lengths().to_pylist():
                out.append(None if n is None else transducer.decode(values[at:at + n]))
                at += n or 0
            yield pa.array(out, pa.string())

    return run(ids)


def encoded(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, piece ids and number of pieces of every row of ``docs``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", encode("text", path).alias("ids")).withColumn("n_pieces", F.size("ids"))


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document encoded to piece ids and decoded again."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = tables.read(spark, folder, "documents", "doc_id", "text").select("doc_id", round_trip("text", path).alias("both"))
    return docs.select("doc_id", "both.ids", F.size("both.ids").alias("n_pieces"), "both.decoded")
