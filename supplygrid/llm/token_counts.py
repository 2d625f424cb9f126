"""Token counts of whole texts under a public tokenizer.

Only lengths leave the Python workers.  Texts go to the encoder in batches of about equal
size in bytes.  A byte-level BPE tokenizer first cuts a text into words, and a single space
between two visible characters always starts a new one, so long texts are cut there without
changing their tokens.  Such a tokenizer's vocabulary is encoded by tiktoken, which gives
the same tokens as the tokenizers library several times faster; any other ``.json`` file is
left to the tokenizers library and a ``.model`` file to sentencepiece, with whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplygrid.llm import tables

BATCH_BYTES = 1 << 20  # of text in one library call
PART_CHARS = 1 << 16  # a longer text is cut at the first safe boundary after so many

_BOUNDARY = re.compile(r" (?=\S)(?<=\S )")
# How byte-level BPE cuts a text into words before it merges bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_batches(texts: list[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Consecutive groups of texts that hold about ``limit`` bytes each."""
    batch, size = [], 0
    for t in texts:
        batch.append(t)
        size += len(t) * 2
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def parts(text: str, length: int = PART_CHARS) -> Iterator[str]:
    """The text in pieces of little over ``length``, cut where no token spans the cut."""
    start = 0
    while len(text) - start > length and (m := _BOUNDARY.search(text, start + length)):
        yield text[start:m.start()]
        start = m.start()
    yield text[start:]


def _byte_level_encoding(spec: dict):
    """A tiktoken encoding with the vocabulary of a plain byte-level BPE file, else None."""
    pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
    added = spec.get("added_tokens", [])
    if (pre.get("type") != "ByteLevel" or not pre.get("use_regex", True) or pre.get("add_prefix_space")
            or spec.get("normalizer") or model.get("ignore_merges")
            or any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                   for t in added)):
        return None
    import tiktoken

    # Bytes that print stand for themselves in the file, the others for characters from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in added}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != sorted(set(ids)) or len(ranks) != 256 + len(ids):
        return None  # ids don't follow the order of merges
    return tiktoken.Encoding("vocabulary", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def _counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for b in byte_batches(texts) for x in model.encode(b, num_threads=1)]
    spec = json.loads(content)
    if encoding := _byte_level_encoding(spec):
        def count(texts: list[str]) -> list[int]:
            cut = [list(parts(t)) for t in texts]
            lengths = (len(x) for b in byte_batches([p for c in cut for p in c])
                       for x in encoding.encode_batch(b, num_threads=1, allowed_special="all"))
            return [sum(islice(lengths, len(c))) for c in cut]

        return count
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for b in byte_batches(texts)
                          for x in tokenizer.encode_batch_fast(b, add_special_tokens=False)]


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Tokens of each text (null: 0), without begin, end or added special tokens.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a ``.model`` file
    of sentencepiece that the submitting process can read; its few megabytes travel with the
    function.  Special strings inside a text are treated as the library does by default.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    name = os.path.basename(tokenizer_path)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(name, content)
        for texts in batches:
            yield pa.array(counter([t or "" for t in texts.to_pylist()]), pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = tables.read(spark, folder, "documents", "doc_id", "text")
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count("text", path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
