"""Token counts equal the tokenizer library's own on whole texts."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from supplygrid.llm import token_counts

# Invented fragments that meet at every kind of boundary.
FRAGMENTS = [" ", "  ", "\n", "\t", "a", "the", "é", "<|endoftext|>", ".", "'s", "12", "\x1c", "\r\n", "Ж", "　", ""]


def texts(n: int = 3000) -> list[str]:
    rnd = random.Random(5)
    made = ["".join(rnd.choice(FRAGMENTS) for _ in range(rnd.randint(0, 30))) for _ in range(n)]
    return [*made, "word " * 60_000, "x" * 3000, " a b" * 50_000]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_tokenizers(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    library = Tokenizer.from_file(path)
    rows = list(enumerate(texts())) + [(-1, None)]
    df = spark.createDataFrame(rows, "i long, text string").repartition(3)
    got = dict(df.select("i", token_counts.token_count("text", path)).collect())
    want = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in rows}
    assert got == want


def test_counts_equal_sentencepiece(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = list(enumerate(texts(200)))
    df = spark.createDataFrame(rows, "i long, text string")
    got = dict(df.select("i", token_counts.token_count("text", path)).collect())
    assert got == {i: len(library.encode(t)) for i, t in rows}


def test_parts_keep_the_text():
    text = "one two\n three  four " * 1000
    pieces = list(token_counts.parts(text, 50))
    assert "".join(pieces) == text and len(pieces) > 100


def test_byte_level_texts_are_encoded_in_even_batches(monkeypatch):
    sizes, encode_batch = [], tiktoken.Encoding.encode_batch

    def noted(self, batch, **options):
        sizes.append(sum(map(len, batch)))
        return encode_batch(self, batch, **options)

    monkeypatch.setattr(tiktoken.Encoding, "encode_batch", noted)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        counts = token_counts._counter(path, file.read())(["word " * 300_000, "", *["two words"] * 50_000])
    assert counts[1:] == [0, *[len(Tokenizer.from_file(path).encode("two words").ids)] * 50_000]
    assert sum(sizes) == 1_950_000 and len(sizes) == 4 and max(sizes) < 600_000
