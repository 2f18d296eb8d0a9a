from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from blockflow.llm.token_counts import (longest_prefix_within, prefix_token_counts, token_count, tokens_of_prefix)

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=MODEL)


def test_counts_equal_the_library(odd_documents, library):
    for row in odd_documents.select("text", token_count(F.col("text"), MODEL).alias("n")).collect():
        assert row["n"] == len(library.encode(row["text"] or ""))


def test_odd_characters_and_control_strings(spark, library):
    # Made-up strings that look like the tokenizer's own control pieces are plain text here.
    parts = ["the", " ", "  ", "\n", "é", "中", "😀", "▁", "<s>", "</s>", "<0x0A>", "123", "!!!", "return ", "\x00"]
    made = random.Random(5)
    texts = ["".join(made.choices(parts, k=made.randint(0, 30))) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in rows.select("text", token_count(F.col("text"), MODEL).alias("n")).collect():
        assert row["n"] == len(library.encode(row["text"])), repr(row["text"])


def test_every_prefix(spark, library):
    text = "Counting tokens: 12 naïve prefixes,  one\nafter another."
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").coalesce(1).select(
        prefix_token_counts(F.col("text"), MODEL).alias("counts"))
    counts = rows.first()["counts"]
    assert counts == [len(library.encode(text[:i])) for i in range(1, len(text) + 1)]
    found = rows.select(tokens_of_prefix(F.col("counts"), 9).alias("cut"),
                        longest_prefix_within(F.col("counts"), 5).alias("fits")).collect()
    assert found[0]["cut"] == counts[8]
    assert found[0]["fits"] == max(i for i, n in enumerate(counts, 1) if n <= 5)
    assert [tuple(r) for r in found[1:]] == [(0, 0), (0, 0)]
