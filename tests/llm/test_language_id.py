from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockflow.llm import language_id
from blockflow.llm.language_id import CrossParser, Sample, drop_unidentified, predict_language, sample_languages
from blockflow.sources.tables import read_table
from tests.llm.conftest import invented_text


def test_phrases_equal_greedy_parsing():
    samples = (Sample("a", b"the cat sat on the mat and the dog"), Sample("b", b"le chat et le chien sont la"))
    texts = ["the cat and the dog sat", "le chien", "zzz", "th" * 90, "la la the le"]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    found = CrossParser(samples).phrases(data, np.cumsum([0] + [len(t) for t in texts]))
    for text, counts in zip(texts, found):
        for sample, count in zip(samples, counts):
            phrases, at = 0, 0
            while at < len(text):
                size = 1
                while at + size < len(text) and text[at:at + size + 1].encode() in sample.text:
                    size += 1
                phrases, at = phrases + 1, at + size
            assert count == phrases


def test_held_out_accuracy(spark, data_root):
    documents = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    samples = sample_languages(documents.where(~held_out))
    assert sum(len(s.text) for s in samples) <= language_id.SAMPLE_BYTES
    tested = documents.where(held_out & F.col("lang").isNotNull())
    right = tested.where(predict_language(F.col("text"), samples)["lang"] == F.col("lang")).count()
    assert right >= 0.97 * tested.count()


def test_odd_texts(odd_documents, no_documents):
    samples = (Sample("a", b"abc def"), Sample("b", b"xyz"))
    rows = odd_documents.select("text", predict_language(F.col("text"), samples).alias("found")).collect()
    for text, found in rows:
        letters = any(c.isalpha() for c in text or "")
        assert (found["lang"] == "und") == (not letters) and 0 <= found["score"] <= 1
    kept = drop_unidentified(odd_documents, odd_documents)
    assert kept.schema == odd_documents.schema
    assert kept.count() == sum(any(c.isalpha() for c in r["text"] or "") for r in odd_documents.collect())
    assert sample_languages(no_documents) == ()
    assert odd_documents.select(predict_language(F.col("text"), ()).alias("p")).where("p.lang != 'und'").count() == 0


def test_copies_take_no_sample_text_from_their_language(spark):
    different = spark.createDataFrame([("a", invented_text(i, 200)) for i in range(60)], "lang string, text string")
    copies = spark.range(30_000).select(F.lit("a").alias("lang"), F.lit("one text again and again").alias("text"))
    found, = sample_languages(different.union(copies), sample_bytes=20_000)
    assert len(found.text) == 20_000


def test_only_documents_in_the_named_languages_stay(spark):
    # Two made-up languages that share no words.
    rows = [(i, f"{word} " * 20 + str(i), lang) for i in range(6)
            for lang, word in (("aa", "tamoru seniva"), ("bb", "grukh blyst"))] + [(9, "12 34", None), (10, None, "aa")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.drop_unidentified(documents, documents, ["aa"])
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(6))
    assert {r["lang"] for r in kept.collect()} == {"aa"}
    assert language_id.drop_unidentified(documents, documents).count() == 12
