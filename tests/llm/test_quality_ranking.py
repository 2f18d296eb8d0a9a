from __future__ import annotations

import os

from pyspark.sql import functions as F

from blockflow.llm.quality_ranking import FEATURES, PASSING_SCORE, learn_quality, text_features
from blockflow.sources.tables import read_table


def test_held_out_ranking(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    documents = read_table(spark, data_dir, "documents").select("doc_id", text_features(F.col("text")).alias("features"))
    labelled = documents.join(read_table(spark, data_dir, "labels"), "doc_id").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2).cache()
    model = learn_quality(labelled.where("not held_out"))
    rows = labelled.where("held_out and quality is not null").select("quality", model.score(F.col("features"))).collect()
    good, bad = [s for q, s in rows if q == 1], [s for q, s in rows if q == 0]
    won = sum(g > b for g in good for b in bad) / (len(good) * len(bad))
    right = sum((s >= PASSING_SCORE) == (q == 1) for q, s in rows) / len(rows)
    assert won > 0.95 and right > 0.9


def test_odd_texts_have_features_and_scores(spark, odd_documents, no_documents):
    rows = odd_documents.select("text", text_features(F.col("text")).alias("features"))
    for text, features in rows.collect():
        assert len(features) == len(FEATURES)
        assert text or not any(features)
    unlabelled = rows.withColumn("quality", F.lit(1))
    model = learn_quality(unlabelled)
    assert {round(r[0], 9) for r in rows.select(model.score(F.col("features"))).collect()} == {PASSING_SCORE}
    assert no_documents.select(text_features(F.col("text"))).count() == 0
