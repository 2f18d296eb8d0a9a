"""Chunked row windows give exactly what one global window gives, for any chunk size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from blockflow.operators.features import engineer_features
from blockflow.operators.ordered import max_of_earlier_rows, over_series, with_row_position
from blockflow.plans.cleaning import cleaned_blocks

from .compare import canonical, close


def _series(spark, n=300, seed=7):
    rng = random.Random(seed)
    rows, key = [], 1000
    for _ in range(n):
        key += rng.choice([1, 1, 1, 2, 5, 40])
        value = None if rng.random() < 0.1 else rng.uniform(0, 100)
        rows.append((key, value))
    return spark.createDataFrame(rows, "k bigint, v double")


def _same(a, b):
    ra, rb = canonical(a.collect()), canonical(b.collect())
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(close(p, q) for p, q in zip(x, y)), (x, y)


@pytest.mark.parametrize("chunk_rows,max_buckets", [(16, 8), (40, 1000), (1000, 64)])
def test_over_series_matches_global_window(spark, chunk_rows, max_buckets):
    df = _series(spark)

    def build(frame, w):
        return frame.select(
            "k", "_chunk", "_home",
            F.avg("v").over(w.rowsBetween(-19, 0)).alias("avg20"),
            F.lag("v").over(w).alias("prev"),
            F.lead("k").over(w).alias("next_k"))

    chunked = over_series(df, "k", build, history=19, lookahead=1, chunk_rows=chunk_rows,
                          max_buckets=max_buckets)
    w = Window.orderBy("k")
    expected = df.select("k", F.avg("v").over(w.rowsBetween(-19, 0)).alias("avg20"),
                         F.lag("v").over(w).alias("prev"), F.lead("k").over(w).alias("next_k"))
    _same(chunked, expected)


def test_stray_keys_leave_chunks_even(spark):
    # Made-up keys: 20,000 consecutive ones, and 1 % far away on either side.
    strays = [i * 10 ** 12 for i in range(-100, 101) if i]
    df = spark.range(1_000_000, 1_020_000).union(spark.createDataFrame([(k,) for k in strays], "id bigint"))
    chunks = over_series(df, "id", lambda frame, w: frame.withColumn("chunk", F.col("_chunk")).withColumn(
        "before", F.lag("id").over(w)), history=1, chunk_rows=1000)
    sizes = [row["count"] for row in chunks.groupBy("chunk").count().collect()]
    assert len(sizes) >= 15 and max(sizes) <= 2000
    _same(chunks.select("id", "before"), df.withColumn("before", F.lag("id").over(Window.orderBy("id"))))


@pytest.mark.parametrize("chunk_rows", [10, 10_000])
def test_row_position_and_prior_maximum(spark, chunk_rows):
    df = _series(spark)
    positioned = with_row_position(df, "k", chunk_rows=chunk_rows, max_buckets=16)
    expected = df.withColumn("position", (F.row_number().over(Window.orderBy("k")) - 1).cast("bigint"))
    _same(positioned, expected)
    prior = max_of_earlier_rows(df, "k", "v", "m", chunk_rows=chunk_rows, max_buckets=16)
    expected = df.withColumn("m", F.max("v").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)))
    _same(prior, expected)


def test_engineered_table_is_independent_of_chunking(spark, small_dir):
    cleaned = cleaned_blocks(spark, small_dir)
    whole = engineer_features(cleaned)
    chunked = engineer_features(cleaned, chunk_rows=30, max_buckets=32)
    assert whole.columns == chunked.columns
    _same(chunked, whole)
