"""Hand-worked cases of row repair, time zones, page parsing and outlying keys. All values are made up."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from blockflow.functions.text import iso_instant, parse_display_datetime
from blockflow.operators.features import calendar_columns
from blockflow.operators.ordered import chunk_routing, over_series

METRICS = ["3 (33.33%)", "150", "Zoë Builder", "25,142,867 (83.81%)", "30,000,000", "15 . 722 Gwei", "9.252e-03 ETH",
           "0.134599 (81.56%)"]
TIMES = ["2026-04-16 1:50:23", "8 secs ago", "1776304223"]


def test_times_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2026-04-16 2:00:00", "2026-04-16T02:00:00"), ("bad", "bad")], "a string, b string")
        rows = rows.select(parse_display_datetime("a").alias("a"), iso_instant("b").alias("b"))
        found = rows.select(F.unix_seconds("a").alias("a"), F.unix_seconds("b").alias("b"),
                            *[c.alias(n) for n, c in calendar_columns(F.col("a")).items()]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    instant = int(datetime(2026, 4, 16, 2, tzinfo=timezone.utc).timestamp())
    assert tuple(found[0]) == (instant, instant, 2, 3, 0)  # a Thursday
    assert tuple(found[1]) == (None,) * 5


def test_a_stray_key_leaves_chunks_even(spark):
    series = spark.range(1, 20_001).select(F.col("id").alias("k")).union(spark.range(10**15, 10**15 + 1))
    routes, bucket = chunk_routing(series, "k", history=5, lookahead=1, chunk_rows=1_000, max_buckets=256)
    homes = (series.withColumn("bucket", bucket).join(routes, "bucket")
             .withColumn("chunk", F.expr("filter(targets, t -> t.home)[0].chunk")).groupBy("chunk").count().collect())
    assert len(homes) >= 15 and max(r["count"] for r in homes) < 2_000
    build = lambda frame, w: frame.withColumns({"last": F.lag("k", 5).over(w), "next": F.lead("k").over(w)})
    found = over_series(series, "k", build, history=5, lookahead=1, chunk_rows=1_000, max_buckets=256)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in build(series, Window.orderBy("k")).collect()}
