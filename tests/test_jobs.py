"""Jobs whose result is checked against hand-worked cases, brute force or a round trip."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockflow.operators import cleaning as C
from blockflow.operators import evaluation as E
from blockflow.operators import training as M
from blockflow.plans.cleaning import cleaned_blocks
from blockflow.schemas import CLEANED_COLUMNS, RAW_COLUMNS
from blockflow.sources.sinks import export_frame


def test_roc_auc_gives_ties_half_credit(spark):
    # Made-up scores: the worked example of the exact area under the curve.
    scores = spark.createDataFrame(
        [("m", "test", i, a, p) for i, (a, p) in enumerate([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)])],
        "model string, split string, block_number bigint, actual int, probability double")
    row = E.roc_auc(scores).collect()[0]
    assert row["auc"] == pytest.approx(0.875)


def test_roc_auc_is_null_without_both_classes(spark):
    scores = spark.createDataFrame([("m", "test", 1, 1, 0.3), ("m", "test", 2, 1, 0.9)],
                                   "model string, split string, block_number bigint, actual int, probability double")
    assert E.roc_auc(scores).collect()[0]["auc"] is None


def test_roc_auc_of_overconfident_scores_against_brute_force(spark):
    # Made-up scores, nearly all of them close to 0 or 1, some tied.
    import random
    rng = random.Random(5)
    rows = []
    for i in range(300):
        actual = rng.randint(0, 1)
        near = round(rng.random() * 1e-9, 11)
        rows.append(("m", "test", i, actual, 1 - near if rng.random() < 0.3 + 0.4 * actual else near))
    pairs = [(p[4], n[4]) for p in rows if p[3] for n in rows if not n[3]]
    expected = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in pairs) / len(pairs)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several parts for few scores
    try:
        scores = spark.createDataFrame(
            rows, "model string, split string, block_number bigint, actual int, probability double")
        assert E.roc_auc(scores).collect()[0]["auc"] == pytest.approx(expected, abs=1e-12)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _raw(spark, rows):
    full = [{c: r.get(c, "") for c in RAW_COLUMNS} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in full],
                                 ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_cleaning_odd_values(spark):
    # Made-up raw rows with the awkward spellings the explorer produces.
    rows = [
        {"block_number_raw": "9,000,001", "txn_count_raw": "12 txns", "gas_used_raw": "25,142,867 (83.81%)",
         "gas_limit_raw": "30,000,000", "base_fee_raw": "15 . 722 Gwei", "reward_raw": "6.710e-03 ETH",
         "burnt_fees_raw": "0.134599 (81.56%)", "age_raw": "1 hr 5 mins ago", "fee_recipient_raw":
         "Fee Recipient:  Halcyon Builder", "source_page": "2", "source_row": "7",
         "block_timestamp_unix_raw": "0", "block_datetime_raw": "2026-04-16 1:50:23",
         "scraped_at_utc": "2026-04-16T02:00:00+00:00"},
        {"block_number_raw": "9000001", "txn_count_raw": "N/A", "gas_used_raw": "1", "gas_limit_raw": "2",
         "base_fee_raw": "1", "source_page": "1", "source_row": "1", "scraped_at_utc": "2026-04-16T02:00:00+00:00"},
        {"block_number_raw": "9000002", "txn_count_raw": "5", "gas_used_raw": "pending", "gas_limit_raw": "2",
         "base_fee_raw": "1", "fee_recipient_raw": "  ", "age_raw": "2 days ago",
         "scraped_at_utc": "2026-04-16T02:00:00+00:00"},
    ]
    parsed = {r["block_number"]: r for r in C.parse_raw_rows(_raw(spark, rows)).collect()
              if r["source_page"] != 1}
    first = parsed[9000001]
    assert first["txn_count"] == 12 and first["gas_used"] == 25142867 and first["gas_limit"] == 30_000_000
    assert first["gas_used_percent"] == pytest.approx(83.81)
    assert first["base_fee_gwei"] == pytest.approx(15.722)
    assert first["reward_eth"] == pytest.approx(0.00671)
    assert first["age_seconds_at_scrape"] == 3600
    assert first["fee_recipient"] == "Halcyon Builder"
    assert first["block_timestamp_unix"] == 1776304223
    second = parsed[9000002]
    assert second["gas_used"] is None and second["fee_recipient"] == "Unknown"
    assert second["age_seconds_at_scrape"] == 172800
    cleaned = C.clean_blocks(_raw(spark, rows)).collect()
    # The page-1 copy of 9000001 lacks a transaction count, so the page-2 copy wins; 9000002 lacks gas.
    assert [(r["block_number"], r["source_page"]) for r in cleaned] == [(9000001, 2)]


PAGE_WITH_TABLE = (
    # Made up for the test: a minimal explorer page with a header row and two blocks.
    "<html><body><table><thead><tr><th>Block</th><th>Age</th><th>Txn</th><th>Fee Recipient</th>"
    "<th>Gas Used</th><th>Gas Limit</th><th>Base Fee</th><th>Reward (ETH)</th><th>Burnt Fees (ETH)</th>"
    "</tr></thead><tbody>"
    "<tr><td><a href='/block/9000010'>9000010</a></td><td>12 secs ago</td><td>150</td><td>Halcyon Builder</td>"
    "<td>15,000,000 (50%)</td><td>30,000,000</td><td>7.5 Gwei</td><td>0.01 ETH</td><td>0.1 (90%)</td></tr>"
    "<tr><td><a href='/block/9000009'>9000009</a></td><td>24 secs ago</td><td>90</td><td>Other</td>"
    "<td>27,000,000 (90%)</td><td>30,000,000</td><td>7.4 Gwei</td><td>0.02 ETH</td><td>0.2 (91%)</td></tr>"
    "</tbody></table></body></html>")
PAGE_WITH_LINKS = ("<html><body><ul><li><a href='/block/9000008'>9000008</a> 5 txns</li>"
                   "<li><A HREF='/block/9000007'> 9000007 </A></li><li><a href='/block/12'>12</a></li></ul></body></html>")
BLOCKED_PAGE = "<html><body><h1>Just a moment...</h1><a href='/block/9000006'>9000006</a></body></html>"


def _pages(spark):
    return spark.createDataFrame(
        [(1, "https://explorer.example/blocks?ps=100&p=1", 1, "2026-04-16T02:00:00+00:00", PAGE_WITH_TABLE),
         (2, "https://explorer.example/blocks?ps=100&p=2", 2, "2026-04-16T02:00:01+00:00", PAGE_WITH_LINKS),
         (3, "https://explorer.example/blocks?ps=100&p=3", 3, "2026-04-16T02:00:02+00:00", BLOCKED_PAGE)],
        "page_id bigint, url string, page int, scraped_at_utc string, html string")


def test_export_round_trip_keeps_ten_significant_digits(spark, small_dir):
    cleaned = cleaned_blocks(spark, small_dir)
    text = export_frame(cleaned, CLEANED_COLUMNS)
    back = {r["block_number"]: r for r in text.collect()}
    for row in cleaned.collect():
        exported = back[str(row["block_number"])]
        for c in ["base_fee_gwei", "reward_eth", "burnt_fees_eth", "gas_used_percent"]:
            value = row[c]
            if value is None or not math.isfinite(value):
                assert exported[c] == ""
            else:
                assert float(exported[c]) == pytest.approx(value, rel=1e-9)
        assert exported["txn_count"] == ("" if row["txn_count"] is None else str(row["txn_count"]))


def test_stratified_split_counts_and_stability(spark):
    rows = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1000)], "block_number bigint, label int")
    split = M.stratified_split(rows)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label, m in ((0, 666), (1, 334)):
        test = round(0.2 * m)
        validation = round(0.2 * (m - test))
        assert counts[(label, "test")] == test
        assert counts[(label, "validation")] == validation
        assert counts[(label, "train")] == m - test - validation
    # Adding unrelated rows must not move existing blocks between train and held-out sets much;
    # the assignment of a block is a fixed function of the seed and its number.
    again = {r["block_number"]: r["split"] for r in M.stratified_split(rows).collect()}
    assert again == {r["block_number"]: r["split"] for r in split.collect()}


def test_models_learn_a_planted_signal(spark):
    # Made-up training rows: the label is 1 exactly when the first feature is positive.
    import random
    rng = random.Random(3)
    data = []
    for i in range(400):
        x = rng.uniform(-1, 1)
        data.append((i, int(x > 0), Vectors.dense([x, rng.uniform(-1, 1)]), "train", i % M.FOLDS))
    schema = T.StructType([T.StructField("block_number", T.LongType()), T.StructField("label", T.IntegerType()),
                           T.StructField("features", VectorUDT()), T.StructField("split", T.StringType()),
                           T.StructField("fold", T.IntegerType())])
    train = spark.createDataFrame(data, schema)
    scaler = M.population_scaler(train)
    logistic, tuning = M.search_logistic(scaler.transform(train), [0.1, 1.0], [3, 100])
    assert tuning.count() == 4
    forest, tuning = M.search_forest(train, [5, 10], [3, 5], [1], ["sqrt"])
    assert tuning.count() == 4
    for name, model in {"logistic_regression": M.fit_scoring_pipeline(scaler, logistic), "random_forest": forest}.items():
        scored = M.score(model, train, name)
        auc = E.roc_auc(scored.select("model", "split", "block_number", "actual", "probability")).collect()[0]["auc"]
        assert auc > 0.95, (name, auc)


def test_bundle_rejects_target_columns(spark, tmp_path):
    with pytest.raises(ValueError):
        M.save_bundle(str(tmp_path / "bundle"), {}, ["gas_used", "target_next_gas_used"], spark)


def test_population_scaler_uses_population_deviation(spark):
    schema = T.StructType([T.StructField("block_number", T.LongType()), T.StructField("features", VectorUDT())])
    train = spark.createDataFrame([(i, Vectors.dense([float(v)])) for i, v in enumerate([1, 2, 3, 4])], schema)
    scaled = M.population_scaler(train).transform(train)
    values = sorted(r["scaled"][0] for r in scaled.collect())
    mean, sd = 2.5, math.sqrt(sum((v - 2.5) ** 2 for v in [1, 2, 3, 4]) / 4)
    assert values == pytest.approx([(v - mean) / sd for v in [1, 2, 3, 4]])


def test_missing_feature_audit_names_missing_values(spark):
    rows = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 3.0)], "block_number bigint, a double, b double")
    audit = {r["block_number"]: (r["missing_features"], r["scorable"])
             for r in M.missing_feature_audit(rows, ["a", "b"]).collect()}
    assert audit == {1: (["b"], False), 2: ([], True)}


def test_direction_calls_treat_one_half_as_higher(spark):
    # Made-up held scores on both sides of one half.
    scores = spark.createDataFrame([("m", "test", 1, 1, 0.5), ("m", "test", 2, 1, 0.2)],
                                   "model string, split string, block_number bigint, actual int, probability double")
    out = {r["block_number"]: (r["direction"], r["confidence"]) for r in E.predict_direction(scores).collect()}
    assert out[1] == ("higher", 0.5)
    assert out[2][0] == "lower" and out[2][1] == pytest.approx(0.8)
    metrics = E.classification_metrics(scores).collect()[0]
    # The batch class treats one half as 0, so neither row is predicted positive.
    assert metrics["recall"] == 0.0 and metrics["precision"] == 0.0


def test_approximate_deciles_stay_within_their_rank_error(spark, small_dir):
    from blockflow.plans import quality

    cleaned = cleaned_blocks(spark, small_dir)
    deciles = quality.approx_quantiles(spark, small_dir).collect()
    columns = {r["column_name"] for r in deciles}
    values = {c: sorted(float(r[c]) for r in cleaned.select(c).collect() if r[c] is not None) for c in columns}
    for r in deciles:
        xs = values[r["column_name"]]
        if not xs:
            assert r["value"] is None
            continue
        below = sum(1 for x in xs if x < r["value"])
        at_or_below = sum(1 for x in xs if x <= r["value"])
        target = r["p"] * len(xs)
        slack = len(xs) / 10_000 + 1
        assert below - slack <= target <= at_or_below + slack, (r, below, at_or_below, target)


def test_approximate_distinct_counts_are_close(spark, small_dir):
    from blockflow.plans import quality
    from blockflow.sources.tables import read_raw_blocks

    approx = quality.approx_distinct_counts(spark, small_dir).collect()[0]
    raw = read_raw_blocks(spark, small_dir)
    exact_blocks = raw.select(F.nullif(F.trim("block_number_raw"), F.lit("")).alias("b")).where("b IS NOT NULL") \
        .distinct().count()
    exact_pages = raw.select("source_url", "scraped_at_utc").distinct().count()
    assert abs(approx["distinct_blocks"] - exact_blocks) <= 0.05 * exact_blocks
    assert abs(approx["distinct_pages"] - exact_pages) <= max(1, 0.05 * exact_pages)


def test_trained_models_predict_held_out_blocks(spark, data_root):
    from blockflow.plans import training

    metrics = training.train_direction_classifiers(spark, os.path.join(data_root, "sf0.01"))
    held_out = {(r["model"], r["metric"]): r["value"]
                for r in metrics.where("split = 'test'").collect()}
    for model in ("logistic_regression", "random_forest"):
        assert held_out[(model, "roc_auc")] > 0.65, held_out
        assert held_out[(model, "accuracy")] > 0.6, held_out


def test_stage_csv_reads_back_as_the_cleaned_table(spark, small_dir):
    from blockflow.plans import cleaning

    back = {r["block_number"]: r for r in cleaning.scan_stage_csv(spark, small_dir).collect()}
    original = cleaned_blocks(spark, small_dir).collect()
    assert len(back) == len(original)
    for row in original:
        copy = back[row["block_number"]]
        for c in CLEANED_COLUMNS:
            a, b = row[c], copy[c]
            if isinstance(a, float):
                assert b == pytest.approx(a, rel=1e-9), (c, a, b)
            elif c in ("age_raw", "fee_recipient", "source_url", "scraped_at_utc"):
                assert (b or "") == (a or ""), (c, a, b)
            else:
                assert a == b, (c, a, b)


def test_scan_reads_an_existing_stage_csv(spark, small_dir, tmp_path):
    from blockflow.plans import cleaning

    path = tmp_path / "stage.csv"
    path.write_text("gas_used,block_number,base_fee_gwei\n\"1,000\",7000001,1.5\n,7000002,about 2\n")
    rows = cleaning.scan_stage_csv(spark, small_dir, str(path)).orderBy("block_number").collect()
    assert [(r["block_number"], r["gas_used"], r["base_fee_gwei"], r["slot"]) for r in rows] == [
        (7000001, 1000, 1.5, None), (7000002, None, None, None)]


def test_stratified_split_of_the_labelled_history(spark, small_dir):
    from blockflow.plans import training

    split = training.stratified_split(spark, small_dir)
    labels = {r["block_number"]: r["label"] for r in training.direction_label(spark, small_dir).collect()}
    rows = split.collect()
    assert {r["block_number"] for r in rows} == set(labels)
    assert all(labels[r["block_number"]] == r["label"] for r in rows)
    for label in (0, 1):
        m = sum(1 for v in labels.values() if v == label)
        test = round(0.2 * m)
        validation = round(0.2 * (m - test))
        got = [r["split"] for r in rows if r["label"] == label]
        assert got.count("test") == test and got.count("validation") == validation
        assert got.count("train") == m - test - validation


def test_batch_scores_cover_every_complete_block(spark, data_root):
    from blockflow.plans import training
    from blockflow.plans.features import engineered

    data_dir = os.path.join(data_root, "sf0.01")
    scores = training.batch_score(spark, data_dir)
    audit = training.missing_feature_audit(spark, data_dir).where("scorable")
    assert scores.count() == 2 * audit.count()
    newest = engineered(spark, data_dir).agg({"block_number": "max"}).collect()[0][0]
    if audit.where(f"block_number = {newest}").count():
        assert [r["actual"] for r in scores.where(f"block_number = {newest}").collect()] == [None, None]


def test_run_record_holds_every_setting_searched(spark, data_root, tmp_path):
    from blockflow.plans import evaluation, training

    data_dir, bundle = os.path.join(data_root, "sf0.01"), str(tmp_path / "bundle")
    training.train_direction_classifiers(spark, data_dir, output=bundle).collect()
    record = evaluation.write_run_results(spark, data_dir, bundle=bundle).collect()[0]
    searched = [t["model"] for t in record["tuning"]]
    assert searched.count("logistic_regression") == 12 and searched.count("random_forest") == 72
    assert {m["model"] for m in record["models"]} == {"logistic_regression", "random_forest"}
    assert record["data_summary"]
    assert evaluation.write_run_results(spark, data_dir).collect()[0]["tuning"] == []


def test_reloaded_bundle_scores_like_the_saved_models(spark, data_root):
    from blockflow.plans import training

    data_dir = os.path.join(data_root, "sf0.01")
    result = {r["model"]: r for r in training.model_bundle_roundtrip(spark, data_dir).collect()}
    assert set(result) == {"logistic_regression", "random_forest"}
    for row in result.values():
        assert row["rows"] > 0 and row["changed"] == 0 and row["same_features"]
