from __future__ import annotations

from blockflow.operators.forecast import forecast_quality
from blockflow.operators.training import load_bundle
from blockflow.plans import cleaning, features, training


def test_forecast_scores_every_block_and_counts_add_up(spark, small_dir, tmp_path):
    output = str(tmp_path / "forecast")
    found = {(r["model"], r["split"]): r for r in training.train_congestion_forecast(spark, small_dir, output).collect()}
    blocks = cleaning.clean_blocks(spark, small_dir).count() - 1
    flags = [r[0] for r in features.next_block_targets(spark, small_dir).orderBy("block_number")
             .select("target_next_congestion_flag_high").collect()][:-1]
    first, second = int(blocks * 0.6), int(blocks * 0.8)
    expected = {"train": flags[:first], "validation": flags[first:second], "test": flags[second:]}
    assert set(found) == {(m, s) for m in ("logistic_regression", "random_forest") for s in expected}
    for (_, split), row in found.items():
        assert (row["blocks"], row["positives"]) == (len(expected[split]), sum(expected[split]))
        assert row["true_positives"] + row["false_negatives"] == row["positives"]
        assert row["false_positives"] + row["true_negatives"] == row["blocks"] - row["positives"]

    models, names = load_bundle(output, spark)
    assert len(models) == 2 and not [name for name in names if name.startswith("target_") or name == "block_number"]
    assert spark.read.parquet(f"{output}/test_scores").count() == 2 * len(expected["test"])
    assert spark.read.parquet(f"{output}/tuning").count() == 6


def test_outcomes_of_a_small_table(spark):
    rows = [("m", "test", 1, 0.9), ("m", "test", 1, 0.5), ("m", "test", 0, 0.7), ("m", "test", 0, 0.1)]
    found = forecast_quality(spark.createDataFrame(rows, "model string, split string, actual int, probability double"))
    assert [tuple(r) for r in found.collect()] == [("m", "test", 4, 2, 1, 1, 1, 1, 0.75)]
