"""Evaluation jobs over held model scores, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockflow.operators import evaluation as E
from blockflow.session import shared_dir
from blockflow.sources.sinks import write_parquet
from blockflow.sources.tables import read_block_scores


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_metrics(read_block_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(read_block_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(read_block_scores(spark, data_dir))


def metrics_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.metrics_long_table(read_block_scores(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.model_comparison(read_block_scores(spark, data_dir))


def training_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.training_data_summary(read_block_scores(spark, data_dir))


def predict_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.predict_direction(read_block_scores(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.model_agreement(read_block_scores(spark, data_dir))


def write_predictions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes test-split predictions partitioned by model and returns the written rows."""
    path = output or shared_dir(spark, "predictions")
    predictions = E.test_predictions(read_block_scores(spark, data_dir))
    written = write_parquet(predictions, path, partition_by=["model"])
    return written.select("model", "block_number", "actual", "predicted", "probability")


def write_run_results(spark: SparkSession, data_dir: str, output: str | None = None,
                      bundle: str | None = None) -> DataFrame:
    """Writes the nested run record as JSON and returns it read back.

    Metrics and summary come from the held scores, and the settings searched from the `bundle` that the
    run saved; without one the record has none.
    """
    path = output or shared_dir(spark, "run-results")
    tuning = (spark.read.parquet(f"{bundle}/tuning") if bundle else
              spark.createDataFrame([], "model string, setting int, params string, mean_auc double, std_auc double"))
    record = E.run_results(read_block_scores(spark, data_dir), tuning)
    record.coalesce(1).write.mode("errorifexists").json(path)
    return spark.read.schema(record.schema).json(path)
