"""Prediction settlement jobs, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockflow.operators import scoring as S
from blockflow.plans.cleaning import cleaned_blocks
from blockflow.sources.tables import read_prediction_requests


def verify_next_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.verify_next_block(read_prediction_requests(spark, data_dir), cleaned_blocks(spark, data_dir))


def request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.request_volume(read_prediction_requests(spark, data_dir))
