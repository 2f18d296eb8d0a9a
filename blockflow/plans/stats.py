"""Profiles of the block history, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockflow.operators import stats as S
from blockflow.plans.cleaning import cleaned_blocks
from blockflow.plans.features import engineered


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.describe_metrics(engineered(spark, data_dir, ["txn_count", "gas_used", "base_fee_gwei",
                                                           "congestion_ratio"]))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.histogram(cleaned_blocks(spark, data_dir))


def trend_series_downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.trend_series_downsampled(engineered(spark, data_dir, S.TREND_SERIES))


def spike_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.spike_points(engineered(spark, data_dir, ["congestion_flag_high", "congestion_ratio",
                                                       "base_fee_gwei"]))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.correlation_matrix(engineered(spark, data_dir, S.CORRELATION_METRICS))


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_correlated_pairs(correlation_matrix(spark, data_dir))


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.feature_screening(engineered(spark, data_dir))


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flag_counts(engineered(spark, data_dir, ["congestion_flag_high", "base_fee_spike_flag",
                                                      "congestion_ratio"]))


def builder_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.builder_activity(engineered(spark, data_dir, ["fee_recipient", "congestion_ratio",
                                                           "base_fee_gwei", "reward_eth"]))


def hourly_congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_congestion_profile(engineered(spark, data_dir, [
        "block_datetime_utc", "day_of_week_utc", "hour_utc", "congestion_ratio", "congestion_flag_high",
        "base_fee_gwei"]))


def daily_fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_fee_summary(cleaned_blocks(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.history_gaps(cleaned_blocks(spark, data_dir))


def latest_block_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_block_snapshot(engineered(spark, data_dir, [
        "block_datetime_utc", "txn_count", "gas_used", "gas_limit", "base_fee_gwei", "congestion_ratio"]))
