"""Feature jobs over the cleaned block history, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.operators import features as FE
from blockflow.plans.cleaning import cleaned_blocks
from blockflow.session import shared_stage
from blockflow.sources.tables import input_signature, table_path


def engineered(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The engineered block table (or `block_number` and `columns` of it), stored once for reuse.

    The full table is computed once per application and unchanged raw input;
    jobs needing a few columns read only those from the stored Parquet.
    """
    signature = input_signature(spark, table_path(data_dir, "raw_blocks"))
    full = shared_stage(spark, "engineered-blocks", signature,
                        lambda: FE.engineer_features(cleaned_blocks(spark, data_dir)))
    if columns is None:
        return full
    return full.select("block_number", *[c for c in columns if c != "block_number"])


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir)


def congestion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, ["congestion_ratio"])


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, [
        "rolling_avg_txn_5", "rolling_avg_txn_20", "rolling_avg_gas_used_5", "rolling_avg_gas_used_20",
        "rolling_avg_base_fee_5", "rolling_avg_base_fee_20", "rolling_avg_congestion_5",
        "rolling_avg_congestion_20", "recent_reward_avg_20", "recent_burnt_fees_avg_20"])


def long_congestion_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, [
        "congestion_proxy_1h", "congestion_proxy_24h",
        "congestion_proxy_1h_window_blocks", "congestion_proxy_24h_window_blocks"])


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, ["txn_volatility_20", "gas_used_volatility_20", "base_fee_volatility_20"])


def one_step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, ["txn_change_1", "gas_used_change_1", "base_fee_change_1"])


def congestion_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, ["congestion_level", "congestion_flag_high", "congestion_flag_low"])


def sustained_congestion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, [
        "short_term_congestion_indicator", "one_hour_high_congestion_flag",
        "twenty_four_hour_high_congestion_flag"])


def momentum_and_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, [
        "txn_momentum_5_20", "gas_used_momentum_5_20", "base_fee_momentum_5_20",
        "congestion_momentum_5_20", "utilization_trend_20"])


def ratio_and_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, [
        "gas_used_to_recent_avg", "txn_to_recent_avg", "base_fee_to_recent_avg",
        "base_fee_spike_flag", "gas_used_spike_flag", "txn_spike_flag"])


def block_interval_and_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, ["block_interval_seconds", "hour_utc", "day_of_week_utc", "is_weekend_utc"])


def next_block_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(spark, data_dir, [
        "target_next_block_number", "target_next_gas_used", "target_next_base_fee_gwei",
        "target_next_congestion_ratio", "target_next_congestion_flag_high"])


def high_congestion_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highly congested blocks and how far they sit above their 20-block mean congestion."""
    df = engineered(spark, data_dir, ["congestion_ratio", "rolling_avg_congestion_20",
                                      "utilization_trend_20", "congestion_flag_high"])
    return df.where(F.col("congestion_flag_high") == 1).drop("congestion_flag_high")
