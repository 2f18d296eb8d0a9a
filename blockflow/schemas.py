"""Column lists and schemas of the block tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 text columns of a raw block row, in table order.
RAW_COLUMNS = [
    "source_url", "source_page", "source_row", "scraped_at_utc",
    "block_number_raw", "slot_raw", "age_raw", "block_datetime_raw",
    "block_timestamp_unix_raw", "blobs_raw", "txn_count_raw", "fee_recipient_raw",
    "gas_used_raw", "gas_limit_raw", "base_fee_raw", "reward_raw", "burnt_fees_raw",
    "parse_method", "raw_row_text",
]
RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RAW_COLUMNS])

# The 21 columns of a cleaned block, in table order, with their types.
CLEANED_FIELDS = [
    ("block_number", T.LongType()),
    ("slot", T.LongType()),
    ("block_datetime_utc", T.TimestampType()),
    ("block_timestamp_unix", T.LongType()),
    ("age_raw", T.StringType()),
    ("age_seconds_at_scrape", T.LongType()),
    ("blobs_count", T.LongType()),
    ("blobs_percent", T.DoubleType()),
    ("txn_count", T.LongType()),
    ("fee_recipient", T.StringType()),
    ("gas_used", T.LongType()),
    ("gas_used_percent", T.DoubleType()),
    ("gas_limit", T.LongType()),
    ("base_fee_gwei", T.DoubleType()),
    ("reward_eth", T.DoubleType()),
    ("burnt_fees_eth", T.DoubleType()),
    ("burnt_fees_percent", T.DoubleType()),
    ("source_page", T.LongType()),
    ("source_row", T.LongType()),
    ("source_url", T.StringType()),
    ("scraped_at_utc", T.StringType()),
]
CLEANED_COLUMNS = [name for name, _ in CLEANED_FIELDS]
CLEANED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CLEANED_FIELDS])
# What a cleaned block measures. Its other columns say which block it is, when it was made and where it was read.
METRIC_COLUMNS = ["blobs_count", "blobs_percent", "txn_count", "gas_used", "gas_used_percent", "gas_limit",
                  "base_fee_gwei", "reward_eth", "burnt_fees_eth", "burnt_fees_percent"]

# Numeric fields parsed from raw text: output column, raw column, integer or not.
NUMERIC_FIELDS = [
    ("block_number", "block_number_raw", True),
    ("slot", "slot_raw", True),
    ("blobs_count", "blobs_raw", True),
    ("txn_count", "txn_count_raw", True),
    ("gas_used", "gas_used_raw", True),
    ("gas_limit", "gas_limit_raw", True),
    ("base_fee_gwei", "base_fee_raw", False),
    ("reward_eth", "reward_raw", False),
    ("burnt_fees_eth", "burnt_fees_raw", False),
]

# Fields without which a raw row cannot become a cleaned block.
REQUIRED_FIELDS = ["block_number", "txn_count", "gas_used", "gas_limit", "base_fee_gwei"]

# Raw columns whose missing values the quality report counts.
KEY_RAW_COLUMNS = [
    "block_number_raw", "txn_count_raw", "gas_used_raw", "gas_limit_raw",
    "base_fee_raw", "reward_raw", "fee_recipient_raw",
]

# Features added by feature engineering, in table order, with their types.
FEATURE_FIELDS = [
    ("congestion_ratio", T.DoubleType()),
    ("rolling_avg_txn_5", T.DoubleType()),
    ("rolling_avg_txn_20", T.DoubleType()),
    ("rolling_avg_gas_used_5", T.DoubleType()),
    ("rolling_avg_gas_used_20", T.DoubleType()),
    ("rolling_avg_base_fee_5", T.DoubleType()),
    ("rolling_avg_base_fee_20", T.DoubleType()),
    ("rolling_avg_congestion_5", T.DoubleType()),
    ("rolling_avg_congestion_20", T.DoubleType()),
    ("txn_change_1", T.DoubleType()),
    ("gas_used_change_1", T.DoubleType()),
    ("base_fee_change_1", T.DoubleType()),
    ("txn_volatility_20", T.DoubleType()),
    ("gas_used_volatility_20", T.DoubleType()),
    ("base_fee_volatility_20", T.DoubleType()),
    ("short_term_congestion_indicator", T.IntegerType()),
    ("congestion_proxy_1h", T.DoubleType()),
    ("congestion_proxy_24h", T.DoubleType()),
    ("congestion_proxy_1h_window_blocks", T.LongType()),
    ("congestion_proxy_24h_window_blocks", T.LongType()),
    ("congestion_flag_high", T.IntegerType()),
    ("congestion_flag_low", T.IntegerType()),
    ("congestion_level", T.StringType()),
    ("one_hour_high_congestion_flag", T.IntegerType()),
    ("twenty_four_hour_high_congestion_flag", T.IntegerType()),
    ("txn_momentum_5_20", T.DoubleType()),
    ("gas_used_momentum_5_20", T.DoubleType()),
    ("base_fee_momentum_5_20", T.DoubleType()),
    ("congestion_momentum_5_20", T.DoubleType()),
    ("utilization_trend_20", T.DoubleType()),
    ("gas_used_to_recent_avg", T.DoubleType()),
    ("txn_to_recent_avg", T.DoubleType()),
    ("base_fee_to_recent_avg", T.DoubleType()),
    ("base_fee_spike_flag", T.IntegerType()),
    ("gas_used_spike_flag", T.IntegerType()),
    ("txn_spike_flag", T.IntegerType()),
    ("recent_reward_avg_20", T.DoubleType()),
    ("recent_burnt_fees_avg_20", T.DoubleType()),
    ("block_interval_seconds", T.LongType()),
    ("hour_utc", T.IntegerType()),
    ("day_of_week_utc", T.IntegerType()),
    ("is_weekend_utc", T.IntegerType()),
]
# Values of the next block, which models learn to predict.
TARGET_FIELDS = [
    ("target_next_block_number", T.LongType()),
    ("target_next_gas_used", T.LongType()),
    ("target_next_base_fee_gwei", T.DoubleType()),
    ("target_next_congestion_ratio", T.DoubleType()),
    ("target_next_congestion_flag_high", T.IntegerType()),
]
ENGINEERED_FIELDS = FEATURE_FIELDS + TARGET_FIELDS
TARGET_COLUMNS = [name for name, _ in TARGET_FIELDS]
# Numbers that are known of a block once it is made, so that models may learn from them.
MODEL_INPUTS = METRIC_COLUMNS + [name for name, kind in FEATURE_FIELDS if kind != T.StringType()]
ENGINEERED_COLUMNS = CLEANED_COLUMNS + [name for name, _ in ENGINEERED_FIELDS]

PAGE_COLUMNS = ["html", "url", "page", "scraped_at_utc"]
