"""Jobs over the history merged from all captures, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockflow.operators import history as H
from blockflow.plans.features import engineered
from blockflow.session import shared_folder
from blockflow.sources.tables import (input_signature, read_block_pages, read_live_pages, read_prediction_requests,
                                      read_raw_blocks, spread_input, table_path)


def merged_history(spark: SparkSession, data_dir: str) -> str:
    """Folder with the merged history (`blocks`) and the raw rows left out of it (`set_aside`)."""
    def write(path: str) -> None:
        raw, set_aside = H.split_shifted(read_raw_blocks(spark, data_dir))
        set_aside.write.parquet(f"{path}/set_aside")
        H.merge_history({
            "raw_blocks": raw,
            "block_pages": H.page_rows(spread_input(read_block_pages(spark, data_dir)), "page_id"),
            "live_pages": H.page_rows(spread_input(read_live_pages(spark, data_dir)), "capture_id"),
        }).write.parquet(f"{path}/blocks")

    inputs = [input_signature(spark, table_path(data_dir, name)) for name in ("raw_blocks", "block_pages", "live_pages")]
    return shared_folder(spark, "merged-history", tuple(inputs), write)


def unified_block_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per block over older raw rows, crawled pages and live captures."""
    return spark.read.parquet(f"{merged_history(spark, data_dir)}/blocks")


def unrepaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted raw rows that the merged history leaves out, as their row text doesn't show all metrics."""
    return spark.read.parquet(f"{merged_history(spark, data_dir)}/set_aside")


def backfill_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.backfill_page_plan(unified_block_history(spark, data_dir))


def congestion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.congestion_periods(engineered(spark, data_dir))


def prediction_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.prediction_track_record(read_prediction_requests(spark, data_dir), unified_block_history(spark, data_dir))


def waiting_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.waiting_savings(unified_block_history(spark, data_dir))
