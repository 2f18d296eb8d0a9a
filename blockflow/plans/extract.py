"""Page extraction jobs, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockflow.operators import extract as X
from blockflow.session import stage_table
from blockflow.sources.tables import read_block_pages, read_live_pages, read_raw_blocks, spread_input


def _page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_table(X.tokenize(spread_input(read_block_pages(spark, data_dir)), "page_id"))


def extract_pages_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.pages_to_raw(spread_input(read_block_pages(spark, data_dir)), "page_id")


def extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_table_rows(_page_tokens(spark, data_dir)).withColumnRenamed("page_key", "page_id")


def map_cells_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = X.extract_table_rows(_page_tokens(spark, data_dir))
    return X.map_cells_by_header(rows).withColumnRenamed("page_key", "page_id")


def map_cells_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = X.extract_table_rows(_page_tokens(spark, data_dir))
    return X.map_cells_by_position(X.map_cells_by_header(rows)).withColumnRenamed("page_key", "page_id")


def extract_flat_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_flat_metrics(read_raw_blocks(spark, data_dir))


def repair_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.repair_raw_rows(read_raw_blocks(spark, data_dir))


def extract_time_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_time_tokens(read_raw_blocks(spark, data_dir))


def page_block_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_block_links(_page_tokens(spark, data_dir))


def flag_blocked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.flag_blocked_pages(read_block_pages(spark, data_dir), read_live_pages(spark, data_dir))


def scan_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All captured pages with the page number and size that their URL asks for."""
    return X.saved_pages(read_block_pages(spark, data_dir), read_live_pages(spark, data_dir))


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_coverage(read_block_pages(spark, data_dir), page_block_links(spark, data_dir))
