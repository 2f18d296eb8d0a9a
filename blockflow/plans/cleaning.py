"""Cleaning jobs over the raw block table, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockflow.operators import cleaning as C
from blockflow.schemas import CLEANED_COLUMNS, CLEANED_FIELDS
from blockflow.session import shared_dir, shared_stage
from blockflow.sources.sinks import read_stage_csv, write_stage_csv
from blockflow.sources.tables import input_signature, read_raw_blocks, table_path


def cleaned_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned block table built from the raw rows of `data_dir`, stored once for reuse.

    Jobs of one application that read the same, unchanged raw table share one
    stored copy of the cleaned blocks.
    """
    signature = input_signature(spark, table_path(data_dir, "raw_blocks"))
    return shared_stage(spark, "cleaned-blocks", signature, lambda: C.clean_blocks(read_raw_blocks(spark, data_dir)))


def clean_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_blocks(spark, data_dir)


def normalize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_text_columns(read_raw_blocks(spark, data_dir))


def parse_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_numeric_columns(read_raw_blocks(spark, data_dir))


def parse_percent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_percent_columns(read_raw_blocks(spark, data_dir))


def parse_age_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_age_column(read_raw_blocks(spark, data_dir))


def resolve_block_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.resolve_block_time(read_raw_blocks(spark, data_dir))


def standardize_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.standardize_recipient(read_raw_blocks(spark, data_dir))


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = C.parse_raw_rows(read_raw_blocks(spark, data_dir))
    return C.filter_required(parsed).select(
        "block_number", "txn_count", "gas_used", "gas_limit", "base_fee_gwei",
        "source_page", "source_row", "scraped_at_utc")


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedup_first_seen(C.parse_raw_rows(read_raw_blocks(spark, data_dir)))


def coerce_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.coerce_numeric_columns(read_raw_blocks(spark, data_dir))


def export_stage_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes the cleaned table as header CSV, ascending by block, and returns the text read back.

    Columns keep the cleaned table's order; missing, NaN and infinite values are
    blank and floats keep ten significant digits.
    """
    path = output or shared_dir(spark, "cleaned-csv")
    return write_stage_csv(cleaned_blocks(spark, data_dir), path, CLEANED_COLUMNS, order_by="block_number")


def scan_stage_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The stage CSV at `path` typed as later stages read it; without a path, one exported for the purpose.

    Columns are addressed by name (absent ones read as null), numbers are read
    from the whole value and floats keep the ten significant digits of the export.
    """
    if path is None:
        path = shared_dir(spark, "cleaned-csv")
        write_stage_csv(cleaned_blocks(spark, data_dir), path, CLEANED_COLUMNS, order_by="block_number")
    return C.coerce_stage_table(read_stage_csv(spark, path, CLEANED_COLUMNS), CLEANED_FIELDS)
