"""Readers for the stored block tables.

Every table is a Parquet file or folder under one data directory; its name is the
table name. Reads are lazy, so filters and column choices made later reach the
Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.schemas import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def input_signature(spark: SparkSession, path: str) -> tuple:
    """Size, file count and latest modification time of everything under `path`.

    It changes whenever files are added, removed or rewritten. The totals are
    gathered on the JVM side (one content summary and one listing), so a table
    of very many files costs no per-file round trip from Python.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(root)
    status = fs.getFileStatus(root)
    latest = status.getModificationTime()
    if status.isDirectory():
        for child in fs.listStatus(root):
            latest = max(latest, child.getModificationTime())
    return (fs.makeQualified(root).toString(), summary.getLength(), summary.getFileCount(),
            summary.getDirectoryCount(), latest)


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than the cluster has slots.

    Parsing explorer text is CPU-bound; a small file stored as one row group
    would otherwise be parsed by a single task. Large inputs already have many
    more splits than slots and pass through without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_raw_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw block rows with all 19 columns as strings, spread over the cluster."""
    df = read_table(spark, data_dir, "raw_blocks")
    present = set(df.columns)
    df = df.select([
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in RAW_COLUMNS
    ])
    return spread_input(df)


def read_block_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_pages")


def read_live_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_pages")


def read_block_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_scores")


def read_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_requests")
