"""Data-quality jobs over the raw captures, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockflow.operators import quality as Q
from blockflow.plans.cleaning import cleaned_blocks
from blockflow.sources.tables import read_raw_blocks


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cleaning_funnel(read_raw_blocks(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_counts(read_raw_blocks(spark, data_dir), cleaned_blocks(spark, data_dir))


def invalid_conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.invalid_conversion_counts(read_raw_blocks(spark, data_dir))


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.exact_quartiles(cleaned_blocks(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_deciles(cleaned_blocks(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.iqr_outliers(cleaned_blocks(spark, data_dir))


def missingness_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missingness_before_after(read_raw_blocks(spark, data_dir), cleaned_blocks(spark, data_dir))


def audit_page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.audit_page_yield(read_raw_blocks(spark, data_dir))


def crawl_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.crawl_overlap_report(read_raw_blocks(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_distinct_counts(read_raw_blocks(spark, data_dir))
