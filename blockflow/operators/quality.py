"""Data-quality aggregates of the raw captures and the cleaning job.

Every report is one or two aggregations with partial (map-side) phases; long
forms are produced by exploding an array of structs over the one-row result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.functions import text as T
from blockflow.operators.cleaning import collapsed, complete_condition, parse_fields, recipient_column
from blockflow.operators.quantiles import exact_quantiles, unpivot_columns
from blockflow.schemas import CLEANED_FIELDS, KEY_RAW_COLUMNS, NUMERIC_FIELDS

# The six cleaned metrics profiled by quantile and outlier reports.
PROFILED_METRICS = ["txn_count", "gas_used", "gas_limit", "base_fee_gwei", "reward_eth", "burnt_fees_eth"]
QUARTILES = [0.25, 0.5, 0.75]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
# Tukey fence multiplier.
IQR_MULTIPLIER = 1.5
# Fewest values for which fences are computed.
MIN_VALUES_FOR_FENCES = 4
# Rows a full explorer page holds.
PAGE_SIZE = 100

# Label, raw column and cleaned column of the before/after missingness pairs.
MISSINGNESS_PAIRS = [
    ("block", "block_number_raw", "block_number"),
    ("txn", "txn_count_raw", "txn_count"),
    ("gas used", "gas_used_raw", "gas_used"),
    ("gas limit", "gas_limit_raw", "gas_limit"),
    ("base fee", "base_fee_raw", "base_fee_gwei"),
    ("reward", "reward_raw", "reward_eth"),
    ("burnt fees", "burnt_fees_raw", "burnt_fees_eth"),
]


def _long(row_df: DataFrame, entries: list[tuple], names: list[str]) -> DataFrame:
    """Explode a one-row aggregate into rows; each entry is a tuple of Columns."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(entry, names)]) for entry in entries]
    return row_df.select(F.explode(F.array(*structs)).alias("_e")).select(*[f"_e.{n}" for n in names])


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Raw, candidate, incomplete, duplicate and kept row counts of the cleaning job."""
    parsed = parse_fields(raw)
    complete = complete_condition()
    totals = parsed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(complete).alias("complete_rows"),
        F.count_distinct(F.when(complete, F.col("block_number"))).alias("kept_rows"),
    )
    return totals.select(
        "raw_rows",
        F.col("raw_rows").alias("candidate_rows"),
        (F.col("raw_rows") - F.col("complete_rows")).alias("incomplete_rows"),
        (F.col("complete_rows") - F.col("kept_rows")).alias("duplicate_rows"),
        "kept_rows",
    )


def missing_counts(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Missing values per key raw column (all rows) and per cleaned column (kept rows)."""
    text = collapsed(raw)
    raw_counts = text.agg(*[F.count_if(T.is_missing(c)).alias(c) for c in KEY_RAW_COLUMNS])
    raw_long = _long(raw_counts, [(F.lit("raw"), F.lit(c), F.col(c)) for c in KEY_RAW_COLUMNS],
                     ["stage", "column_name", "missing"])

    def cleaned_missing(name: str, dtype) -> F.Column:
        c = F.col(name)
        if dtype.typeName() == "string":
            return c.isNull() | T.is_missing(F.trim(c))
        return c.isNull()

    clean_counts = cleaned.agg(*[F.count_if(cleaned_missing(n, t)).alias(n) for n, t in CLEANED_FIELDS])
    clean_long = _long(clean_counts, [(F.lit("cleaned"), F.lit(n), F.col(n)) for n, _ in CLEANED_FIELDS],
                       ["stage", "column_name", "missing"])
    return raw_long.unionByName(clean_long)


def invalid_conversion_counts(raw: DataFrame) -> DataFrame:
    """Present but unparseable values per numeric field, counted before any row is dropped."""
    flags = tuple(f"{r}_missing" for _, r, _ in NUMERIC_FIELDS)
    parsed = parse_fields(raw, keep=flags)
    counts = parsed.agg(*[
        F.count_if(F.col(n).isNull() & ~F.col(f"{r}_missing")).alias(n) for n, r, _ in NUMERIC_FIELDS
    ])
    long = _long(counts, [(F.lit(n), F.col(n)) for n, _, _ in NUMERIC_FIELDS], ["column_name", "invalid"])
    return long.where(F.col("invalid") > 0)


def _grid(spark_df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Every (column_name, p) pair, derived from the input's session."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("p")) for c in columns for p in probs]
    return spark_df.sparkSession.range(1).select(F.explode(F.array(*entries)).alias("_g")).select("_g.*")


def quantile_table(cleaned: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Exact quantiles per (column_name, p); null value for a column without values."""
    rows = [(c, p, value) for (c, p), value in exact_quantiles(cleaned, columns, probs).items()]
    return cleaned.sparkSession.createDataFrame(rows, "column_name string, p double, value double")


def exact_quartiles(cleaned: DataFrame) -> DataFrame:
    return quantile_table(cleaned, PROFILED_METRICS, QUARTILES)


def iqr_outliers(cleaned: DataFrame) -> DataFrame:
    """Tukey fences and the values strictly outside them, per profiled metric."""
    quartiles = exact_quantiles(cleaned, PROFILED_METRICS, [0.25, 0.75])

    def report(c: str) -> Column:
        q1, q3 = (F.lit(quartiles[c, p]).cast("double") for p in (0.25, 0.75))
        enough = F.count(c) >= MIN_VALUES_FOR_FENCES
        lower, upper = q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
        outside = F.count_if((F.col(c).cast("double") < lower) | (F.col(c).cast("double") > upper))
        return F.struct(F.lit(c).alias("column_name"), q1.alias("q1"), q3.alias("q3"),
                        F.when(enough, lower).alias("lower"), F.when(enough, upper).alias("upper"),
                        F.when(enough, outside).otherwise(F.lit(0)).cast("bigint").alias("outliers"))

    return cleaned.agg(F.array(*[report(c) for c in PROFILED_METRICS]).alias("reports")).select(F.inline("reports"))


def missingness_before_after(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Percent missing per field pair, raw table against cleaned table; 0 for an empty table."""
    text = collapsed(raw)
    raw_agg = text.agg(F.count(F.lit(1)).alias("_n"),
                       *[F.count_if(T.is_missing(r)).alias(label) for label, r, _ in MISSINGNESS_PAIRS])
    clean_agg = cleaned.agg(F.count(F.lit(1)).alias("_n"),
                            *[F.count_if(F.col(c).isNull()).alias(label) for label, _, c in MISSINGNESS_PAIRS])

    def pct(df: DataFrame, name: str) -> DataFrame:
        long = _long(df, [(F.lit(label), F.col(label), F.col("_n")) for label, _, _ in MISSINGNESS_PAIRS],
                     ["label", "missing", "rows"])
        return long.select("label", F.when(F.col("rows") > 0, 100.0 * F.col("missing") / F.col("rows"))
                           .otherwise(F.lit(0.0)).alias(name))

    return pct(raw_agg, "raw_pct").join(pct(clean_agg, "cleaned_pct"), "label")


def audit_page_yield(raw: DataFrame) -> DataFrame:
    """Rows, distinct blocks, short-page flag and fallback rows per captured page."""
    block = F.nullif(F.trim(F.col("block_number_raw")), F.lit(""))
    pages = raw.groupBy("source_url", "source_page", "scraped_at_utc").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(block).alias("distinct_blocks"),
        F.count_if(F.col("parse_method") == "block_link_fallback").alias("fallback_rows"),
    )
    return pages.select(
        "source_url",
        F.trim("source_page").try_cast("bigint").alias("source_page"),
        "scraped_at_utc", "rows", "distinct_blocks",
        (F.col("rows") < PAGE_SIZE).cast("int").alias("short_page"),
        "fallback_rows",
    )


def crawl_overlap_report(raw: DataFrame) -> DataFrame:
    """Blocks captured on more than one row: copies, pages, first capture and identical copies.

    Distinct counts are computed by Spark's two-phase distinct aggregation, which
    first folds equal (block, value) pairs map-side, so a block captured on a
    third of all rows does not land its copies in one task.
    """
    parsed = parse_fields(raw, original=True)
    pair = F.struct(F.coalesce("source_page", F.lit(999999)).alias("page"),
                    F.coalesce("source_row", F.lit(999999)).alias("row"))
    # Row texts run to kilobytes; their hash is all that is shuffled.
    row_hash = F.unhex(F.sha2(F.to_json("_original"), 256))
    copies = (parsed.where(F.col("block_number").isNotNull())
              .groupBy("block_number")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.count_distinct(F.struct(F.col("_original.source_page"), F.col("_original.scraped_at_utc")))
                   .alias("distinct_pages"),
                   F.min(pair).alias("first"),
                   F.count_distinct(row_hash).alias("distinct_rows")))
    return copies.where(F.col("copies") > 1).select(
        "block_number", "copies", "distinct_pages",
        F.col("first.page").cast("bigint").alias("first_page"),
        F.col("first.row").cast("bigint").alias("first_row"),
        (F.col("copies") - F.col("distinct_rows")).alias("identical_copies"),
    )


def approx_distinct_counts(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct blocks, recipients and captured pages."""
    block = F.nullif(F.trim(F.col("block_number_raw")), F.lit(""))
    return raw.agg(
        F.approx_count_distinct(block, relative_error).alias("distinct_blocks"),
        F.approx_count_distinct(recipient_column("fee_recipient_raw"), relative_error).alias("distinct_recipients"),
        F.approx_count_distinct(F.xxhash64("source_url", "scraped_at_utc"), relative_error).alias("distinct_pages"),
    )


def approx_deciles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles per profiled metric; rank error at most n / accuracy."""
    long = unpivot_columns(cleaned, PROFILED_METRICS).where(F.col("value").isNotNull())
    approx = long.groupBy("column_name").agg(F.percentile_approx("value", DECILES, accuracy).alias("q"))
    q = approx.select("column_name", F.posexplode("q").alias("i", "value"))
    q = q.select("column_name", F.element_at(F.array(*[F.lit(p) for p in DECILES]), F.col("i") + 1).alias("p"),
                 "value")
    return _grid(cleaned, PROFILED_METRICS, DECILES).join(q, ["column_name", "p"], "left")
