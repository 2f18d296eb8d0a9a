"""Profiles of the cleaned and engineered block history.

Summaries, histograms, correlations, thinned trend lines and per-recipient,
per-hour and per-day reports. Statistics are single aggregations with partial
phases; thinning uses exact series positions from `ordered.with_row_position`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockflow.operators.ordered import over_series, with_row_position
from blockflow.operators.quantiles import exact_quantiles, unpivot_columns
from blockflow.schemas import MODEL_INPUTS

# Metrics summarised by `describe_metrics`.
DESCRIBED_METRICS = ["txn_count", "gas_used", "base_fee_gwei", "congestion_ratio"]
# Metrics binned by `histogram`.
HISTOGRAM_METRICS = ["txn_count", "gas_used"]
HISTOGRAM_BINS = 30
# Series drawn as normalised trend lines, and the most points kept per line.
TREND_SERIES = ["base_fee_gwei", "congestion_ratio", "rolling_avg_congestion_20"]
TREND_MAX_POINTS = 700
# Most high-congestion points kept for inspection.
SPIKE_MAX_POINTS = 120
# Metrics of the correlation matrix, in display order.
CORRELATION_METRICS = [
    "txn_count", "gas_used", "base_fee_gwei", "reward_eth", "burnt_fees_eth", "congestion_ratio",
    "rolling_avg_txn_20", "rolling_avg_gas_used_20", "rolling_avg_base_fee_20", "rolling_avg_congestion_20",
]
# Fewest complete pairs for a defined correlation.
MIN_CORRELATION_PAIRS = 3
TOP_PAIRS = 5
SCREENING_TARGET = "target_next_congestion_ratio"
# Share of a column's sum of squares below which its variance is taken for rounding.
CONSTANT_SHARE = 1e-13


def _finite(c: str) -> Column:
    """The column as a finite double; text that is not a number gives null."""
    v = F.col(c).try_cast("double")
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def describe_metrics(engineered: DataFrame, columns: list[str] = DESCRIBED_METRICS) -> DataFrame:
    """Count, mean, median (interpolated), minimum and maximum of finite values per column."""
    finite = engineered.select(*[_finite(c).alias(c) for c in columns])
    medians = exact_quantiles(finite, columns, [0.5])
    reports = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"), F.avg(c).alias("mean"),
                        F.lit(medians[c, 0.5]).cast("double").alias("median"),
                        F.min(c).alias("min"), F.max(c).alias("max")) for c in columns]
    return finite.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def histogram(cleaned: DataFrame, columns: list[str] = HISTOGRAM_METRICS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins per column, empty bins included; the maximum joins the last bin."""
    long = unpivot_columns(cleaned, columns).where(F.col("value").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    # One row per binned column: broadcast to the value scan.
    binned = (long.join(F.broadcast(ranges), "column_name")
              .select("column_name", F.least(F.lit(bins - 1),
                                             F.floor((F.col("value") - F.col("lo")) / F.col("width"))
                                             .cast("int")).alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.select("column_name", "lo", "width",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(binned, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * F.col("width") + F.col("width")).alias("bin_hi"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def thin_series(points: DataFrame, max_points: int, group: str | None = None) -> DataFrame:
    """Keeps every ceil(n / max_points)-th point of each series in block order, first point included."""
    positioned = with_row_position(points, "block_number", group=group, name="_position")
    if group is None:
        n = points.select(F.count(F.lit(1))).scalar()
        stride = F.greatest(F.lit(1), F.ceil(n / F.lit(max_points)))
        return positioned.where(F.col("_position") % stride == 0).drop("_position")
    # One row per series: broadcast to the positioned points.
    sizes = points.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    stride = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(max_points)))
    joined = positioned.join(F.broadcast(sizes), group)
    return joined.where(F.col("_position") % stride == 0).drop("_position", "_n")


def trend_series_downsampled(engineered: DataFrame, series: list[str] = TREND_SERIES,
                             max_points: int = TREND_MAX_POINTS) -> DataFrame:
    """Min-max scaled series (0.5 when constant), thinned to at most `max_points` points each."""
    points = (engineered.select("block_number", F.explode(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value")) for s in series
    ])).alias("_p")).select("_p.series", "block_number", "_p.value").where(F.col("value").isNotNull()))
    extents = points.groupBy("series").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.5)).otherwise(
        (F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    thinned = thin_series(points, max_points, group="series")
    return (thinned.join(F.broadcast(extents), "series")
            .select("series", "block_number", "value", scaled.alias("scaled")))


def spike_points(engineered: DataFrame, max_points: int = SPIKE_MAX_POINTS) -> DataFrame:
    """High-congestion blocks in block order, thinned to at most `max_points`."""
    high = engineered.where(F.col("congestion_flag_high") == 1).select(
        "block_number", "congestion_ratio", "base_fee_gwei")
    return thin_series(high, max_points)


def _pair_stats(df: DataFrame, columns: list[str], others: list[str]) -> DataFrame:
    """Complete-pair count and centred sums for every pair of `columns` and `others`; nulls are missing.

    Rows stay as they are: each task multiplies matrices of values, with zeros and a mask for missing ones,
    and returns one row per pair. Values are taken relative to the column's median, so that large
    numbers lose no digits and constant columns have no variance at all.
    """
    names = list(dict.fromkeys(columns + others))
    middles = df.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in names]).first()
    middle = np.array([middles[c] or 0.0 for c in names], dtype=float)
    left, right = [names.index(c) for c in columns], [names.index(c) for c in others]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((6, len(left), len(right)))
        for batch in batches:
            values = np.column_stack([column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns])
            known = ~np.isnan(values)
            values, known = np.where(known, values - middle, 0.0), known.astype(float)
            x, y, in_x, in_y = values[:, left], values[:, right], known[:, left], known[:, right]
            total += [in_x.T @ in_y, x.T @ in_y, in_x.T @ y, (x * x).T @ in_y, in_x.T @ (y * y), x.T @ y]
        a, b = np.indices(total.shape[1:]).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *[pa.array(t.ravel()) for t in total]],
                                         names=["a", "b", "n", "x", "y", "xx", "yy", "xy"])

    sums = df.select(*[F.col(c).cast("double") for c in names]).mapInArrow(
        multiply, "a long, b long, n double, x double, y double, xx double, yy double, xy double")
    total = sums.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])

    rows = F.nullif(F.col("n"), F.lit(0.0))

    def spread(squares: str, of: str) -> Column:
        around = F.col(squares) - F.col(of) * F.col(of) / rows
        # What rounding leaves of a column that is constant over the complete pairs is no variance.
        return F.when(around > F.col(squares) * CONSTANT_SHARE, around).otherwise(0.0)

    return total.select(
        F.get(F.lit(columns), F.col("a").cast("int")).alias("col_a"), F.get(F.lit(others), F.col("b").cast("int")).alias("col_b"),
        F.col("n").alias("pairs"), spread("xx", "x").alias("sxx"), spread("yy", "y").alias("syy"),
        (F.col("xy") - F.col("x") * F.col("y") / rows).alias("sxy"))


def _pearson(min_pairs: int = MIN_CORRELATION_PAIRS) -> Column:
    den = F.sqrt(F.col("sxx") * F.col("syy"))
    return F.when((F.col("pairs") >= min_pairs) & (den > 0), F.col("sxy") / den)


def correlation_matrix(engineered: DataFrame, columns: list[str] = CORRELATION_METRICS) -> DataFrame:
    """Pearson r for every ordered pair on pairwise-complete rows; symmetric by construction."""
    finite = engineered.select(*[_finite(c).alias(c) for c in columns])
    stats = _pair_stats(finite, columns, columns)
    return stats.select("col_a", "col_b", F.col("pairs").cast("bigint"), _pearson().alias("r"))


def top_correlated_pairs(matrix: DataFrame, columns: list[str] = CORRELATION_METRICS,
                         top: int = TOP_PAIRS) -> DataFrame:
    """Strongest distinct pairs by |r|, ties broken by column-list position."""
    order = F.array(*[F.lit(c) for c in columns])
    ia = F.array_position(order, F.col("col_a"))
    ib = F.array_position(order, F.col("col_b"))
    ranked = (matrix.where((ia < ib) & F.col("r").isNotNull())
              .select("col_a", "col_b", "r", ia.alias("_ia"), ib.alias("_ib"))
              .orderBy(F.abs("r").desc(), "_ia", "_ib").limit(top))
    # At most `top` rows remain, so numbering them in one window is free.
    return ranked.select(
        F.row_number().over(Window.orderBy(F.abs("r").desc(), "_ia", "_ib")).cast("int").alias("rank"),
        "col_a", "col_b", "r")


def feature_screening(engineered: DataFrame) -> DataFrame:
    """Candidates ranked by |r| with the next block's congestion; undefined r dropped."""
    candidates = [c for c in engineered.columns if c in MODEL_INPUTS]
    finite = engineered.select(*[_finite(c).alias(c) for c in candidates + [SCREENING_TARGET]])
    stats = _pair_stats(finite, candidates, [SCREENING_TARGET])
    order = F.array(*[F.lit(c) for c in candidates])
    return (stats.select(F.col("col_a").alias("feature"), _pearson().alias("r"),
                         F.col("pairs").cast("bigint").alias("rows_used"))
            .where(F.col("r").isNotNull())
            .select("feature", F.col("r").alias("correlation_with_next_congestion_ratio"),
                    F.abs("r").alias("absolute_correlation"), "rows_used",
                    F.array_position(order, F.col("feature")).alias("_order"))
            .orderBy(F.col("absolute_correlation").desc(), "_order").drop("_order"))


def flag_counts(engineered: DataFrame) -> DataFrame:
    """Blocks, high-congestion blocks, base-fee spikes and the median congestion."""
    counts = engineered.agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(F.col("congestion_flag_high") == 1).alias("high_congestion_blocks"),
        F.count_if(F.col("base_fee_spike_flag") == 1).alias("base_fee_spikes"),
    )
    median = exact_quantiles(engineered, ["congestion_ratio"], [0.5])["congestion_ratio", 0.5]
    return counts.select("blocks", "high_congestion_blocks", "base_fee_spikes",
                         F.lit(median).cast("double").alias("median_congestion"))


def builder_activity(engineered: DataFrame) -> DataFrame:
    """Blocks, share, mean congestion and fees and block range per fee recipient."""
    total = engineered.select(F.count(F.lit(1))).scalar()
    return engineered.groupBy("fee_recipient").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.avg("congestion_ratio").alias("avg_congestion"),
        F.avg("base_fee_gwei").alias("avg_base_fee_gwei"),
        F.sum("reward_eth").alias("total_reward_eth"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    ).select("fee_recipient", "blocks", (F.col("blocks") / total).alias("share"),
             "avg_congestion", "avg_base_fee_gwei", "total_reward_eth", "first_block", "last_block")


def hourly_congestion_profile(engineered: DataFrame) -> DataFrame:
    """Blocks, mean congestion, high share and mean base fee per UTC weekday and hour."""
    return (engineered.where(F.col("block_datetime_utc").isNotNull())
            .groupBy("day_of_week_utc", "hour_utc")
            .agg(F.count(F.lit(1)).alias("blocks"),
                 F.avg("congestion_ratio").alias("avg_congestion"),
                 F.avg("congestion_flag_high").alias("high_share"),
                 F.avg("base_fee_gwei").alias("avg_base_fee_gwei")))


def utc_day(ts: str) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def daily_fee_summary(cleaned: DataFrame) -> DataFrame:
    """Per UTC day: blocks, gas, burnt fees, rewards, mean base fee and block range."""
    return (cleaned.where(F.col("block_datetime_utc").isNotNull())
            .groupBy(utc_day("block_datetime_utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("blocks"),
                 F.sum("gas_used").alias("total_gas_used"),
                 F.sum("burnt_fees_eth").alias("total_burnt_eth"),
                 F.sum("reward_eth").alias("total_reward_eth"),
                 F.avg("base_fee_gwei").alias("avg_base_fee_gwei"),
                 F.min("block_number").alias("min_block"),
                 F.max("block_number").alias("max_block")))


def history_gaps(cleaned: DataFrame) -> DataFrame:
    """Ranges of block numbers missing between consecutive cleaned blocks."""
    def build(frame: DataFrame, w) -> DataFrame:
        return frame.withColumns({
            "_prev": F.lag("block_number").over(w),
            "_prev_time": F.lag("block_timestamp_unix").over(w),
        })

    pairs = over_series(cleaned.select("block_number", "block_timestamp_unix"), "block_number", build,
                        history=1)
    return pairs.where(F.col("block_number") > F.col("_prev") + 1).select(
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("block_number") - 1).alias("gap_end"),
        (F.col("block_number") - F.col("_prev") - 1).alias("missing_blocks"),
        (F.col("block_timestamp_unix") - F.col("_prev_time")).alias("seconds"),
    )


def latest_block_snapshot(engineered: DataFrame) -> DataFrame:
    """Headline fields of the newest block (missing integers shown as 0) and the rows available."""
    fields = F.struct("block_number", "block_datetime_utc", "txn_count", "gas_used", "gas_limit",
                      "base_fee_gwei", "congestion_ratio")
    row = engineered.agg(F.max_by(fields, "block_number").alias("b"), F.count(F.lit(1)).alias("rows_used"))
    return row.where(F.col("b").isNotNull()).select(
        F.coalesce("b.block_number", F.lit(0)).cast("bigint").alias("block_number"),
        F.col("b.block_datetime_utc").alias("block_datetime_utc"),
        F.coalesce("b.txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("b.gas_used", F.lit(0)).cast("bigint").alias("gas_used"),
        F.coalesce("b.gas_limit", F.lit(0)).cast("bigint").alias("gas_limit"),
        F.col("b.base_fee_gwei").alias("base_fee_gwei"),
        F.col("b.congestion_ratio").alias("congestion_ratio"),
        "rows_used")
