"""Rolling, congestion, spike, calendar and next-block features of the block history.

All frames count rows of the cleaned history in block order (gaps in block
numbers are ignored), include the current row and are partial at the start. A
null takes a place in a frame but adds nothing to it.

Short frames (5 and 20 rows) use native row frames. The 300- and 7,200-row
congestion proxies use the difference of running sums and counts, which costs
O(1) per row instead of re-aggregating the frame for every row. Windows run over
the chunked layout of `blockflow.operators.ordered`, never as one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockflow.operators.ordered import DEFAULT_CHUNK_ROWS, DEFAULT_MAX_BUCKETS, over_series
from blockflow.schemas import CLEANED_COLUMNS, ENGINEERED_FIELDS

# Congestion thresholds on gas used / gas limit.
HIGH_CONGESTION = 0.80
LOW_CONGESTION = 0.40
SUSTAINED_CONGESTION = 0.75
# Spike thresholds on value / 20-row mean.
BASE_FEE_SPIKE_RATIO = 1.50
GAS_USED_SPIKE_RATIO = 1.25
TXN_SPIKE_RATIO = 1.50
# Row frames standing for an hour and a day of 12-second blocks.
SECONDS_PER_BLOCK = 12
BLOCKS_PER_HOUR = 3600 // SECONDS_PER_BLOCK
BLOCKS_PER_DAY = 24 * 3600 // SECONDS_PER_BLOCK

SHORT, LONG = 5, 20

# Rows of history each feature needs before its row, and rows after it.
_NEEDS_HOUR = {"congestion_proxy_1h", "congestion_proxy_1h_window_blocks", "one_hour_high_congestion_flag"}
_NEEDS_DAY = {"congestion_proxy_24h", "congestion_proxy_24h_window_blocks",
              "twenty_four_hour_high_congestion_flag"}
_NEEDS_ONE = {"txn_change_1", "gas_used_change_1", "base_fee_change_1", "block_interval_seconds"}
_NEEDS_NEXT = {"target_next_block_number", "target_next_gas_used", "target_next_base_fee_gwei",
               "target_next_congestion_ratio", "target_next_congestion_flag_high"}
_NO_WINDOW = {"congestion_ratio", "congestion_flag_high", "congestion_flag_low", "congestion_level",
              "hour_utc", "day_of_week_utc", "is_weekend_utc"}


def history_needed(columns: list[str]) -> tuple[int, int]:
    """(rows before, rows after) that the given engineered columns read."""
    history, lookahead = 0, 0
    for c in columns:
        if c in _NEEDS_DAY:
            history = max(history, BLOCKS_PER_DAY)
        elif c in _NEEDS_HOUR:
            history = max(history, BLOCKS_PER_HOUR)
        elif c in _NEEDS_ONE:
            history = max(history, 1)
        elif c in _NEEDS_NEXT:
            lookahead = 1
        elif c not in _NO_WINDOW and c not in CLEANED_COLUMNS:
            history = max(history, LONG - 1)
    return history, lookahead


def congestion_ratio(gas_used: Column, gas_limit: Column) -> Column:
    """Gas used / gas limit; null for a null input or a zero limit."""
    return F.try_divide(gas_used.cast("double"), gas_limit.cast("double"))


def _flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is null."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def congestion_state_columns(ratio: Column) -> dict[str, Column]:
    return {
        "congestion_flag_high": _flag(ratio >= HIGH_CONGESTION),
        "congestion_flag_low": (F.coalesce(ratio <= LOW_CONGESTION, F.lit(False)) | ratio.isNull()).cast("int"),
        "congestion_level": (F.when(ratio >= HIGH_CONGESTION, "high")
                             .when(ratio <= LOW_CONGESTION, "low")
                             .when(ratio.isNotNull(), "medium")),
    }


def calendar_columns(ts: Column) -> dict[str, Column]:
    """UTC hour, weekday with Monday 0, and weekend flag; all null without a time."""
    # From Unix seconds, so the session's time zone plays no part; 1970 began on a Thursday.
    seconds = F.unix_seconds(ts)
    weekday = F.pmod(F.floor(seconds / 86_400) + 3, F.lit(7))
    return {
        "hour_utc": F.floor(F.pmod(seconds, F.lit(86_400)) / 3_600).cast("int"),
        "day_of_week_utc": weekday.cast("int"),
        "is_weekend_utc": F.when(ts.isNotNull(), (weekday >= 5).cast("int")),
    }


def _trailing_mean(c: str, w: Window, n: int) -> Column:
    return F.avg(F.col(c)).over(w.rowsBetween(-(n - 1), 0))


def _running_frame(c: str, w: Window, n: int) -> tuple[Column, Column]:
    """(sum, count of non-null values) over the last n rows, from running totals."""
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(running)
    count = F.count(F.col(c)).over(running)
    frame_sum = total - F.coalesce(F.lag(total, n).over(w), F.lit(0.0))
    frame_count = count - F.coalesce(F.lag(count, n).over(w), F.lit(0))
    return frame_sum, frame_count


def _add_window_features(frame: DataFrame, w: Window) -> DataFrame:
    """All windowed feature columns, given the series window `w`."""
    r = "congestion_ratio"
    means = {
        "rolling_avg_txn_5": _trailing_mean("txn_count", w, SHORT),
        "rolling_avg_txn_20": _trailing_mean("txn_count", w, LONG),
        "rolling_avg_gas_used_5": _trailing_mean("gas_used", w, SHORT),
        "rolling_avg_gas_used_20": _trailing_mean("gas_used", w, LONG),
        "rolling_avg_base_fee_5": _trailing_mean("base_fee_gwei", w, SHORT),
        "rolling_avg_base_fee_20": _trailing_mean("base_fee_gwei", w, LONG),
        "rolling_avg_congestion_5": _trailing_mean(r, w, SHORT),
        "rolling_avg_congestion_20": _trailing_mean(r, w, LONG),
        "recent_reward_avg_20": _trailing_mean("reward_eth", w, LONG),
        "recent_burnt_fees_avg_20": _trailing_mean("burnt_fees_eth", w, LONG),
    }
    first_row = F.lag("block_number").over(w).isNull()

    def change(c: str) -> Column:
        diff = F.coalesce(F.col(c), F.lit(0)) - F.coalesce(F.lag(c).over(w), F.lit(0))
        return F.when(first_row, F.lit(0.0)).otherwise(diff.cast("double"))

    def volatility(c: str) -> Column:
        return F.coalesce(F.stddev_pop(F.col(c).cast("double")).over(w.rowsBetween(-(LONG - 1), 0)),
                          F.lit(0.0))

    hour_sum, hour_count = _running_frame(r, w, BLOCKS_PER_HOUR)
    day_sum, day_count = _running_frame(r, w, BLOCKS_PER_DAY)
    next_ratio = F.lead(r).over(w)
    windowed = {
        **means,
        "txn_change_1": change("txn_count"),
        "gas_used_change_1": change("gas_used"),
        "base_fee_change_1": change("base_fee_gwei"),
        "txn_volatility_20": volatility("txn_count"),
        "gas_used_volatility_20": volatility("gas_used"),
        "base_fee_volatility_20": volatility("base_fee_gwei"),
        "congestion_proxy_1h": F.when(hour_count > 0, hour_sum / hour_count),
        "congestion_proxy_24h": F.when(day_count > 0, day_sum / day_count),
        "congestion_proxy_1h_window_blocks": hour_count.cast("bigint"),
        "congestion_proxy_24h_window_blocks": day_count.cast("bigint"),
        "block_interval_seconds": (F.col("block_timestamp_unix")
                                   - F.lag("block_timestamp_unix").over(w)).cast("bigint"),
        "target_next_block_number": F.lead("block_number").over(w),
        "target_next_gas_used": F.lead("gas_used").over(w),
        "target_next_base_fee_gwei": F.lead("base_fee_gwei").over(w),
        "target_next_congestion_ratio": next_ratio,
        "_next_exists": F.lead("block_number").over(w).isNotNull(),
    }
    return frame.withColumns(windowed)


def _add_derived_features(df: DataFrame) -> DataFrame:
    """Features computed from the windowed columns of the same row."""
    c = F.col
    derived = {
        "short_term_congestion_indicator": _flag(c("rolling_avg_congestion_5") >= SUSTAINED_CONGESTION),
        "one_hour_high_congestion_flag": _flag(c("congestion_proxy_1h") >= SUSTAINED_CONGESTION),
        "twenty_four_hour_high_congestion_flag": _flag(c("congestion_proxy_24h") >= SUSTAINED_CONGESTION),
        "txn_momentum_5_20": c("rolling_avg_txn_5") - c("rolling_avg_txn_20"),
        "gas_used_momentum_5_20": c("rolling_avg_gas_used_5") - c("rolling_avg_gas_used_20"),
        "base_fee_momentum_5_20": c("rolling_avg_base_fee_5") - c("rolling_avg_base_fee_20"),
        "congestion_momentum_5_20": c("rolling_avg_congestion_5") - c("rolling_avg_congestion_20"),
        "utilization_trend_20": c("congestion_ratio") - c("rolling_avg_congestion_20"),
        "gas_used_to_recent_avg": F.try_divide(c("gas_used").cast("double"), c("rolling_avg_gas_used_20")),
        "txn_to_recent_avg": F.try_divide(c("txn_count").cast("double"), c("rolling_avg_txn_20")),
        "base_fee_to_recent_avg": F.try_divide(c("base_fee_gwei"), c("rolling_avg_base_fee_20")),
        "target_next_congestion_flag_high": F.when(
            c("_next_exists"), _flag(c("target_next_congestion_ratio") >= HIGH_CONGESTION)),
    }
    df = df.withColumns(derived)
    spikes = {
        "base_fee_spike_flag": _flag(c("base_fee_to_recent_avg") >= BASE_FEE_SPIKE_RATIO),
        "gas_used_spike_flag": _flag(c("gas_used_to_recent_avg") >= GAS_USED_SPIKE_RATIO),
        "txn_spike_flag": _flag(c("txn_to_recent_avg") >= TXN_SPIKE_RATIO),
    }
    return df.withColumns(spikes)


def with_row_features(cleaned: DataFrame) -> DataFrame:
    """Cleaned blocks plus the features that need no neighbouring row."""
    ratio = congestion_ratio(F.col("gas_used"), F.col("gas_limit"))
    df = cleaned.withColumn("congestion_ratio", ratio)
    return df.withColumns({**congestion_state_columns(F.col("congestion_ratio")),
                           **calendar_columns(F.col("block_datetime_utc"))})


def engineer_features(cleaned: DataFrame, columns: list[str] | None = None,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS,
                      max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """The 68-column engineered block table, or `block_number` plus `columns` of it.

    Only as much history as the requested columns read is routed to each chunk.
    Rows are unordered; sort by `block_number` when exporting.
    """
    all_columns = CLEANED_COLUMNS + [name for name, _ in ENGINEERED_FIELDS]
    wanted = all_columns if columns is None else ["block_number"] + [c for c in columns if c != "block_number"]
    history, lookahead = history_needed(wanted)
    base = with_row_features(cleaned.select(*CLEANED_COLUMNS))
    if history == 0 and lookahead == 0 and all(c in base.columns for c in wanted):
        return base.select(*wanted)

    def build(frame: DataFrame, w: Window) -> DataFrame:
        return _add_derived_features(_add_window_features(frame, w))

    out = over_series(base, "block_number", build, history=history, lookahead=lookahead,
                      chunk_rows=chunk_rows, max_buckets=max_buckets)
    types = dict(ENGINEERED_FIELDS)
    return out.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in wanted])
