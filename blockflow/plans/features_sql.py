"""DuckDB SQL stating what the feature, profile and settlement jobs return.

All of them start from the cleaned block table as `CLEAN_BLOCKS_SQL` states it.
Tests compare them with the Spark jobs; the jobs never use them.
"""

from blockflow.plans.cleaning_sql import CLEAN_BLOCKS_SQL

_BLOCKS = f"blocks AS ({CLEAN_BLOCKS_SQL})"


def _frame(n: int) -> str:
    return f"OVER (ORDER BY block_number ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_RATIO = "CASE WHEN gas_limit = 0 THEN NULL ELSE CAST(gas_used AS DOUBLE) / gas_limit END"

# Cleaned blocks with the congestion ratio and the rolling means.
_ROLLED = f"""
{_BLOCKS}, rated AS (SELECT *, {_RATIO} AS congestion_ratio FROM blocks),
rolled AS (
  SELECT *,
    avg(txn_count) {_frame(5)} AS rolling_avg_txn_5, avg(txn_count) {_frame(20)} AS rolling_avg_txn_20,
    avg(gas_used) {_frame(5)} AS rolling_avg_gas_used_5, avg(gas_used) {_frame(20)} AS rolling_avg_gas_used_20,
    avg(base_fee_gwei) {_frame(5)} AS rolling_avg_base_fee_5,
    avg(base_fee_gwei) {_frame(20)} AS rolling_avg_base_fee_20,
    avg(congestion_ratio) {_frame(5)} AS rolling_avg_congestion_5,
    avg(congestion_ratio) {_frame(20)} AS rolling_avg_congestion_20,
    avg(reward_eth) {_frame(20)} AS recent_reward_avg_20,
    avg(burnt_fees_eth) {_frame(20)} AS recent_burnt_fees_avg_20
  FROM rated
)"""

CONGESTION_RATIO_SQL = f"""
WITH {_BLOCKS} SELECT block_number, {_RATIO} AS congestion_ratio FROM blocks
"""

ROLLING_MEANS_SQL = f"""
WITH {_ROLLED}
SELECT block_number, rolling_avg_txn_5, rolling_avg_txn_20, rolling_avg_gas_used_5, rolling_avg_gas_used_20,
  rolling_avg_base_fee_5, rolling_avg_base_fee_20, rolling_avg_congestion_5, rolling_avg_congestion_20,
  recent_reward_avg_20, recent_burnt_fees_avg_20
FROM rolled
"""

CONGESTION_STATE_SQL = f"""
WITH {_BLOCKS}, r AS (SELECT block_number, {_RATIO} AS x FROM blocks)
SELECT block_number,
  CASE WHEN x >= 0.8 THEN 'high' WHEN x <= 0.4 THEN 'low' WHEN x IS NOT NULL THEN 'medium' END AS congestion_level,
  CASE WHEN x >= 0.8 THEN 1 ELSE 0 END AS congestion_flag_high,
  CASE WHEN x IS NULL OR x <= 0.4 THEN 1 ELSE 0 END AS congestion_flag_low
FROM r
"""


def _change(c: str) -> str:
    prev = f"lag(coalesce({c}, 0)) OVER (ORDER BY block_number)"
    return f"CAST(coalesce(coalesce({c}, 0) - {prev}, 0) AS DOUBLE)"


ONE_STEP_CHANGES_SQL = f"""
WITH {_BLOCKS}
SELECT block_number, {_change('txn_count')} AS txn_change_1, {_change('gas_used')} AS gas_used_change_1,
       {_change('base_fee_gwei')} AS base_fee_change_1
FROM blocks
"""


def _stdev(c: str) -> str:
    return f"coalesce(CASE WHEN count({c}) {_frame(20)} > 1 THEN stddev_pop({c}) {_frame(20)} END, 0.0)"


ROLLING_VOLATILITY_SQL = f"""
WITH {_BLOCKS}
SELECT block_number, {_stdev('txn_count')} AS txn_volatility_20, {_stdev('gas_used')} AS gas_used_volatility_20,
       {_stdev('base_fee_gwei')} AS base_fee_volatility_20
FROM blocks
"""

LONG_CONGESTION_PROXIES_SQL = f"""
WITH {_BLOCKS}, r AS (SELECT block_number, {_RATIO} AS x FROM blocks)
SELECT block_number, avg(x) {_frame(300)} AS congestion_proxy_1h, avg(x) {_frame(7200)} AS congestion_proxy_24h,
       count(x) {_frame(300)} AS congestion_proxy_1h_window_blocks,
       count(x) {_frame(7200)} AS congestion_proxy_24h_window_blocks
FROM r
"""

BLOCK_INTERVAL_AND_CALENDAR_SQL = f"""
WITH {_BLOCKS}
SELECT block_number,
  block_timestamp_unix - lag(block_timestamp_unix) OVER (ORDER BY block_number) AS block_interval_seconds,
  CAST(hour(block_datetime_utc) AS INTEGER) AS hour_utc,
  CAST(isodow(block_datetime_utc) - 1 AS INTEGER) AS day_of_week_utc,
  CAST(CASE WHEN block_datetime_utc IS NULL THEN NULL WHEN isodow(block_datetime_utc) >= 6 THEN 1 ELSE 0 END
       AS INTEGER) AS is_weekend_utc
FROM blocks
"""

NEXT_BLOCK_TARGETS_SQL = f"""
WITH {_BLOCKS}, r AS (SELECT *, {_RATIO} AS x FROM blocks), w AS (
  SELECT block_number,
    lead(block_number) OVER o AS target_next_block_number, lead(gas_used) OVER o AS target_next_gas_used,
    lead(base_fee_gwei) OVER o AS target_next_base_fee_gwei, lead(x) OVER o AS target_next_congestion_ratio,
    lead(CASE WHEN x >= 0.8 THEN 1 ELSE 0 END) OVER o AS target_next_congestion_flag_high
  FROM r WINDOW o AS (ORDER BY block_number)
) SELECT * FROM w
"""

MOMENTUM_AND_TREND_SQL = f"""
WITH {_ROLLED}
SELECT block_number, rolling_avg_txn_5 - rolling_avg_txn_20 AS txn_momentum_5_20,
  rolling_avg_gas_used_5 - rolling_avg_gas_used_20 AS gas_used_momentum_5_20,
  rolling_avg_base_fee_5 - rolling_avg_base_fee_20 AS base_fee_momentum_5_20,
  rolling_avg_congestion_5 - rolling_avg_congestion_20 AS congestion_momentum_5_20,
  congestion_ratio - rolling_avg_congestion_20 AS utilization_trend_20
FROM rolled
"""

RATIO_AND_SPIKE_FLAGS_SQL = f"""
WITH {_ROLLED}, q AS (
  SELECT block_number,
    CASE WHEN rolling_avg_gas_used_20 = 0 THEN NULL ELSE gas_used / rolling_avg_gas_used_20 END AS g,
    CASE WHEN rolling_avg_txn_20 = 0 THEN NULL ELSE txn_count / rolling_avg_txn_20 END AS t,
    CASE WHEN rolling_avg_base_fee_20 = 0 THEN NULL ELSE base_fee_gwei / rolling_avg_base_fee_20 END AS b
  FROM rolled
)
SELECT block_number, g AS gas_used_to_recent_avg, t AS txn_to_recent_avg, b AS base_fee_to_recent_avg,
  CASE WHEN b >= 1.5 THEN 1 ELSE 0 END AS base_fee_spike_flag,
  CASE WHEN g >= 1.25 THEN 1 ELSE 0 END AS gas_used_spike_flag,
  CASE WHEN t >= 1.5 THEN 1 ELSE 0 END AS txn_spike_flag
FROM q
"""

SUSTAINED_CONGESTION_FLAGS_SQL = f"""
WITH {_ROLLED}, p AS (
  SELECT block_number, rolling_avg_congestion_5 AS s, avg(congestion_ratio) {_frame(300)} AS h,
         avg(congestion_ratio) {_frame(7200)} AS d
  FROM rolled
)
SELECT block_number, CASE WHEN s >= 0.75 THEN 1 ELSE 0 END AS short_term_congestion_indicator,
  CASE WHEN h >= 0.75 THEN 1 ELSE 0 END AS one_hour_high_congestion_flag,
  CASE WHEN d >= 0.75 THEN 1 ELSE 0 END AS twenty_four_hour_high_congestion_flag
FROM p
"""

_SIX = ["txn_count", "gas_used", "gas_limit", "base_fee_gwei", "reward_eth", "burnt_fees_eth"]

_LONG_SIX = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM blocks" for c in _SIX)

EXACT_QUANTILES_SQL = f"""
WITH {_BLOCKS}, long AS ({_LONG_SIX}), q AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY column_name
)
SELECT column_name, CAST(0.25 AS DOUBLE) AS p, q1 AS value FROM q
UNION ALL SELECT column_name, CAST(0.5 AS DOUBLE), q2 FROM q
UNION ALL SELECT column_name, CAST(0.75 AS DOUBLE), q3 FROM q
"""

IQR_OUTLIERS_SQL = f"""
WITH {_BLOCKS}, long AS ({_LONG_SIX}),
q AS (SELECT column_name, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM long GROUP BY column_name),
f AS (SELECT column_name, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.column_name,
  CASE WHEN n >= 4 THEN q1 END AS q1, CASE WHEN n >= 4 THEN q3 END AS q3,
  CASE WHEN n >= 4 THEN lower END AS lower, CASE WHEN n >= 4 THEN upper END AS upper,
  CASE WHEN n >= 4 THEN (SELECT count(*) FROM long l WHERE l.column_name = f.column_name
                          AND (l.v < f.lower OR l.v > f.upper)) ELSE 0 END AS outliers
FROM f
"""

DESCRIBE_METRICS_SQL = f"""
WITH {_BLOCKS}, long AS (
  SELECT 'txn_count' AS column_name, CAST(txn_count AS DOUBLE) AS v FROM blocks
  UNION ALL SELECT 'gas_used', CAST(gas_used AS DOUBLE) FROM blocks
  UNION ALL SELECT 'base_fee_gwei', base_fee_gwei FROM blocks
  UNION ALL SELECT 'congestion_ratio', {_RATIO} FROM blocks
)
SELECT column_name, count(v) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median, min(v) AS min, max(v) AS max
FROM long WHERE v IS NULL OR isfinite(v) GROUP BY column_name
"""

HISTOGRAM_SQL = f"""
WITH {_BLOCKS}, long AS (
  SELECT 'txn_count' AS column_name, CAST(txn_count AS DOUBLE) AS v FROM blocks WHERE txn_count IS NOT NULL
  UNION ALL SELECT 'gas_used', CAST(gas_used AS DOUBLE) FROM blocks WHERE gas_used IS NOT NULL
), ext AS (
  SELECT column_name,
    CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM long GROUP BY column_name
), binned AS (
  SELECT l.column_name, least(29, CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER)) AS bin, count(*) AS n
  FROM long l JOIN ext USING (column_name) GROUP BY ALL
)
SELECT e.column_name, CAST(b.bin AS INTEGER) AS bin, e.lo + b.bin * ((e.hi - e.lo) / 30) AS bin_lo,
       e.lo + b.bin * ((e.hi - e.lo) / 30) + (e.hi - e.lo) / 30 AS bin_hi, CAST(coalesce(n, 0) AS BIGINT) AS count
FROM ext e CROSS JOIN range(30) b(bin) LEFT JOIN binned k ON k.column_name = e.column_name AND k.bin = b.bin
"""

HISTORY_GAPS_SQL = f"""
WITH {_BLOCKS}, p AS (
  SELECT block_number AS b, block_timestamp_unix AS tb,
         lag(block_number) OVER (ORDER BY block_number) AS a,
         lag(block_timestamp_unix) OVER (ORDER BY block_number) AS ta
  FROM blocks
)
SELECT a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing_blocks, tb - ta AS seconds
FROM p WHERE a IS NOT NULL AND b > a + 1
"""

DAILY_FEE_SUMMARY_SQL = f"""
WITH {_BLOCKS}
SELECT CAST(block_datetime_utc AS DATE) AS day, count(*) AS blocks, CAST(sum(gas_used) AS BIGINT) AS total_gas_used,
  sum(burnt_fees_eth) AS total_burnt_eth, sum(reward_eth) AS total_reward_eth,
  avg(base_fee_gwei) AS avg_base_fee_gwei, min(block_number) AS min_block, max(block_number) AS max_block
FROM blocks WHERE block_datetime_utc IS NOT NULL GROUP BY ALL
"""

LATEST_BLOCK_SNAPSHOT_SQL = f"""
WITH {_BLOCKS}
SELECT block_number, block_datetime_utc, coalesce(txn_count, 0) AS txn_count, coalesce(gas_used, 0) AS gas_used,
  coalesce(gas_limit, 0) AS gas_limit, base_fee_gwei, {_RATIO} AS congestion_ratio,
  (SELECT count(*) FROM blocks) AS rows_used
FROM blocks ORDER BY block_number DESC LIMIT 1
"""

DIRECTION_LABEL_SQL = f"""
WITH {_BLOCKS}, n AS (
  SELECT block_number, gas_used, lead(gas_used) OVER o AS next_gas, lead(block_number) OVER o AS next_block
  FROM blocks WINDOW o AS (ORDER BY block_number)
)
SELECT block_number, CAST(CASE WHEN next_gas > gas_used THEN 1 ELSE 0 END AS INTEGER) AS label
FROM n WHERE next_block IS NOT NULL AND gas_used IS NOT NULL AND next_gas IS NOT NULL
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH labelled AS ({DIRECTION_LABEL_SQL}), pos AS (
  SELECT *, row_number() OVER (ORDER BY block_number) - 1 AS i, count(*) OVER () AS n FROM labelled
)
SELECT block_number, label,
  CASE WHEN i < floor(0.6 * n) THEN 'train' WHEN i < floor(0.8 * n) THEN 'validation' ELSE 'test' END AS split
FROM pos
"""

VERIFY_NEXT_BLOCK_SQL = f"""
WITH {_BLOCKS}, r AS (
  SELECT request_id, block_number, gas_used, lower(trim(predicted_direction)) AS predicted FROM prediction_requests
), s AS (
  SELECT r.request_id, n.block_number AS next_block_number, n.gas_used AS next_gas_used, r.gas_used, r.predicted
  FROM r LEFT JOIN blocks n ON n.block_number = r.block_number + 1
), d AS (
  SELECT *, CASE WHEN next_block_number IS NOT NULL AND gas_used IS NOT NULL AND next_gas_used IS NOT NULL
                 THEN CASE WHEN next_gas_used > gas_used THEN 'higher' ELSE 'lower' END END AS actual_direction
  FROM s
), m AS (
  SELECT *, CASE WHEN actual_direction IS NOT NULL AND predicted IN ('higher', 'lower')
                 THEN predicted = actual_direction END AS match
  FROM d
)
SELECT request_id, next_block_number, next_gas_used, actual_direction, match,
  CASE WHEN next_block_number IS NULL THEN 'pending' WHEN match THEN 'matched' WHEN NOT match THEN 'mismatched'
       ELSE 'invalid' END AS message
FROM m
"""

REQUEST_VOLUME_SQL = """
SELECT lower(trim(model)) AS model, lower(trim(predicted_direction)) AS direction, count(*) AS requests,
  count(DISTINCT block_number) AS distinct_blocks, min(requested_at) AS first_request, max(requested_at) AS last_request
FROM prediction_requests GROUP BY ALL
"""

FLAG_BLOCKED_PAGES_SQL = """
SELECT 'block_pages' AS source, CAST(page_id AS BIGINT) AS id,
       contains(html, 'Access Denied') OR contains(html, 'Just a moment') AS blocked FROM block_pages
UNION ALL
SELECT 'live_pages', CAST(capture_id AS BIGINT),
       contains(html, 'Access Denied') OR contains(html, 'Just a moment') FROM live_pages
"""

LATE_CAPTURE_AUDIT_SQL = """
WITH t AS (
  SELECT capture_id, poll_id, timezone('UTC', CAST(scraped_at_utc AS TIMESTAMPTZ)) AS ts FROM live_pages
), w AS (
  SELECT *, max(ts) OVER (ORDER BY capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM t
)
SELECT CAST(capture_id AS BIGINT) AS capture_id, CAST(poll_id AS BIGINT) AS poll_id, ts AS scraped_at_utc,
  CAST(floor((epoch_us(newest) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM w WHERE epoch_us(newest) - epoch_us(ts) > 60000000
"""

BUILDER_ACTIVITY_SQL = f"""
WITH {_BLOCKS}, r AS (SELECT *, {_RATIO} AS x FROM blocks)
SELECT fee_recipient, count(*) AS blocks, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM blocks) AS share,
  avg(x) AS avg_congestion, avg(base_fee_gwei) AS avg_base_fee_gwei, sum(reward_eth) AS total_reward_eth,
  min(block_number) AS first_block, max(block_number) AS last_block
FROM r GROUP BY fee_recipient
"""

HOURLY_CONGESTION_PROFILE_SQL = f"""
WITH {_BLOCKS}, r AS (SELECT *, {_RATIO} AS x FROM blocks WHERE block_datetime_utc IS NOT NULL)
SELECT CAST(isodow(block_datetime_utc) - 1 AS INTEGER) AS day_of_week_utc,
  CAST(hour(block_datetime_utc) AS INTEGER) AS hour_utc, count(*) AS blocks, avg(x) AS avg_congestion,
  avg(CASE WHEN x >= 0.8 THEN 1.0 ELSE 0.0 END) AS high_share, avg(base_fee_gwei) AS avg_base_fee_gwei
FROM r GROUP BY ALL
"""

_TEN = ["txn_count", "gas_used", "base_fee_gwei", "reward_eth", "burnt_fees_eth", "congestion_ratio",
        "rolling_avg_txn_20", "rolling_avg_gas_used_20", "rolling_avg_base_fee_20", "rolling_avg_congestion_20"]

_TEN_LONG = " UNION ALL ".join(
    f"SELECT block_number, '{c}' AS name, {i} AS pos, CAST({c} AS DOUBLE) AS v FROM rolled" for i, c in enumerate(_TEN))

CORRELATION_MATRIX_SQL = f"""
WITH {_ROLLED}, long AS ({_TEN_LONG}),
pairs AS (
  SELECT a.name AS col_a, b.name AS col_b, regr_count(b.v, a.v) AS n, regr_sxx(b.v, a.v) AS sxx,
         regr_syy(b.v, a.v) AS syy, regr_sxy(b.v, a.v) AS sxy
  FROM long a JOIN long b USING (block_number) GROUP BY a.name, b.name
)
SELECT col_a, col_b, CAST(n AS BIGINT) AS pairs,
  CASE WHEN n >= 3 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
FROM pairs
"""

TOP_CORRELATED_PAIRS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL}),
o AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i})" for i, c in enumerate(_TEN))}) t(name, pos)),
u AS (
  SELECT m.col_a, m.col_b, m.r, oa.pos AS pa, ob.pos AS pb FROM m
  JOIN o oa ON oa.name = m.col_a JOIN o ob ON ob.name = m.col_b
  WHERE oa.pos < ob.pos AND m.r IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, pa, pb) AS INTEGER) AS rank, col_a, col_b, r
FROM u ORDER BY abs(r) DESC, pa, pb LIMIT 5
"""

FLAG_COUNTS_SQL = f"""
WITH {_ROLLED}, f AS (
  SELECT congestion_ratio,
    CASE WHEN congestion_ratio >= 0.8 THEN 1 ELSE 0 END AS high,
    CASE WHEN rolling_avg_base_fee_20 <> 0 AND base_fee_gwei / rolling_avg_base_fee_20 >= 1.5 THEN 1 ELSE 0 END AS spike
  FROM rolled
)
SELECT count(*) AS blocks, count_if(high = 1) AS high_congestion_blocks, count_if(spike = 1) AS base_fee_spikes,
  quantile_cont(congestion_ratio, 0.5) AS median_congestion
FROM f
"""

SPIKE_POINTS_SQL = f"""
WITH {_BLOCKS}, r AS (SELECT block_number, {_RATIO} AS x, base_fee_gwei FROM blocks),
h AS (SELECT *, row_number() OVER (ORDER BY block_number) - 1 AS i, count(*) OVER () AS k FROM r WHERE x >= 0.8)
SELECT block_number, x AS congestion_ratio, base_fee_gwei FROM h WHERE i % CAST(ceil(k / 120.0) AS BIGINT) = 0
"""

TREND_SERIES_DOWNSAMPLED_SQL = f"""
WITH {_ROLLED}, long AS (
  SELECT 'base_fee_gwei' AS series, block_number, base_fee_gwei AS value FROM rolled WHERE base_fee_gwei IS NOT NULL
  UNION ALL SELECT 'congestion_ratio', block_number, congestion_ratio FROM rolled WHERE congestion_ratio IS NOT NULL
  UNION ALL SELECT 'rolling_avg_congestion_20', block_number, rolling_avg_congestion_20 FROM rolled
    WHERE rolling_avg_congestion_20 IS NOT NULL
), p AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY block_number) - 1 AS i,
    count(*) OVER (PARTITION BY series) AS n, min(value) OVER (PARTITION BY series) AS lo,
    max(value) OVER (PARTITION BY series) AS hi
  FROM long
)
SELECT series, block_number, value, CASE WHEN hi = lo THEN 0.5 ELSE (value - lo) / (hi - lo) END AS scaled
FROM p WHERE i % CAST(ceil(n / 700.0) AS BIGINT) = 0
"""
