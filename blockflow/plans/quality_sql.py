"""DuckDB SQL stating what the data-quality jobs return.

Tests compare these with the Spark jobs over the same stored tables; the jobs
never use them.
"""

from blockflow.plans.cleaning_sql import (CLEAN_BLOCKS_SQL, PARSED_RAW_ROWS_SQL, REQUIRED_ROWS_SQL, _collapse,
                                          _integer, _is_missing, _number)

CLEANING_FUNNEL_SQL = f"""
WITH req AS ({REQUIRED_ROWS_SQL}), kept AS ({CLEAN_BLOCKS_SQL}),
n AS (SELECT (SELECT count(*) FROM raw_blocks) AS raw_rows, (SELECT count(*) FROM req) AS complete_rows,
             (SELECT count(*) FROM kept) AS kept_rows)
SELECT raw_rows, raw_rows AS candidate_rows, raw_rows - complete_rows AS incomplete_rows,
       complete_rows - kept_rows AS duplicate_rows, kept_rows
FROM n
"""

_SEVEN = ["block_number_raw", "txn_count_raw", "gas_used_raw", "gas_limit_raw", "base_fee_raw", "reward_raw",
          "fee_recipient_raw"]
_CLEANED = ["block_number", "slot", "block_datetime_utc", "block_timestamp_unix", "age_raw",
            "age_seconds_at_scrape", "blobs_count", "blobs_percent", "txn_count", "fee_recipient", "gas_used",
            "gas_used_percent", "gas_limit", "base_fee_gwei", "reward_eth", "burnt_fees_eth", "burnt_fees_percent",
            "source_page", "source_row", "source_url", "scraped_at_utc"]


def _raw_missing(c: str) -> str:
    return _is_missing(_collapse(f"CAST({c} AS VARCHAR)"))


def _cleaned_missing(c: str) -> str:
    return f"({c} IS NULL OR {_is_missing(f'trim(CAST({c} AS VARCHAR))')})"


_RAW_PARTS = " UNION ALL ".join(
    f"SELECT 'raw' AS stage, '{c}' AS column_name, count_if({_raw_missing(c)}) AS missing FROM raw_blocks"
    for c in _SEVEN)
_CLEANED_PARTS = " UNION ALL ".join(
    f"SELECT 'cleaned', '{c}', count_if({_cleaned_missing(c)}) FROM kept" for c in _CLEANED)

MISSING_COUNTS_SQL = f"""
WITH kept AS ({CLEAN_BLOCKS_SQL})
SELECT stage, column_name, CAST(missing AS BIGINT) AS missing FROM ({_RAW_PARTS} UNION ALL {_CLEANED_PARTS}) t
"""

_NINE = [("block_number", "block_number_raw"), ("slot", "slot_raw"), ("blobs_count", "blobs_raw"),
         ("txn_count", "txn_count_raw"), ("gas_used", "gas_used_raw"), ("gas_limit", "gas_limit_raw"),
         ("base_fee_gwei", "base_fee_raw"), ("reward_eth", "reward_raw"), ("burnt_fees_eth", "burnt_fees_raw")]

_INVALID_PARTS = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count_if(NOT {_is_missing(f'r_{n}')} AND {n} IS NULL) AS invalid FROM joined"
    for n, _ in _NINE)

INVALID_CONVERSION_COUNTS_SQL = f"""
WITH texts AS (
  SELECT {', '.join(f"{_collapse(f'CAST({r} AS VARCHAR)')} AS r_{n}" for n, r in _NINE)} FROM raw_blocks
), joined AS (
  SELECT *, {', '.join(f"{_integer(f'r_{n}')} AS {n}" if n not in ('base_fee_gwei', 'reward_eth', 'burnt_fees_eth')
                       else f"{_number(f'r_{n}')} AS {n}" for n, _ in _NINE)}
  FROM texts
)
SELECT column_name, CAST(invalid AS BIGINT) AS invalid FROM ({_INVALID_PARTS}) t WHERE invalid > 0
"""

_PAIRS = [("block", "block_number_raw", "block_number"), ("txn", "txn_count_raw", "txn_count"),
          ("gas used", "gas_used_raw", "gas_used"), ("gas limit", "gas_limit_raw", "gas_limit"),
          ("base fee", "base_fee_raw", "base_fee_gwei"), ("reward", "reward_raw", "reward_eth"),
          ("burnt fees", "burnt_fees_raw", "burnt_fees_eth")]

MISSINGNESS_BEFORE_AFTER_SQL = f"""
WITH kept AS ({CLEAN_BLOCKS_SQL}),
r AS (SELECT count(*) AS n, {', '.join(f"count_if({_raw_missing(rc)}) AS m{i}" for i, (_, rc, _) in enumerate(_PAIRS))}
      FROM raw_blocks),
c AS (SELECT count(*) AS n, {', '.join(f"count_if({cc} IS NULL) AS m{i}" for i, (_, _, cc) in enumerate(_PAIRS))}
      FROM kept)
{' UNION ALL '.join(
    f"SELECT '{label}' AS label, CASE WHEN r.n = 0 THEN 0.0 ELSE 100.0 * r.m{i} / r.n END AS raw_pct, "
    f"CASE WHEN c.n = 0 THEN 0.0 ELSE 100.0 * c.m{i} / c.n END AS cleaned_pct FROM r, c"
    for i, (label, _, _) in enumerate(_PAIRS))}
"""

AUDIT_PAGE_YIELD_SQL = """
SELECT source_url, try_cast(trim(source_page) AS BIGINT) AS source_page, scraped_at_utc, count(*) AS rows,
  count(DISTINCT nullif(trim(block_number_raw), '')) AS distinct_blocks,
  CAST(CASE WHEN count(*) < 100 THEN 1 ELSE 0 END AS INTEGER) AS short_page,
  count_if(parse_method = 'block_link_fallback') AS fallback_rows
FROM raw_blocks GROUP BY source_url, source_page, scraped_at_utc
"""

CRAWL_OVERLAP_REPORT_SQL = f"""
WITH parsed AS (
  SELECT r.*, {_integer(_collapse('CAST(block_number_raw AS VARCHAR)'))} AS block_no,
         coalesce({_integer(_collapse('CAST(source_page AS VARCHAR)'))}, 999999) AS page_no,
         coalesce({_integer(_collapse('CAST(source_row AS VARCHAR)'))}, 999999) AS row_no
  FROM raw_blocks r
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY block_no ORDER BY page_no, row_no) AS pick FROM parsed
  WHERE block_no IS NOT NULL
)
SELECT block_no AS block_number, count(*) AS copies,
  count(DISTINCT struct_pack(p := source_page, s := scraped_at_utc)) AS distinct_pages,
  CAST(max(CASE WHEN pick = 1 THEN page_no END) AS BIGINT) AS first_page,
  CAST(max(CASE WHEN pick = 1 THEN row_no END) AS BIGINT) AS first_row,
  count(*) - count(DISTINCT struct_pack(source_url, source_page, source_row, scraped_at_utc, block_number_raw,
    slot_raw, age_raw, block_datetime_raw, block_timestamp_unix_raw, blobs_raw, txn_count_raw, fee_recipient_raw,
    gas_used_raw, gas_limit_raw, base_fee_raw, reward_raw, burnt_fees_raw, parse_method, raw_row_text))
    AS identical_copies
FROM ranked GROUP BY block_no HAVING count(*) > 1
"""
