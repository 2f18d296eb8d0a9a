"""DuckDB SQL stating what the cleaning jobs return.

Tests run these over the same stored tables, registered as views under their
table names, and compare them with the Spark jobs. They are a second, plain
statement of the rules and are never used by the jobs themselves.
"""

# Every run of white space (ASCII, NBSP and other Unicode spaces) as one space, ends trimmed.
_WS = r"[\s\pZ\x{0085}\x{000B}]+"


def _collapse(col: str) -> str:
    return f"trim(regexp_replace(coalesce({col}, ''), '{_WS}', ' ', 'g'))"


def _is_missing(text: str) -> str:
    return f"(lower({text}) IN ('', 'nan', 'none', 'null', 'n/a', 'na', '-'))"


def _number(text: str) -> str:
    """First signed decimal number after rejoining '0 . 5', removing commas and unit words."""
    joined = f"regexp_replace({text}, '(\\d+)\\s+\\.\\s+(\\d+)', '\\1.\\2', 'g')"
    no_commas = f"replace({joined}, ',', '')"
    no_units = (f"regexp_replace({no_commas}, "
                f"'(?i)\\b(gwei|eth|wei|gas|txns?|transactions?|fee recipient:)\\b', ' ', 'g')")
    token = f"nullif(regexp_extract({no_units}, '[-+]?\\d*\\.?\\d+(?:[eE][-+]?\\d+)?', 0), '')"
    value = f"try_cast({token} AS DOUBLE)"
    return f"(CASE WHEN {_is_missing(text)} THEN NULL WHEN isfinite({value}) THEN {value} END)"


def _integer(text: str) -> str:
    return f"try_cast(trunc({_number(text)}) AS BIGINT)"


def _percent(text: str) -> str:
    t = f"replace({text}, ',', '')"
    inner = f"nullif(regexp_extract({t}, '\\(([-+]?\\d*\\.?\\d+)\\s*%\\)', 1), '')"
    bare = f"nullif(regexp_extract({t}, '([-+]?\\d*\\.?\\d+)\\s*%', 1), '')"
    return f"(CASE WHEN {_is_missing(text)} THEN NULL ELSE try_cast(coalesce({inner}, {bare}) AS DOUBLE) END)"


_AGE_UNITS = "sec|secs|second|seconds|min|mins|minute|minutes|hr|hrs|hour|hours|day|days"


def _age_seconds(text: str) -> str:
    amount = f"try_cast(nullif(regexp_extract({text}, '(\\d+)\\s+({_AGE_UNITS})', 1), '') AS BIGINT)"
    unit = f"regexp_extract({text}, '(\\d+)\\s+({_AGE_UNITS})', 2)"
    mult = (f"(CASE WHEN starts_with({unit}, 'sec') THEN 1 WHEN starts_with({unit}, 'min') THEN 60 "
            f"WHEN starts_with({unit}, 'h') THEN 3600 WHEN starts_with({unit}, 'day') THEN 86400 END)")
    return f"(CASE WHEN {_is_missing(text)} THEN NULL ELSE {amount} * {mult} END)"


_RAW = ["source_url", "source_page", "source_row", "scraped_at_utc", "block_number_raw", "slot_raw",
        "age_raw", "block_datetime_raw", "block_timestamp_unix_raw", "blobs_raw", "txn_count_raw",
        "fee_recipient_raw", "gas_used_raw", "gas_limit_raw", "base_fee_raw", "reward_raw",
        "burnt_fees_raw", "parse_method", "raw_row_text"]

_COLLAPSED = ",\n    ".join(f"{_collapse('CAST(' + c + ' AS VARCHAR)')} AS {c}" for c in _RAW)

_display = f"trim(regexp_replace(replace(block_datetime_raw, 'UTC', ''), '{_WS}', ' ', 'g'))"

# One row per raw row with every field parsed, before any row is dropped.
PARSED_RAW_ROWS_SQL = f"""
WITH text AS (
  SELECT
    {_COLLAPSED}
  FROM raw_blocks
), fields AS (
  SELECT
    block_number_raw,
    {_integer('block_number_raw')} AS block_number,
    {_integer('slot_raw')} AS slot,
    {_integer('block_timestamp_unix_raw')} AS unix_value,
    CASE WHEN {_display} ~ '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}$'
         THEN try_strptime({_display}, '%Y-%m-%d %H:%M:%S')
         WHEN {_display} ~ '^[A-Za-z]{{3}}-\\d{{1,2}}-\\d{{4}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}} [AaPp][Mm]$'
         THEN try_strptime({_display}, '%b-%d-%Y %I:%M:%S %p') END AS display_time,
    timezone('UTC', try_cast(nullif(scraped_at_utc, '') AS TIMESTAMPTZ)) AS scraped_time,
    age_raw,
    {_age_seconds('age_raw')} AS age_seconds_at_scrape,
    {_integer('blobs_raw')} AS blobs_count,
    {_percent('blobs_raw')} AS blobs_percent,
    {_integer('txn_count_raw')} AS txn_count,
    coalesce(nullif(trim(regexp_replace(fee_recipient_raw, '(?i)^fee recipient:\\s*', '')), ''), 'Unknown')
      AS fee_recipient,
    {_integer('gas_used_raw')} AS gas_used,
    {_percent('gas_used_raw')} AS gas_used_percent,
    {_integer('gas_limit_raw')} AS gas_limit,
    {_number('base_fee_raw')} AS base_fee_gwei,
    {_number('reward_raw')} AS reward_eth,
    {_number('burnt_fees_raw')} AS burnt_fees_eth,
    {_percent('burnt_fees_raw')} AS burnt_fees_percent,
    {_integer('source_page')} AS source_page,
    {_integer('source_row')} AS source_row,
    source_url,
    scraped_at_utc
  FROM text
), timed AS (
  SELECT *,
    CASE WHEN unix_value IS NOT NULL AND unix_value <> 0 THEN make_timestamp(unix_value * 1000000)
         WHEN display_time IS NOT NULL THEN display_time
         ELSE scraped_time - to_seconds(age_seconds_at_scrape) END AS block_datetime_utc
  FROM fields
)
SELECT block_number_raw, block_number, slot, block_datetime_utc,
  CASE WHEN unix_value IS NOT NULL AND unix_value <> 0 THEN unix_value
       ELSE CAST(floor(epoch_us(block_datetime_utc) / 1000000) AS BIGINT) END AS block_timestamp_unix,
  age_raw, age_seconds_at_scrape, blobs_count, blobs_percent, txn_count, fee_recipient, gas_used,
  gas_used_percent, gas_limit, base_fee_gwei, reward_eth, burnt_fees_eth, burnt_fees_percent,
  source_page, source_row, source_url, scraped_at_utc
FROM timed
"""

CLEANED_COLUMN_LIST = ("block_number, slot, block_datetime_utc, block_timestamp_unix, age_raw, "
                       "age_seconds_at_scrape, blobs_count, blobs_percent, txn_count, fee_recipient, "
                       "gas_used, gas_used_percent, gas_limit, base_fee_gwei, reward_eth, burnt_fees_eth, "
                       "burnt_fees_percent, source_page, source_row, source_url, scraped_at_utc")

# Rows with all five required fields.
REQUIRED_ROWS_SQL = f"""
SELECT * FROM ({PARSED_RAW_ROWS_SQL}) parsed
WHERE block_number IS NOT NULL AND txn_count IS NOT NULL AND gas_used IS NOT NULL
  AND gas_limit IS NOT NULL AND base_fee_gwei IS NOT NULL
"""

_FIRST_ORDER = ("coalesce(source_page, 999999), coalesce(source_row, 999999), scraped_at_utc, "
                + ", ".join(f"{c} NULLS FIRST" for c in CLEANED_COLUMN_LIST.split(", ")[1:]))

# The cleaned block table: one complete row per block, the first capture by page and row.
CLEAN_BLOCKS_SQL = f"""
SELECT {CLEANED_COLUMN_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY block_number ORDER BY {_FIRST_ORDER}) AS pick
  FROM ({REQUIRED_ROWS_SQL}) required
) ranked WHERE pick = 1
"""

PARSE_NUMERIC_COLUMNS_SQL = f"""
SELECT block_number_raw, block_number, slot, blobs_count, txn_count, gas_used, gas_limit,
       base_fee_gwei, reward_eth, burnt_fees_eth
FROM ({PARSED_RAW_ROWS_SQL}) parsed
"""

PARSE_PERCENT_COLUMNS_SQL = f"""
SELECT block_number_raw, blobs_percent, gas_used_percent, burnt_fees_percent
FROM ({PARSED_RAW_ROWS_SQL}) parsed
"""

PARSE_AGE_COLUMN_SQL = f"""
SELECT block_number_raw, age_raw, age_seconds_at_scrape AS age_seconds
FROM ({PARSED_RAW_ROWS_SQL}) parsed
"""

RESOLVE_BLOCK_TIME_SQL = f"""
SELECT block_number_raw, block_datetime_utc, block_timestamp_unix
FROM ({PARSED_RAW_ROWS_SQL}) parsed
"""

STANDARDIZE_RECIPIENT_SQL = f"""
SELECT block_number_raw, fee_recipient
FROM ({PARSED_RAW_ROWS_SQL}) parsed
"""

FILTER_REQUIRED_SQL = f"""
SELECT block_number, txn_count, gas_used, gas_limit, base_fee_gwei, source_page, source_row, scraped_at_utc
FROM ({REQUIRED_ROWS_SQL}) required
"""

DEDUP_FIRST_SEEN_SQL = f"""
SELECT block_number, source_page, source_row, scraped_at_utc, duplicates_dropped FROM (
  SELECT *, row_number() OVER (PARTITION BY block_number ORDER BY {_FIRST_ORDER}) AS pick,
         count(*) OVER (PARTITION BY block_number) - 1 AS duplicates_dropped
  FROM ({REQUIRED_ROWS_SQL}) required
) ranked WHERE pick = 1
"""

_SEVEN = ["block_number_raw", "txn_count_raw", "gas_used_raw", "gas_limit_raw", "base_fee_raw",
          "reward_raw", "fee_recipient_raw"]

NORMALIZE_TEXT_COLUMNS_SQL = f"""
SELECT {', '.join(_SEVEN)},
  CAST({' + '.join(f'CAST({_is_missing(c)} AS INTEGER)' for c in _SEVEN)} AS INTEGER) AS missing_fields
FROM (SELECT {', '.join(f"{_collapse('CAST(' + c + ' AS VARCHAR)')} AS {c}" for c in _SEVEN)} FROM raw_blocks) t
"""


def _whole(col: str) -> str:
    t = f"replace(trim(CAST({col} AS VARCHAR)), ',', '')"
    v = f"try_cast(CASE WHEN {t} ~ '^[-+]?(\\d+\\.?\\d*|\\.\\d+)([eE][-+]?\\d+)?$' THEN {t} END AS DOUBLE)"
    return f"try_cast(trunc(CASE WHEN isfinite({v}) THEN {v} END) AS BIGINT)"


COERCE_NUMERIC_COLUMNS_SQL = f"""
SELECT CAST(block_number_raw AS VARCHAR) AS block_number_raw, {_whole('block_number_raw')} AS block_number,
       {_whole('txn_count_raw')} AS txn_count, {_whole('gas_limit_raw')} AS gas_limit
FROM raw_blocks
"""

# Time tokens in the collapsed row text: first date-time, first age, last Unix-time word.
_DATETIME_TOKEN = r"\b20\d{2}-\d{2}-\d{2}\s+\d{1,2}:\d{2}:\d{2}\b"
_AGE_TOKEN = rf"(?i)\b\d+\s+({_AGE_UNITS})\s+ago\b"
_UNIX_TOKEN = r"\b1[5-9]\d{8,9}\b"

EXTRACT_TIME_TOKENS_SQL = f"""
SELECT CAST(block_number_raw AS VARCHAR) AS block_number_raw,
  regexp_extract(t, '{_DATETIME_TOKEN}', 0) AS datetime_token,
  regexp_extract(t, '{_AGE_TOKEN}', 0) AS age_token,
  coalesce(regexp_extract_all(t, '{_UNIX_TOKEN}')[-1], '') AS unix_token
FROM (SELECT block_number_raw, {_collapse('CAST(raw_row_text AS VARCHAR)')} AS t FROM raw_blocks) r
"""
