"""Raw block rows to the typed, deduplicated block table.

Each step is a whole-table column job: one `select` of built-in expressions over
the raw rows, a null filter and a keyed deduplication. The deduplication is an
aggregation (`min` of an ordered struct per block), so its map-side partial
phase collapses repeated captures of a hot block before the shuffle, and no
block's copies are ever gathered into one window buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from blockflow.functions import text as T
from blockflow.schemas import CLEANED_COLUMNS, KEY_RAW_COLUMNS, NUMERIC_FIELDS, RAW_COLUMNS, REQUIRED_FIELDS

# Stand-in for a missing page or row number when choosing the first capture.
MISSING_POSITION = 999999


def ensure_raw_columns(raw: DataFrame) -> DataFrame:
    """All 19 raw columns as strings; absent columns become null."""
    present = set(raw.columns)
    return raw.select([
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in RAW_COLUMNS
    ])


def collapsed(raw: DataFrame) -> DataFrame:
    """All raw columns whitespace-collapsed and trimmed; null becomes empty text."""
    raw = ensure_raw_columns(raw)
    return raw.select(*[T.collapse_ws(c).alias(c) for c in RAW_COLUMNS])


def normalize_text_columns(raw: DataFrame) -> DataFrame:
    """Whitespace-collapsed key raw fields and how many of them count as missing."""
    text = collapsed(raw)
    missing = sum((T.is_missing(c).cast("int") for c in KEY_RAW_COLUMNS), F.lit(0))
    return text.select(*KEY_RAW_COLUMNS, missing.cast("int").alias("missing_fields"))


def parse_fields(raw: DataFrame, keep: tuple[str, ...] = (), original: bool = False) -> DataFrame:
    """Every raw row parsed into the 21 cleaned columns, before any row is dropped.

    `keep` names collapsed raw columns to carry along (a name that is also a
    cleaned column is carried as `<name>_text`), and `<raw>_missing` flags (for
    the numeric raw fields) may be requested the same way. With `original`, the
    untouched raw row is carried as the struct `_original`. Parsing runs in
    stages (text, tokens, casts, checks) so that each regular expression is
    evaluated once per value.
    """
    raw = ensure_raw_columns(raw)
    text = raw.select(
        *[T.collapse_ws(c).alias(c) for c in RAW_COLUMNS],
        *([F.struct(*RAW_COLUMNS).alias("_original")] if original else []),
    )
    carried = [F.col(c).alias(f"{c}_text" if c in CLEANED_COLUMNS else c) for c in keep if c in RAW_COLUMNS]
    carried += [F.col("_original")] if original else []
    flags = [c for c in keep if c.endswith("_missing")]

    tokens = text.select(
        *carried,
        *[T.is_missing(c[: -len("_missing")]).alias(c) for c in flags],
        *[T.number_token(r).alias(f"_tok_{n}") for n, r, _ in NUMERIC_FIELDS],
        T.number_token("source_page").alias("_tok_source_page"),
        T.number_token("source_row").alias("_tok_source_row"),
        T.number_token("block_timestamp_unix_raw").alias("_tok_unix"),
        T.percent_token("blobs_raw").alias("_pct_blobs"),
        T.percent_token("gas_used_raw").alias("_pct_gas"),
        T.percent_token("burnt_fees_raw").alias("_pct_burnt"),
        T.age_pair("age_raw").alias("_age_pair"),
        T.display_datetime_text("block_datetime_raw").alias("_display"),
        F.regexp_replace("fee_recipient_raw", r"(?i)^fee recipient:\s*", "").alias("_recipient"),
        F.col("age_raw").alias("_age"),
        F.col("source_url").alias("_source_url"),
        F.col("scraped_at_utc").alias("_scraped"),
    )

    carried = [c for c in tokens.columns if c == "_original" or c.endswith("_text") or c in RAW_COLUMNS]
    casts = tokens.select(
        *carried, *flags,
        *[F.col(f"_tok_{n}").try_cast("double").alias(f"_d_{n}") for n, _, _ in NUMERIC_FIELDS],
        F.col("_tok_source_page").try_cast("double").alias("_d_source_page"),
        F.col("_tok_source_row").try_cast("double").alias("_d_source_row"),
        F.col("_tok_unix").try_cast("double").alias("_d_unix"),
        F.col("_pct_blobs").try_cast("double").alias("blobs_percent"),
        F.col("_pct_gas").try_cast("double").alias("gas_used_percent"),
        F.col("_pct_burnt").try_cast("double").alias("burnt_fees_percent"),
        T.age_pair_seconds("_age_pair").alias("age_seconds_at_scrape"),
        T.parse_display_datetime("_display").alias("_from_display"),
        T.iso_instant("_scraped").alias("_scraped_ts"),
        F.trim("_recipient").alias("_recipient"),
        "_age", "_source_url", "_scraped",
    )

    values = casts.select(
        *carried, *flags,
        *[(T.to_int(T.finite(f"_d_{n}")) if is_int else T.finite(f"_d_{n}")).alias(n)
          for n, _, is_int in NUMERIC_FIELDS],
        T.to_int(T.finite("_d_source_page")).alias("source_page"),
        T.to_int(T.finite("_d_source_row")).alias("source_row"),
        T.to_int(T.finite("_d_unix")).alias("_unix"),
        "blobs_percent", "gas_used_percent", "burnt_fees_percent", "age_seconds_at_scrape",
        "_from_display", "_scraped_ts",
        F.when(F.col("_recipient") == "", F.lit("Unknown")).otherwise(F.col("_recipient")).alias("fee_recipient"),
        "_age", "_source_url", "_scraped",
    )

    micros = F.try_subtract(F.unix_micros("_scraped_ts"),
                            F.try_multiply(F.col("age_seconds_at_scrape"), F.lit(1_000_000)))
    from_age = F.when(micros.between(T.MIN_UNIX_SECONDS * 1_000_000, T.MAX_UNIX_SECONDS * 1_000_000),
                      F.timestamp_micros(micros))
    from_unix = F.when(F.col("_unix") != 0, T.seconds_to_timestamp("_unix"))
    times = values.select(
        "*",
        from_unix.alias("_from_unix"),
        from_age.alias("_from_age"),
    )
    instant = F.coalesce("_from_unix", "_from_display", "_from_age")
    resolved = times.select(
        "*",
        instant.alias("block_datetime_utc"),
        F.when(F.col("_from_unix").isNotNull(), F.col("_unix"))
        .otherwise(F.unix_seconds(instant)).alias("block_timestamp_unix"),
    )
    return resolved.select(
        *carried, *flags,
        *[F.col(c) for c in CLEANED_COLUMNS if c not in ("age_raw", "source_url", "scraped_at_utc")],
        F.col("_age").alias("age_raw"),
        F.col("_source_url").alias("source_url"),
        F.col("_scraped").alias("scraped_at_utc"),
    )


def parse_numeric_columns(raw: DataFrame) -> DataFrame:
    """The nine numeric raw fields parsed; integers truncate toward zero."""
    parsed = parse_fields(raw, keep=("block_number_raw",))
    return parsed.select("block_number_raw", *[n for n, _, _ in NUMERIC_FIELDS])


def parse_percent_columns(raw: DataFrame) -> DataFrame:
    """Percentages shown with blobs, gas used and burnt fees, on the 0-100 scale."""
    parsed = parse_fields(raw, keep=("block_number_raw",))
    return parsed.select("block_number_raw", "blobs_percent", "gas_used_percent", "burnt_fees_percent")


def parse_age_column(raw: DataFrame) -> DataFrame:
    """Displayed block age in seconds; only the first number-and-unit pair counts."""
    parsed = parse_fields(raw, keep=("block_number_raw",))
    return parsed.select("block_number_raw", "age_raw", F.col("age_seconds_at_scrape").alias("age_seconds"))


def resolve_block_time(raw: DataFrame) -> DataFrame:
    """One UTC block time per raw row, from Unix time, displayed date or capture time minus age."""
    parsed = parse_fields(raw, keep=("block_number_raw",))
    return parsed.select("block_number_raw", "block_datetime_utc", "block_timestamp_unix")


def standardize_recipient(raw: DataFrame) -> DataFrame:
    """Recipient label without a leading `Fee Recipient:`; blank becomes `Unknown`."""
    parsed = parse_fields(raw, keep=("block_number_raw",))
    return parsed.select("block_number_raw", "fee_recipient")


def recipient_column(c: str = "fee_recipient_raw"):
    """Recipient label without a leading `Fee Recipient:`; blank becomes `Unknown`."""
    text = F.trim(F.regexp_replace(T.collapse_ws(c), r"(?i)^fee recipient:\s*", ""))
    return F.coalesce(F.nullif(text, F.lit("")), F.lit("Unknown"))


def parse_raw_rows(raw: DataFrame) -> DataFrame:
    """Every raw row as a candidate cleaned row (21 columns), before any row is dropped."""
    return parse_fields(raw).select(*CLEANED_COLUMNS)


def complete_condition():
    cond = F.lit(True)
    for name in REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def keep_rows(df: DataFrame, cond) -> DataFrame:
    """Rows of `df` where `cond` holds, evaluated on the computed columns.

    A `filter` on parsed values would be pushed below the parsing projection with
    the parsing expressions inlined into it, so every regular expression would run
    twice per row. Exploding a conditional one-row array keeps the parse single.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.explode(F.when(cond, F.array(row))).alias("_row")).select("_row.*")


def filter_required(parsed: DataFrame) -> DataFrame:
    """Candidate rows that carry all five required fields."""
    return keep_rows(parsed, complete_condition())


def _first_capture_key():
    return [
        F.coalesce(F.col("source_page"), F.lit(MISSING_POSITION)).alias("_page_key"),
        F.coalesce(F.col("source_row"), F.lit(MISSING_POSITION)).alias("_row_key"),
    ]


def first_captures(parsed: DataFrame, columns: list[str] = CLEANED_COLUMNS) -> DataFrame:
    """One row per block among complete candidates: lowest (page, row), then earliest capture.

    Incomplete rows take part in the aggregate but never win, so no filter has to
    run over the parsed values before it. The ordering struct puts the tie-breakers
    first and the whole row after them: identical copies collapse and any other tie
    is broken the same way on every run. Partial aggregation folds the copies of a
    block inside each map task, so a block captured very many times costs no skew.
    Returns the cleaned `columns` plus `_copies`, the number of complete rows. Those left out need not be parsed.
    """
    payload = [c for c in columns if c != "block_number"]
    complete = complete_condition()
    ordered = F.struct(*_first_capture_key(), F.col("scraped_at_utc").alias("_scraped_key"),
                       *[F.col(c) for c in payload])
    first = (parsed.groupBy("block_number")
             .agg(F.min(F.when(complete, ordered)).alias("_first"),
                  F.count_if(complete).alias("_copies")))
    first = first.where(F.col("_first").isNotNull())
    return first.select("block_number", *[F.col("_first")[c].alias(c) for c in payload], "_copies")


def dedup_first_seen(parsed: DataFrame) -> DataFrame:
    """The winning capture of each block and how many other complete rows it replaced."""
    first = first_captures(parsed)
    return first.select(
        "block_number", "source_page", "source_row", "scraped_at_utc",
        (F.col("_copies") - 1).alias("duplicates_dropped"),
    )


def clean_blocks(raw: DataFrame) -> DataFrame:
    """Raw rows to the 21-column cleaned table, one row per block (unordered)."""
    return first_captures(parse_raw_rows(raw)).select(*CLEANED_COLUMNS)


def coerce_numeric_columns(raw: DataFrame) -> DataFrame:
    """Stage-table values read back as whole numbers, as later stages read them."""
    raw = ensure_raw_columns(raw)
    names = [("block_number", "block_number_raw"), ("txn_count", "txn_count_raw"), ("gas_limit", "gas_limit_raw")]
    tokens = raw.select("block_number_raw",
                        *[T.whole_number_token(r).try_cast("double").alias(n) for n, r in names])
    return tokens.select("block_number_raw", *[T.to_int(T.finite(n)).alias(n) for n, _ in names])


def coerce_stage_table(text: DataFrame, fields: list[tuple[str, T_.DataType]]) -> DataFrame:
    """A stage table read back as text, typed again the way later stages read it.

    Numbers must fill the whole (comma-free) value or become null, as in
    `coerce_numeric_columns`; blank text is null; times are ISO 8601 instants.
    """
    out = []
    for name, dtype in fields:
        value = F.nullif(F.trim(F.col(name)), F.lit(""))
        if isinstance(dtype, (T_.LongType, T_.IntegerType)):
            value = T.to_int(T.finite(T.whole_number_token(F.col(name)).try_cast("double"))).cast(dtype)
        elif isinstance(dtype, T_.DoubleType):
            value = T.finite(T.whole_number_token(F.col(name)).try_cast("double"))
        elif isinstance(dtype, T_.TimestampType):
            value = T.iso_instant(value)
        out.append(value.alias(name))
    return text.select(*out)
