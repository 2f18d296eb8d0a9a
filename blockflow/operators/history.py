"""One block history from all captures, its gaps, and what happened in it.

Older raw rows, crawled pages and live captures overlap and differ in quality. `merge_history` ranks
them by source and takes each block from the best row that shows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.operators import cleaning as C
from blockflow.operators import extract as X
from blockflow.operators.features import LOW_CONGESTION, congestion_ratio, congestion_state_columns
from blockflow.operators.ordered import DEFAULT_CHUNK_ROWS, over_series, with_run_start
from blockflow.operators.quantiles import exact_quantiles
from blockflow.operators.scoring import verify_next_block
from blockflow.operators.stats import history_gaps, utc_day
from blockflow.schemas import RAW_COLUMNS
from blockflow.session import stage_table

HISTORY_COLUMNS = ["block_number", "txn_count", "fee_recipient", "gas_used", "gas_limit", "base_fee_gwei", "reward_eth",
                   "burnt_fees_eth"]
# The last cells of a page's table row, in their order there.
CELL_FIELDS = X.METRIC_FIELDS[1:]
PAGE_BLOCKS = 100
# Mean congestion of the last 20 blocks from which, and up to which, a period counts as high or low.
SUSTAINED_HIGH = 0.75
WAIT_BLOCKS = [5, 20, 300, 7200]


def split_shifted(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw rows with their metrics repaired from the row text, and the shifted rows whose text is no help.

    A hidden cell moves the age into the column of blobs, so a value there that ends in `ago` shows that
    all metrics of the row are in the wrong columns.
    """
    text = {f"_{name}": value for name, value in X.flat_metrics(F.col("raw_row_text")).items()}
    found = stage_table(raw.select(*RAW_COLUMNS).withColumns(text), "row-metrics")
    matched = F.col("_txn_count_raw") != ""
    shifted = ~matched & F.coalesce(F.rtrim("blobs_raw").endswith("ago"), F.lit(False))
    repaired = found.where(~shifted).withColumns(
        {name: F.when(matched, F.col(f"_{name}")).otherwise(F.col(name)) for name in X.METRIC_FIELDS})
    return repaired.select(*RAW_COLUMNS), found.where(shifted).select(*RAW_COLUMNS)


def page_rows(pages: DataFrame, key: str) -> DataFrame:
    """Raw rows of all table rows with a block link on unblocked pages, numbered by page and place on it."""
    open_pages = pages.where(~F.coalesce(X.flag_blocked(F.col("html")), F.lit(False)))
    links = F.filter("link_hrefs", lambda href: href.rlike(r"/block/\d+"))
    rows = X.tokenize(open_pages, key).where("kind = 'row'").withColumn("_link", F.get(links, F.lit(0)))
    values = {name: F.lit("") for name in RAW_COLUMNS}
    values |= {name: F.try_element_at("cells", F.lit(i - len(CELL_FIELDS))) for i, name in enumerate(CELL_FIELDS)}
    values |= {"block_number_raw": F.regexp_extract("_link", r"/block/(\d+)", 1),
               "source_page": F.col("page_key").cast("string"),
               "source_row": (F.col("table_index") * 1_000_000 + F.col("row_index")).cast("string")}
    return stage_table(rows.where("_link IS NOT NULL").select(*[v.cast("string").alias(k) for k, v in values.items()]),
                       "page-rows")


def merge_history(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per block from raw rows by source; the first source that has a complete row of it counts.

    Within a source it is the row lowest by page and place on the page.
    """
    merged = None
    for rank, (source, raw) in enumerate(sources.items()):
        first = C.first_captures(C.parse_raw_rows(raw), HISTORY_COLUMNS).select(
            "block_number", F.struct(F.lit(rank).alias("rank"), *HISTORY_COLUMNS[1:], F.lit(source).alias("source")).alias("row"))
        merged = first if merged is None else merged.unionByName(first)
    return merged.groupBy("block_number").agg(F.min("row").alias("row")).select("block_number", "row.*").drop("rank")


def backfill_page_plan(history: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Runs of explorer pages, newest first, that hold blocks missing from the history.

    Works on the gaps, not on the missing blocks, so a gap of any length is one row.
    """
    newest = history.agg(F.max("block_number")).scalar()
    page = lambda block: F.floor((newest - block) / PAGE_BLOCKS) + 1
    gaps = history_gaps(history.withColumn("block_timestamp_unix", F.lit(None).cast("long")))
    gaps = stage_table(gaps.select("gap_start", "gap_end", "missing_blocks", page(F.col("gap_end")).alias("first_page"),
                                   page(F.col("gap_start")).alias("last_page")), "history-gaps")
    # Older gaps stand on later pages; a page without a missing block parts two runs.
    follows = lambda rows, w: rows.withColumn(
        "starts", F.coalesce(F.lag("first_page").over(w) > F.col("last_page") + 1, F.lit(True)))
    runs = with_run_start(over_series(gaps, "gap_start", follows, history=1, chunk_rows=chunk_rows), "gap_start",
                          "starts", "run", chunk_rows)
    return runs.groupBy("run").agg(
        F.min("first_page").alias("first_page"), F.max("last_page").alias("last_page"),
        F.sum("missing_blocks").alias("missing_blocks"), F.min("gap_start").alias("lowest_missing"),
        F.max("gap_end").alias("highest_missing")).drop("run")


def congestion_periods(engineered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Runs of consecutive blocks whose recent mean congestion stays high, or stays low, with their fees.

    A missing block ends a period. Periods may be longer than any chunk of the history.
    """
    recent = F.col("rolling_avg_congestion_20")
    state = F.when(recent >= SUSTAINED_HIGH, "high").when(recent <= LOW_CONGESTION, "low").otherwise("none")
    rows = engineered.select("block_number", "block_timestamp_unix", "congestion_ratio", "base_fee_gwei",
                             state.alias("state"))
    goes_on = lambda w: ((F.lag("block_number").over(w) == F.col("block_number") - 1)
                         & (F.lag("state").over(w) == F.col("state")))
    marked = stage_table(over_series(rows, "block_number", lambda frame, w: frame.withColumn(
        "starts", ~F.coalesce(goes_on(w), F.lit(False))), history=1, chunk_rows=chunk_rows), "congestion-states")
    runs = with_run_start(marked, "block_number", "starts", "first_block", chunk_rows).where("state != 'none'")
    at = lambda end: end("block_timestamp_unix", "block_number")
    return runs.groupBy("state", "first_block").agg(
        F.max("block_number").alias("last_block"), F.count(F.lit(1)).alias("blocks"),
        (at(F.max_by) - at(F.min_by)).alias("seconds"), F.avg("congestion_ratio").alias("avg_congestion"),
        F.avg("base_fee_gwei").alias("avg_base_fee_gwei"), F.min("base_fee_gwei").alias("min_base_fee_gwei"),
        F.max("base_fee_gwei").alias("max_base_fee_gwei"))


def prediction_track_record(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Per model and UTC day how the predictions that users asked to verify turned out."""
    asked = requests.withColumns({"model": F.lower(F.trim("model")), "day": utc_day("requested_at")})
    settled = verify_next_block(asked, history, keep=("model", "day"))
    count = lambda message: F.count_if(F.col("message") == message)
    known = F.nullif(count("matched") + count("mismatched"), F.lit(0))
    higher = F.count_if(F.col("message").isin("matched", "mismatched") & (F.col("actual_direction") == "higher"))
    return settled.groupBy("model", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        *[count(message).alias(message) for message in ("pending", "invalid", "matched", "mismatched")],
        (count("matched") / known).alias("accuracy"), (higher / known).alias("higher_share"))


def waiting_savings(history: DataFrame, waits: list[int] = WAIT_BLOCKS) -> DataFrame:
    """How the base fee differs some blocks later, by the congestion of the block at hand."""
    level = congestion_state_columns(congestion_ratio(F.col("gas_used"), F.col("gas_limit")))["congestion_level"]
    now = history.select(level.alias("congestion_level"), F.col("base_fee_gwei").alias("fee"), "block_number",
                         F.explode(F.array(*[F.lit(w) for w in waits])).alias("wait_blocks")).where("congestion_level IS NOT NULL")
    later = history.select(F.col("block_number").alias("later_block"), F.col("base_fee_gwei").alias("later_fee"))
    pairs = stage_table(now.join(later, F.col("block_number") + F.col("wait_blocks") == F.col("later_block")).select(
        "congestion_level", "wait_blocks", (F.col("later_fee") < F.col("fee")).alias("cheaper"),
        F.when(F.col("fee") != 0, 1 - F.col("later_fee") / F.col("fee")).alias("saving")), "fee-pairs")
    # Every group's savings are a column of their own, so that their medians are found together.
    groups = [(name, wait) for name in ("high", "medium", "low") for wait in waits]
    column = lambda name, wait: f"{name}_{wait}"
    savings = pairs.select(*[F.when((F.col("congestion_level") == name) & (F.col("wait_blocks") == wait), F.col("saving"))
                             .alias(column(name, wait)) for name, wait in groups])
    found = exact_quantiles(savings, savings.columns, [0.5])
    medians = history.sparkSession.createDataFrame(
        [(name, wait, found[column(name, wait), 0.5]) for name, wait in groups],
        "congestion_level string, wait_blocks int, median_saving double")
    return pairs.groupBy("congestion_level", "wait_blocks").agg(
        F.count(F.lit(1)).alias("blocks"), F.avg(F.col("cheaper").cast("int")).alias("cheaper_share")
    ).join(F.broadcast(medians), ["congestion_level", "wait_blocks"])
