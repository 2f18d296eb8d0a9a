"""Row-counted windows and row positions over one long ordered series.

The block history has no partition key: every frame ("the previous 20 rows",
"the next row") is defined over the single sequence ordered by block number. A
plain `Window.orderBy` would move the whole history into one task. Instead:

1. One aggregate sketches the quantiles of the keys. They cut the keys into `PARTS`
   ranges of about equal row counts, and each range is cut into buckets of equal width,
   at most `max_buckets` in all. Keys far from all others widen the buckets of few rows.
   A series that fits one chunk has no borders and skips the next two steps.
2. Rows are counted per bucket. That table is small by construction, so a
   running sum over it (the start position of each bucket) is computed in one
   task and then broadcast; its size is bounded by `max_buckets`, not by the data.
3. Consecutive buckets are grouped into chunks of about `chunk_rows` rows. The
   buckets that hold the last `history` rows before a chunk are also routed to
   that chunk, and the first bucket of a chunk to the chunk before it when
   look-ahead is needed.
4. Window functions run partitioned by chunk and ordered by the key, so every
   row of a chunk sees complete frames. Only each row's home copy is kept.

The result is exact for any chunk size: tests compare it with a global window.
Data moves through one shuffle (by chunk); the replicated halo adds about
(history + bucket rows) / chunk rows to it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default number of rows per chunk partition.
DEFAULT_CHUNK_ROWS = 200_000
# Upper bound on the bucket table that is broadcast; about 40 bytes per bucket.
DEFAULT_MAX_BUCKETS = 1 << 17

CHUNK = "_chunk"
HOME = "_home"
POSITION = "_pos"


# Ranges of about equal row counts that keys are cut into before they are cut by width.
PARTS = 128


@dataclass
class _Buckets:
    """The number of rows, each key's bucket, rising with the key, and the most rows that one bucket may hold."""

    rows: int
    number: Column
    most_rows: int


def _cut_keys(df: DataFrame, key: str, max_buckets: int) -> _Buckets:
    """Cuts the integer keys of `df` into at most `max_buckets` buckets; `most_rows` assumes unique keys."""
    parts = min(PARTS, max_buckets)
    quantiles = F.percentile_approx(key, [i / parts for i in range(parts + 1)], 10_000)
    row = df.agg(quantiles.alias("borders"), F.count(key).alias("rows")).first()
    borders = sorted({int(border) for border in row["borders"] or [0]})
    per_part = max(1, max_buckets // parts)
    widths = [max(1, math.ceil((end - start) / per_part)) for start, end in zip(borders, [*borders[1:], borders[-1]])]

    def bucket(first: int, last: int) -> str:
        """Finds a key's range by halving, and its bucket in there; keys outside all ranges join the outer buckets."""
        if first < last:
            middle = (first + last + 1) // 2
            return f"if(`{key}` < {borders[middle]}L, {bucket(first, middle - 1)}, {bucket(middle, last)})"
        within = f"least(greatest((`{key}` - ({borders[first]}L)) div {widths[first]}L, 0L), {per_part - 1}L)"
        return f"{first * per_part}L + {within}"

    most_rows = min(max(widths), 2 * row["rows"] // parts + 1)
    return _Buckets(row["rows"], F.expr(bucket(0, len(borders) - 1)), most_rows)


def chunk_routing(df: DataFrame, key: str, history: int, lookahead: int,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS,
                  max_buckets: int = DEFAULT_MAX_BUCKETS) -> tuple[DataFrame | None, Column | None]:
    """The small bucket-to-chunk table and the bucket expression for `df`.

    Returns (None, None) when all rows fit one chunk.
    """
    buckets = _cut_keys(df, key, max_buckets)
    # A chunk must hold the history of the next one, even where its first bucket is a large one.
    rows_per_chunk = max(chunk_rows, 2 * (history + lookahead + buckets.most_rows))
    if buckets.rows <= rows_per_chunk:
        return None, None
    bucket = buckets.number

    counts = df.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("cnt"))
    in_order = Window.orderBy("bucket")
    starts = counts.withColumn(
        "start",
        F.coalesce(F.sum("cnt").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("chunk", F.expr(f"start div {rows_per_chunk}"))

    chunk_starts = starts.groupBy("chunk").agg(F.min("start").alias("chunk_start"))
    chunk_starts = chunk_starts.withColumn(
        "next_chunk_start", F.lead("chunk_start").over(Window.orderBy("chunk")))
    starts = starts.join(chunk_starts, "chunk")

    home = F.struct(F.col("chunk").alias("c"), F.lit(True).alias("h"))
    halo = F.when(
        F.lit(history > 0) & F.col("next_chunk_start").isNotNull()
        & ((F.col("start") + F.col("cnt")) > (F.col("next_chunk_start") - F.lit(history))),
        F.struct((F.col("chunk") + 1).alias("c"), F.lit(False).alias("h")))
    ahead = F.when(
        F.lit(lookahead > 0) & (F.col("chunk") > 0)
        & ((F.col("start") - F.col("chunk_start")) < F.lit(lookahead)),
        F.struct((F.col("chunk") - 1).alias("c"), F.lit(False).alias("h")))
    routes = starts.select(
        "bucket", "start",
        F.filter(F.array(home, halo, ahead), lambda r: r.isNotNull()).alias("targets"))

    # First position held by each chunk partition, halo rows included.
    first_pos = (routes.select("start", F.explode("targets").alias("t"))
                 .groupBy(F.col("t.c").alias("chunk")).agg(F.min("start").alias("pos0")))
    routes = (routes.select("bucket", F.explode("targets").alias("t"))
              .select("bucket", F.col("t.c").alias("chunk"), F.col("t.h").alias("home"))
              .join(first_pos, "chunk")
              .groupBy("bucket")
              .agg(F.collect_list(F.struct("chunk", "home", "pos0")).alias("targets")))
    return routes, bucket


def over_series(df: DataFrame, key: str, build: Callable[[DataFrame, Window], DataFrame],
                history: int = 0, lookahead: int = 0, with_position: bool = False,
                chunk_rows: int = DEFAULT_CHUNK_ROWS,
                max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Apply row-counted window columns over the whole series ordered by `key`.

    `key` must be unique. `build(frame, window)` adds columns using `window`
    (partitioned by chunk, ordered by `key`) and may use at most `history` rows
    before and `lookahead` rows after each row. With `with_position` the column
    `_pos` (zero-based position in the whole series) is available to `build`.
    """
    routes, bucket = chunk_routing(df, key, history, lookahead, chunk_rows, max_buckets)
    window = Window.partitionBy(CHUNK).orderBy(key)
    if routes is None:
        whole = df.withColumn(CHUNK, F.lit(0).cast("bigint")).withColumn(HOME, F.lit(True))
        if with_position:
            whole = whole.withColumn(POSITION, (F.row_number().over(window) - 1).cast("bigint"))
        return build(whole, window).drop(CHUNK, HOME, POSITION)

    cols = df.columns
    routed = (df.withColumn("_bucket", bucket)
              .join(F.broadcast(routes.withColumnRenamed("bucket", "_bucket")), "_bucket")
              .select(*cols, F.explode("targets").alias("_t"))
              .select(*cols, F.col("_t.chunk").alias(CHUNK), F.col("_t.home").alias(HOME),
                      F.col("_t.pos0").alias("_pos0")))
    if with_position:
        routed = routed.withColumn(POSITION, F.col("_pos0") + F.row_number().over(window) - 1)
    routed = routed.drop("_pos0")
    out = build(routed, window)
    return out.where(F.col(HOME)).drop(CHUNK, HOME, POSITION)


def with_row_position(df: DataFrame, key: str, group: str | None = None,
                      name: str = "position", chunk_rows: int = DEFAULT_CHUNK_ROWS,
                      max_buckets: int = DEFAULT_MAX_BUCKETS, tiebreak: str | None = None) -> DataFrame:
    """Adds the zero-based position of each row in `key` order (within `group`, if given).

    `key` must be an integer; rows with equal keys are ordered by `tiebreak`,
    which must make the order total within a group. Rows are numbered within buckets of the
    key (a shuffle by bucket) and offset by the bucket start, taken from a
    broadcast table of bucket counts whose size is bounded by `max_buckets`
    per group.
    """
    groups = [group] if group else []
    order = [key, *([tiebreak] if tiebreak else [])]
    buckets = _cut_keys(df, key, max_buckets)
    if buckets.rows <= chunk_rows:
        return df.withColumn(name, (F.row_number().over(Window.partitionBy(*groups).orderBy(*order)) - 1).cast("bigint"))
    framed = df.withColumn("_bucket", buckets.number)
    counts = framed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*groups, "_bucket",
                           F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_start"))
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (framed.join(F.broadcast(starts), [*groups, "_bucket"])
            .withColumn(name, (F.col("_start") + F.row_number().over(in_bucket) - 1).cast("bigint"))
            .drop("_bucket", "_start"))


def max_of_earlier_rows(df: DataFrame, key: str, value: str, name: str,
                        chunk_rows: int = DEFAULT_CHUNK_ROWS,
                        max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Adds `name`: the largest `value` among all rows whose `key` is smaller (null for the first).

    `key` must be a unique integer. The running maximum over the whole series is
    split in two: a per-bucket maximum, whose prefix over earlier buckets is taken
    on the small bucket table (at most `max_buckets` rows) and broadcast, and a
    running maximum inside each bucket, partitioned by bucket.
    """
    buckets = _cut_keys(df, key, max_buckets)
    before = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    if buckets.rows <= chunk_rows:
        return df.withColumn(name, F.max(value).over(before))
    framed = df.withColumn("_bucket", buckets.number)
    per_bucket = framed.groupBy("_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_prefix_max"))
    inside = Window.partitionBy("_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (framed.join(F.broadcast(prefix), "_bucket")
            .withColumn(name, F.greatest(F.col("_prefix_max"), F.max(value).over(inside)))
            .drop("_bucket", "_prefix_max"))


def with_run_start(df: DataFrame, key: str, starts: str, name: str, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                   max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Adds `name`: the key of the latest row, up to and including each, for which the column `starts` is true.

    Rows between two starts thus share a value, however many chunks they cross. The first row must be a start.
    """
    marked = df.withColumn("_start", F.when(F.col(starts), F.col(key)))
    earlier = max_of_earlier_rows(marked, key, "_start", "_earlier", chunk_rows, max_buckets)
    return earlier.withColumn(name, F.coalesce("_start", "_earlier")).drop("_start", "_earlier")
