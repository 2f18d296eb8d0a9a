"""Settling direction predictions against the block history, and request volumes.

A prediction names a block and a direction for the block after it. Settling is
one equi-join of the requests with the cleaned blocks on block number + 1; the
planner (with adaptive execution) picks broadcast or sort-merge by the sizes it
sees at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIRECTIONS = ["higher", "lower"]


def normalized(c: str) -> F.Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(F.trim(F.col(c)))


def verify_next_block(requests: DataFrame, blocks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each request settled against block number + 1 (not the next stored row).

    Equal gas counts as `lower`. Without a successor (or a request block) the
    result is `pending`; a known outcome is `matched` or `mismatched`; anything
    else (unknown direction, missing gas) is `invalid`. Columns in `keep` are carried over.
    """
    successors = blocks.select(F.col("block_number").alias("next_block_number"),
                               F.col("gas_used").alias("next_gas_used"))
    req = requests.select("request_id", *keep, "block_number", F.col("gas_used").alias("request_gas"),
                          normalized("predicted_direction").alias("predicted"))
    joined = req.join(successors, F.col("next_block_number") == F.col("block_number") + 1, "left")
    found = F.col("next_block_number").isNotNull()
    actual = F.when(found & F.col("request_gas").isNotNull(),
                    F.when(F.col("next_gas_used") > F.col("request_gas"), F.lit("higher"))
                    .otherwise(F.lit("lower")))
    settled = joined.select("request_id", *keep, "next_block_number", "next_gas_used", "predicted",
                            actual.alias("actual_direction"))
    match = F.when(F.col("actual_direction").isNotNull() & F.col("predicted").isin(DIRECTIONS),
                   F.col("predicted") == F.col("actual_direction"))
    message = (F.when(F.col("next_block_number").isNull(), F.lit("pending"))
               .when(F.col("match"), F.lit("matched"))
               .when(~F.col("match"), F.lit("mismatched"))
               .otherwise(F.lit("invalid")))
    return (settled.withColumn("match", match)
            .select("request_id", *keep, "next_block_number", "next_gas_used", "actual_direction", "match",
                    message.alias("message")))


def request_volume(requests: DataFrame) -> DataFrame:
    """Requests, distinct blocks and first and last request time per normalised model and direction."""
    return requests.groupBy(normalized("model").alias("model"),
                            normalized("predicted_direction").alias("direction")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("block_number").alias("distinct_blocks"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"))
