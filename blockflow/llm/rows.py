"""Helpers that keep document rows apart from the columns operators add to them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.session import stage_table


def full_text(column: str = "text") -> Column:
    """A text column in which null reads as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def keep_rows(documents: DataFrame, needed: Sequence[str],
              decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that `decide` returns, with exactly the columns of `documents`.

    `decide` sees the `needed` columns under their names and every other column under a plain
    numbered name, so a column of the input can never clash with one that an operator adds.
    """
    inner = [name if name in needed else f"input_{i}" for i, name in enumerate(documents.columns)]
    return decide(documents.toDF(*inner)).select(*inner).toDF(*documents.columns)


def join_rows(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on the keys, with null equal to null, and keeps the left side's keys."""
    renamed = right.withColumnsRenamed({key: f"joined_{key}" for key in keys})
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).eqNullSafe(F.col(f"joined_{key}"))
    return left.join(renamed, condition, how).drop(*[f"joined_{key}" for key in keys])


def drop_repeats(documents: DataFrame) -> DataFrame:
    """One row of each doc_id and text, with null equal to null in doc_id and to the empty text in text."""
    keys = ("doc_id", "text_hash")
    keyed = documents.withColumn("text_hash", F.xxhash64(full_text()))
    again = stage_table(keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(*keys),
                        "repeated-rows")
    if again.isEmpty():
        return documents
    repeated = join_rows(keyed, again, keys, "left_semi").withColumn("whole_text", full_text())
    return (join_rows(keyed, again, keys, "left_anti")
            .unionByName(repeated.dropDuplicates(["doc_id", "whole_text"]).drop("whole_text"))
            .drop("text_hash"))
