"""Exact duplicates by progressive refinement.

Most texts are unique, and most of those can be told apart without looking at their content. Rows
are therefore compared in three steps, each of which only looks at what the step before it left:
the length, a hash of length and first characters, and a SHA-256 of the whole text.

The two cheap steps count rows per bucket of a fixed number of buckets. A bucket with one row holds
no copy, so two texts are never separated wrongly; a bucket with several rows only means that the
next step looks closer. The tables of shared buckets have at most `2 ** bucket_bits` rows whatever
the input, which bounds what is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.llm.rows import drop_repeats, full_text, keep_rows

BUCKET_BITS = 20
PREFIX_CHARS = 64


def mark_exact_copies(documents: DataFrame, bucket_bits: int = BUCKET_BITS,
                      prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Adds keep_id, group_size and kept to every row; of equal texts the largest doc_id stays.

    Null text counts as empty, and all empty texts are copies of each other. Rows that repeat both
    doc_id and text are one document: each counts in group_size, and all share one fate. A null
    doc_id is smaller than any other; a group without any doc_id keeps its rows. An empty table
    gives an empty result.
    """
    text = full_text()
    length_bucket = _bucket(F.octet_length(text), bits=bucket_bits)
    prefix_bucket = _bucket(F.octet_length(text), F.substring(text, 1, prefix_chars), bits=bucket_bits)

    same_length = _shared_buckets(documents.select(length_bucket.alias("length_bucket")))
    candidates = documents.select(text.alias("text"), length_bucket.alias("length_bucket")).join(
        F.broadcast(same_length), "length_bucket", "left_semi")
    same_prefix = _shared_buckets(candidates.select(prefix_bucket.alias("prefix_bucket")))

    # Texts that the cheap steps found unique get a key of their own instead of a full hash.
    marked = documents.withColumn("prefix_bucket", prefix_bucket).join(
        F.broadcast(same_prefix.withColumn("shared", F.lit(True))), "prefix_bucket", "left")
    alone = F.concat(F.lit("unique:"), F.xxhash64(F.col("doc_id"), F.substring(text, 1, prefix_chars)))
    keyed = marked.withColumn("content", F.when(F.col("shared"), F.sha2(text, 256)).otherwise(alone))

    # Grouped with the length as well, so that the join below deals both sides anew by content and
    # can split the partition of a text that a large share of all rows repeat.
    groups = (keyed.where("shared")
              .groupBy(F.octet_length(text).alias("bytes"), "content")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select("content", F.struct("keep_id", "group_size").alias("group")))
    joined = keyed.join(groups, "content", "left")
    keep_id = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("group.keep_id"))
    return (joined
            .withColumn("keep_id", keep_id)
            .withColumn("group_size", F.coalesce("group.group_size", F.lit(1).cast("long")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .drop("prefix_bucket", "shared", "content", "group"))


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with the columns as they are."""
    return keep_rows(documents, ("doc_id", "text"), lambda rows: mark_exact_copies(drop_repeats(rows)).where("kept"))


def _bucket(*values: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(*values), F.lit(1 << bits)).cast("int")


def _shared_buckets(buckets: DataFrame) -> DataFrame:
    name = buckets.columns[0]
    return buckets.groupBy(name).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(name)
