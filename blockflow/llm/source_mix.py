"""Mixing sources to target weights with hash thresholds.

Every document has a fixed place between 0 and 1: a hash of its id and text. A source contributes
the documents below a threshold, so a larger budget always contains what a smaller one chose, and
nothing is sorted. The threshold comes from a histogram of words by source and hash bucket; only
the bucket in which a budget ends is looked at again, in finer buckets.

Budgets above a source's size repeat the source: whole passes over all its documents, then the
documents below the threshold once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockflow.llm.rows import full_text, keep_rows
from blockflow.session import stage_table

WEIGHT_CYCLE = (1, 2, 3)
MOST_REPEATS = 3
COARSE_BITS = 12
FINE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: all words shared out by weight, none above its limit.

    `sizes` has one row per source (source, source_size). Sources in code point order, null last,
    weigh `weights` in turn. A source gives at most `most_repeats` times its size; what it can't
    give is shared out among the others by weight. The result is each source's weight times one
    common level, or its limit if that is less. The level is the largest that any set of limited
    sources, taken in the order in which they reach their limits, leaves for the rest.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited_first = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda name: F.coalesce(F.sum(name).over(limited_first), F.lit(0.0))
    total = lambda name: F.sum(name).over(everything)
    return (sizes
            .withColumn("place", F.row_number().over(in_order))
            .withColumn("weight", F.element_at(cycle, F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1))
            .withColumn("limit", F.col("source_size") * float(most_repeats))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("left_words", total("source_size") - before("limit"))
            .withColumn("left_weight", total("weight") - before("weight"))
            .withColumn("level", F.max(F.col("left_words") / F.col("left_weight")).over(everything))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE,
                most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds size, source_size, target and copies (how often the mix takes the document).

    Whole documents are taken, so a source misses its target by at most about half the document on
    which its budget ends. Null text has size 0; null sources form one source. Rows that repeat
    doc_id and text share one place and one fate. The same rows always give the same mix. An empty
    table gives an empty result.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), full_text()), 64 - COARSE_BITS - FINE_BITS)
    coarse = F.shiftright(place, FINE_BITS)
    key = F.struct("source")  # a struct with a null field is no null, so null sources join as well

    histogram = stage_table(
        documents.groupBy("source", coarse.alias("bucket")).agg(F.sum(word_count(full_text())).alias("words")),
        "source-histogram")
    sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    budgets = (source_targets(sizes, weights, most_repeats)
               .withColumn("passes", F.when(F.col("source_size") > 0,
                                            F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
               .withColumn("key", key).drop("source"))
    edges = stage_table(
        _end_bucket(histogram.withColumn("key", key).drop("source").join(budgets, "key"), "bucket"), "source-edges")

    # Only documents of each source's end bucket are counted again.
    ends = (documents.select(key.alias("key"), full_text().alias("text"), place.alias("place"))
            .join(edges.select("key", "bucket", "rest"), "key")
            .where(F.shiftright("place", FINE_BITS) == F.col("bucket"))
            .groupBy("key", "rest", "place").agg(F.sum(word_count(F.col("text"))).alias("words")))
    running = F.sum("words").over(Window.partitionBy("key").orderBy("place"))
    thresholds = (ends.withColumn("through", running)
                  # A place is taken if that ends nearer to the budget than leaving it out.
                  .where(F.col("through") - F.col("words") / 2 <= F.col("rest"))
                  .groupBy("key").agg(F.max("place").alias("last_place")))
    plan = stage_table(
        edges.join(thresholds, "key", "left")
        .withColumn("last_place", F.coalesce("last_place", F.shiftleft(F.col("bucket"), FINE_BITS) - 1))
        .select("key", "source_size", "target", "passes", "last_place"), "source-plan")

    return (documents.withColumn("key", key).withColumn("place", place)
            .withColumn("size", word_count(full_text()))
            .join(plan, "key", "left")
            .withColumn("copies", (F.col("passes") + F.when(F.col("place") <= F.col("last_place"), 1).otherwise(0))
                        .cast("int"))
            .drop("key", "place", "passes", "last_place"))


def take_mix(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with their columns as they are."""
    def taken(rows: DataFrame) -> DataFrame:
        return (mix_sources(rows).where("copies > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))

    return keep_rows(documents, ("doc_id", "text", "source"), taken)


def _end_bucket(histogram: DataFrame, bucket: str) -> DataFrame:
    """One row per source: the bucket in which its budget ends, and the budget left on reaching it."""
    through = F.sum("words").over(Window.partitionBy("key").orderBy(bucket))
    last = F.max(bucket).over(Window.partitionBy("key"))
    return (histogram.withColumn("through", through).withColumn("final", last)
            .where((F.col("through") > F.col("rest")) | (F.col(bucket) == F.col("final")))
            .groupBy("key", "source_size", "target", "passes")
            .agg(F.min_by(F.struct(F.col(bucket).alias("bucket"), (F.col("rest") - F.col("through") + F.col("words"))
                                   .alias("rest")), bucket).alias("end"))
            .select("key", "source_size", "target", "passes", "end.bucket", "end.rest"))
