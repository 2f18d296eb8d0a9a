"""Finds the passages that stand more than once in a corpus, by prefix-free parsing.

A byte is repeated if it lies in `PASSAGE_BYTES` bytes that also start anywhere else, in the same text
or another. To sort the passages from every byte on would take many times the corpus, so they are sorted
by parts:

1. A rolling hash sets triggers. The trigger of a passage is the place with the smallest hash among its
   first `REACH` bytes, so equal passages have it at the same place. All consecutive starts with the same
   trigger are a phrase, about a hundred bytes. The parse is each text's sequence of phrases.
2. The dictionary holds every phrase, with the bytes that its passages reach, once. Most of it is settled
   as a whole: a phrase is unique if no other has the same bytes behind its trigger, and repeated if it
   stands twice. In highly repetitive text the dictionary is much smaller than the corpus.
3. Only within phrases that agree behind their triggers but not around them, as at the ends of a copied
   passage, single starts are put in order. Equal passages are neighbours in that order. Nothing depends on
   which of two unequal ones comes first, so passages are ordered by their hashes.

What holds for a phrase of the dictionary then holds for each place that the parse has it at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.llm import text_arrays
from blockflow.llm.bitmaps import key_bitmap, may_hold
from blockflow.llm.rows import full_text, join_rows
from blockflow.session import stage_table

PASSAGE_BYTES = 400
REACH, ROLLING_BYTES = 200, 16
ROW = ("doc_id", "text_hash")

# A sliding minimum carries the place in its low bits, so that the first of equal hashes wins.
_PLACE_BITS = 32


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text, `spans` of repeated bytes (start, end), and `remaining` bytes.

    Texts are taken as UTF-8 bytes, and passages never cross documents. Every copy of a passage is
    repeated, the first as well. Spans count from 0 with an exclusive end and do not touch. A cut may
    fall within a character, so `remaining` is binary. Null text counts as empty; it and texts
    shorter than `PASSAGE_BYTES` have no repeated bytes. Equal rows are documents of their own, so they repeat each
    other. An empty table gives an empty result.
    """
    documents = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), full_text().alias("text"))
    starts = stage_table(_repeated_starts(documents), "repeated-starts")
    found = F.arrow_udf(_cut, "struct<spans:array<struct<start:int,end:int>>,remaining:binary>").asNondeterministic()
    affected, others = _parted(documents, starts)
    cut = join_rows(affected, starts, ROW, "left").select(
        "doc_id", "text", found(F.col("text"), F.coalesce("starts", F.array())).alias("found"))
    return cut.select("doc_id", "text", "found.*").unionByName(others.select(
        "doc_id", "text", F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.col("text").cast("binary").alias("remaining")))


def _repeated_starts(documents: DataFrame) -> DataFrame:
    """For each document that has any, the places at which repeated passages start: ranges (start, size)."""
    phrases = F.arrow_udf(_phrases, "array<struct<inner:long,outer:long,start:int,size:int>>")
    parse = stage_table(documents.select(*ROW, F.inline(phrases("text"))), "parse")
    # `inner` names the bytes behind the trigger, `outer` all bytes that passages of the phrase reach.
    several = (parse.groupBy("inner")
               .agg(F.count(F.lit(1)).alias("phrases"), (F.min("outer") == F.max("outer")).alias("settled"))
               .where("phrases > 1").select("inner", "settled"))
    parse = stage_table(parse.join(several, "inner"), "parse-of-repeated-phrases")
    mixed = parse.where("NOT settled")
    dictionary = stage_table(
        mixed.groupBy("outer").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*ROW, "start", "size")).alias("first"))
        .select("outer", "copies", "first.*"), "dictionary")
    copied = mixed.join(dictionary.where("copies > 1").select("outer"), "outer", "left_semi")
    whole = parse.where("settled").unionByName(copied).select(*ROW, "start", "size")
    single = _single_starts(documents, dictionary).select(*ROW, "start", F.lit(1).alias("size"))
    return whole.unionByName(single).groupBy(*ROW).agg(F.collect_list(F.struct("start", "size")).alias("starts"))


def _single_starts(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Starts of repeated passages in the phrases that the dictionary has from one place only."""
    phrases = dictionary.groupBy(*ROW).agg(
        F.collect_list(F.struct("start", "size", (F.col("copies") == 1).alias("alone"))).alias("phrases"))
    phrases = stage_table(phrases, "phrases-to-order")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = join_rows(_parted(documents, phrases)[0], phrases, ROW)
    passages = stage_table(texts.select(*ROW, "text", "phrases").mapInArrow(
        _passages, f"doc_id {id_type}, text_hash long, start int, alone boolean, passage long"), "passages")
    again = passages.groupBy("passage").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("passage")
    return passages.where("alone").join(again, "passage", "left_semi")


def _parted(documents: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that may be among the `wanted`, and those that are not and so need no join."""
    bitmap = key_bitmap(wanted.select("text_hash"))

    @F.arrow_udf("boolean")
    def may_be_wanted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in batches:
            yield pa.array(may_hold(bitmap, hashes.to_numpy(zero_copy_only=False)))

    return documents.where(may_be_wanted("text_hash")), documents.where(~may_be_wanted("text_hash"))


def _phrases(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The phrases of each text, with hashes of the bytes behind the trigger and of all bytes they reach."""
    for texts in batches:
        counts, columns = [np.zeros(1, dtype=np.int64)], [np.empty((4, 0), dtype=np.int64)]
        for _, data, offsets in text_arrays.slices(texts, lower=False):
            hashes = text_arrays.span_hashes(data)
            first, last, trigger = _triggers(data, offsets, hashes)
            text = np.searchsorted(offsets, first, side="right") - 1
            counts.append(np.bincount(text, minlength=len(offsets) - 1))
            columns.append(np.array([hashes(trigger, trigger + PASSAGE_BYTES - REACH).view(np.int64),
                                     hashes(first, last + PASSAGE_BYTES).view(np.int64),
                                     first - offsets[text], last - first + 1]))
        inner, outer, start, size = np.concatenate(columns, axis=1)
        listed = pa.StructArray.from_arrays([pa.array(inner), pa.array(outer), pa.array(start.astype(np.int32)),
                                             pa.array(size.astype(np.int32))], names=["inner", "outer", "start", "size"])
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), listed)


def _triggers(data: np.ndarray, offsets: np.ndarray, hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each phrase, and its trigger."""
    change = np.zeros(len(data) + 1, dtype=np.int8)
    long = np.diff(offsets) >= PASSAGE_BYTES
    np.add.at(change, offsets[:-1][long], 1)
    np.add.at(change, offsets[1:][long] - PASSAGE_BYTES + 1, -1)
    starts = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8))  # a whole passage of one text
    if not len(starts):
        return starts, starts, starts

    places = np.arange(len(data) - ROLLING_BYTES + 1)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    keys = (hashes(places, places + ROLLING_BYTES) & ~low) | places.astype(np.uint64)
    # The minimum of any `REACH` keys is that of the end of one row and the start of the next.
    rows = np.append(keys, np.full(-len(keys) % REACH, ~np.uint64(0))).reshape(-1, REACH)
    to_here = np.minimum.accumulate(rows, axis=1).ravel()
    from_here = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    trigger = (np.minimum(from_here[starts], to_here[starts + REACH - 1]) & low).astype(np.int64)

    new = (np.diff(trigger, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1)
    first = np.flatnonzero(new)
    return starts[first], starts[np.append(first[1:], len(starts)) - 1], trigger[first]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with the hash of the passage for each start in the given phrases."""
    for batch in batches:
        for first, data, offsets in text_arrays.slices(batch["text"], lower=False):
            phrases = batch["phrases"].slice(first, len(offsets) - 1)
            rows = np.repeat(np.arange(len(phrases)), phrases.value_lengths().to_numpy())
            start, size, alone = (column.to_numpy(zero_copy_only=False) for column in phrases.flatten().flatten())
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            start, rows = np.repeat(start, size) + within, np.repeat(rows, size)
            places = offsets[rows] + start
            row = pa.array(rows + first)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(row), batch["text_hash"].take(row), pa.array(start.astype(np.int32)),
                 pa.array(np.repeat(alone, size)),
                 pa.array(text_arrays.span_hashes(data)(places, places + PASSAGE_BYTES).view(np.int64))],
                names=["doc_id", "text_hash", "start", "alone", "passage"])


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The spans that the passages from the given starts cover, and the bytes outside them."""
    for texts, starts in batches:
        spans, remaining = [], []
        for text, ranges in zip(texts, starts):
            text = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            first, size = (column.to_numpy() for column in ranges.values.flatten())
            change = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + size + PASSAGE_BYTES - 1, -1)
            covered = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2)
            spans.append([{"start": start, "end": end} for start, end in edges.tolist()])
            remaining.append(text[~covered[:-1]].tobytes())
        yield pa.StructArray.from_arrays(
            [pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(remaining, pa.binary())], names=["spans", "remaining"])
