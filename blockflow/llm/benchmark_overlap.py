"""Benchmark passages in documents, found by winnowing.

Both sides are reduced to fingerprints: of every few consecutive runs of words, the run with the
smallest hash. Two texts that share a window of words share the smallest run inside it, so joining
fingerprints misses no window. Around each shared fingerprint the words of both sides are compared
and the hit is extended to every window that really matches.

Documents only give out fingerprints that may occur in the benchmark. A bitmap of a fixed number of
bits says which, so what every task gets has the same size for any benchmark, and a benchmark too
large for it only lets more fingerprints through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.llm import text_arrays
from blockflow.llm.bitmaps import key_bitmap, may_hold
from blockflow.llm.rows import join_rows, keep_rows
from blockflow.session import stage_table

WINDOW_WORDS = 10
RUN_WORDS = 5
LEAST_REMOVING_WORDS = 8  # shorter items, such as one-word answers, also stand in texts that never saw them
RUNS_PER_WINDOW = WINDOW_WORDS - RUN_WORDS + 1
ROW = ("doc_id", "text_hash")

_WORD_BYTES = text_arrays.alphanumeric_words()
_FINGERPRINT = pa.struct([("fingerprint", pa.int64()), ("start", pa.int32()), ("length", pa.int32()),
                          ("words", pa.list_(pa.int64()))])
_SCAN = pa.struct([("n_words", pa.int64()), ("fingerprints", pa.list_(_FINGERPRINT))])
_SCAN_TYPE = ("struct<n_words:long,fingerprints:array<"
              "struct<fingerprint:long,start:int,length:int,words:array<long>>>>")


def find_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, windows (start, length) and item_ids.

    `windows` are the document's places, in words from 0, where a window of an item occurs; windows
    have `WINDOW_WORDS` words, and an item of fewer words is one window. `item_ids` are the items
    with such a window, sorted as strings. Both are empty for clean documents and for null or
    wordless texts; items without words occur nowhere. Equal rows get equal results. An empty table
    on either side gives no hits.
    """
    items = stage_table(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), _scan(None, ())(F.col("text")).alias("scan"))
        .select("item_id", F.explode("scan.fingerprints").alias("item")).select("item_id", "item.*"), "item-prints")
    short_lengths = sorted(r["length"] for r in items.where(F.col("length") < WINDOW_WORDS)
                           .select("length").distinct().collect())
    scan = _scan(key_bitmap(items.select("fingerprint")), tuple(short_lengths))
    scanned = stage_table(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), scan(F.col("text")).alias("scan"))
        .select(*ROW, "scan.*"), "document-prints")

    found = scanned.select(*ROW, F.explode("fingerprints").alias("found")).select(
        *ROW, "found.fingerprint", "found.start", "found.length", F.col("found.words").alias("words"))
    pairs = found.join(items.select("item_id", "fingerprint", "length", F.col("words").alias("item_words")),
                       ["fingerprint", "length"])
    hits = (pairs.select(*ROW, "item_id", F.explode(_matching_windows()).alias("window"))
            .groupBy(*ROW)
            .agg(F.collect_set("window").alias("windows"), F.collect_set("item_id").alias("item_ids")))
    empty = lambda name, kind: F.coalesce(F.array_sort(name), F.array().cast(kind)).alias(name)
    return join_rows(scanned, hits, ROW, "left").select(
        *ROW, "n_words", empty("windows", "array<struct<start:int,length:int>>"), empty("item_ids", "array<string>"))


def covered_words(windows: Column) -> Column:
    """Number of words inside at least one of the windows, which are sorted by start."""
    def add(state: Column, window: Column) -> Column:
        end = window["start"] + window["length"]
        new = F.greatest(F.lit(0), end - F.greatest(state["end"], window["start"]))
        return F.struct(F.greatest(state["end"], end).alias("end"), (state["words"] + new).alias("words"))

    return F.aggregate(windows, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")), add,
                       lambda state: state["words"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark window of `LEAST_REMOVING_WORDS` or more, with their columns as they are.

    Items of fewer words remove nothing.
    """
    long_enough = F.exists("windows", lambda window: window["length"] >= LEAST_REMOVING_WORDS)

    def clean(rows: DataFrame) -> DataFrame:
        dirty = find_overlap(rows.select("doc_id", "text"), benchmark).where(long_enough).select(*ROW)
        rows = rows.withColumn("text_hash", F.xxhash64("text"))
        return join_rows(rows, dirty, ROW, "left_anti")

    return keep_rows(documents, ("doc_id", "text"), clean)


def _matching_windows() -> Column:
    """Windows around a shared fingerprint in which document and item have the same words."""
    def window(shift: Column) -> Column:
        same = F.slice("words", shift + 1, F.col("length")) == F.slice("item_words", shift + 1, F.col("length"))
        start = F.col("start") - (RUNS_PER_WINDOW - 1) + shift
        whole = F.struct(start.cast("int").alias("start"), F.col("length"))
        return F.when(same, whole)

    around = F.transform(F.sequence(F.lit(0), F.lit(RUNS_PER_WINDOW - 1)), window)
    short = F.array(F.when(F.col("words") == F.col("item_words"), F.struct("start", "length")))
    return F.array_compact(F.when(F.col("length") == WINDOW_WORDS, around).otherwise(short))


def _scan(bitmap: np.ndarray | None, short_lengths: tuple[int, ...]):
    """A column function: word count and fingerprints of each text.

    With a bitmap only fingerprints that it holds are given out, and every run of one of the
    `short_lengths`; without one, texts of fewer words than a window give one fingerprint in whole.
    """
    @F.arrow_udf(_SCAN_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_scan_slice(data, offsets, bitmap, short_lengths)
                     for _, data, offsets in text_arrays.slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], _SCAN)

    # Else Spark would run the function once more to filter on its result.
    return scan.asNondeterministic()


def _scan_slice(data: np.ndarray, offsets: np.ndarray, bitmap: np.ndarray | None,
                short_lengths: tuple[int, ...]) -> pa.Array:
    words = text_arrays.find_words(data, offsets, _WORD_BYTES)
    hashes = text_arrays.hash_words(words)
    total, counts = len(hashes), words.counts
    text_of = np.repeat(np.arange(len(counts)), counts)
    first, last = words.bounds[:-1][text_of], words.bounds[1:][text_of]

    # Windows: the smallest run of each, with its neighbourhood of all windows that can hold it.
    runs = text_arrays.hash_runs(hashes, RUN_WORDS)
    chosen = np.zeros(total, dtype=bool)
    windows = max(total - WINDOW_WORDS + 1, 0)
    if windows:
        inside = np.arange(windows) + WINDOW_WORDS <= last[:windows]
        smallest = runs[:windows].copy()
        for i in range(1, RUNS_PER_WINDOW):
            np.minimum(smallest, runs[i:i + windows], out=smallest)
        for i in range(RUNS_PER_WINDOW):
            chosen[i:i + windows] |= inside & (runs[i:i + windows] == smallest)
    places = np.flatnonzero(chosen)
    places = places[_is_known(runs[places], bitmap)]
    around = places[:, None] + np.arange(-(RUNS_PER_WINDOW - 1), WINDOW_WORDS)
    outside = (around < first[places][:, None]) | (around >= last[places][:, None])
    near = hashes[np.clip(around, 0, max(total - 1, 0))]
    near[outside] = 0 if bitmap is None else 1  # so that no window over a text's end matches
    found = [(places, np.full(len(places), WINDOW_WORDS), runs[places], near)]

    # Items of fewer words than a window, and the runs of documents that could be one.
    for length in short_lengths if bitmap is not None else np.unique(counts[(counts > 0) & (counts < WINDOW_WORDS)]):
        runs = text_arrays.hash_runs(hashes, int(length))
        here = np.arange(len(runs))
        here = here[here + length <= last[:len(runs)]] if bitmap is not None else words.bounds[:-1][counts == length]
        here = here[_is_known(runs[here], bitmap)]
        found.append((here, np.full(len(here), length), runs[here], hashes[here[:, None] + np.arange(length)]))

    places = np.concatenate([f[0] for f in found])
    order = np.argsort(text_of[places], kind="stable")
    lengths = np.concatenate([f[1] for f in found])[order]
    sizes = np.concatenate([np.full(len(f[0]), f[3].shape[1]) for f in found])
    near = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(np.concatenate([f[3].ravel() for f in found]).view(np.int64)))
    prints = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([f[2] for f in found])[order].view(np.int64)),
         pa.array((places - first[places])[order].astype(np.int32)), pa.array(lengths.astype(np.int32)),
         near.take(pa.array(order))], fields=list(_FINGERPRINT))
    per_text = np.bincount(text_of[places], minlength=len(counts))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)), prints)
    return pa.StructArray.from_arrays([pa.array(counts.astype(np.int64)), lists], fields=list(_SCAN))


def _is_known(runs: np.ndarray, bitmap: np.ndarray | None) -> np.ndarray:
    return np.ones(len(runs), dtype=bool) if bitmap is None else may_hold(bitmap, runs)
