"""Stretches of text that repeat themselves, such as a phrase that a generator got stuck on.

A run is a stretch of consecutive words with smallest period q (words q apart are identical) of at
least three periods and `LEAST_WORDS` words, which no neighbouring word extends. Every word of a run
stands in it three times or more. Words that occur less often within their segment therefore split
it, which makes other words rare in the shorter segments, and so on until nothing changes; ordinary
prose is gone by then. The segments that survive are scanned for the lag at which each stretch of
words comes again: where the lag stays the same from word to word, there is a run.

Each text is handled on its own, inside the task that reads it, so nothing is shuffled. The work
grows with n log n for n words, however repetitive they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from blockflow.llm import text_arrays

LEAST_WORDS, LEAST_PERIODS = 24, 3
# Rounds of splitting. Texts made to need more are left to the lag scan, which is exact on any segments.
SPLITS = 64

_WORD_BYTES = text_arrays.white_space_words()
_BASE = np.uint64(0x9E3779B97F4A7C15)


def find_runs(text: Column) -> Column:
    """A text's n_words, its `runs` by start and period, and `collapsed`, the text without the repeats.

    Words are separated by ASCII white space and numbered from 0. `collapsed` has the text's words,
    joined by single spaces, but of each run only the first period; a word goes if any run repeats it.
    Null, empty and blank texts have no words, no runs and an empty `collapsed`.
    """
    found = F.arrow_udf(
        _find_runs, "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    # Else Spark would run the function once for each field that a query reads.
    return found.asNondeterministic()(text)


def _find_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    nothing = _as_structs(np.empty(0, np.int64), np.zeros(1, np.int64), np.empty((3, 0), np.int64),
                          np.zeros(1, np.int64), b"")
    for texts in batches:
        yield pa.concat_arrays([nothing, *(_runs_of_slice(data, offsets)
                                           for _, data, offsets in text_arrays.slices(texts, lower=False))])


def _runs_of_slice(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    words = text_arrays.find_words(data, offsets, _WORD_BYTES)
    start, length, period = _runs(text_arrays.hash_words(words), words.bounds)
    text = np.searchsorted(words.bounds, start, side="right") - 1

    # A run repeats its words from the second period on.
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    collapsed, text_ends = _joined(words, kept)
    return _as_structs(words.counts, np.searchsorted(text, np.arange(len(offsets))),
                       np.array([start - words.bounds[text], length, period]), text_ends, collapsed)


def _as_structs(n_words: np.ndarray, run_bounds: np.ndarray, runs: np.ndarray, text_ends: np.ndarray,
                collapsed: bytes) -> pa.Array:
    listed = pa.StructArray.from_arrays([pa.array(column) for column in runs], names=["start", "length", "period"])
    texts = pa.LargeStringArray.from_buffers(len(n_words), pa.py_buffer(text_ends.astype(np.int64)),
                                             pa.py_buffer(collapsed))
    return pa.StructArray.from_arrays(
        [pa.array(n_words.astype(np.int64)), pa.ListArray.from_arrays(pa.array(run_bounds.astype(np.int32)), listed),
         texts.cast(pa.string())], names=["n_words", "runs", "collapsed"])


def _joined(words: text_arrays.Words, kept: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The kept words of all texts with one space between those of a text, and where each text ends."""
    chosen = np.flatnonzero(kept)
    bounds = np.searchsorted(chosen, words.bounds)
    # The byte behind a word is white space, unless it is the last of its text, which needs none.
    last = np.zeros(len(chosen), dtype=bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    starts, ends = words.starts[chosen], words.ends[chosen]
    data = np.append(words.data, np.uint8(0x20))
    data[ends[~last]] = 0x20
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts] += 1
    change[ends + ~last] -= 1
    sizes = np.concatenate([[0], np.cumsum(ends - starts + ~last)])
    return data[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes(), sizes[bounds]


def _runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of all runs, by first word and period."""
    places, segments = _frequent_segments(words, bounds)
    found = [np.empty((3, 0), dtype=np.int64)]
    if len(places):
        # Stretches of different segments never count as equal.
        names = text_arrays.mix(words[places] + segments.astype(np.uint64) * _BASE)
        ends = np.searchsorted(segments, segments, side="right")
        found += _lag_scan(places, names, ends)
    runs = np.concatenate(found, axis=1)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _frequent_segments(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in runs, and the number of the segment of each."""
    places = np.arange(len(words))
    segments = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    stable: list[tuple[np.ndarray, np.ndarray]] = []
    numbers = len(bounds)
    for _ in range(SPLITS):
        if not len(places):
            break
        keys = text_arrays.mix(words[places] + segments.astype(np.uint64) * _BASE)
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        often = counts[which] >= LEAST_PERIODS
        # Segments without a rare word stay as they are.
        first = np.flatnonzero(np.diff(segments, prepend=-1))
        sizes = np.diff(first, append=len(segments))
        split = np.repeat(np.add.reduceat(~often, first) > 0, sizes)
        stable.append((places[~split], segments[~split]))
        again = split & often
        old, places = segments[again], places[again]
        new = (np.diff(places, prepend=-2) > 1) | (np.diff(old, prepend=-1) != 0)
        segments = numbers + np.cumsum(new)
        numbers += int(new.sum()) + 1
        long = np.bincount(segments - segments[0])[segments - segments[0]] >= LEAST_WORDS if len(segments) else new
        places, segments = places[long], segments[long]
    stable.append((places, segments))
    places, segments = (np.concatenate([part[i] for part in stable]) for i in (0, 1))
    in_text = np.argsort(places)
    # Renumbered in the order of the text.
    return places[in_text], np.cumsum(np.diff(segments[in_text], prepend=-1) != 0)


def _lag_scan(places: np.ndarray, names: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The runs within segments; `names` are the words' and `ends` the ends of their segments.

    For each width, a power of two, the lag of a word is the way to the next place where the `width`
    words from there on come again. Runs whose period is at most `width` and more than half of it
    show as neighbouring words whose lag is the period: no shorter lag is possible there.
    """
    found = []
    active, width = np.arange(len(names)), 1
    while len(active):
        order = np.argsort(names[active], kind="stable")
        sorted_names, at = names[active][order], active[order]
        again = sorted_names[1:] == sorted_names[:-1]
        lags = np.zeros(len(names), dtype=np.int64)
        lags[at[:-1][again]] = (at[1:] - at[:-1])[again]

        near = np.flatnonzero((lags > width // 2) & (lags <= width))
        if len(near):
            new = (np.diff(near, prepend=-2) != 1) | (np.diff(lags[near], prepend=0) != 0) | (
                np.diff(ends[near], prepend=-1) != 0)
            first = np.flatnonzero(new)
            period = lags[near[first]]
            length = np.diff(first, append=len(near)) - 1 + width + period
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.array([places[near[first]], length, period])[:, long])

        # Only what comes again at this width can do so at twice the width.
        repeated = np.zeros(len(order), dtype=bool)
        repeated[1:] |= again
        repeated[:-1] |= again
        active = np.sort(at[repeated])
        active = active[active + 2 * width <= ends[active]]
        wider = names.copy()
        wider[active] = text_arrays.mix(names[active] * _BASE + names[active + width])
        names, width = wider, 2 * width
    return found
