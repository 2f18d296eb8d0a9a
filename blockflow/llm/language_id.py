"""Language identification by cross-parsing against labelled text.

A text is cut from left to right into the longest phrases that occur somewhere in a language's
labelled text. The language in which it takes the fewest phrases fits best. A suffix automaton of
the labelled text follows each phrase byte by byte and knows where it ends.

Texts are parsed many at a time: each is split into lanes of `LANE_BYTES`, and one step moves every
lane of a batch on by a byte. A phrase ends with its lane, which adds at most one phrase per lane,
and the same for every language.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.llm import text_arrays
from blockflow.llm.rows import keep_rows

SAMPLE_BYTES = 192_000  # labelled text in all languages together
PASSAGE_CHARS = 1_000
LANE_BYTES = 256
UNDETERMINED = "und"


class Sample(NamedTuple):
    language: str
    text: bytes


def sample_languages(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> tuple[Sample, ...]:
    """A bounded sample of labelled text (lang, text), as much for each language as for the others.

    Languages are learned from a bounded sample because the automata must fit into every task. Rows
    are picked by a hash of their text, so repeated texts don't add weight and reruns agree; each
    gives one passage, and as many are picked as the different texts of a language need to fill its share. Rows without label or letters are left out.
    """
    usable = labelled.where(F.col("lang").isNotNull() & _has_letters(F.col("text")))
    texts = usable.groupBy("lang", F.xxhash64("text").alias("place")).agg(
        F.max(F.least(F.length("text"), F.lit(PASSAGE_CHARS))).alias("chars"))
    counts = {r["lang"]: r for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"),
                                                             F.sum("chars").alias("chars")).collect()}
    if not counts:
        return ()
    share = sample_bytes // len(counts)
    chances = {lang: min(1.0, max(4 * share / r["chars"], 16 / r["texts"])) for lang, r in counts.items()}
    chance = F.create_map(*[F.lit(x) for pair in chances.items() for x in pair])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    after = F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0))
    passage = F.substring(F.col("text"), (F.pmod(F.xxhash64(F.lit(1), "text"), after + 1) + 1).cast("int"),
                          F.lit(PASSAGE_CHARS))
    rows = (usable.where(drawn < F.try_element_at(chance, F.col("lang")))
            .select("lang", F.xxhash64("text").alias("place"), passage.alias("passage"))
            .distinct().orderBy("lang", "place").collect())
    joined = {lang: "\n".join(r["passage"] for r in rows if r["lang"] == lang) for lang in sorted(counts)}
    return tuple(Sample(lang, text.encode()[:share]) for lang, text in joined.items() if text)


def predict_language(text: Column, samples: tuple[Sample, ...]) -> Column:
    """Struct of lang and score (0 to 1) for each whole text.

    The score weighs languages by how many bits their phrases take to name: 1 if all others need far
    more, and an even share if all need the same; ties go to the first language by name. Null texts
    and texts without letters are `und` with score 0, as is everything if nothing was learned.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = _parser(samples)
        for texts in batches:
            yield parser.predict(texts)

    found = predict(text)
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not samples:
        return nothing
    return F.when(F.coalesce(_has_letters(text), F.lit(False)), found).otherwise(nothing)


def drop_unidentified(documents: DataFrame, labelled: DataFrame, languages: Sequence[str] | None = None) -> DataFrame:
    """The documents in one of these languages, or in any known one, with their columns as they are."""
    samples = sample_languages(labelled)

    def identified(rows: DataFrame) -> DataFrame:
        found = predict_language(F.col("text"), samples)["lang"]
        return rows.where(found != UNDETERMINED if languages is None else found.isin(list(languages)))

    return keep_rows(documents, ("text",), identified)


class CrossParser:
    """Counts the phrases of texts against the labelled text of each language."""

    def __init__(self, samples: tuple[Sample, ...]) -> None:
        self._languages = [s.language for s in samples]
        # Bytes that no sample holds share one symbol.
        folded = [_fold(np.frombuffer(s.text, dtype=np.uint8)) for s in samples]
        seen = np.unique(np.concatenate(folded))
        self._symbols = np.full(256, len(seen), dtype=np.int32)
        self._symbols[seen] = np.arange(len(seen))
        self._tables = [_suffix_automaton(self._symbols[text], len(seen) + 1) for text in folded]
        self._bits = [np.log2(len(s.text) + 1) for s in samples]

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        sizes = np.diff(offsets)
        lanes = -(-sizes // LANE_BYTES)
        text_of = np.repeat(np.arange(len(sizes)), lanes)
        within = np.arange(len(text_of)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start = offsets[:-1][text_of] + within * LANE_BYTES
        length = np.minimum(offsets[1:][text_of] - start, LANE_BYTES)
        order = np.argsort(-length, kind="stable")  # lanes that have ended stand last
        start, length, text_of = start[order], length[order], text_of[order]
        symbols = self._symbols[_fold(data)]
        alive = np.searchsorted(-length, -np.arange(LANE_BYTES), side="left")
        counts = np.empty((len(sizes), len(self._tables)))
        for k, table in enumerate(self._tables):
            width = table.shape[1]
            steps = table.ravel()
            nowhere = np.int32(len(steps) - width)
            state = np.full(len(start), nowhere)
            count = np.zeros(len(start), dtype=np.int32)
            for i in range(LANE_BYTES):
                n = alive[i]
                if not n:
                    break
                symbol = symbols[start[:n] + i]
                following = steps[state[:n] + symbol]
                ended = np.flatnonzero(following < 0)
                count[ended] += 1
                begun = steps[symbol[ended]]
                following[ended] = np.where(begun < 0, nowhere, begun)
                state[:n] = following
            counts[:, k] = np.bincount(text_of, weights=count, minlength=len(sizes))
        return counts

    def predict(self, texts: pa.Array) -> pa.Array:
        counts = [self.phrases(data, offsets) for _, data, offsets in text_arrays.slices(texts)]
        bits = (np.concatenate(counts) if counts else np.empty((0, len(self._languages)))) * self._bits
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)).sum(axis=1)
        languages = pa.array(self._languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([languages, pa.array(score)], names=["lang", "score"])


def _fold(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased and everything in ASCII that is no letter read as a space."""
    return _FOLDED[data]


_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = ord(" ")
_FOLDED[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _suffix_automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the suffix automaton of `text`: for each state and symbol the row offset of the
    next state, or -1. Every substring of the text leads from state 0 somewhere, nothing from the last."""
    # One flat table, in which states are named by their row offsets and a text of n symbols has at
    # most 2n of them. Two more columns hold a state's suffix link and the length of its longest string.
    width, link, length = symbols + 2, symbols, symbols + 1
    steps = array("i", [-1]) * (2 * (len(text) + 1) * width)
    steps[length] = 0
    last, end = 0, width
    for symbol in text.tolist():
        new, end = end, end + width
        steps[new + length], steps[new + link] = steps[last + length] + 1, 0
        at = last
        while at != -1 and steps[at + symbol] < 0:
            steps[at + symbol] = new
            at = steps[at + link]
        if at != -1:
            target = steps[at + symbol]
            if steps[at + length] + 1 != steps[target + length]:
                copy, end = end, end + width
                steps[copy:copy + width] = steps[target:target + width]
                steps[copy + length] = steps[at + length] + 1
                steps[target + link] = copy
                while at != -1 and steps[at + symbol] == target:
                    steps[at + symbol] = copy
                    at = steps[at + link]
                target = copy
            steps[new + link] = target
        last = new
    return np.frombuffer(steps, dtype=np.int32)[:end + width].reshape(-1, width).copy()


@functools.lru_cache(maxsize=1)
def _parser(samples: tuple[Sample, ...]) -> CrossParser:
    return CrossParser(samples)


def _has_letters(text: Column) -> Column:
    return text.rlike(r"\p{L}")
