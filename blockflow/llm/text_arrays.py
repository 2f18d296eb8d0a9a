"""Words and word hashes of whole batches of texts, as numpy arrays over Arrow buffers.

The functions here serve the operators that compare texts by runs of words. They work on the
UTF-8 bytes of an Arrow string array, so no Python string is made per text or per word. A batch is
handled in slices of about `SLICE_BYTES` and at most `SLICE_TEXTS` texts, which bounds the memory of the temporary arrays; one text
is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SLICE_TEXTS = 1 << 14
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Odd multipliers of the polynomial hashes, and a random value for each byte.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """The words of consecutive texts: byte spans, and for text i the words bounds[i]:bounds[i+1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def white_space_words() -> np.ndarray:
    """Which bytes belong to words that white space separates."""
    inside = np.ones(256, dtype=bool)
    inside[list(WHITE_SPACE)] = False
    return inside


def alphanumeric_words() -> np.ndarray:
    """Which bytes belong to words of digits, ASCII letters and everything beyond ASCII."""
    inside = np.zeros(256, dtype=bool)
    inside[128:] = True
    for first, last in ("09", "az", "AZ"):
        inside[ord(first):ord(last) + 1] = True
    return inside


def slices(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, its slice's bytes, text offsets into them) per slice; null reads as empty.

    With `lower`, A-Z are lower-cased.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(texts))
        part = data[offsets[first]:offsets[last]]
        yield first, _LOWER[part] if lower else part, offsets[first:last + 1] - offsets[first]
        first = last
    # Workers live on after their task; what Arrow has freed should not stay with them.
    pa.default_memory_pool().release_unused()


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of `inside` bytes, none of which crosses the end of a text."""
    is_word = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty_like(is_word)
    before[:1], before[1:] = False, is_word[:-1]
    after = np.empty_like(is_word)
    after[-1:], after[:-1] = False, is_word[1:]
    starts = np.flatnonzero(is_word & (~before | edge[:-1]))
    ends = np.flatnonzero(is_word & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


_POWERS: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < size:
        size = max(size, 2 * SLICE_BYTES)
        _POWERS.clear()
        for base in (_BYTE_BASE, pow(_BYTE_BASE, -1, 1 << 64)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _POWERS.append(np.multiply.accumulate(factors))
    return _POWERS[0], _POWERS[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; different inputs stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends: a 64-bit hash of the bytes between, equal wherever they stand."""
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, equal wherever the word stands."""
    return span_hashes(words.data)(words.starts, words.ends)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive words, by its first word; runs may cross texts."""
    count = max(len(hashes) - length + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * _WORD_BASE + hashes[i:i + count]
    return mix(total)


def run_starts(bounds: np.ndarray, length: int, total: int) -> np.ndarray:
    """Whether the run of `length` words that starts at each of `total` words stays within its text."""
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    return np.arange(total) + length <= ends
