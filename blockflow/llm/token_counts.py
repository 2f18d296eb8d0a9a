"""Exact token counts at every prefix of a text, for BPE vocabularies of the sentencepiece library.

A prefix's encoding ends in one last token, and what stands before that token is the encoding of a
shorter prefix. So the counts follow from left to right: the last token at a position is the
vocabulary piece that ends there and may follow the last token before it, and the count is one more
than where that piece starts. Whether one piece may follow another is asked of the library once for
each pair and remembered.

No piece runs over a line break or from a letter into a space, so counts restart there, and a word
seen before costs one lookup. The table answers how many tokens a cut text has, and where to cut a
text for a budget, without encoding anything again.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # how the library writes a space
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 2_000_000
_WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")


class PrefixCounter:
    """Counts the tokens of every prefix as the library would encode it, without special tokens."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        # The leading space that the model asks for is added here, so that parts of a text can be encoded.
        self._leading = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        proto.normalizer_spec.add_dummy_prefix = False
        self._library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        normal = [p.piece for p in proto.pieces if p.type == p.NORMAL]
        self._pieces = {p for p, ids in zip(normal, self._library.encode(normal)) if len(ids) == 1}
        # The pieces by their characters from the last to the first.
        self._endings: dict = {}
        for piece in self._pieces:
            node = self._endings
            for char in reversed(piece):
                node = node.setdefault(char, {})
            node[""] = piece
        self._follows: dict[str, dict[str, bool]] = {}
        self._pairs = 0
        self._totals: dict[str, int] = {}
        self._older: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        if self._pairs > REMEMBERED_PAIRS:
            self._follows.clear()
            self._pairs = 0
        if len(self._totals) > REMEMBERED_WORDS:
            self._older, self._totals = self._totals, {}
        totals, count = self._totals, 0
        for word in _WORDS.findall(self._spaced(text)):
            tokens = totals.get(word)
            if tokens is None:
                tokens = self._older.get(word) or self._prefixes(word)[-1]
                if len(word) <= 64:
                    totals[word] = tokens
            count += tokens
        return count

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of text[:1], text[:2] and so on up to the whole text."""
        counts, before = [], 0
        for word in _WORDS.findall(self._spaced(text)):
            counts.append(np.array(self._prefixes(word), dtype=np.int32) + before)
            before = int(counts[-1][-1])
        return np.concatenate(counts)[len(self._leading):] if counts else np.empty(0, dtype=np.int32)

    def _spaced(self, text: str) -> str:
        return self._leading + text.replace(" ", SPACE) if text else ""

    def _prefixes(self, word: str) -> list[int]:
        endings = self._endings
        after: list[dict[str, bool]] = [{}]  # what may follow the last token of each prefix
        last, counts = [""], [0]
        for end in range(1, len(word) + 1):
            node, start, token = endings, end, None
            while start:
                start -= 1
                node = node.get(word[start])
                if node is None:
                    break
                piece = node.get("")
                if piece is not None:
                    fits = after[start].get(piece) if start else True
                    if fits is None:
                        fits = self._may_follow(last[start], piece)
                    if fits:
                        token = piece
                        break
            if token is None:  # a character that no piece holds is written as its bytes
                token, start = word[end - 1], end - 1
                counts.append(counts[start] + len(token.encode("utf-8", "replace")))
            else:
                counts.append(counts[start] + 1)
            last.append(token)
            after.append(self._follows.setdefault(token, {}))
        return counts[1:]

    def _may_follow(self, before: str, piece: str) -> bool:
        encode = self._library.encode
        fits = encode(before) + encode(piece) == encode(before + piece)
        self._pairs += 1
        self._follows.setdefault(before, {})[piece] = fits
        return fits


@functools.lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of each whole text; null and empty texts have none. The model file is read here, once."""
    model = _read(model_path)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model)
        for texts in batches:
            yield pa.array((counter.count(t.as_py() or "") for t in texts), pa.int64(), size=len(texts))

    return count(text)


def prefix_token_counts(text: Column, model_path: str) -> Column:
    """The token count at every prefix of each text, one entry per character; empty for null."""
    model = _read(model_path)

    @F.arrow_udf("array<int>")
    def table(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model)
        for texts in batches:
            yield pa.array([counter.prefix_counts(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    return table(text)


def tokens_of_prefix(counts: Column, chars: Column | int) -> Column:
    """Tokens of a text cut to `chars` characters, from its prefix counts."""
    chars = F.least(F.lit(chars) if isinstance(chars, int) else chars, F.size(counts))
    return F.when(chars <= 0, 0).otherwise(F.try_element_at(counts, chars))


def longest_prefix_within(counts: Column, budget: Column | int) -> Column:
    """Characters of the longest prefix that has at most `budget` tokens, from a text's prefix counts."""
    budget = F.lit(budget) if isinstance(budget, int) else budget
    fitting = F.filter(F.transform(counts, lambda n, i: F.when(n <= budget, i + 1)), lambda i: i.isNotNull())
    return F.coalesce(F.array_max(fitting), F.lit(0))


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
