"""Text quality as a Bradley-Terry ranking.

In a pair of documents the one labelled good should win. With a score that is a weighted sum of text
features, the chance that it wins is a logistic function of the difference of both scores, so the
weights are those of a logistic regression on feature differences. The score above which a document
counts as good is a quantile of the labelled documents' scores: as many pass as are labelled good.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockflow.llm import text_arrays

FEATURES = ("upper_case", "digits", "marks", "symbols", "line_breaks", "repeated_marks", "word_length",
            "repeated_words", "repeated_lines", "words")
PANEL = 500
OPPONENTS = 8
PASSING_SCORE = 0.7


class QualityModel(NamedTuple):
    weights: tuple[float, ...]
    threshold: float

    def score(self, features: Column) -> Column:
        """Chance between 0 and 1 that rises with quality; `PASSING_SCORE` at the threshold."""
        total = F.lit(0.0)
        for i, weight in enumerate(self.weights):
            total = total + features[i] * weight
        shift = float(np.log(PASSING_SCORE / (1 - PASSING_SCORE)))
        return 1 / (1 + F.exp(-(F.greatest(F.least(total - self.threshold, F.lit(500.0)), F.lit(-500.0)) + shift)))


def learn_quality(labelled: DataFrame, opponents: int = OPPONENTS) -> QualityModel:
    """Weights and threshold from labelled rows (features, quality of 0 or 1).

    Every labelled document meets `opponents` documents of the other label, drawn from a panel of up
    to `PANEL` per label, so the pairs grow with the labelled documents and not with their square.
    Rows without a label are left out. If either label is missing, nothing can be ranked and every
    document scores `PASSING_SCORE`.
    """
    rows = labelled.where(F.col("quality").isin(0, 1)).select(
        "features", F.col("quality").cast("int").alias("quality"), F.xxhash64("features").alias("draw"))
    counts = {r["quality"]: r["n"] for r in rows.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return QualityModel((0.0,) * len(FEATURES), 0.0)

    panel = None
    for quality in (0, 1):
        drawn = rows.where(F.col("quality") == quality).orderBy("draw").limit(PANEL)
        panel = drawn if panel is None else panel.union(drawn)
    panel = panel.select(
        (1 - F.col("quality")).alias("quality"), F.col("features").alias("other"),
        (F.row_number().over(Window.partitionBy("quality").orderBy("draw")) - 1).alias("seat"))
    seats = F.when(F.col("quality") == 1, min(PANEL, counts[0])).otherwise(min(PANEL, counts[1]))
    matches = rows.withColumn("match", F.explode(F.sequence(F.lit(1), F.lit(opponents)))).withColumn(
        "seat", F.pmod(F.xxhash64("draw", "match"), seats).cast("int"))
    pairs = matches.join(F.broadcast(panel), ["quality", "seat"]).select(
        F.col("quality").cast("double").alias("label"),
        array_to_vector(F.zip_with("features", "other", lambda own, other: own - other)).alias("difference"))
    fitted = LogisticRegression(featuresCol="difference", labelCol="label", fitIntercept=False, regParam=1e-4,
                                maxIter=60).fit(pairs)
    model = QualityModel(tuple(float(w) for w in fitted.coefficients), 0.0)

    total = F.aggregate(F.zip_with("features", F.array(*map(F.lit, model.weights)), lambda x, w: x * w),
                        F.lit(0.0), lambda sum_, x: sum_ + x)
    share = counts[0] / (counts[0] + counts[1])
    return model._replace(threshold=float(rows.agg(F.percentile_approx(total, share, 10_000)).first()[0]))


def text_features(text: Column) -> Column:
    """The `FEATURES` of each whole text as array<double>; null and empty texts have zeros."""
    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_features(data, offsets, original) for (_, data, offsets), original in
                     zip(text_arrays.slices(texts), text_arrays.slices(texts, lower=False))]
            values = np.concatenate(parts) if parts else np.empty((0, len(FEATURES)))
            ends = np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))

    return features(text)


_WORD_BYTES = text_arrays.white_space_words()
_LINE_BYTES = np.ones(256, dtype=bool)
_LINE_BYTES[ord("\n")] = False
_CLASSES = np.zeros(256, dtype=np.uint8)
_CLASSES[ord("A"):ord("Z") + 1] = 1
_CLASSES[ord("0"):ord("9") + 1] = 2
_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum()]] = 4
_CLASSES[list(b".,;:'\"!?-()")] = 3
_CLASSES[ord("\n")] = 5


def _features(data: np.ndarray, offsets: np.ndarray, original: tuple) -> np.ndarray:
    texts = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    classes = _CLASSES[original[1]]
    shares = [_per_text(classes == c, offsets) / size for c in (1, 2, 3, 4, 5)]
    again = np.zeros(len(data), dtype=bool)
    again[1:] = (classes[1:] == classes[:-1]) & ((classes[1:] == 3) | (classes[1:] == 4))
    words = text_arrays.find_words(data, offsets, _WORD_BYTES)
    lines = text_arrays.find_words(data, offsets, _LINE_BYTES)
    count = np.maximum(words.counts, 1)
    length = _per_text(_WORD_BYTES[data], offsets) / count
    return np.column_stack([*shares, _per_text(again, offsets) / size, np.log1p(length), _repeated(words),
                            _repeated(lines), np.log1p(words.counts) / 10]).reshape(texts, len(FEATURES))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(np.float64)


def _repeated(parts: text_arrays.Words) -> np.ndarray:
    """Share of each text's parts that stood in it before."""
    texts = np.repeat(np.arange(len(parts.counts)), parts.counts)
    hashes = text_arrays.hash_words(parts)
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    return np.bincount(texts[again], minlength=len(parts.counts)) / np.maximum(parts.counts, 1)
