"""Exact quantiles of long columns without gathering a column in one task.

Exact linear-interpolation quantiles need the values at zero-based ranks
floor((n-1)p) and ceil((n-1)p). Spark's `percentile` keeps every distinct value
of a group in one buffer, which does not hold for a full history. Instead the
table is read up to three times, for all columns at once:

1. One aggregate gives n, min, max and `percentile_approx` values at p - d and
   p + d. Their rank error is at most n / accuracy, so with d = 3 / accuracy the
   two values bracket the wanted ranks whenever n >= accuracy; columns with fewer
   values use [min, max] as the bracket.
2. A second aggregate counts the values up to the bracket's low end and below its
   high end. A wanted rank falls on an end value, or strictly inside.
3. Only values strictly inside a bracket are shuffled and ranked, by a window per
   quantile. There are at most about 8n / accuracy of them (or n when n < accuracy),
   so each window partition is small whatever the skew: a hot value that holds a
   third of all rows becomes a bracket end and is counted, never ranked.

The driver gets one row of each aggregate and two values per quantile.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 20_000


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = DEFAULT_ACCURACY) -> dict[tuple[str, float], float | None]:
    """For each column and p the linear-interpolation quantile at index (n-1)p of its non-null values.

    Quantiles of columns without values are None.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    margin = 3.0 / accuracy
    near = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    summary = values.agg(*[
        F.struct(F.count(c).alias("n"), F.min(c).alias("low"), F.max(c).alias("high"),
                 F.percentile_approx(c, near, accuracy).alias("near")).alias(c) for c in columns]).first()

    found: dict[tuple[str, float], float | None] = {(c, p): None for c in columns for p in probs}
    brackets = {}
    for c in columns:
        for i, p in enumerate(probs):
            if summary[c]["n"] >= accuracy:
                brackets[c, p] = summary[c]["near"][i], summary[c]["near"][len(probs) + i]
            elif summary[c]["n"]:
                brackets[c, p] = summary[c]["low"], summary[c]["high"]
    if not brackets:
        return found

    counts = values.agg(*[
        F.struct(F.count_if(F.col(c) <= low).alias("to_low"), F.count_if(F.col(c) < high).alias("below_high"))
        for (c, _), (low, high) in brackets.items()]).first()
    at_rank: dict[tuple[str, float, int], float] = {}
    inside: dict[tuple[str, float], dict[int, int]] = {}  # of each quantile: place in the bracket -> rank
    for ((c, p), (low, high)), count in zip(brackets.items(), counts):
        for rank in _ranks(summary[c]["n"], p):
            if rank < count["to_low"]:
                at_rank[c, p, rank] = low
            elif rank >= count["below_high"]:
                at_rank[c, p, rank] = high
            else:
                inside.setdefault((c, p), {})[rank - count["to_low"] + 1] = rank
    if inside:
        at_rank |= _ranked_inside(values, {key: brackets[key] for key in inside}, inside)

    for c, p in brackets:
        first, second = _ranks(summary[c]["n"], p)
        weight = (summary[c]["n"] - 1) * p - first
        low, high = at_rank[c, p, first], at_rank[c, p, second]
        found[c, p] = low if weight == 0 else low * (1 - weight) + high * weight
    return found


def _ranks(n: int, p: float) -> tuple[int, int]:
    return math.floor((n - 1) * p), math.ceil((n - 1) * p)


def _ranked_inside(values: DataFrame, brackets: dict, places: dict) -> dict[tuple[str, float, int], float]:
    """The values at the wanted places among those strictly inside each bracket."""
    keys = list(brackets)
    entries = F.array(*[
        F.when((F.col(c) > low) & (F.col(c) < high), F.struct(F.lit(i).alias("quantile"), F.col(c).alias("value")))
        for i, ((c, _), (low, high)) in enumerate(brackets.items())])
    ranked = values.select(F.inline(F.array_compact(entries))).withColumn(
        "place", F.row_number().over(Window.partitionBy("quantile").orderBy("value")))
    wanted = F.array(*[F.array(*[F.lit(place) for place in places[key]]) for key in keys])
    rows = ranked.where(F.array_contains(F.get(wanted, F.col("quantile")), F.col("place"))).collect()
    return {(*keys[r["quantile"]], places[keys[r["quantile"]]][r["place"]]): r["value"] for r in rows}


def unpivot_columns(df: DataFrame, columns: list[str], group: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Long form (group, value) of the given numeric columns."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(group), F.col(c).cast("double").alias(value)) for c in columns
    ])).alias("_kv")).select(f"_kv.{group}", f"_kv.{value}")
