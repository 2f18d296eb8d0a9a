"""Exact quantiles agree with sorting the whole column, with brackets and without."""

from __future__ import annotations

import random

import numpy as np
import pytest

from blockflow.operators.quality import MIN_VALUES_FOR_FENCES, PROFILED_METRICS, iqr_outliers
from blockflow.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("accuracy", [100, 1_000, 20_000])
def test_matches_sorted_values(spark, accuracy):
    rng = random.Random(5)
    columns = {
        "spread": [rng.gauss(0, 100) for _ in range(3_000)],
        "hot": [7.0 if rng.random() < 0.4 else rng.uniform(0, 20) for _ in range(3_000)],
        "constant": [3.5] * 3_000,
        "gaps": [None if rng.random() < 0.9 else float(rng.randrange(10)) for _ in range(3_000)],
        "single": [None] * 2_999 + [4.0],
        "empty": [None] * 3_000,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    found = exact_quantiles(df.repartition(5), list(columns), PROBS, accuracy)
    for name, values in columns.items():
        present = [v for v in values if v is not None]
        for p in PROBS:
            assert found[name, p] == (pytest.approx(np.quantile(present, p)) if present else None), (name, p)


def test_empty_table(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_quantiles(df, ["v"], [0.5]) == {("v", 0.5): None}


def test_fences_by_hand(spark):
    schema = ", ".join(f"{c} double" for c in PROFILED_METRICS)
    rows = [(v, 5.0 if v < 4 else None, None, v, v, v) for v in (1.0, 2.0, 3.0, 100.0)]
    report = {r["column_name"]: r for r in iqr_outliers(spark.createDataFrame(rows, schema)).collect()}
    assert tuple(report["txn_count"])[1:] == (1.75, 27.25, -36.5, 65.5, 1)
    assert len([r for r in rows if r[1] is not None]) < MIN_VALUES_FOR_FENCES
    assert tuple(report["gas_used"])[1:] == (5.0, 5.0, None, None, 0)
    assert tuple(report["gas_limit"])[1:] == (None, None, None, None, 0)
