"""Correlations on hand-worked rows with missing values. All values are made up."""

from __future__ import annotations

import pytest

from blockflow.operators import stats as S


def test_screening_ranks_features_by_hand_worked_correlations(spark):
    # Against targets 1 to 5: txn_count is a line; gas_used has r = 0.8; base_fee_gwei is missing once and
    # falls on the other four; gas_limit is constant; reward_eth has too few values; slot is no feature.
    rows = [(1, 10, 2, 9.0, 30_000_000, 0.1, 1.0), (2, 20, 1, None, 30_000_000, None, 2.0),
            (3, 30, 4, 7.0, 30_000_000, None, 3.0), (4, 40, 3, 6.0, 30_000_000, None, 4.0),
            (5, 50, 5, 5.0, 30_000_000, 0.2, 5.0), (6, 99, 99, 99.0, 30_000_000, 9.0, None)]
    table = spark.createDataFrame(rows, "slot long, txn_count long, gas_used long, base_fee_gwei double, gas_limit long, "
                                        "reward_eth double, target_next_congestion_ratio double")
    found = [tuple(row) for row in S.feature_screening(table).collect()]
    assert sorted(found[:2]) == [("base_fee_gwei", pytest.approx(-1), pytest.approx(1), 4),
                                 ("txn_count", pytest.approx(1), pytest.approx(1), 5)]
    assert found[2:] == [("gas_used", pytest.approx(0.8), pytest.approx(0.8), 5)]


def test_constant_over_complete_pairs_has_no_correlation(spark):
    # `b` and `c` are never known together with `d`.
    rows = [(0.1, 1.0, 5.0), (0.1, 2.0, None), (0.1, 3.0, 7.0), (0.1, 4.0, 1e9), (7.3, None, 2.0), (1e12, None, 3.0)]
    rows = [(*row, None) for row in rows] + [(None, None, None, 1.0)]
    matrix = {(r["col_a"], r["col_b"]): (r["pairs"], r["r"]) for r in S.correlation_matrix(
        spark.createDataFrame(rows, "a double, b double, c double, d double"), ["a", "b", "c", "d"]).collect()}
    assert len(matrix) == 16 and matrix["b", "d"] == (0, None) and all(matrix[a, b] == matrix[b, a] for a, b in matrix)
    assert matrix["a", "b"] == (4, None) and matrix["b", "c"][0] == 3 and matrix["a", "a"] == (6, pytest.approx(1))
