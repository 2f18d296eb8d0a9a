"""Comparing a Spark result with a DuckDB statement of it over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["raw_blocks", "block_pages", "live_pages", "prediction_requests", "block_scores"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _canon(value.item())
    return value


def _key(row) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def canonical(rows) -> list[tuple]:
    out = [tuple(_canon(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    columns, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = canonical(tuple(r) for r in spark_df.collect())
    want = canonical(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want)
                  if len(g) != len(w) or not all(close(x, y) for x, y in zip(g, w))]
    assert not mismatches, mismatches[:5]
