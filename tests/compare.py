"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = "nan" if math.isnan(v) else f"{v:.9g}"
        out.append((v is None, str(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _same(x, y), f"{label}: row {i} differs:\n  got      {x}\n  expected {y}"


def assert_matches_sql(df, sql: str, folder: str, label: str = "") -> None:
    con = duckdb_over(folder)
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), f"{label}: columns {df.columns} vs {rel.columns}"
    expected = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    assert_same_rows(rows_of(df), expected, label)
