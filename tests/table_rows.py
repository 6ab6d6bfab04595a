"""Comparing tables: rows by DuckDB SQL, and equality of rows in any order."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over every table of ``root`` registered as a view by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()] if isinstance(v.tolist(), list) else _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark or pandas frame as plain tuples, NaN as None, times in UTC."""
    pdf = df.toPandas() if hasattr(df, "toPandas") else df
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v.item() if hasattr(v, "item") and not isinstance(v, pd.Timestamp) else v)
                         for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, list) else str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual, expected, tol: float = 1e-9, key_cols: int | None = None) -> None:
    """Equal multisets of rows, floats compared with a tolerance. Rows are matched after
    sorting on their first ``key_cols`` values (all values by default)."""
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    k = key_cols or (len(a[0]) if a else 0)
    a.sort(key=lambda r: _key(r[:k]))
    e.sort(key=lambda r: _key(r[:k]))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        assert all(_close(x, y, tol) for x, y in zip(ra, re_)), f"{ra} != {re_}"
