"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("expression_matrix", "matrix_header", "gene_clusters")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, np.ndarray) and value.ndim == 0:
        return _norm(value.item())
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, np.integer)):
        return int(value)
    if isinstance(value, (float, np.floating)):
        return None if math.isnan(value) else float(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame[list(columns)].itertuples(index=False)]


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.5e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-7, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key=None) -> None:
    """Same columns and the same multiset of rows (floats within tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(actual.columns)
    order = (lambda r: [repr(r[cols.index(k)]) for k in key]) if key else _sort_key
    a = sorted(rows_of(actual, cols), key=order)
    b = sorted(rows_of(expected, cols), key=order)
    for left, right in zip(a, b):
        if not all(_close(x, y) for x, y in zip(left, right)):
            diff = [(c, x, y) for c, x, y in zip(cols, left, right) if not _close(x, y)]
            raise AssertionError(f"row differs: {str(diff)[:600]}")
