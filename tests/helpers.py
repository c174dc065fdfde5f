"""Comparison helpers for tests: DuckDB views over a table folder and frame equality."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["gauge_readings", "upload_lines", "scoring_requests", "forecast_models", "model_terms"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Equal as multisets of rows: same columns in order, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)}"
    a, b = _norm(actual), _norm(expected)
    keys = list(a.columns)
    a = a.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    b = b.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in keys:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            same = (np.isnan(xv) & np.isnan(yv)) | np.isclose(xv, yv, rtol=rtol, atol=atol)
            assert same.all(), f"column {c}: {xv[~same][:5]} vs {yv[~same][:5]}"
        else:
            xs = x.astype(str).where(x.notna(), "<null>").to_numpy()
            ys = y.astype(str).where(y.notna(), "<null>").to_numpy()
            assert (xs == ys).all(), f"column {c}: {xs[xs != ys][:5]} vs {ys[xs != ys][:5]}"
