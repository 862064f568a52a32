"""Helpers to compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "hour") and hasattr(v, "isoformat"):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            midnight = (col.dropna().dt.normalize() == col.dropna()).all()
            out[c] = col.dt.strftime("%Y-%m-%d" if midnight else "%Y-%m-%d %H:%M:%S.%f").where(
                col.notna(), None)
        elif col.dtype == object:
            out[c] = col.map(_plain)
        elif pd.api.types.is_bool_dtype(col):
            out[c] = col.astype(object)
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        col = df[c]
        if pd.api.types.is_numeric_dtype(col) and not pd.api.types.is_bool_dtype(col):
            keys[c] = col.astype(float).round(6).fillna(-1e300)
        else:
            keys[c] = col.map(lambda v: "\x00" if v is None or (isinstance(v, float) and math.isnan(v))
                              else str(v))
    return keys


def assert_same_rows(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame,
                     rel: float = 1e-7, abs_tol: float = 1e-9) -> None:
    columns = list(spark_pdf.columns)
    assert sorted(columns) == sorted(sql_pdf.columns), (columns, list(sql_pdf.columns))
    a = _normalise(spark_pdf, columns)
    b = _normalise(sql_pdf, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    order_a = _sort_key(a).sort_values(by=columns).index
    order_b = _sort_key(b).sort_values(by=columns).index
    a = a.loc[order_a].reset_index(drop=True)
    b = b.loc[order_b].reset_index(drop=True)
    for c in columns:
        x, y = a[c], b[c]
        numeric = (pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y)
                   and not pd.api.types.is_bool_dtype(x))
        if numeric:
            xv = x.astype(float).to_numpy()
            yv = y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=abs_tol) | both_nan
            assert close.all(), f"column {c} differs at rows {np.where(~close)[0][:5]}: " \
                                f"{xv[~close][:5]} vs {yv[~close][:5]}"
        else:
            xs = x.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
            ys = y.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
            bad = [(i, p, q) for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c} differs: {bad[:5]}"
