"""Comparison of Spark results with DuckDB statements of them over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    """Dates and times become naive UTC timestamps; everything else is kept."""
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            non_null = s.dropna()
            if len(non_null) and isinstance(non_null.iloc[0], (dt.date, dt.datetime)):
                aware = isinstance(non_null.iloc[0], dt.datetime) and non_null.iloc[0].tzinfo is not None
                conv = pd.to_datetime(s, utc=aware)
                out[c] = conv.dt.tz_localize(None) if aware else conv
    return out


def spark_frame(df) -> pd.DataFrame:
    return _normalize(df.toPandas())


def duck_frame(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return _normalize(con.execute(sql).df())


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keyed = df.copy()
    for c in keyed.columns:
        keyed[c] = keyed[c].map(lambda v: "\x00" if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT else repr(v))
    return keyed


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    cols = list(actual.columns)
    a = _rounded(actual, cols)
    e = _rounded(expected, cols)
    order_a = _sort_key(a).sort_values(cols).index
    order_e = _sort_key(e).sort_values(cols).index
    a = actual.loc[order_a].reset_index(drop=True)
    e = expected.loc[order_e].reset_index(drop=True)
    for c in cols:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=0, atol=float_tol) | both_nan
            assert close.all(), f"column {c} differs at rows {np.where(~close)[0][:5]}: {xv[~close][:5]} vs {yv[~close][:5]}"
        else:
            xs = [None if _missing(v) else _plain(v) for v in x]
            ys = [None if _missing(v) else _plain(v) for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c} differs at rows {bad[:5]}: {[xs[i] for i in bad[:5]]} vs {[ys[i] for i in bad[:5]]}"


def _missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _plain(v):
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, pd.Timestamp):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    return v


def _rounded(df: pd.DataFrame, cols) -> pd.DataFrame:
    out = df.copy()
    for c in cols:
        if pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(6)
    return out


def assert_matches_sql(spark_df, tables_dir: str, sql: str, float_tol: float = 1e-9) -> None:
    con = duck_connection(tables_dir)
    try:
        expected = duck_frame(con, sql)
    finally:
        con.close()
    actual = spark_frame(spark_df)
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same_rows(actual, expected, float_tol)
