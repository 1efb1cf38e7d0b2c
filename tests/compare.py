"""Result comparison for tests: order-free, with a tolerance on floating columns."""

from __future__ import annotations

import decimal

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("users", "devices", "transactions", "notifications", "user_changes", "country_code")


def duckdb_on(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if not pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype(object).where(s.notna(), None)
            s = s.map(lambda v: None if isinstance(v, (float, np.floating)) and np.isnan(v) else v)
        if s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            s = s.map(lambda v: None if v is None else float(v))
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif s.dtype == object:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
            if s.map(lambda v: hasattr(v, "isoformat")).any():
                s = s.map(lambda v: None if v is None else str(v)[:26])
        out[c] = s
    return out


def _is_float(s: pd.Series) -> bool:
    vals = [v for v in s if v is not None and not (isinstance(v, float) and np.isnan(v))]
    return bool(vals) and all(isinstance(v, (float, np.floating)) for v in vals) and any(
        not float(v).is_integer() for v in vals
    )


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, b = _normalize(actual), _normalize(expected)
    floats = [c for c in a.columns if _is_float(a[c]) or _is_float(b[c])]
    keys = [c for c in a.columns if c not in floats]

    def sort_frame(df: pd.DataFrame) -> pd.DataFrame:
        sort_cols = keys + floats
        tmp = df.copy()
        for c in keys:
            tmp[c] = tmp[c].map(lambda v: "\x00" if v is None else repr(float(v)) if isinstance(v, (int, float, np.integer, np.floating)) else repr(v))
        for c in floats:
            tmp[c] = tmp[c].map(lambda v: -1e300 if v is None or np.isnan(v) else round(float(v), 6))
        order = tmp.sort_values(sort_cols, kind="mergesort").index
        return df.loc[order].reset_index(drop=True)

    a, b = sort_frame(a), sort_frame(b)
    for c in a.columns:
        x, y = a[c], b[c]
        if c in floats:
            xf = x.map(lambda v: np.nan if v is None else float(v)).to_numpy(dtype=float)
            yf = y.map(lambda v: np.nan if v is None else float(v)).to_numpy(dtype=float)
            ok = np.isclose(xf, yf, rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            def canon(v):
                if v is None or (isinstance(v, (float, np.floating)) and np.isnan(v)):
                    return None
                if isinstance(v, (int, float, np.integer, np.floating)):
                    return float(v)
                return v
            ok = np.array([canon(p) == canon(q) for p, q in zip(x, y)])
        if not ok.all():
            i = int(np.where(~ok)[0][0])
            raise AssertionError(f"column {c}: {(~ok).sum()} mismatches, first row {a.iloc[i].to_dict()} vs {b.iloc[i].to_dict()}")
