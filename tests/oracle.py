"""Compare a Spark job with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd

from tideline.plans.reference_sql import reference_sql


def duckdb_result(tables_dir: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(reference_sql(name)).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and hasattr(sample.iloc[0], "year") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
            elif len(sample) and isinstance(sample.iloc[0], (list, tuple, np.ndarray)):
                out[c] = out[c].map(lambda v: None if v is None else tuple(float(x) for x in v))
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rtol=1e-9, atol=1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = _normalise(actual).sort_values(key, kind="mergesort").reset_index(drop=True)
    e = _normalise(expected).sort_values(key, kind="mergesort").reset_index(drop=True)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(ev) or pd.api.types.is_float_dtype(av):
            x = av.astype(float).to_numpy()
            y = ev.astype(float).to_numpy()
            both_nan = np.isnan(x) & np.isnan(y)
            close = np.isclose(x, y, rtol=rtol, atol=atol) | both_nan
            assert close.all(), f"column {c}: {int((~close).sum())} mismatches, e.g. {a.loc[~close].head(3).to_dict('records')} vs {e.loc[~close].head(3).to_dict('records')}"
        elif c.endswith("centroid") or av.dtype == object and len(av.dropna()) and isinstance(av.dropna().iloc[0], tuple):
            for u, v in zip(av, ev):
                assert (u is None and v is None) or np.allclose(u, v, rtol=rtol, atol=atol), (c, u, v)
        else:
            left = av.astype(object).where(av.notna(), None).tolist()
            right = ev.astype(object).where(ev.notna(), None).tolist()
            if left != right:
                bad = [i for i, (u, v) in enumerate(zip(left, right)) if u != v and not (_num(u) and _num(v) and float(u) == float(v))]
                assert not bad, f"column {c}: {len(bad)} mismatches, e.g. rows {a.iloc[bad[:3]].to_dict('records')} vs {e.iloc[bad[:3]].to_dict('records')}"


def _num(v) -> bool:
    return isinstance(v, (int, float, np.integer, np.floating)) and not isinstance(v, bool)


def check_against_sql(df, tables_dir: str, name: str, key: list[str], **tol):
    expected = duckdb_result(tables_dir, name)
    actual = df.toPandas()
    assert_frames_match(actual, expected[list(actual.columns)] if set(actual.columns) <= set(expected.columns) else expected, key, **tol)
