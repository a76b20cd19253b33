"""Helpers to compare Spark results with expected rows."""

import datetime

import numpy as np
import pandas as pd

TABLES = ["food_labels", "nutrient_rows", "business_lines", "crawled_pages", "photo_requests", "photo_files"]


def plain(x):
    if hasattr(x, "asDict"):
        x = x.asDict()
    if isinstance(x, dict):
        return {k: plain(v) for k, v in sorted(x.items())}
    if isinstance(x, (list, tuple, np.ndarray)):
        return [plain(v) for v in x]
    if isinstance(x, float) and np.isnan(x):
        return None
    if x is pd.NA or x is pd.NaT:
        return None
    return x


def normalise(df):
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], datetime.date) and not isinstance(
                    sample.iloc[0], datetime.datetime):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            elif len(sample) and not isinstance(sample.iloc[0], str):
                out[c] = s.map(lambda v: repr(plain(v)))
    return out


def assert_same_rows(actual, expected, cols=None, rtol=1e-6):
    cols = cols or [c for c in actual.columns if c in expected.columns]
    a = normalise(actual[cols])
    b = normalise(expected[cols])
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False, check_exact=False, rtol=rtol, atol=1e-9)


def duckdb_frame(sql, tables_dir):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()
