"""Compare a Spark result with a DuckDB result of the same question."""

from __future__ import annotations

import decimal

import duckdb
import numpy as np
import pandas as pd

from surgeline.plans import reference_sql


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], decimal.Decimal):
                out[c] = s.map(lambda v: None if v is None or pd.isna(v) else float(v)).astype(float)
            elif len(sample) and isinstance(sample.iloc[0], (bytes, bytearray, memoryview)):
                out[c] = s.map(lambda v: bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else None)
            elif len(sample) and isinstance(sample.iloc[0], (list, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else tuple(v))
            elif len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
    return out


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in reference_sql.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.execute(sql).df()


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, key: list[str] | None = None,
                rel: float = 1e-9, columns: list[str] | None = None) -> None:
    a, b = normalize(spark_df), normalize(duck_df)
    cols = columns or list(a.columns)
    a, b = a[cols], b[cols]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    order = key or cols
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf, yf = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            same = np.isclose(xf, yf, rtol=rel, atol=1e-12, equal_nan=True) | (xf == yf)
        else:
            same = ((x == y) | (x.isna() & y.isna())).to_numpy()
        bad = np.flatnonzero(~same)
        assert len(bad) == 0, f"column {c}: {len(bad)} differ, e.g. spark {x.iloc[bad[0]]!r} duckdb {y.iloc[bad[0]]!r} in row {a.iloc[bad[0]].to_dict()}"
