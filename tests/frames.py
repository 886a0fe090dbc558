"""Helpers for tests: DuckDB over the input tables, and order-insensitive frame comparison."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def data_dir(scale: str) -> str:
    """Folder of one scale of the input tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    """Run ``sql`` with every table of ``tables_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year"):
            s = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or str(s.dtype) == "boolean":
            s = s.astype("object").where(s.notna(), None)
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        out[c] = s
    return pd.DataFrame(out)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Equal multisets of rows, columns matched by name; floats compared with a tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g, w = _normal(got), _normal(want)
    cols = list(g.columns)
    floats = [c for c in cols if g[c].dtype == "float64"]
    keys = [c for c in cols if c not in floats]
    sort = keys + floats
    g = g.sort_values(sort, na_position="first", kind="mergesort").reset_index(drop=True)
    w = w.sort_values(sort, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        a, b = g[c], w[c]
        same = (a == b) | (a.isna() & b.isna())
        assert bool(same.all()), f"column {c}: first difference at row {int((~same).idxmax())}: " \
                                 f"{a[~same].head(3).tolist()} vs {b[~same].head(3).tolist()}"
    for c in floats:
        a, b = g[c].to_numpy(), w[c].to_numpy()
        same = np.isclose(a, b, rtol=rel, atol=abs_, equal_nan=True)
        assert bool(same.all()), f"column {c}: {a[~same][:3]} vs {b[~same][:3]}"
