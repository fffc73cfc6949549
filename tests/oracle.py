"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("mutations", "stations", "model_catalog", "forest_nodes", "scored_panels")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def assert_same_rows(spark_df, sql: str, base_dir: str, rtol: float = 1e-9) -> int:
    """Same columns, same row count and the same rows in any order (floats within ``rtol``)."""
    a = spark_df.toPandas()
    b = duck(base_dir).execute(sql).df()
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    cols = list(a.columns)
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(b[c]) or pd.api.types.is_datetime64_any_dtype(a[c]):
            a[c] = pd.to_datetime(a[c]).astype("datetime64[us]")
            b[c] = pd.to_datetime(b[c]).astype("datetime64[us]")
    a = a.sort_values(cols).reset_index(drop=True)
    b = b[cols].sort_values(cols).reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            ok = np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = (x.astype(object) == y.astype(object)) | (pd.isna(x) & pd.isna(y))
        assert bool(np.all(ok)), f"column {c}: {x[~ok].head(3).tolist()} vs {y[~ok].head(3).tolist()}"
    return len(a)
