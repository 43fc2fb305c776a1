"""Compare a Spark result with a DuckDB oracle over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = ("station_status", "weather_polls", "station_lists")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def _is_null(v) -> bool:
    if isinstance(v, (list, tuple, np.ndarray, dict)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _cell_equal(a, b, rel: float) -> bool:
    if _is_null(a) or _is_null(b):
        return _is_null(a) and _is_null(b)
    if isinstance(a, (list, tuple, np.ndarray)):
        return list(a) == list(b)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, (np.integer,)) or isinstance(b, (np.integer,)):
        return int(a) == int(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of rows, doubles compared with a relative tolerance."""
    actual, expected = _normalize(actual), _normalize(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    def key(df):
        return df.astype(str).apply(lambda r: "\x00".join(r), axis=1)
    a = actual.assign(_k=key(actual)).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    e = expected.assign(_k=key(expected)).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    for i in range(len(a)):
        for c in a.columns:
            if not _cell_equal(a.at[i, c], e.at[i, c], rel):
                raise AssertionError(f"row {i} column {c}: {a.iloc[i].to_dict()} != {e.iloc[i].to_dict()}")


def assert_matches_sql(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    expected = duck(tables_dir).sql(sql).df()
    actual = df.toPandas()
    assert_same_rows(actual, expected, rel)
