"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Both sides are turned into lists of normalised row tuples and compared as
multisets: floating values with a relative tolerance, dates and timestamps as
text, arrays as tuples (sorted first when their order is open).
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["territory_manifest", "anomaly_series", "gdp_wide", "population_wide",
          "co2_emissions", "coordinates", "land_area"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v, sort_arrays: bool):
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, (list, tuple, np.ndarray)):
        items = [_norm(x, sort_arrays) for x in v]
        if sort_arrays:
            items = sorted(items, key=lambda x: (x is None, repr(x) if not isinstance(x, float) else x))
        return tuple(items)
    return v


def _rows(pdf: pd.DataFrame, columns: list[str], sort_arrays: bool) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, sort_arrays) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}"))
        else:
            key.append((2, repr(v)))
    return key


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, sort_arrays: bool = False,
                     rel: float = 1e-7, ordered: bool = False) -> None:
    columns = list(spark_df.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"the SQL result lacks columns {missing}"
    got = _rows(spark_df.toPandas(), columns, sort_arrays)
    want = _rows(expected, columns, sort_arrays)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w, rel), f"row {i} differs:\n got  {g}\n want {w}"
