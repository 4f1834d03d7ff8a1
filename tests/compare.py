"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return pd.Timestamp(v).to_pydatetime()
    if pd.isna(v) if not isinstance(v, (tuple, list)) else False:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(type(x).__name__ in ("int", "float")) + (f"{x:.4f}" if isinstance(x, float) else str(x))) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if isinstance(v, int) and not isinstance(v, bool):
                v = float(v)
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=_key)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "year") and hasattr(b, "year"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9, check_columns: bool = True):
    got = spark_df.toPandas()
    if check_columns:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    else:
        expected = expected[list(got.columns)]
    g, e = rows_of(got), rows_of(expected[list(got.columns)])
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
