"""Comparing a Spark result with a DuckDB result of the same question."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("beat_log", "status_log", "start_marks")


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the log tables of ``base_dir`` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if math.isnan(float(v)) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype(np.int64).item()
    if isinstance(v, (datetime.date, datetime.datetime)):
        return _norm_value(pd.Timestamp(v))
    return v


def normalize(df: pd.DataFrame, columns) -> list:
    rows = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))

    def key(r):
        return tuple((x is None, repr(type(x)), x if not isinstance(x, float) else round(x, 3)) for x in r)

    return sorted(rows, key=key)


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_same(spark_df, con, sql: str, rel_tol: float = 1e-9, abs_tol: float = 1e-6):
    """Assert that a Spark DataFrame and a DuckDB query return the same multiset of rows."""
    got = spark_rows(spark_df)
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns) or set(got.columns) == set(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    )
    cols = list(got.columns)
    g, w = normalize(got, cols), normalize(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {c}: {x!r} vs {y!r}"
                else:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), f"row {i} col {c}: {x!r} vs {y!r}\n{a}\n{b}"
            else:
                assert x == y, f"row {i} col {c}: {x!r} vs {y!r}\n{a}\n{b}"
    return len(g)
