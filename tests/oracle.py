"""Helpers that compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

from loadcurve.sources.tables import SOURCE_TABLES


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale, under the folder named by ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(recs, columns)


def assert_same(df, con, sql: str, columns=None) -> int:
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows."""
    columns = columns or df.columns
    a = spark_rows(df, columns)
    b = duck_rows(con, sql, columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}; only spark {only_a}; only sql {only_b}"
        )
    return len(a)
