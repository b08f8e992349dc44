"""Helpers shared by the tests: running reference SQL in DuckDB and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["card_accounts", "account_csv_lines", "account_updates", "model_scores", "code_labels"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9) -> None:
    """The Spark result equals the DuckDB answer as a multiset of rows, with the same column names."""
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = normalise(res.fetchall(), digits)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalise(rows_of(spark_df), digits)
    assert len(got) == len(expected), (len(got), len(expected))
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, diff[:5]
