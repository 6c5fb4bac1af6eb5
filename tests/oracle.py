"""Comparing a job's rows with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``folder`` as a view ``name``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()], df.columns


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [tuple(_norm(x) for x in r) for r in cur.fetchall()], cols


def assert_same(df, con, sql):
    """Same column names and the same multiset of rows."""
    got, gcols = rows_of_spark(df)
    want, wcols = rows_of_duck(con, sql)
    assert gcols == wcols, (gcols, wcols)
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
