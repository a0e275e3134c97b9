"""Compare a Spark result with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (datetime.date,)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(root: str, sql: str):
    con = duck(root)
    try:
        rows = con.execute(sql).fetchall()
    finally:
        con.close()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, root: str, sql: str):
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
