"""Compare a Spark DataFrame with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["study_campaigns", "study_setup", "impression_logs", "survey_responses", "impression_events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(data_dir, sql, places=6):
    con = duck(data_dir)
    try:
        return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    finally:
        con.close()


def assert_same(df, data_dir, sql, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_sql(data_dir, sql, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark {a}\n  sql  {b}"
