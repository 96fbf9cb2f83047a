"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["daily_metrics", "publisher_profile", "revenue_share", "exchange_rates"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def canon(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, folder, sql, digits=6):
    cols, expected = duck_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = canon(spark_rows(df), digits)
    want = canon(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
