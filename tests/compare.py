"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "app_users", "app_events", "ticket_types", "bookings", "booking_items", "tickets",
    "coupons", "reviews", "notifications", "saved_events", "booking_requests", "ticket_scans", "waitlist",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", str(decimal.Decimal(repr(v)).normalize()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return ("list",) + tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x) for x in row) for row in con.execute(sql).fetchall()]


def assert_same(df, con, sql):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    key = repr
    got_s, want_s = sorted(got, key=key), sorted(want, key=key)
    if got_s != want_s:
        missing = [r for r in want_s if r not in got_s][:5]
        extra = [r for r in got_s if r not in want_s][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nunexpected: {extra}")
