"""Helpers to compare a Spark result with a DuckDB statement or with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "users", "accounts", "bots", "balance_history", "api_responses", "webhook_requests",
    "webhook_logs", "positions", "user_changes", "account_changes", "bot_changes",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else None
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        if all(isinstance(k, str) for k in value) and not getattr(value, "_is_map", False):
            return tuple(norm(v) for v in value.values())
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(tuple(value))
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(v) for v in row) for row in cur.fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    missing = [r for r in expected if r not in set(got)]
    extra = [r for r in got if r not in set(expected)]
    assert len(got) == len(expected) and not missing and not extra, (
        f"rows: spark {len(got)} vs sql {len(expected)}; missing {missing[:5]}; extra {extra[:5]}"
    )
