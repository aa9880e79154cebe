"""Comparing Spark results with DuckDB results of expected-result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "loan_history", "loan_requests", "car_listings", "homes", "chapters", "chapter_views",
    "log_lines", "text_lines", "purchase_lines", "station_lines", "people_lines", "documents",
]


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over views named after the tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.execute(sql).to_arrow_table()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in rec) for rec in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in row) for row in df.collect()), key=repr)


def assert_matches_sql(df, sql: str, data_dir: str):
    """The Spark result equals DuckDB's result of ``sql`` as a multiset of rows."""
    columns, expected = duckdb_result(sql, data_dir)
    assert list(df.columns) == list(columns)
    got = spark_rows(df)
    want = rows_of(expected)
    assert len(got) == len(want)
    assert got == want
