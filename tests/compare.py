"""Helpers to compare a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

VIEWS = [
    "product_category", "product_catalog", "shop", "staff", "shopper", "stock_level",
    "sale_header", "receipt_line", "product_cost", "store_doc", "sale_doc", "sale_doc_text",
]


def canon(v):
    """A comparable form of one value (numbers by value, times as text)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int | float | Decimal):
        d = Decimal(str(v))
        return ("n", format(d.normalize(), "f") if d == d.to_integral() else str(d.normalize()))
    if isinstance(v, dt.datetime | dt.date):
        return ("t", v.isoformat())
    if isinstance(v, list | tuple):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, canon(x)) for k, x in v.asDict().items())
    return v


def canon_rows(rows) -> list:
    return sorted((tuple(canon(x) for x in r) for r in rows), key=repr)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{root}/{v}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, expected_cols: list[str], expected_rows: list) -> None:
    got = spark_df.collect()
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    a, b = canon_rows(got), canon_rows(expected_rows)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; extra {extra}; missing {missing}")
