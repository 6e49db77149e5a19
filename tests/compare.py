"""Helpers for tests: run reference SQL in DuckDB over Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

STAR_TABLES = ["dim_customers", "dim_store", "dim_category", "dim_products", "fact_sales", "fact_returns"]

SQL_DIR = Path(__file__).resolve().parents[1] / "retailiq" / "plans" / "sql"


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (no default)."""
    return os.environ["TEST_DATA_DIR"]


def scale_folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STAR_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def normalise(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.15g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(normalise(x) for x in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the SQL result as a multiset of rows (and in column names)."""
    names, expected = duck_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if ordered:
        assert [tuple(normalise(x) for x in r) for r in got] == [
            tuple(normalise(x) for x in r) for r in expected
        ]
        return
    a, b = as_bag(got), as_bag(expected)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
