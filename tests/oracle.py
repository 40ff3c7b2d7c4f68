"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("households", "products", "transactions")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, (bool, int, str, dt.date)):
        return v
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def compare(actual: list[tuple], expected: list[tuple], ordered: bool = False, digits: int = 6) -> None:
    a = [tuple(_norm(v, digits) for v in r) for r in actual]
    e = [tuple(_norm(v, digits) for v in r) for r in expected]
    if ordered:
        assert a == e, _diff(a, e)
    else:
        ca, ce = Counter(a), Counter(e)
        assert ca == ce, _diff(sorted(ca - ce, key=repr)[:10], sorted(ce - ca, key=repr)[:10])


def _diff(a, e) -> str:
    return f"only in Spark: {list(a)[:10]}\nonly in DuckDB: {list(e)[:10]}"


def check(df: DataFrame, sql: str, root: str, ordered: bool = False, digits: int = 6) -> int:
    """Assert equal results; returns the row count."""
    actual = rows_of(df)
    expected = duck(root).execute(sql).fetchall()
    compare(actual, expected, ordered=ordered, digits=digits)
    return len(actual)
