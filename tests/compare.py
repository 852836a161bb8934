"""Comparing Spark results with DuckDB statements of the expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from vendora.sources.tables import RAW_TABLES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, [tuple(r) for r in cursor.fetchall()]


def _normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normal_rows(rows) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in rows]


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Equal as bags (or lists when ``ordered``); doubles compared to 1e-6 relative."""
    left = normal_rows(actual)
    right = normal_rows(expected)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    mismatches = []
    for a, b in zip(left, right):
        if a == b:
            continue
        if len(a) == len(b) and all(
            x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6))
            for x, y in zip(a, b)
        ):
            continue
        mismatches.append((a, b))
    if mismatches:
        extra = Counter(left) - Counter(right)
        missing = Counter(right) - Counter(left)
        raise AssertionError(
            f"{len(mismatches)} rows differ; first: {mismatches[:3]}; "
            f"only in Spark: {list(extra)[:3]}; only in expected: {list(missing)[:3]}"
        )
