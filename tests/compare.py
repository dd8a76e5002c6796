"""Helpers to compare a Spark job's result with its reference SQL in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

SOURCE_TABLES = [
    "applications", "application_changes", "users", "user_changes", "application_status_log",
    "lk_application_types", "lk_sectors", "lk_status", "lk_user_types",
]

# Reports whose row order is part of the result.
ORDERED = {
    "report_status_counts", "report_top_approved_sectors", "report_waiver_by_sector",
    "report_waiver_by_user_type", "refresh_dashboard",
}


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", decimal.Decimal(value))
    if isinstance(value, (decimal.Decimal, float)):
        return ("n", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, datetime.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, datetime.date):
        return ("d", value)
    return ("s", value)


def _sort_key(row):
    return tuple((v is None, repr(float(v[1]) if v and v[0] == "n" else v)) for v in row)


def _close(a, b) -> bool:
    """Exact for whole numbers and money; only floating-point results have a tolerance."""
    if a is None or b is None:
        return a is b
    if a[0] == b[0] == "n" and float in (type(a[1]), type(b[1])):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalized(rows) -> list[tuple]:
    return [tuple(None if v is None else _norm(v) for v in row) for row in rows]


def same_rows(spark_rows, sql_rows, ordered: bool = False) -> tuple[bool, str]:
    a, b = normalized(spark_rows), normalized(sql_rows)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""
