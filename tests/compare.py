"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("raw_transactions", "campaigns", "daily_rates")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", float(value)) if value == value else ("nan",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    return value


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return False


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets, tolerating float noise."""
    lc, rc = Counter(left), Counter(right)
    only_left = list((lc - rc).elements())
    only_right = list((rc - lc).elements())
    unmatched_left = []
    for row in only_left:
        match = next(
            (r for r in only_right if len(r) == len(row) and all(_close(a, b) for a, b in zip(row, r))), None
        )
        if match is None:
            unmatched_left.append(row)
        else:
            only_right.remove(match)
    problems = [f"spark only: {r}" for r in unmatched_left[:limit]]
    problems += [f"sql only:   {r}" for r in only_right[:limit]]
    if unmatched_left or only_right:
        problems.append(f"({len(left)} spark rows, {len(right)} sql rows, "
                        f"{len(unmatched_left)}/{len(only_right)} unmatched)")
    return problems
