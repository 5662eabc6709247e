"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

STAGE_FILES = ("countries", "states", "cities", "neighborhoods", "users", "addresses",
               "subscriptions", "shop_orders", "shipments", "marketing_spend")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
              limit: int = 5) -> str:
    """Empty string when equal; otherwise a short description of the difference."""
    a, e = normalise(actual), normalise(expected)
    if ordered:
        if a == e:
            return ""
        for i, (x, y) in enumerate(zip(a, e)):
            if x != y:
                return f"row {i}: got {x}, expected {y}"
        return f"{len(a)} rows, expected {len(e)}"
    ca, ce = Counter(a), Counter(e)
    if ca == ce:
        return ""
    extra = list((ca - ce).elements())[:limit]
    missing = list((ce - ca).elements())[:limit]
    return f"{len(a)} rows vs {len(e)} expected; unexpected {extra}; missing {missing}"


def compare(spark_df, con, sql: str, ordered: bool = False) -> str:
    actual = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    if list(rel.columns) != list(spark_df.columns):
        return f"columns {spark_df.columns} vs expected {rel.columns}"
    return diff_rows(actual, rel.fetchall(), ordered)
