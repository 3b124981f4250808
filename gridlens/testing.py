"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

from gridlens.schemas import TABLE_SCHEMAS


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _multiset(rows, digits: int) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(result: DataFrame, sql: str, base_dir: str, digits: int = 6) -> list[str]:
    """Differences between the Spark result and the SQL result, as multisets of rows."""
    cols, expected = duckdb_rows(sql, base_dir)
    if list(result.columns) != cols:
        return [f"columns differ: {list(result.columns)} vs {cols}"]
    a = _multiset((tuple(r) for r in result.collect()), digits)
    b = _multiset(expected, digits)
    if a != b:
        extra = list((a - b).items())[:3]
        missing = list((b - a).items())[:3]
        return [f"rows differ: {sum(a.values())} vs {sum(b.values())}; extra {extra}; missing {missing}"]
    return []
