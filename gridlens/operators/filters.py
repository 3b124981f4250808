"""Row filters whose null handling differs from plain SQL predicates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.time import ts_literal


def keep_not_in(col: Column, values: Iterable[str]) -> Column:
    """Predicate: the value is null or not one of `values` (a plain NOT IN would drop nulls)."""
    return col.isNull() | ~col.isin(list(values))


def since(df: DataFrame, ts_col: str, start: datetime) -> DataFrame:
    """Rows with `ts_col >= start`, to the microsecond, with no upper bound; nulls drop.

    The bound is a literal, so the filter is pushed into the Parquet scan.
    """
    return df.where(F.col(ts_col) >= ts_literal(start))
