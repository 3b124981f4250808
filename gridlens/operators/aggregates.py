"""Grouped sums with the null rules of the report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Sum `value` per group of `keys`; rows with a null key are dropped.

    A group whose values are all null sums to 0, not null. The aggregate is partial (map-side
    combine), so hot keys are reduced before the shuffle.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*keys).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias(out or value)
    )
