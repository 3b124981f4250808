"""Small input tables built by the tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridlens.schemas import ORDER_COLUMNS, TABLE_SCHEMAS

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def order(request_id: int, **kw) -> dict:
    row = dict(request_id=request_id, cpu_code=1, order_seq=1, consumer_id=100, locality_id=1,
               order_type="SS", subtype="722", created_at=T0, created_by="SYS", status_type="SS",
               status_code="CO", status_at=T0, status_by="SYS", completed_at=None, completion_type=None)
    row.update(kw)
    return row


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    cols = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def tables(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    return {name: frame(spark, name, rows.get(name, [])) for name in TABLE_SCHEMAS}


def order_tuple(row: dict) -> tuple:
    return tuple(row[c] for c in ORDER_COLUMNS)
