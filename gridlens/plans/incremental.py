"""Keeping stored results current as new data arrives, without rebuilding everything.

Stored tables are laid out in parts; a merge rewrites only the parts its batch touches. All merges are idempotent: applying the same batch again leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.plans.extract import latest_orders, request_extract
from gridlens.plans.outages import outage_totals
from gridlens.schemas import ORDER_COLUMNS
from gridlens.sources.parts import merge_parts, range_part, read_parts, store_parts

#: A stored part holds 2**20 consecutive request ids.
RANGE_BITS = 20


# Latest order per request ---------------------------------------------------------------------

def write_latest_orders(orders: DataFrame, path: str, range_bits: int = RANGE_BITS) -> None:
    """Store the latest order row per request of `orders`, in parts by request id."""
    store_parts(latest_orders(orders).select(*ORDER_COLUMNS), path, range_part("request_id", range_bits))


def merge_latest_orders(spark: SparkSession, path: str, batch: DataFrame, range_bits: int = RANGE_BITS) -> None:
    """Merge a batch of order rows into the stored latest-order table.

    New requests are inserted; a stored row is replaced when a batch row ranks higher. Because
    the rule is "keep the greatest row", merging the same batch twice changes nothing.
    """
    batch = batch.select(*ORDER_COLUMNS)
    merge_parts(batch, path, range_part("request_id", range_bits),
                lambda stored: latest_orders(stored.unionByName(batch)).select(*ORDER_COLUMNS))


def read_latest_orders(spark: SparkSession, path: str) -> DataFrame:
    """The stored latest-order table (also when it holds no rows yet)."""
    return read_parts(spark, path)


# Outage totals folded batch by batch ---------------------------------------------------------

def fold_outage_batch(spark: SparkSession, store: str, batch_id: str, batch: DataFrame,
                      cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add one batch of outage facts to the stored totals and return the updated totals.

    Each batch's partial totals are a part of the store under the batch's id. They replace any earlier
    delivery of the same batch, also when nothing in the new one counts.
    """
    store_parts(outage_totals(batch, cfg), store, F.lit(batch_id), [batch_id])
    return stored_outage_totals(spark, store)


def stored_outage_totals(spark: SparkSession, store: str) -> DataFrame:
    """The folded totals: the sum of the stored batches' totals."""
    return read_parts(spark, store).groupBy("equipment_id", "class").agg(F.sum("net_ci").alias("net_ci"))


# Request extract refreshed for changed requests ----------------------------------------------

def write_extract(tables: Mapping[str, DataFrame], path: str, cfg: ReportConfig = DEFAULT_CONFIG,
                  range_bits: int = RANGE_BITS) -> None:
    """Store the full one-row-per-request extract, in parts by request id."""
    store_parts(request_extract(tables, cfg), path, range_part("request_id", range_bits))


def refresh_extract(spark: SparkSession, path: str, tables: Mapping[str, DataFrame],
                    changed_orders: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                    range_bits: int = RANGE_BITS) -> None:
    """Recompute the stored extract for the requests that `changed_orders` touch.

    `tables` hold the inputs after the new and changed orders arrived. Only the touched requests
    are re-extracted (their orders are selected with a semi-join) and only their parts are
    rewritten; a request that no longer qualifies is removed. The result equals a full rebuild.
    """
    touched = changed_orders.select("request_id").distinct()
    scoped = dict(tables)
    scoped["service_orders"] = tables["service_orders"].join(touched, "request_id", "left_semi")
    fresh = request_extract(scoped, cfg)
    merge_parts(touched, path, range_part("request_id", range_bits),
                lambda stored: stored.join(touched, "request_id", "left_anti").unionByName(fresh))


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    return read_parts(spark, path)
