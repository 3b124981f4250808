"""Reported orders, the current order per request and the one-row-per-request extract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.operators.filters import since
from gridlens.operators.joins import busy_keys, deal_out, left_join, skew_safe_left_join
from gridlens.operators.windows import latest_per_key, latest_ties_per_key
from gridlens.schemas import EXTRACT_COLUMNS, ORDER_COLUMNS, ORDER_KEY

# Ordering that picks the current row of a request: latest completion, then latest creation,
# then every other column in table order (all descending, nulls last), a total order.
ORDER_PRIORITY: tuple[str, ...] = ("completed_at", "created_at") + tuple(
    c for c in ORDER_COLUMNS if c not in ("completed_at", "created_at")
)
EXTRACT_PRIORITY: tuple[str, ...] = ("completed_at", "created_at") + tuple(
    c for c in EXTRACT_COLUMNS if c not in ("completed_at", "created_at")
)


def reported_orders(orders: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders created since the cutoff whose subtype is one of the reported codes (exact text)."""
    return since(orders, "created_at", cfg.since).where(F.col("subtype").isin(list(cfg.subtypes)))


def latest_orders(orders: DataFrame) -> DataFrame:
    """One whole order row per request id: the latest completion, with a total tie-break."""
    return latest_per_key(orders, ["request_id"], ORDER_PRIORITY)


def current_orders(orders: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The current order row of every reported request."""
    return latest_orders(reported_orders(orders, cfg))


def empty_as_null(col: str) -> Column:
    return F.when(F.col(col) != "", F.col(col))


def code_lookup(codes: DataFrame, kind: str, columns: Mapping[str, str]) -> DataFrame:
    """Rows of one dictionary kind, with columns renamed as {dictionary column: new name}."""
    return codes.where(F.col("kind") == kind).select(
        *[F.col(src).alias(dst) for src, dst in columns.items()]
    )


def order_dictionary_lookups(codes: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Status, subtype, completion and crew lookups carved out of the code dictionary."""
    return {
        "status": code_lookup(codes, cfg.kind_status,
                              {"scope": "st_type", "code": "st_code", "description": "status_desc"}),
        "subtype": code_lookup(codes, cfg.kind_subtype,
                               {"scope": "sb_type", "subtype": "sb_subtype", "description": "subtype_desc"}),
        "completion": code_lookup(codes, cfg.kind_completion,
                                  {"scope": "cp_type", "subtype": "cp_subtype", "code": "cp_code",
                                   "description": "completion_desc"}),
        "crew": code_lookup(codes, cfg.kind_crew,
                            {"scope": "cr_type", "code": "cr_code", "description": "crew_name"}),
    }


def describe_orders(orders: DataFrame, codes: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add status, subtype and completion descriptions from the code dictionary."""
    d = order_dictionary_lookups(codes, cfg)
    out = left_join(orders, d["status"], [("status_type", "st_type"), ("status_code", "st_code")])
    out = left_join(out, d["subtype"], [("order_type", "sb_type"), ("subtype", "sb_subtype")])
    out = left_join(out, d["completion"], [("order_type", "cp_type"), ("subtype", "cp_subtype"),
                                           ("completion_type", "cp_code")])
    return out


def crew_work(resources: DataFrame, codes: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Crew work rows with distance travelled (end minus start odometer) and the crew name."""
    crews = order_dictionary_lookups(codes, cfg)["crew"]
    work = resources.withColumn("km_travelled", F.col("km_end") - F.col("km_start")).withColumn(
        "crew_code", F.col("crew_id").cast("string")
    )
    out = left_join(work, crews, [("crew_type", "cr_type"), ("crew_code", "cr_code")])
    return out.drop("crew_code")


def active_poles(poles: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return poles.where(F.col("pole_status") == cfg.active_pole_status)


def consumer_locations(consumers: DataFrame, poles: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each consumers row with the coordinates of its pole when that pole is active."""
    p = active_poles(poles, cfg).select(F.col("pole_id").alias("p_pole_id"), "easting", "northing")
    return left_join(consumers, p, [("pole_id", "p_pole_id")])


def current_groups(consumer_groups: DataFrame) -> DataFrame:
    """Open-ended consumer-to-group rows (null valid_to); closed rows never count."""
    return consumer_groups.where(F.col("valid_to").isNull()).select("consumer_id", "group_id")


def consumer_group_names(consumer_groups: DataFrame, group_info: DataFrame) -> DataFrame:
    """Current group rows of each consumer with the group's name."""
    g = group_info.select(F.col("group_id").alias("g_group_id"), "group_name")
    return left_join(current_groups(consumer_groups), g, [("group_id", "g_group_id")])


def join_by_consumer(df: DataFrame, dims: list[DataFrame], orders: DataFrame | None = None) -> DataFrame:
    """Left-join consumer-keyed dimensions (first column: the consumer id) to `df`.

    The dimensions are first combined with full outer joins on the consumer id, which yields the
    same rows as joining them one after the other, so the large side is shuffled only once. One
    consumer, or none, can hold a large share of all orders; the join splits such rows over tasks, by
    the number of `orders` of each consumer if they are given.
    """
    combined = dims[0].withColumnRenamed(dims[0].columns[0], "__d_consumer_id")
    for dim in dims[1:]:
        key = dim.columns[0]
        joined = combined.join(dim, combined["__d_consumer_id"] == dim[key], "full_outer")
        combined = joined.withColumn("__d_consumer_id", F.coalesce("__d_consumer_id", key)).drop(key)
    return skew_safe_left_join(df, combined, "consumer_id", "__d_consumer_id",
                               None if orders is None else busy_keys(orders, "consumer_id"))


def request_extract(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reported orders with their eleven lookups, reduced to one row per request."""
    return latest_request_rows(gathered_orders(t, cfg), t, cfg)


def gathered_orders(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reported orders with the place and group of their consumer, their notes and their crew work.

    Joins are ordered to shuffle little: dimension tables are joined to each other first (consumer →
    active pole, current group → name), so the orders are shuffled by consumer once, while their rows are
    still short. Notes and crew work then join on the order key. The partitions stay as many as the session
    asks for, because joined into larger ones, the long texts would fill a task's memory with sorting.
    """
    orders = reported_orders(t["service_orders"], cfg)
    notes = t["order_notes"].select(
        *[F.col(k).alias(f"n_{k}") for k in ORDER_KEY],
        empty_as_null("description").alias("description"), "execution_note",
    )
    work = crew_work(t["order_resources"], t["order_codes"], cfg).select(
        *[F.col(k).alias(f"r_{k}") for k in ORDER_KEY],
        "service_started_at", "km_travelled", "crew_name",
    )
    places = consumer_locations(t["consumers"], t["poles"], cfg).select(
        F.col("consumer_id").alias("c_consumer_id"), "book_code", "easting", "northing")
    groups = consumer_group_names(t["consumer_groups"], t["group_info"]).select(
        F.col("consumer_id").alias("g_consumer_id"), "group_id", "group_name")
    out = deal_out(join_by_consumer(orders, [places, groups], orders), ORDER_KEY)
    out = left_join(out, notes, [(k, f"n_{k}") for k in ORDER_KEY])
    return left_join(out, work, [(k, f"r_{k}") for k in ORDER_KEY])


def latest_request_rows(orders: DataFrame, t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG,
                        added: Sequence[str] = ()) -> DataFrame:
    """The extract's columns and `added` ones of gathered `orders`, one row per request.

    The tie-break looks at every extract column, so the row is picked after all lookups. Completion and
    creation decide first, though: rows that lose by them are dropped beforehand. The long texts of codes and
    localities are only added then, when the rows of a request are together, so they are never shuffled.
    """
    newest = latest_ties_per_key(deal_out(orders, ["request_id"]), ["request_id"], EXTRACT_PRIORITY[:2])
    loc = t["localities"].select(F.col("locality_id").alias("l_locality_id"), *[
        "region", "municipality", "district", "district_desc", "section", "section_desc"])
    out = left_join(describe_orders(newest, t["order_codes"], cfg), loc, [("locality_id", "l_locality_id")])
    return latest_per_key(out.select(*EXTRACT_COLUMNS, *added), ["request_id"], EXTRACT_PRIORITY)
