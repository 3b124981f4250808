"""Data-quality reports over the raw inputs: schemas, copies, dictionary clashes, lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.plans.extract import active_poles, current_groups
from gridlens.schemas import INPUT_SCHEMAS, ORDER_COLUMNS, ORDER_KEY


def schema_findings(actual: StructType, declared: StructType) -> tuple[str, str]:
    """Missing declared columns and declared columns of another type, comma-separated."""
    present = {f.name: f.dataType for f in actual.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    mismatched = [f.name for f in declared.fields if f.name in present and present[f.name] != f.dataType]
    return ",".join(missing), ",".join(mismatched)


def input_schema_check(spark: SparkSession, tables: Mapping[str, DataFrame],
                       schemas: Mapping[str, StructType] = INPUT_SCHEMAS) -> DataFrame:
    """One row per input: row count, missing columns, type mismatches and an ok flag.

    Schemas are compared from metadata; the row counts of all inputs run as one Spark job.
    """
    parts = []
    for name, declared in schemas.items():
        df = tables[name]
        missing, mismatched = schema_findings(df.schema, declared)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(missing).alias("missing_columns"), F.lit(mismatched).alias("type_mismatches"),
            F.lit(missing == "" and mismatched == "").alias("ok"),
        ))
    return reduce(DataFrame.unionByName, parts)


def require_inputs(tables: Mapping[str, DataFrame], schemas: Mapping[str, StructType] = INPUT_SCHEMAS) -> None:
    """Raise before any work starts when an input lacks a declared column or has another type."""
    problems = []
    for name, declared in schemas.items():
        missing, mismatched = schema_findings(tables[name].schema, declared)
        if missing or mismatched:
            problems.append(f"{name}: missing [{missing}] mismatched [{mismatched}]")
    if problems:
        raise ValueError("input schema check failed: " + "; ".join(problems))


def duplicate_order_rows(orders: DataFrame) -> DataFrame:
    """Distinct order rows (all columns, nulls equal) exported two or more times."""
    counted = orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(
        "request_id", "cpu_code", "order_seq", "created_at", "copies")


def code_dictionary_check(codes: DataFrame) -> DataFrame:
    """Dictionary keys listed with two or more distinct descriptions (exact text)."""
    key = ["kind", "scope", "subtype", "code"]
    return codes.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("description").alias("descriptions"),
    ).where(F.col("descriptions") >= 2)


def orphan_order_details(orders: DataFrame, notes: DataFrame, resources: DataFrame) -> DataFrame:
    """Note and crew-work keys with no order row, with how many rows carry each key."""
    order_keys = orders.select(*ORDER_KEY)

    def orphans(df: DataFrame, source: str) -> DataFrame:
        counted = df.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("rows"))
        return counted.join(order_keys, list(ORDER_KEY), "left_anti").select(
            F.lit(source).alias("source"), *ORDER_KEY, "rows")

    return orphans(notes, "order_notes").unionByName(orphans(resources, "order_resources"))


def consumers_without_current_group(consumers: DataFrame, consumer_groups: DataFrame) -> DataFrame:
    """Consumers whose number of open-ended group rows is not exactly one."""
    per_consumer = consumer_groups.groupBy("consumer_id").agg(
        F.count(F.when(F.col("valid_to").isNull(), 1)).alias("current_rows"),
        F.count(F.when(F.col("valid_to").isNotNull(), 1)).alias("closed_rows"),
    )
    ids = consumers.select("consumer_id").distinct()
    out = ids.join(per_consumer, "consumer_id", "left").select(
        "consumer_id",
        F.coalesce("current_rows", F.lit(0)).alias("current_rows"),
        F.coalesce("closed_rows", F.lit(0)).alias("closed_rows"),
    )
    return out.where(F.col("current_rows") != 1)


def _match_counts(name: str, left: DataFrame, left_keys: Sequence[str], right: DataFrame,
                  right_keys: Sequence[str]) -> DataFrame:
    """unmatched / multiple / null_keys of one lookup, from key multiplicities on both sides.

    Both sides are first collapsed to distinct keys with their row counts (partial aggregates),
    so hot keys never reach the join as individual rows.
    """
    left_counts = left.groupBy(*left_keys).agg(F.count(F.lit(1)).alias("__left_rows"))
    lk = [f"__l{i}" for i in range(len(left_keys))]
    rk = [f"__r{i}" for i in range(len(right_keys))]
    left_counts = left_counts.select(*[F.col(a).alias(b) for a, b in zip(left_keys, lk)], "__left_rows")
    right_counts = right.select(*[F.col(a).alias(b) for a, b in zip(right_keys, rk)]).where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in rk])
    ).groupBy(*rk).agg(F.count(F.lit(1)).alias("__matches"))
    cond = reduce(lambda a, b: a & b, [F.col(a) == F.col(b) for a, b in zip(lk, rk)])
    joined = left_counts.join(right_counts, cond, "left")
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in lk])
    return joined.agg(
        F.coalesce(F.sum(F.when(null_key, F.col("__left_rows"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(~null_key & F.col("__matches").isNull(), F.col("__left_rows"))),
                   F.lit(0)).alias("unmatched"),
        F.coalesce(F.sum(F.when(~null_key & (F.col("__matches") >= 2), F.col("__left_rows"))),
                   F.lit(0)).alias("multiple"),
    ).select(F.lit(name).alias("lookup"), "null_keys", "unmatched", "multiple")


def lookup_match_report(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each lookup of the extract: rows with null keys, without a match, with several."""
    orders, codes = t["service_orders"], t["order_codes"]
    kind = F.col("kind")
    parts = [
        _match_counts("locality", orders, ["locality_id"], t["localities"], ["locality_id"]),
        _match_counts("consumer", orders, ["consumer_id"], t["consumers"], ["consumer_id"]),
        _match_counts("status", orders, ["status_type", "status_code"],
                      codes.where(kind == cfg.kind_status), ["scope", "code"]),
        _match_counts("subtype", orders, ["order_type", "subtype"],
                      codes.where(kind == cfg.kind_subtype), ["scope", "subtype"]),
        _match_counts("completion", orders, ["order_type", "subtype", "completion_type"],
                      codes.where(kind == cfg.kind_completion), ["scope", "subtype", "code"]),
        _match_counts("current_group", orders, ["consumer_id"],
                      current_groups(t["consumer_groups"]), ["consumer_id"]),
        _match_counts("active_pole", t["consumers"], ["pole_id"], active_poles(t["poles"], cfg), ["pole_id"]),
        _match_counts("group_name", t["consumer_groups"], ["group_id"], t["group_info"], ["group_id"]),
    ]
    return reduce(DataFrame.unionByName, parts)
