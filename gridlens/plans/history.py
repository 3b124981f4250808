"""Requests against the history of consumer groups and against completion targets, and the groups' supply continuity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.functions.time import micros, ts_literal
from gridlens.operators.joins import left_join, skew_safe_left_join
from gridlens.plans.extract import current_groups, current_orders
from gridlens.plans.reference_sql import CURRENT_ORDERS

HOUR = 3_600_000_000

REQUEST_GROUP_AT_CREATION_SQL = f"""
WITH found AS (
  SELECT o.request_id, g.group_id
  FROM ({CURRENT_ORDERS}) o
  LEFT JOIN consumer_groups g ON g.consumer_id = o.consumer_id AND (g.valid_to IS NULL OR g.valid_to > o.created_at)
  QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY g.valid_to ASC NULLS LAST, g.group_id ASC NULLS LAST) = 1
)
SELECT request_id, group_id, group_name FROM found LEFT JOIN group_info USING (group_id)
"""

GROUP_CONTINUITY_INDICES_SQL = """
WITH sizes AS (
  SELECT group_id, count(DISTINCT consumer_id) AS size FROM consumer_groups WHERE valid_to IS NULL GROUP BY group_id
)
SELECT i.group_id, date_trunc('month', reference_date)::DATE AS month, group_name, size,
       count(DISTINCT interruption_id) AS interruptions,
       sum(coalesce(consumers, 0) * (epoch_us(restored_at) - epoch_us(reference_date)))::DOUBLE / 3600000000 / size AS hours_per_consumer,
       sum(coalesce(consumers, 0)) / size AS interruptions_per_consumer
FROM (SELECT DISTINCT * FROM interruptions) i JOIN sizes USING (group_id) LEFT JOIN group_info USING (group_id)
WHERE restored_at > reference_date
GROUP BY i.group_id, date_trunc('month', reference_date), group_name, size
"""

REQUEST_SLA_BREACHES_SQL = f"""
WITH judged AS (
  SELECT DISTINCT o.request_id, o.completed_at, l.region,
         epoch_us(coalesce(o.completed_at, TIMESTAMP '2026-07-01 00:00:00')) - epoch_us(o.created_at) > hours * 3600000000 AS late
  FROM ({CURRENT_ORDERS}) o
  JOIN (SELECT subtype, min(target_hours) AS hours FROM service_targets WHERE target_hours IS NOT NULL GROUP BY subtype) t USING (subtype)
  LEFT JOIN localities l USING (locality_id)
)
SELECT region, count(*) AS requests, count(*) FILTER (WHERE late AND completed_at IS NULL) AS open_breaches,
       count(*) FILTER (WHERE late AND completed_at IS NOT NULL) AS completed_breaches
FROM judged GROUP BY region
"""


def group_at(requests: DataFrame, consumer_groups: DataFrame) -> DataFrame:
    """Adds group_id, the group that each request's consumer belonged to when the request was created.

    A history row holds until its valid_to, which itself no longer counts. Each consumer's short history is packed
    into one row first, so a consumer with very many requests adds no rows to the join.
    """
    span = F.struct(F.col("valid_to").isNull().alias("open"), "valid_to", F.col("group_id").isNull().alias("unknown"), "group_id")
    history = consumer_groups.groupBy(F.col("consumer_id").alias("g_consumer_id")).agg(
        F.sort_array(F.collect_set(span)).alias("spans"))
    joined = skew_safe_left_join(requests, history, "consumer_id", "g_consumer_id")
    valid = F.filter("spans", lambda s: s["open"] | (s["valid_to"] > F.col("created_at")))
    return joined.withColumn("group_id", F.get(valid, F.lit(0))["group_id"]).drop("spans")


def request_group_at_creation(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each current request with its consumer's group at the time of its creation."""
    requests = current_orders(t["service_orders"], cfg).select("request_id", "consumer_id", "created_at")
    names = t["group_info"].select(F.col("group_id").alias("i_group_id"), "group_name")
    return left_join(group_at(requests, t["consumer_groups"]), names, [("group_id", "i_group_id")]).select(
        "request_id", "group_id", "group_name")


def group_continuity_indices(t: Mapping[str, DataFrame]) -> DataFrame:
    """Hours without supply and interruptions per consumer of each group and month.

    A group's size is its number of consumers today. An interruption counts in the month in which it began.
    """
    sizes = current_groups(t["consumer_groups"]).where("group_id is not null").groupBy("group_id").agg(
        F.count_distinct("consumer_id").alias("size"))
    consumers = F.coalesce("consumers", F.lit(0))
    # Added up as whole numbers, so that the order of rows makes no difference.
    time = (micros(F.col("restored_at")) - micros(F.col("reference_date"))).cast("decimal(20,0)")
    monthly = (t["interruptions"].where("restored_at > reference_date and group_id is not null").distinct()
               .groupBy("group_id", F.date_trunc("month", "reference_date").cast("date").alias("month"))
               .agg(F.count_distinct("interruption_id").alias("interruptions"), F.sum(consumers * time).cast("double").alias("time"),
                    F.sum(consumers).alias("interrupted")))
    names = t["group_info"].select(F.col("group_id").alias("i_group_id"), "group_name")
    return left_join(monthly.join(sizes, "group_id"), names, [("group_id", "i_group_id")]).select(
        "group_id", "month", "group_name", "size", "interruptions", (F.col("time") / HOUR / F.col("size")).alias("hours_per_consumer"),
        (F.col("interrupted") / F.col("size")).alias("interruptions_per_consumer"))


def request_sla_breaches(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current requests per region, and those that took or have been taking longer than their subtype's target."""
    targets = t["service_targets"].groupBy("subtype").agg(F.min("target_hours").alias("hours")).where("hours is not null")
    regions = t["localities"].select(F.col("locality_id").alias("l_locality_id"), "region").distinct()
    ended = F.coalesce("completed_at", ts_literal(cfg.as_of))
    late = micros(ended) - micros(F.col("created_at")) > F.col("hours") * HOUR
    judged = left_join(current_orders(t["service_orders"], cfg).join(targets, "subtype"), regions, [("locality_id", "l_locality_id")])
    return judged.groupBy("region").agg(
        F.count("*").alias("requests"), F.count_if(late & F.col("completed_at").isNull()).alias("open_breaches"),
        F.count_if(late & F.col("completed_at").isNotNull()).alias("completed_breaches"))
