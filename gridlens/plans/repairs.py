"""Whether completed requests helped: outage impact of their equipment before and after."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.functions.time import days_before
from gridlens.plans.enrich import tag_equipment
from gridlens.plans.extract import current_orders
from gridlens.plans.outages import accidental_network, equipment_class, without_excluded_types
from gridlens.plans.reference_sql import CURRENT_ORDERS
from gridlens.plans.requests import with_top_note

#: Impact is added up as exact decimals, so that differences of running totals are exact too.
EXACT = "decimal(38,12)"

REQUEST_REPAIR_EFFECT_SQL = f"""
WITH named AS (
  SELECT o.request_id, o.created_at, o.completed_at,
         nullif(regexp_extract(max(n.description), '8[0-9]{{4}}[A-Za-z0-9]{{5}}'), '') AS equipment_id
  FROM ({CURRENT_ORDERS}) o JOIN order_notes n USING (request_id, cpu_code, order_seq)
  WHERE o.completed_at BETWEEN o.created_at AND TIMESTAMP '2026-04-02 00:00:00'
  GROUP BY ALL
), failures AS (
  SELECT equipment_id, reference_date, coalesce(net_ci, 0) AS net_ci, equipment_type IS NOT DISTINCT FROM 'PT' AS t
  FROM outages WHERE outage_type = 'ACIDENTAL' AND network_area = 'REDE'
   AND (equipment_type IS NULL OR equipment_type NOT IN ('JP', 'BJ', 'UC'))
), sums AS (
  SELECT r.request_id, r.equipment_id,
         sum(net_ci) FILTER (WHERE NOT t AND reference_date >= created_at - INTERVAL 90 DAY AND reference_date < created_at) AS before_c,
         sum(net_ci) FILTER (WHERE t AND reference_date >= created_at - INTERVAL 90 DAY AND reference_date < created_at) AS before_t,
         sum(net_ci) FILTER (WHERE NOT t AND reference_date >= completed_at AND reference_date < completed_at + INTERVAL 90 DAY) AS after_c,
         sum(net_ci) FILTER (WHERE t AND reference_date >= completed_at AND reference_date < completed_at + INTERVAL 90 DAY) AS after_t
  FROM named r LEFT JOIN failures f USING (equipment_id) WHERE r.equipment_id IS NOT NULL GROUP BY ALL
)
SELECT request_id, equipment_id, coalesce(before_c, before_t, 0)::DOUBLE AS impact_before, coalesce(after_c, after_t, 0)::DOUBLE AS impact_after FROM sums
"""


def totals_before(moments: DataFrame, failures: DataFrame) -> DataFrame:
    """Adds c_rows, c_sum, t_rows and t_sum: all earlier failures of the equipment, by class.

    Both inputs have equipment_id and at. Moments are looked up in running totals by sorting them among the
    failures, month by month; what earlier months add up to is carried over. An equipment with a large share of
    all failures thus spreads over as many tasks as there are months.
    """
    sums = ["c_rows", "c_sum", "t_rows", "t_sum"]
    types = ["bigint", EXACT, "bigint", EXACT]
    empty = [F.lit(0).cast(kind).alias(c) for c, kind in zip(sums, types)]
    asked = moments.select("equipment_id", "at", F.struct(*moments.columns).alias("moment"), *empty)
    is_c, value = F.col("class") == "C", F.coalesce("net_ci", F.lit(0.0)).cast(EXACT)
    facts = failures.groupBy("equipment_id", "at").agg(
        F.count_if(is_c).alias("c_rows"), F.coalesce(F.sum(F.when(is_c, value)), F.lit(0)).cast(EXACT).alias("c_sum"),
        F.count_if(~is_c).alias("t_rows"), F.coalesce(F.sum(F.when(~is_c, value)), F.lit(0)).cast(EXACT).alias("t_sum"))
    both = asked.unionByName(facts.withColumn("moment", F.lit(None)), allowMissingColumns=True).withColumn(
        "month", F.date_trunc("month", "at").cast("date"))
    # At the same instant moments come first: a failure counts only for later ones.
    running = Window.partitionBy("equipment_id", "month").orderBy("at", F.col("moment").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    months = both.groupBy("equipment_id", "month").agg(*[F.sum(c).alias(c) for c in sums])
    earlier = Window.partitionBy("equipment_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("equipment_id", "month", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"past_{c}") for c in sums])
    within = both.select("equipment_id", "month", "moment", *[F.sum(c).over(running).alias(c) for c in sums])
    return within.where("moment is not null").join(carried, ["equipment_id", "month"]).select(
        "moment.*", *[(F.col(c) + F.col(f"past_{c}")).alias(c) for c in sums])


def request_repair_effect(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Impact of the equipment each completed request names, in the look-back days before its creation and after its completion.

    Only requests completed early enough for a full period afterwards are compared. Class C failures count, or those of
    class T where the period has none of class C.
    """
    done = current_orders(t["service_orders"], cfg).where(
        F.col("completed_at").between(F.col("created_at"), days_before(cfg.as_of, cfg.lookback_days)))
    named = tag_equipment(with_top_note(done, t["order_notes"]), cfg).where("equipment_id is not null").select(
        "request_id", "equipment_id", "created_at", "completed_at")
    days = F.make_dt_interval(days=F.lit(cfg.lookback_days))
    bounds = [("before", -1, F.col("created_at") - days), ("before", 1, F.col("created_at")),
              ("after", -1, F.col("completed_at")), ("after", 1, F.col("completed_at") + days)]
    moments = named.select("request_id", "equipment_id", F.inline(F.array(*[
        F.struct(F.lit(period).alias("period"), F.lit(sign).alias("sign"), at.alias("at")) for period, sign, at in bounds])))
    failures = without_excluded_types(accidental_network(t["outages"], cfg), cfg).where(
        "equipment_id is not null and reference_date is not null").select(
        "equipment_id", F.col("reference_date").alias("at"), equipment_class(cfg).alias("class"), "net_ci")
    totals = totals_before(moments, failures)

    def change(column: str, period: str) -> Column:
        return F.sum(F.when(F.col("period") == period, F.col("sign") * F.col(column)))

    def impact(period: str) -> Column:
        value = F.when(change("c_rows", period) > 0, change("c_sum", period)).otherwise(change("t_sum", period))
        return value.cast("double").alias(f"impact_{period}")

    return totals.groupBy("request_id", "equipment_id").agg(impact("before"), impact("after"))
