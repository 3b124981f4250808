"""What interruptions of supply tell: their causes, the days they pile up, and the requests they explain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.functions.time import days_before, micros, ts_literal
from gridlens.operators.joins import left_join
from gridlens.plans.enrich import watch_set
from gridlens.plans.extract import current_orders
from gridlens.plans.history import HOUR, REQUEST_GROUP_AT_CREATION_SQL, group_at
from gridlens.plans.reference_sql import CURRENT_ORDERS, WATCHED_GROUPS
from gridlens.session import reliable_checkpoint

CRITICAL_GROUP_CAUSES_SQL = f"""
WITH causes AS (
  SELECT group_id, equipment_id, sum(coalesce(consumers, 0) * (epoch_us(restored_at) - epoch_us(reference_date))) AS time
  FROM (SELECT DISTINCT * FROM interruptions) i
  WHERE group_id IN ({WATCHED_GROUPS}) AND equipment_id IS NOT NULL
    AND reference_date >= TIMESTAMP '2026-04-02 00:00:00' AND restored_at > reference_date
  GROUP BY group_id, equipment_id
)
SELECT group_id, row_number() OVER ranks AS rank, equipment_id, time::DOUBLE / 3600000000 AS consumer_hours,
       sum(time) OVER ranks / nullif(sum(time) OVER (PARTITION BY group_id), 0)::DOUBLE AS running_share
FROM causes WINDOW ranks AS (PARTITION BY group_id ORDER BY time DESC, equipment_id ROWS UNBOUNDED PRECEDING)
"""

GROUP_CRITICAL_DAYS_SQL = """
WITH counts AS (
  SELECT group_id, reference_date::DATE AS day, count(DISTINCT interruption_id) AS interruptions FROM interruptions
  WHERE group_id IS NOT NULL AND reference_date >= TIMESTAMP '2024-07-01' AND reference_date < TIMESTAMP '2026-07-01'
  GROUP BY ALL
), every_day AS (
  SELECT g.group_id, d::DATE AS day, coalesce(interruptions, 0) AS interruptions
  FROM (SELECT DISTINCT group_id FROM counts) g, range(TIMESTAMP '2024-07-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) r(d)
  LEFT JOIN counts c ON c.group_id = g.group_id AND c.day = d::DATE
), judged AS (
  SELECT *, avg(interruptions) OVER w + 3 * stddev_pop(interruptions) OVER w AS threshold
  FROM every_day WINDOW w AS (PARTITION BY group_id)
)
SELECT group_id, day, group_name, interruptions, threshold FROM judged LEFT JOIN group_info USING (group_id)
WHERE interruptions > threshold
"""

REQUESTS_DURING_INTERRUPTIONS_SQL = f"""
SELECT request_id, g.group_id, count(DISTINCT interruption_id) AS interruptions,
       arg_max(interruption_id, (reference_date, interruption_id)) AS interruption_id
FROM ({REQUEST_GROUP_AT_CREATION_SQL}) g JOIN ({CURRENT_ORDERS}) o USING (request_id)
LEFT JOIN interruptions i ON i.group_id = g.group_id AND reference_date <= o.created_at AND o.created_at < restored_at
GROUP BY request_id, g.group_id
"""

EQUIPMENT_FAILING_TOGETHER_SQL = """
WITH RECURSIVE items AS (
  SELECT DISTINCT group_id, reference_date::DATE AS day, equipment_id FROM interruptions
  WHERE group_id IS NOT NULL AND reference_date IS NOT NULL AND equipment_id IS NOT NULL
), subsets AS (
  SELECT group_id, day, [equipment_id] AS equipment_ids FROM items
  UNION ALL
  SELECT s.group_id, s.day, list_append(equipment_ids, equipment_id)
  FROM subsets s JOIN items i ON i.group_id = s.group_id AND i.day = s.day AND i.equipment_id > equipment_ids[-1]
)
SELECT equipment_ids, count(*) AS group_days FROM subsets WHERE len(equipment_ids) > 1 GROUP BY equipment_ids
HAVING count(*) >= 2 AND 10000 * count(*) >= (SELECT count(*) FROM (SELECT DISTINCT group_id, day FROM items))
"""


def critical_group_causes(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The equipment behind each watched group's recent hours without supply, ranked, with the running share.

    Time is added up as whole numbers, so ranks and shares don't depend on the order of rows.
    """
    watched = watch_set(t["watch_list"], cfg).select(F.col("group_number").alias("group_id")).distinct()
    recent = t["interruptions"].where(
        (F.col("reference_date") >= days_before(cfg.as_of, cfg.lookback_days))
        & (F.col("restored_at") > F.col("reference_date")) & F.col("equipment_id").isNotNull())
    time = (micros(F.col("restored_at")) - micros(F.col("reference_date"))).cast("decimal(20,0)")
    causes = recent.join(watched, "group_id", "left_semi").distinct().groupBy("group_id", "equipment_id").agg(
        F.sum(F.coalesce("consumers", F.lit(0)) * time).alias("time"))
    group = Window.partitionBy("group_id")
    ranks = group.orderBy(F.desc("time"), "equipment_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("time").over(group).cast("double")
    return causes.select(
        "group_id", F.row_number().over(ranks).cast("long").alias("rank"), "equipment_id",
        (F.col("time").cast("double") / HOUR).alias("consumer_hours"),
        F.when(total != 0, F.sum("time").over(ranks).cast("double") / total).alias("running_share"))


def group_critical_days(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG, days: int = 730) -> DataFrame:
    """Days on which a group had more interruptions than its mean plus three standard deviations.

    Days without interruptions count as 0 without being stored: the sums over all days are those over the others. The
    comparison is made in whole numbers, because a group with the same count every day has no critical one.
    """
    when = F.col("reference_date")
    period = t["interruptions"].where((when >= days_before(cfg.as_of, days)) & (when < ts_literal(cfg.as_of)))
    counts = period.where("group_id is not null").groupBy("group_id", when.cast("date").alias("day")).agg(
        F.count_distinct("interruption_id").alias("interruptions"))
    n, group = F.col("interruptions").cast("decimal(18,0)"), Window.partitionBy("group_id")
    sums = counts.withColumns({"total": F.sum("interruptions").over(group), "squares": F.sum(n * n).over(group)})
    total = F.col("total").cast("decimal(18,0)")
    above, spread = days * n - total, days * F.col("squares") - total * total
    critical = sums.where((above > 0) & (above * above > 9 * spread)).withColumn(
        "threshold", (F.col("total") + 3 * F.sqrt(spread.cast("double"))) / days)
    names = t["group_info"].select(F.col("group_id").alias("i_group_id"), "group_name").distinct()
    return left_join(critical, names, [("group_id", "i_group_id")]).select(
        "group_id", "day", "group_name", "interruptions", "threshold")


def requests_during_interruptions(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many interruptions of its consumer's group explain each current request, and the latest of them.

    Interruptions are listed under every hour that they touch, so a request meets only those of its own group and hour
    and a busy group spreads over many tasks.
    """
    requests = current_orders(t["service_orders"], cfg).select("request_id", "consumer_id", "created_at")
    requests = reliable_checkpoint(group_at(requests, t["consumer_groups"]).select("request_id", "group_id", "created_at"))
    # Hours after the last request explain none, which keeps interruptions that are never restored short.
    start, end = F.floor(micros(F.col("reference_date")) / HOUR), F.floor((micros(F.col("restored_at")) - 1) / HOUR)
    hour = F.floor(micros(F.col("created_at")) / HOUR)
    span = requests.agg(F.min(hour), F.max(hour)).first()
    first, last = (0, -1) if span[0] is None else span
    start, end = F.greatest(start, F.lit(first)), F.least(end, F.lit(last))
    supply = (t["interruptions"].where("restored_at > reference_date and group_id is not null")
              .select("group_id", "interruption_id", "reference_date", "restored_at").distinct().where(start <= end)
              .withColumn("hour", F.explode(F.sequence(start, end))))
    explained = requests.withColumn("hour", hour).join(supply, ["group_id", "hour"]).where(
        "reference_date <= created_at and created_at < restored_at and interruption_id is not null")
    counted = explained.groupBy("request_id").agg(
        F.count_distinct("interruption_id").alias("interruptions"),
        F.max(F.struct("reference_date", "interruption_id"))["interruption_id"].alias("interruption_id"))
    return requests.join(counted, "request_id", "left").select(
        "request_id", "group_id", F.coalesce("interruptions", F.lit(0)).alias("interruptions"), "interruption_id")


def equipment_failing_together(interruptions: DataFrame, least_days: int = 2, least_share: int = 10_000) -> DataFrame:
    """Sets of two or more equipment ids that interrupted the same group on the same day, and on how many group-days.

    A set is listed from `least_days` group-days on that are also at least one in `least_share` of all. That also bounds
    what the search for frequent sets keeps in memory: at most `least_share` times as many ids as a group-day holds.
    """
    known = interruptions.where("group_id is not null and reference_date is not null and equipment_id is not null")
    days = reliable_checkpoint(known.groupBy("group_id", F.col("reference_date").cast("date").alias("day")).agg(
        F.collect_set("equipment_id").alias("items")).select("items"))
    n = days.count()
    least = max(least_days, -(-n // least_share))
    if least > n:
        return days.limit(0).select(F.col("items").alias("equipment_ids"), F.lit(0).cast("long").alias("group_days"))
    # The search rounds its share up to whole group-days; half a day less is safe from rounding errors.
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(days).freqItemsets
    return sets.where(F.size("items") > 1).select(F.sort_array("items").alias("equipment_ids"), F.col("freq").alias("group_days"))
