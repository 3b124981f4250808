"""Time that crews spend on site, from service starts and sign-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.time import micros
from gridlens.schemas import ORDER_KEY

DAY = 86_400_000_000

CREW_TIME_ON_SITE_SQL = """
WITH visits AS (
  SELECT r.crew_id, r.request_id, r.cpu_code, r.order_seq, r.service_started_at AS s, min(e.service_ended_at) AS e
  FROM (SELECT DISTINCT crew_id, request_id, cpu_code, order_seq, service_started_at FROM order_resources) r
  JOIN service_ends e ON e.crew_id = r.crew_id AND e.request_id = r.request_id AND e.cpu_code = r.cpu_code
   AND e.order_seq = r.order_seq AND e.service_ended_at >= r.service_started_at
  GROUP BY ALL
), parts AS (
  SELECT crew_id, request_id, cpu_code, order_seq, d AS day, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', s)::TIMESTAMP, e, INTERVAL 1 DAY)) AS d FROM visits)
  WHERE greatest(s, d) < least(e, d + INTERVAL 1 DAY)
), fresh AS (
  SELECT *, greatest(s, coalesce(max(e) OVER (PARTITION BY crew_id, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING
                                               AND 1 PRECEDING), s)) AS f
  FROM parts
)
SELECT crew_id, day::DATE AS day, count(DISTINCT (request_id, cpu_code, order_seq)) AS orders,
       sum(greatest(epoch_us(e) - epoch_us(f), 0)) / 3600000000.0 AS hours
FROM fresh GROUP BY crew_id, day
"""


def crew_visits(resources: DataFrame, ends: DataFrame) -> DataFrame:
    """Each service start of a crew on an order with its earliest sign-off that isn't before it."""
    keys = ["crew_id", *ORDER_KEY]
    starts = resources.select(*keys, F.col("service_started_at").alias("started_at")).dropna().distinct()
    return (starts.join(ends.select(*keys, F.col("service_ended_at").alias("ended_at")), keys)
            .where("ended_at >= started_at").groupBy(*keys, "started_at").agg(F.min("ended_at").alias("ended_at")))


def time_on_site(visits: DataFrame) -> DataFrame:
    """crew_id, day, orders and hours: the time with at least one visit, overlapping visits counted once.

    Visits are cut at midnight first, so each window holds a single crew and day however long the history is.
    A visit without length adds neither time nor an order.
    """
    days = F.sequence(F.to_date("started_at"), F.to_date("ended_at"))
    cut = visits.withColumn("day", F.explode(days)).withColumn("midnight", micros(F.col("day").cast("timestamp_ntz")))
    cut = cut.select("crew_id", "day", F.struct(*ORDER_KEY).alias("order"),
                     F.greatest(micros(F.col("started_at")), "midnight").alias("start"),
                     F.least(micros(F.col("ended_at")), F.col("midnight") + DAY).alias("end")).where("start < end")
    before = Window.partitionBy("crew_id", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # What earlier visits of the day already covered doesn't count again.
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), "start")), F.lit(0))
    return (cut.withColumn("fresh", fresh).groupBy("crew_id", "day")
            .agg(F.count_distinct("order").alias("orders"), (F.sum("fresh") / (DAY / 24)).alias("hours")))
