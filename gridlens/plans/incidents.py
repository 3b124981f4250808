"""Current requests that are close in place and time, grouped into probable incidents.

Requests are never compared pair by pair. The map is cut into squares whose inner points all lie within reach of
each other, so inside a square only time decides: requests follow one another as long as no gap is too long.
Such chains are then linked to chains in squares nearby, place by place, where their times come close.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.functions.time import micros
from gridlens.operators.components import connected_components
from gridlens.plans.extract import active_poles, current_orders

HOUR = 3_600_000_000


def known_places(poles: DataFrame) -> DataFrame:
    """pole_id and coordinates of the rows that have any; (0, 0) stands for none."""
    return poles.where("easting is not null and northing is not null and not (easting = 0 and northing = 0)")


def chains(visits: DataFrame, keys: list[str], gap: int, name: str) -> DataFrame:
    """Numbers, per `keys`, the chains of time spans (start, end) that no gap longer than `gap` interrupts."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    new = F.coalesce(F.col("start") - F.max("end").over(before) > gap, F.lit(False)).cast("long")
    return visits.withColumn("__new", new).withColumn(name, F.sum("__new").over(order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow))).drop("__new")


def nearby_links(spans: DataFrame, metres: float, gap: int) -> DataFrame:
    """Pairs of chain labels with a place of each within reach and times that come within `gap`."""
    offsets = [(x, y) for x in range(3) for y in range(-2, 3) if x > 0 or y > 0]
    moved = spans.select(*[F.col(c).alias(f"o_{c}") for c in spans.columns], F.explode(F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in offsets])).alias("by"))
    moved = moved.withColumns({"square_x": F.col("o_square_x") + F.col("by.x"), "square_y": F.col("o_square_y") + F.col("by.y")})
    east, north = F.col("easting") - F.col("o_easting"), F.col("northing") - F.col("o_northing")
    close = ((east * east + north * north <= metres * metres) & (F.col("label") != F.col("o_label"))
             & (F.col("start") - F.col("o_end") <= gap) & (F.col("o_start") - F.col("end") <= gap))
    return spans.join(moved, ["square_x", "square_y"]).where(close).select("label", "o_label").distinct()


def group_requests(points: DataFrame, metres: float = 500.0, hours: int = 24) -> DataFrame:
    """request_id, incident_id and requests of all points: request_id, created_at, easting and northing.

    Points of one request count together. Two requests link when they are at most `hours` and `metres` apart; an
    incident is all requests linked directly or through others, named after its smallest request_id.

    Points of one place and day are combined before anything is gathered, so the rows of a square grow with its
    places and days and not with its requests.
    """
    gap, side = hours * HOUR, metres / 2 ** 0.5 * 0.9999
    at = micros(F.col("created_at"))

    def square(c: str) -> Column:
        return F.floor(F.col(c) / side)

    place = ["square_x", "square_y", "easting", "northing"]
    points = points.select("request_id", at.alias("at"), F.floor(at / gap).alias("day"), square("easting").alias("square_x"),
                           square("northing").alias("square_y"), "easting", "northing")
    days = points.groupBy(*place, "day").agg(F.min("at").alias("start"), F.max("at").alias("end"),
                                             F.min("request_id").alias("first"))
    days = chains(days, ["square_x", "square_y"], gap, "chain")
    whole = Window.partitionBy("square_x", "square_y", "chain")
    days = days.withColumn("label", F.min("first").over(whole))
    spans = chains(days, place, gap, "stay").groupBy(*place, "stay", "label").agg(
        F.min("start").alias("start"), F.max("end").alias("end")).drop("stay")
    labels = points.join(days.select(*place, "day", "label"), [*place, "day"]).groupBy("request_id").agg(
        F.min("label").alias("label"), F.collect_set("label").alias("labels"))
    own = labels.where(F.size("labels") > 1).select("label", F.explode("labels").alias("o_label"))
    incidents = connected_components(nearby_links(spans, metres, gap).union(own)).toDF("label", "incident")
    found = labels.join(incidents, "label", "left").select(
        "request_id", F.coalesce("incident", "label").alias("incident_id"))
    sizes = found.groupBy("incident_id").agg(F.count("*").alias("requests"))
    return found.join(sizes, "incident_id").select("request_id", "incident_id", "requests")


def request_incidents(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Incidents among the current requests, located at the active poles of their consumers."""
    places = known_places(active_poles(t["poles"], cfg)).select("pole_id", "easting", "northing").distinct()
    places = t["consumers"].select("consumer_id", "pole_id").distinct().join(places, "pole_id").drop("pole_id").distinct()
    requests = current_orders(t["service_orders"], cfg).select("request_id", "consumer_id", "created_at")
    return group_requests(requests.join(places, "consumer_id").drop("consumer_id"))
