"""The nearest active pole for consumers whose own pole isn't active, by a search that widens only where it must.

Points and poles are never compared all with all. Around each point the map is read as small squares, each known by
its bounds and one of its poles. That pole limits how far the nearest one can be, so only the few squares that begin
within this limit are opened. Points without any pole in reach are searched for again in squares four times as wide.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.plans.extract import active_poles
from gridlens.plans.incidents import known_places
from gridlens.session import reliable_checkpoint

#: Small squares along each side of a reach.
FINE = 8

NEAREST_ACTIVE_POLE_SQL = """
WITH places AS (
  SELECT DISTINCT pole_id, easting, northing, coalesce(pole_status = 'AT', false) AS active FROM poles
  WHERE easting IS NOT NULL AND northing IS NOT NULL AND NOT (easting = 0 AND northing = 0)
), lost AS (
  SELECT consumer_id, easting, northing, max(active) OVER (PARTITION BY consumer_id) AS located
  FROM consumers JOIN places USING (pole_id) WHERE consumer_id IS NOT NULL
), compared AS (
  SELECT consumer_id, p.pole_id,
         (p.easting - l.easting) * (p.easting - l.easting) + (p.northing - l.northing) * (p.northing - l.northing) AS square
  FROM (SELECT DISTINCT * FROM lost WHERE NOT located) l, places p WHERE p.active AND p.pole_id IS NOT NULL
)
SELECT consumer_id, pole_id, sqrt(square) AS distance_m FROM compared
QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY square, pole_id) = 1
"""


def squared_distance(a: str, b: str) -> Column:
    """Between the places of two structs."""
    east, north = F.col(f"{a}.easting") - F.col(f"{b}.easting"), F.col(f"{a}.northing") - F.col(f"{b}.northing")
    return east * east + north * north


def nearest_places(points: DataFrame, targets: DataFrame, reach: float = 500.0) -> DataFrame:
    """point, square (squared distance) and id of the nearest of `targets` for every distinct point.

    `points` has a struct `point` of easting and northing, `targets` has `id` and such a struct `place`. Equally near
    targets: the smallest id. Without targets the result is empty.
    """
    left, found = reliable_checkpoint(points.select("point").distinct()), []
    empty = targets.isEmpty()
    while not found or not (empty or left.isEmpty()):
        small = reach / FINE

        def square(place: str, axis: str, small: float = small) -> Column:
            return F.floor(F.col(f"{place}.{axis}") / small)

        dealt = targets.withColumns({"x": square("place", "easting"), "y": square("place", "northing")})
        east, north = F.col("place.easting"), F.col("place.northing")
        squares = dealt.groupBy("x", "y").agg(
            F.min("place").alias("one"), F.min(east).alias("west"), F.max(east).alias("east"), F.min(north).alias("south"),
            F.max(north).alias("north")).withColumns({"wide_x": F.floor(F.col("x") / FINE), "wide_y": F.floor(F.col("y") / FINE)})
        around = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
        asked = left.withColumn("by", F.explode(around)).select(
            "point", (F.floor(square("point", "easting") / FINE) + F.col("by.x")).alias("wide_x"),
            (F.floor(square("point", "northing") / FINE) + F.col("by.y")).alias("wide_y"))
        off_x = F.greatest(F.col("west") - F.col("point.easting"), F.col("point.easting") - F.col("east"), F.lit(0.0))
        off_y = F.greatest(F.col("south") - F.col("point.northing"), F.col("point.northing") - F.col("north"), F.lit(0.0))
        begins = F.struct("x", "y", (off_x * off_x + off_y * off_y).alias("begins"))
        # At most (3 * FINE) ** 2 squares a point. Whatever lies outside them is farther away than the reach.
        limits = asked.join(squares, ["wide_x", "wide_y"]).groupBy("point").agg(
            F.min(squared_distance("point", "one")).alias("limit"), F.collect_list(begins).alias("squares"))
        limits = reliable_checkpoint(limits.where(F.col("limit") <= (0.999 * reach) ** 2).select(
            "point", F.filter("squares", lambda s: s["begins"] <= F.col("limit")).alias("squares")))
        opened = limits.select("point", F.explode("squares").alias("s")).select("point", "s.x", "s.y")
        best = F.min(F.struct(squared_distance("point", "place").alias("square"), "id")).alias("best")
        found.append(opened.join(dealt, ["x", "y"]).groupBy("point").agg(best).select("point", "best.*"))
        left, reach = reliable_checkpoint(left.join(limits, "point", "left_anti")), 4 * reach
    return reduce(DataFrame.union, found)


def nearest_active_pole(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """consumer_id, pole_id and distance_m for every consumer with known places, none of them that of an active pole."""
    place = F.struct("easting", "northing")
    active = F.coalesce(F.col("pole_status") == cfg.active_pole_status, F.lit(False))
    places = known_places(t["poles"]).select("pole_id", place.alias("point"), active.alias("active")).distinct()
    consumers = t["consumers"].where("consumer_id is not null").select("consumer_id", "pole_id").distinct()
    lost = consumers.join(places, "pole_id").groupBy("consumer_id").agg(
        F.max("active").alias("active"), F.collect_set("point").alias("points")).where("not active")
    lost = reliable_checkpoint(lost.select("consumer_id", F.explode("points").alias("point")))
    targets = known_places(active_poles(t["poles"], cfg)).where("pole_id is not null").select(
        F.col("pole_id").alias("id"), place.alias("place")).distinct()
    nearest = lost.join(nearest_places(lost, targets), "point").groupBy("consumer_id").agg(
        F.min(F.struct("square", "id")).alias("best"))
    return nearest.select("consumer_id", F.col("best.id").alias("pole_id"), F.sqrt("best.square").alias("distance_m"))
