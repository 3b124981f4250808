"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import reliable_checkpoint


def star_step(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links from a larger node `u` to a smaller node `v`."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    moved = large.join(least, "u").where("v != m").select("v", "m")
    return moved.union(least).toDF("u", "v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node that a link of two columns touches.

    Links with a null or equal ends are ignored. Every step keeps at most as many links as there were;
    the number of steps grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    links = reliable_checkpoint(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                                .distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, links = now, reliable_checkpoint(star_step(links))
    roots = links.select("v", "v").distinct()
    return links.union(roots).toDF("node", "component")
