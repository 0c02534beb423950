"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each node u with the least node among itself and its partners."""
    return pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every partner larger than u on u's lowest partner."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_lowest(both), "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang u and its smaller partners on the lowest of them (links point from large to small)."""
    low = _lowest(links)
    partners = links.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return partners.unionByName(low.select("u", F.col("low").alias("v"))).where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``(node, root)`` with the smallest node as root.

    ``links`` holds pairs of longs in its first two columns; order, repeats and
    self-links do not matter.  Nodes without a link to another node are left
    out, so an empty table gives an empty one.  Every step pre-aggregates
    before it shuffles, and its result is stored, so a lost executor
    costs one step.  The number of steps grows with the logarithm of the
    largest component; only a count and a checksum reach the driver.
    """
    a, b = links.columns[:2]
    links = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u <> v").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = found
        links = stored(_small_star(_large_star(links)), "links")
