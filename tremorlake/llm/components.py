"""Connected components of a link table, without holding the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.stored import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b"), F.col("a")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the smallest node reachable from each node.

    Nodes hang themselves onto the smallest neighbour in turns: first the larger
    neighbours of each node, then the smaller ones, until nothing changes. Each
    turn is two aggregations of minima and joins with them, so a node with very
    many links is never gathered in one place. Nodes without links to others
    are not in the result.
    """
    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        near = _both_ways(links)
        low = near.groupBy("a").agg(F.min("b").alias("low")) \
            .select("a", F.least("a", "low").alias("low"))
        larger = near.where("b > a").join(low, "a").select(F.col("b").alias("a"),
                                                           F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(
            larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
            .union(least).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
