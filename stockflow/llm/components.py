"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import written


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    Both ways, only the larger neighbours move (a large star); otherwise the
    smaller ones and the node itself do (a small star). The smallest neighbour
    is found by partial aggregation, so a hub's links never meet in one task.
    """
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    smallest = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = seen.join(smallest, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smallest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked node can reach: id and component.

    Takes links (a, b) in any direction. Stars are contracted by turns until
    every node is linked to its component's smallest node alone. Nodes without
    links, and the smallest nodes themselves, are not listed.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = written(_towards_smallest(_towards_smallest(links, both_ways=True), both_ways=False), "components")
        ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        # Done when each node has one link up and none of these has links from below.
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)").isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
