"""Groups of linked nodes by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Adds the lowest neighbour of each node.

    It is written before it is joined: Spark then knows its size, and can
    split the rows of a node that has very many neighbours.
    """
    lowest = materialize(edges.groupBy("node").agg(F.min("neighbour").alias("lowest")), "lowest")
    return edges.join(lowest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links the higher neighbours of each node to the lowest node that it knows, itself included."""
    both = edges.union(edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
    return materialize(_with_lowest(both).where("neighbour > node").select(
        F.col("neighbour").alias("node"), F.least("node", "lowest").alias("neighbour")).distinct(), "large_star")


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its lower neighbours to the lowest of them; each edge leads to a lower neighbour."""
    ends = F.explode(F.array("node", "neighbour")).alias("node")
    return materialize(_with_lowest(edges).select(ends, F.col("lowest").alias("neighbour"))
                       .where("node != neighbour").distinct(), "small_star")


def linked_groups(links: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """(node, component) for every node that has a link; the component is the lowest node that links reach.

    The steps repeat until they change nothing; only a count and a checksum of
    the edges reach the driver. Links with a null end and links of a node with
    itself are ignored. An empty table gives an empty result.
    """
    edges = materialize(links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("neighbour")).distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "neighbour"))).first()
        if now == before or not now[0]:
            break
        before, edges = now, _small_star(_large_star(edges))
    lowest = edges.select(F.col("neighbour").alias("node"), F.col("neighbour").alias("component")).distinct()
    return edges.select("node", F.col("neighbour").alias("component")).union(lowest)
