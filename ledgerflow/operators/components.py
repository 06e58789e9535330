"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def _state(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """(node, component) for every node of an edge; the component is its smallest node.

    Alternates large-star steps (each node links its larger neighbours to the
    smallest node it knows) and small-star steps (each node links its smaller
    neighbours and itself to the smallest of them) until every edge joins a
    node to its component. A step aggregates the smallest neighbour and joins
    it back, so a node with very many edges is never gathered in one task.
    Each round is written to the shared folder, and only a count and a
    checksum reach the driver. Nodes are numbers or text. Edges with a null end
    and loops are ignored; an empty edge table gives an empty result.
    """
    pairs = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct()
    pairs = materialize(pairs, "edges")
    state = _state(pairs)
    while state[0]:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u")
                 .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
                 .select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct())
        pairs = materialize(small, "edges")
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
