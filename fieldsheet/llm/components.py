"""Connected components of a graph of any shape, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsheet.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node that each linked node can reach.

    Each round first links every node's larger neighbours to its smallest neighbour, then
    its smaller neighbours and itself to the smallest. The number of rounds grows with the
    logarithm of the graph, not with its longest path. Each round is written to the
    checkpoint directory, so a lost executor costs one round at most. Nodes without links,
    NULLs and links of a node with itself are left out.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = materialize(edges.distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(moved.union(lowest).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
