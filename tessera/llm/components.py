"""Connected components of a graph given as an edge table, by repeated star contractions.

Every round moves edges towards the smallest node of each neighbourhood, first
along the larger neighbours of a node, then along its smaller ones, until all
edges point at the smallest node of their component.  Rounds grow with the
logarithm of the longest path.  Each round's edges are written to the shared
checkpoint folder, so a lost executor costs one round at most, and only one
row per node and neighbour is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.materialize import Steps


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest node, for all nodes with an edge.

    ``edges`` is undirected; repeated edges and self-loops change nothing, and
    edges with a null end are ignored.  Nodes may be of any orderable type.
    """
    a, b = F.col(left), F.col(right)
    stars = (edges.where(a != b)
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    steps = Steps()
    while True:
        last, stars = stars, steps.write(_contract(stars), "components")
        steps.remove(last)
        if _settled(stars):
            break
    roots = stars.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select("node", F.col("to").alias("component")).unionByName(roots)


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges from a node to a smaller one."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("low", "node").alias("low"))
    large = (both.where("to > node").join(lowest, "node")
             .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
    lowest = large.groupBy("node").agg(F.min("to").alias("low"))
    moved = (large.join(lowest, "node").where("to != low")
             .select(F.col("to").alias("node"), F.col("low").alias("to")))
    return moved.unionByName(lowest.select("node", F.col("low").alias("to"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether each node has one edge, and that leads to a node without one."""
    several = edges.groupBy("node").count().where("count > 1").select("node")
    chained = edges.select(F.col("to").alias("node")).distinct().join(edges, "node", "left_semi")
    return several.unionByName(chained).isEmpty()
