"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import stored
from tripwire.operators.groups import with_group


def with_least(edges: DataFrame) -> DataFrame:
    """Each edge (``u``, ``v``) with ``least``, the smallest ``v`` of its ``u``."""
    return with_group(edges, edges.groupBy("u").agg(F.min("v").alias("least"), F.count("*").alias("n")), "u").drop("n")


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (``u``, ``v`` long) with ``root``, the smallest node of its component.

    Edges are rewired until each component is a star around its root, in
    rounds whose number grows with the logarithm of the graph. A node's least
    neighbour is found by aggregation, and joined back without gathering the edges of a
    node with very many neighbours in one task.
    """
    stars, before = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"), None
    while True:
        state = stars.where("u != v").agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.withColumnRenamed("u", "node").withColumnRenamed("v", "root")
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (with_least(both).where("v >= u")
                 .select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct())
        small = with_least(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).distinct()
        stars = stored(small, "stars")
