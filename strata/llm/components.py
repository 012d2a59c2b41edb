"""Connected components of a graph given as edges, by repeated joins.

Every round links each node to the smallest node that it or its neighbours know, first
outward to larger neighbours, then inward to smaller ones, until nothing changes. Edges
turn into stars within a number of rounds that grows with the logarithm of the size.
Minima are combined before the shuffle, so a node with very many edges is no hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def _hook(pairs: DataFrame, with_self: bool) -> DataFrame:
    """Attach each (u, v) to the least of u's neighbours; ``pairs`` has all v of interest per u."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    moved = pairs.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if with_self:
        moved = moved.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the component's smallest node.

    Edges with a null end or from a node to itself are ignored.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b AND a IS NOT NULL AND b IS NOT NULL").distinct(), name)
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.select(mark).first()[0]
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        outward = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        inward = _hook(outward.select(F.col("a").alias("u"), F.col("b").alias("v")), with_self=True)
        edges = stored(inward, name)
        after = edges.select(mark).first()[0]
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
