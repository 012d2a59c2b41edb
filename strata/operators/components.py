"""Connected components of a graph of any shape, with work that shrinks from round to round.

In each round every node picks, among itself and its neighbours, the node with the least
random priority, and the graph is contracted to the picked nodes. A constant share of nodes
goes away each time, in a long chain as well as in a star, so the number of rounds grows with
the logarithm of the size. Priorities are hashes of node and round, hence repeatable. Least
values are combined before the shuffle, so a node with very many edges is no hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.incremental import materialise


def _picks(edges: DataFrame, turn: int) -> DataFrame:
    """(node, into): the node that each end of ``edges`` (a, b) is contracted into."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def ranked(name: str):
        return F.struct(F.xxhash64(F.lit(turn), name).alias("priority"), F.col(name).alias("node"))

    best = both.groupBy(F.col("a").alias("node")).agg(F.min(ranked("b")).alias("best"))
    return best.select("node", F.least("best", ranked("node"))["node"].alias("into"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is named by its smallest node.

    Edges with a NULL end are ignored. A node whose only edge leads to itself has no row.
    """
    edges = materialise(edges.where("a <> b").select("a", "b").distinct())
    turns: list[DataFrame] = []
    while not edges.isEmpty():
        picks = materialise(_picks(edges, len(turns)))
        turns.append(picks)
        ends = picks.select(F.col("node").alias("b"), F.col("into").alias("into_b"))
        edges = materialise(edges.join(picks.withColumnRenamed("node", "a"), "a").join(ends, "b")
                            .select(F.col("into").alias("a"), F.col("into_b").alias("b")).where("a <> b").distinct())
    if not turns:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = turns.pop()
    for earlier in reversed(turns):  # from the last, smallest round back to all nodes
        onward = found.select(F.col("node").alias("into"), F.col("into").alias("final"))
        found = earlier.join(onward, "into", "left").select("node", F.coalesce("final", "into").alias("into"))
    found = materialise(found)
    names = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(names, "into").select("node", "component")
