"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.storage import Steps


def _to_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the least neighbour of u, itself included.

    The minimum is combined before the shuffle, and Spark splits a frequent u in
    the join, so a node with very many neighbours does not load one task.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``edges`` (a, b); root is the
    component's least node.

    Alternates two steps until nothing changes: link every larger neighbour of a
    node to the node's least neighbour, then every smaller one.  Each step keeps
    the components and the number of rounds grows with the logarithm of the
    longest path.  No edge leaves the executors.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    steps, state, last = Steps(edges.sparkSession), None, None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        linked = _to_least(large)
        small = linked.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = steps.keep(small.union(linked.select("u", F.col("m").alias("v"))).distinct())
        if last is not None:
            steps.drop(last)
        last = edges
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
