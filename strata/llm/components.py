"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node in ``edges`` (columns ``a``, ``b``); nodes are connected if roots are equal.

    Every node joins its least neighbour, the graph shrinks to the nodes
    joined, and so on until no edge is left. Each round is stored, so
    plans stay short and lost executors cost one round at most. Only the
    number of remaining edges reaches the driver.
    """
    graph = stored(edges.where("a <> b").distinct())
    roots = graph.select(F.col("a").alias("node")).union(graph.select("b")).distinct()
    roots = roots.select("node", F.col("node").alias("root"))
    while not graph.isEmpty():
        both = graph.union(graph.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        parents = stored(least.select("a", F.least("a", "least").alias("parent")))
        joined = roots.join(parents, F.col("root") == F.col("a"), "left")
        roots = stored(joined.select("node", F.coalesce("parent", "root").alias("root")))
        moved = graph.join(parents, "a").select(F.col("parent").alias("c"), "b")
        moved = moved.join(parents.withColumnsRenamed({"a": "b", "parent": "d"}), "b")
        graph = moved.where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
        graph = stored(graph.distinct())
    return roots
