"""Reachability in a graph given as a table of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def reachable(edges: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``hops`` for all pairs joined by one or more edges (columns ``source``, ``target``).

    ``hops`` is the fewest edges between them; a node on a cycle reaches
    itself. Each round extends only the pairs found last and keeps those not
    known before, so cycles end by themselves and there are as many rounds
    as the longest of the shortest ways. Rounds are checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("source", "target").where("source IS NOT NULL AND target IS NOT NULL").distinct().checkpoint()
    steps = edges.select(F.col("source").alias("target"), F.col("target").alias("next"))
    rounds = [edges]
    while not rounds[-1].isEmpty():
        onward = rounds[-1].join(steps, "target").select("source", F.col("next").alias("target")).distinct()
        rounds.append(onward.join(reduce(DataFrame.union, rounds), ["source", "target"], "left_anti").checkpoint())
    return reduce(DataFrame.union, [pairs.withColumn("hops", F.lit(i)) for i, pairs in enumerate(rounds, 1)])
