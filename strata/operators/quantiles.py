"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ordered import row_numbers


def group_quantiles(df: DataFrame, group: str, value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """``group`` and a column per name in ``quantiles``, interpolated linearly at rank ``1 + (n - 1) * p``.

    All rows are put into one order of group and value that is spread over
    the cluster, and only the rows at the ranks wanted are read from it, so
    no task sorts or holds a whole group. Rows without a value or with NaN
    do not count; a group without other rows has no result.
    """
    rows = df.select(F.col(group).alias("group"), F.col(value).cast("double").alias("value"))
    placed = row_numbers(rows.where("value IS NOT NULL AND NOT isnan(value)"), ["group", "value"], "place")
    sizes = placed.groupBy("group").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), ((F.col("n") - 1) * F.lit(float(p))).alias("rank")) for name, p in quantiles.items()])
    wanted = sizes.select("group", "start", F.inline(ranks))
    low = F.floor("rank")
    sides = F.array(
        F.struct((F.col("start") + low).alias("place"), (1 - (F.col("rank") - low)).alias("share")),
        F.struct((F.col("start") + F.ceil("rank")).alias("place"), (F.col("rank") - low).alias("share")),
    )
    parts = wanted.select(F.col("group").alias("of"), "name", F.inline(sides)).where("share > 0").join(placed, "place")
    lowest, highest = F.min(F.struct("place", "value", "share")), F.max(F.struct("place", "value", "share"))
    ends = parts.groupBy("of", "name").agg(lowest.alias("a"), highest.alias("b"))
    between = F.when(F.col("a.place") == F.col("b.place"), F.col("a.value")).otherwise(
        F.col("a.value") + F.col("b.share") * (F.col("b.value") - F.col("a.value"))
    )
    return ends.groupBy(F.col("of").alias(group)).agg(*[F.max(F.when(F.col("name") == name, between)).alias(name) for name in quantiles])
