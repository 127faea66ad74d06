"""Running totals and row numbers over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame, name: str, value: Column, by: Sequence[str], bucket: Column, order: Sequence[str]
) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group run in order of ``bucket``, then ``order``. Each bucket
    is summed first, so a task sorts one bucket and not a whole group; only
    one row per group and bucket is ordered as a whole. The ``by`` columns
    must not be null. ``df`` is read twice and has to give the same rows
    both times, as a checkpointed table does.
    """
    rows = df.withColumns({"__bucket": bucket, "__value": value})
    keys = [*by, "__bucket"]
    earlier = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys)
        .agg(F.sum("__value").alias("__sum"))
        .select(*keys, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
    )
    placed = rows.withColumn("__before", F.coalesce(F.sum("__value").over(inside), F.lit(0)))
    return placed.join(starts, keys).select(*df.columns, (F.col("__start") + F.col("__before")).alias(name))
