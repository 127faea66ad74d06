"""Merging a batch into a target table, as joins.

``t`` is the target and ``s`` the incoming batch. Keys compare with plain
equality, so NULL keys never match. Each strategy is one join of the two
sides on the keys; when the batch is small, adaptive execution broadcasts
it from its measured size and the target is not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRATEGIES = ("insert_update", "insert_only", "update_only", "full_refresh")


class DuplicateSourceKeys(ValueError):
    """The batch holds several rows for one non-NULL merge key."""


def _match(t: DataFrame, s: DataFrame, keys: Sequence[str]):
    return [t[k] == s[k] for k in keys]


def _align(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in columns])


def duplicate_key_sample(s: DataFrame, keys: Sequence[str], limit: int = 5) -> list:
    """Up to ``limit`` non-NULL keys occurring more than once in ``s``, each with the number of all such keys."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    dup = s.where(not_null).groupBy(*keys).count().where(F.col("count") > 1)
    return dup.withColumn("total", F.count("*").over(Window.partitionBy())).limit(limit).collect()


def reject_duplicate_keys(s: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a non-NULL key occurs twice in the batch."""
    sample = duplicate_key_sample(s, keys)
    if sample:
        raise DuplicateSourceKeys(f"merge source has {sample[0]['total']} duplicate keys {list(keys)}, such as {[tuple(r)[:len(keys)] for r in sample]}")


def upsert(t: DataFrame, s: DataFrame, keys: Sequence[str]) -> DataFrame:
    """insert_update: target rows without a match, plus every batch row.

    A matched target row is replaced by the whole batch row, NULL values
    included.
    """
    kept = t.join(s.select(*keys), _match(t, s.select(*keys), keys), "left_anti")
    return kept.unionByName(_align(s, t.columns))


def insert_only(t: DataFrame, s: DataFrame, keys: Sequence[str]) -> DataFrame:
    """insert_only: the target unchanged plus batch rows without a match."""
    return t.unionByName(new_rows(t, s, keys))


def new_rows(t: DataFrame, s: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows with no matching target row (what insert_only appends)."""
    tk = t.select(*keys)
    return _align(s.join(tk, _match(s, tk, keys), "left_anti"), t.columns)


def update_only(t: DataFrame, s: DataFrame, keys: Sequence[str]) -> DataFrame:
    """update_only: one row per target row, the matching batch row if any."""
    flag = "__strata_matched"
    src = s.select(*[F.col(c).alias(f"__s_{c}") for c in t.columns]).withColumn(flag, F.lit(True))
    cond = [t[k] == src[f"__s_{k}"] for k in keys]
    joined = t.join(src, cond, "left")
    return joined.select(
        *[F.when(F.col(flag), F.col(f"__s_{c}")).otherwise(t[c]).alias(c) for c in t.columns]
    )


def full_refresh(t: DataFrame | None, s: DataFrame) -> DataFrame:
    """full_refresh: the batch replaces the target."""
    return s if t is None else _align(s, t.columns)


def merge(t: DataFrame | None, s: DataFrame, keys: Sequence[str], strategy: str = "insert_update") -> DataFrame:
    """The merged target under ``strategy``; a missing target counts as empty."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown merge strategy {strategy!r}; expected one of {STRATEGIES}")
    if not keys and strategy != "full_refresh":
        raise ValueError("a merge needs key columns")
    if t is None:
        t = s.limit(0)
    if strategy == "insert_update":
        return upsert(t, s, keys)
    if strategy == "insert_only":
        return insert_only(t, s, keys)
    if strategy == "update_only":
        return update_only(t, s, keys)
    return full_refresh(t, s)
