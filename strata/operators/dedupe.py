"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(col: str) -> Column:
    """Order term: larger values first, NULL lowest (so last)."""
    return F.col(col).desc_nulls_last()


def order_term(text: str) -> Column:
    """A sort term from SQL text: ``expr [ASC|DESC] [NULLS FIRST|LAST]``."""
    words = text.strip().split()
    upper = [w.upper() for w in words]
    nulls = None
    if len(words) >= 2 and upper[-2] == "NULLS" and upper[-1] in ("FIRST", "LAST"):
        nulls = upper[-1]
        words, upper = words[:-2], upper[:-2]
    direction = "ASC"
    if upper and upper[-1] in ("ASC", "DESC"):
        direction = upper[-1]
        words = words[:-1]
    if nulls is None:
        nulls = "FIRST" if direction == "ASC" else "LAST"
    c = F.expr(" ".join(words))
    if direction == "ASC":
        return c.asc_nulls_first() if nulls == "FIRST" else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls == "FIRST" else c.desc_nulls_last()


def drop_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One arbitrary row per key (or per whole row); NULL keys group together."""
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order``; NULL keys form one group.

    ``row_number() = 1`` over the key lets Spark insert a partial
    per-partition top-1 before the shuffle (window group limit), so
    repeated versions of a key are reduced map-side.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    rank = "__strata_rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
