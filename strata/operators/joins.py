"""Joins of a transformation, driven by SQL conditions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JOIN_TYPES = {
    "inner", "left", "left_outer", "right", "right_outer", "full", "full_outer",
    "outer", "left_semi", "semi", "left_anti", "anti", "cross",
}
_FILTERING = {"left_semi", "semi", "left_anti", "anti"}


def join_table(
    df: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    alias: str = "right",
    select_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``right`` (aliased ``alias``) on a SQL condition.

    The condition names the sides by alias (``main.id = right.id``); both
    sides' columns are kept. With ``select_columns`` only the left columns
    plus the listed right columns remain. Inequality and range conditions
    work too: Spark then plans a nested-loop or range join, and adaptive
    execution turns a join whose measured side is small into a broadcast.
    """
    how = how.lower()
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    joined = df.join(right.alias(alias), F.expr(on), how)
    if select_columns is None or how in _FILTERING:
        return joined
    # The join output is the left columns then the right ones; pick by
    # position so that key columns present on both sides stay unambiguous.
    names = joined.columns
    n_left = len(df.columns)
    positional = joined.toDF(*[f"__j{i}" for i in range(len(names))])
    keep = [F.col(f"__j{i}").alias(names[i]) for i in range(n_left)]
    for c in select_columns:
        short = c.split(".")[-1]
        if short not in right.columns:
            raise ValueError(f"join select column {c!r} is not a column of {alias!r}")
        keep.append(F.col(f"__j{n_left + right.columns.index(short)}").alias(short))
    return positional.select(*keep)


def apply_joins(
    spark: SparkSession, df: DataFrame, joins: Sequence[Mapping], main_alias: str = "main"
) -> DataFrame:
    """Fold a list of join specs left-deep, in list order.

    The input is aliased ``main`` first (renamed or derived columns lose
    their qualifier otherwise). Each spec has ``with`` (a table name),
    ``on`` (a SQL condition; the key ``True`` is accepted too, as YAML
    reads an unquoted ``on``), and optionally ``alias``, ``how`` and
    ``select_columns``. Later conditions can name earlier aliases.
    """
    if not joins:
        return df
    df = df.alias(main_alias)
    for j, spec in enumerate(joins):
        on = spec.get("on", spec.get(True))
        if on is None:
            raise ValueError(f"join {j} has no 'on' condition")
        df = join_table(
            df,
            spark.table(spec["with"]),
            on,
            how=spec.get("how", "inner"),
            alias=spec.get("alias", "right"),
            select_columns=spec.get("select_columns"),
        )
        if spec.get("select_columns"):
            # the chosen columns are a new row, to which later conditions refer as the main one again
            df = df.alias(main_alias)
    return df
