"""Column rules of a transformation: select, rename, drop, derive, filter,
cast and standardize.

Every rule is a projection or a filter, so a chain of rules stays one
Catalyst plan: filters reach the scan and unused columns are pruned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.names import normalized_names


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns (names or dotted paths), in list order."""
    return df.select(*[F.col(c) for c in columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename one pair after another, so a->b then b->c chains.

    Names not present are ignored. The final names are worked out first
    and applied in one projection.
    """
    names = list(df.columns)
    for old, new in mapping.items():
        names = [new if n == old else n for n in names]
    return df.toDF(*names)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the listed columns; unknown names are ignored."""
    return df.drop(*columns)


def derive_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions, in order.

    A later expression sees the columns derived before it.
    """
    for name, expr in mapping.items():
        df = df.withColumn(name, F.expr(expr))
    return df


def filter_rows(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows where the SQL predicate is TRUE (not FALSE or NULL)."""
    return df.where(F.expr(predicate))


def cast_columns(df: DataFrame, casts: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns in place to DDL types; absent columns are skipped.

    Values that do not convert become NULL (``try_cast``); with
    ``strict`` a bad value makes the job fail instead.
    """
    present = {c: t for c, t in casts.items() if c in df.columns}
    if not present:
        return df
    cast = (lambda c, t: F.col(c).cast(t)) if strict else (lambda c, t: F.col(c).try_cast(t))
    return df.withColumns({c: cast(c, t) for c, t in present.items()})


def normalize_column_names(df: DataFrame, acronyms: bool = False) -> DataFrame:
    """Snake-case every column name; raise if two names collide."""
    return df.toDF(*normalized_names(df.columns, acronyms))


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim spaces (not tabs) at both ends of top-level string columns.

    With ``columns`` only those are trimmed.
    """
    targets = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and (columns is None or f.name in columns)
    }
    if not targets:
        return df
    return df.select(*[F.trim(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def fill_nulls(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULLs per column; absent columns are skipped.

    A string value is a SQL expression (so text needs inner quotes, as in
    "'Unknown'"); other values are literals. NaN and empty text stay.
    """
    present = {c: v for c, v in fills.items() if c in df.columns}
    if not present:
        return df

    def value(v):
        return F.expr(v) if isinstance(v, str) else F.lit(v)

    return df.withColumns({c: F.coalesce(F.col(c), value(v)) for c, v in present.items()})


def standardize(df: DataFrame, spec: Mapping) -> DataFrame:
    """Column-name normalization, trimming and NULL filling, in that order."""
    if spec.get("normalize_column_names"):
        df = normalize_column_names(df, acronyms=spec.get("normalize_column_names") == "acronyms")
    if spec.get("trim_strings"):
        df = trim_strings(df)
    if spec.get("fill_nulls"):
        df = fill_nulls(df, spec["fill_nulls"])
    return df
