"""Data-quality checks and profiles; each is one aggregate per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.hashing import checksum_digest_part, row_checksum


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and their difference for one table.

    Rows are grouped on every column (NULL equal to NULL, structs and
    arrays by value); partial aggregation collapses repeats map-side, so a
    hot repeated row does not load one task.
    """
    groups = df.groupBy(*[F.col(c) for c in df.columns]).count()
    return groups.agg(
        F.sum("count").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "distinct_rows",
        (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("excess_rows"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``duplicate_rows`` for several tables, as one DataFrame."""
    parts = [duplicate_rows(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values occurring in more than one row: table_name, key_value, row_count."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col("key_value").cast("bigint"), F.col("row_count").cast("bigint"))
    )


def repeated_keys_report(checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """``repeated_keys`` for several (table_name, df, key) checks."""
    parts = [repeated_keys(df, key, name) for name, df, key in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """('row_count', n) and ('nulls_in_<col>', k) per listed column, one scan.

    Only SQL NULLs count; empty or blank text does not. Names are matched
    exactly.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"null_check_columns not in the data: {missing}")
    aggs = [F.count(F.lit(1)).cast("bigint").alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).cast("bigint").alias(f"nulls_in_{c}") for c in columns]
    one = df.agg(*aggs)
    names = ["row_count"] + [f"nulls_in_{c}" for c in columns]
    return one.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(f"`{n}`").alias("value")) for n in names]))
    )


def checksum_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: row_count and the order-independent checksum digest."""
    part = checksum_digest_part(row_checksum(columns))
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(part), F.lit(0)).cast("decimal(38,0)").alias("digest"),
    )


def table_presence(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per expected table: table_name, exists, has_rows.

    ``None`` marks a table that does not exist; it is reported, not raised.
    Each existing table is probed with a one-row ``limit``.
    """
    rows = []
    for name, df in tables.items():
        if df is None:
            rows.append((name, False, False))
        else:
            rows.append((name, True, not df.isEmpty()))
    return spark.createDataFrame(rows, "table_name string, exists boolean, has_rows boolean")
