"""Table expectations (not-null, minimum, maximum, date format) as one scan.

Each expectation becomes a few aggregate expressions; a whole suite is a
single ``agg`` over the table whose one-row result is turned into one row
per expectation with ``inline``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import parse_ymd

RESULT_SCHEMA = "column string, expectation string, observed double, invalid_count bigint, success boolean"


def _entry(column: str, expectation: str, observed: Column, invalid: Column, success: Column) -> Column:
    return F.struct(
        F.lit(column).alias("column"),
        F.lit(expectation).alias("expectation"),
        observed.cast("double").alias("observed"),
        invalid.cast("bigint").alias("invalid_count"),
        success.alias("success"),
    )


def expectation_terms(df: DataFrame, rule: Mapping) -> list[Column]:
    """Aggregate struct terms for one rule ``{column, not_null?, min?, max?, type?}``."""
    name = rule["column"]
    c = F.col(name)
    out = []
    if rule.get("not_null"):
        nulls = F.count_if(c.isNull())
        out.append(_entry(name, "not_null", nulls, nulls, nulls == 0))
    if rule.get("min") is not None:
        bound = F.lit(rule["min"])
        observed = F.min(c)
        out.append(_entry(name, "min", observed, F.count_if(c < bound), F.coalesce(observed >= bound, F.lit(False))))
    if rule.get("max") is not None:
        bound = F.lit(rule["max"])
        observed = F.max(c)
        out.append(_entry(name, "max", observed, F.count_if(c > bound), F.coalesce(observed <= bound, F.lit(False))))
    if rule.get("type") is not None:
        kind = str(rule["type"]).lower()
        if kind != "date":
            raise ValueError(f"unknown expectation type {rule['type']!r} for column {name!r}")
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            bad = F.lit(0)
        else:
            bad = F.count_if(c.isNotNull() & parse_ymd(c.cast("string")).isNull())
        out.append(_entry(name, "date", F.lit(None), bad, bad == 0))
    return out


def run_suite(df: DataFrame, rules: Sequence[Mapping]) -> DataFrame:
    """One row per expectation: column, expectation, observed, invalid_count, success."""
    terms = [t for r in rules for t in expectation_terms(df, r)]
    if not terms:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return df.agg(F.array(*terms).alias("results")).select(F.inline("results"))


def date_format_check(df: DataFrame, column: str) -> DataFrame:
    """Text dates that are not valid year-month-day, counted in one pass.

    Output: column_name, checked (non-NULL values), invalid_count, success.
    """
    c = F.col(column)
    checked = F.count(c)
    invalid = F.count_if(c.isNotNull() & parse_ymd(c).isNull())
    return df.agg(checked.alias("checked"), invalid.alias("invalid_count")).select(
        F.lit(column).alias("column_name"),
        F.col("checked").cast("bigint").alias("checked"),
        F.col("invalid_count").cast("bigint").alias("invalid_count"),
        (F.col("invalid_count") == 0).alias("success"),
    )
