"""Keeping intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import fresh_folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read from there.

    Later steps read the same rows however often they run, also after
    executors were lost, and their plans start here. Unlike ``checkpoint()``
    this computes ``df`` only once.
    """
    path = fresh_folder(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
