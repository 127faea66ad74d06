"""File listings as DataFrames.

The listing uses Spark's ``binaryFile`` source with only its metadata
columns selected, so file contents are never read; Spark lists large
folder trees with a distributed job. It skips hidden names (``_`` or
``.`` prefixes) and empty files, so marker files do not appear.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, name string, length bigint, modification_time timestamp"


def list_files(spark: SparkSession, root: str, recursive: bool = True, glob: str | None = None) -> DataFrame:
    """(path, name, length, modification_time) of the files under ``root``.

    A root that does not exist gives an empty listing.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        files = reader.load(root)
        files.schema
    except AnalysisException:
        return spark.createDataFrame([], LISTING_SCHEMA)
    return files.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modification_time"),
    )


def batch_stats(manifest: DataFrame) -> DataFrame:
    """One row: file_count and total_size_bytes of a listed batch."""
    return manifest.agg(
        F.count(F.lit(1)).alias("file_count"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_size_bytes")
    )
