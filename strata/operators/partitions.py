"""Rewriting parts of a partitioned table, in files near a target size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import merge as merging
from strata.sinks.lake import Lake

TARGET_FILE_BYTES = 128 * 1024 * 1024
#: Column that holds the place of a row's partition in the order of the given sizes.
PLACE = "__strata_place"


def partition_sizes(table: DataFrame, parts: Sequence[str]) -> dict[tuple, tuple[int, int]]:
    """Rows and stored bytes of every partition, by its values; no column is read."""
    files = table.groupBy(*parts, F.col("_metadata.file_path").alias("__file")).agg(
        F.count("*").alias("__rows"), F.max("_metadata.file_size").alias("__bytes")
    )
    sizes = files.groupBy(*parts).agg(F.sum("__rows"), F.sum("__bytes"))
    return {tuple(r)[: len(parts)]: (r[-2], r[-1]) for r in sizes.collect()}


def in_sized_files(df: DataFrame, parts: Sequence[str], sizes: Mapping[tuple, float], target_file_bytes: int) -> DataFrame:
    """The rows of the partitions in ``sizes``, dealt to tasks so that each task writes one file near the target size.

    ``sizes`` holds the expected bytes per partition; rows of other
    partitions are left out. A large partition is spread over many tasks
    by a hash of its rows, so that a repeated task gets the same ones.
    """
    spans, start = [], 0
    for place, (values, size) in enumerate(sizes.items()):
        pieces = max(1, math.ceil(size / target_file_bytes))
        spans.append((*values, place, start, pieces))
        start += pieces
    fields = [T.StructField(f"__{p}", df.schema[p].dataType) for p in parts]
    fields += [T.StructField(c, T.IntegerType()) for c in (PLACE, "__start", "__pieces")]
    # one row per partition of the table
    table = F.broadcast(df.sparkSession.createDataFrame(spans, T.StructType(fields)))
    hashed = [f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    placed = df.join(table, reduce(and_, [F.col(p).eqNullSafe(F.col(f"__{p}")) for p in parts]))
    task = F.col("__start") + F.pmod(F.xxhash64(*hashed), F.col("__pieces")).cast("int")
    return placed.withColumn("__task", task).repartitionById(max(start, 1), "__task").select(*df.columns, PLACE)


def _among(parts: Sequence[str], values: Sequence[tuple]) -> Column:
    """A filter that lets the scan skip partitions none of whose values occur in ``values``."""
    kept = F.lit(True)
    for p, found in zip(parts, zip(*values, strict=True), strict=True):
        known = F.col(p).isin(*{v for v in found if v is not None})
        kept = kept & (F.coalesce(known, F.lit(False)) | F.col(p).isNull() if None in found else known)
    return kept


def merge_partitions(
    lake: Lake, name: str, batch: DataFrame, keys: Sequence[str], strategy: str = "insert_update", target_file_bytes: int = TARGET_FILE_BYTES
) -> list[tuple]:
    """Merge a batch into a partitioned table and rewrite only the partitions that it touches; returns their values.

    A partition is touched when the merge adds, replaces or removes a row in
    it: a row whose partition column changes touches two. Of the others only
    the key columns are read. ``batch`` is read several times, so it should be stored or
    checkpointed. Strategies are ``insert_update`` and ``update_only``.
    """
    if strategy not in ("insert_update", "update_only"):
        raise ValueError(f"{strategy} does not rewrite single partitions")
    merging.reject_duplicate_keys(batch, keys)
    parts, target = lake.partition_columns(name), lake.read(name)
    sizes = partition_sizes(target, parts)
    if strategy == "update_only":
        batch = batch.join(target.select(*keys).distinct(), list(keys), "left_semi")
    replaced = target.select(*{*keys, *parts}).join(batch.select(*keys), list(keys), "left_semi")
    moves = replaced.select(*parts, F.lit(0).alias("__new")).unionAll(batch.select(*parts, F.lit(1)))
    new_rows = {tuple(r)[:-1]: r[-1] for r in moves.groupBy(*parts).agg(F.sum("__new")).collect()}
    if not new_rows:
        return []
    if not sizes:
        lake.publish(batch.select(*target.columns), name, parts)
        return list(new_rows)
    row_bytes = sum(b for _, b in sizes.values()) / sum(n for n, _ in sizes.values())
    expected = {values: sizes.get(values, (0, 0))[1] + n * row_bytes for values, n in new_rows.items()}
    merged = merging.merge(target.where(_among(parts, list(expected))), batch, keys, strategy)
    lake.replace_partitions(in_sized_files(merged, parts, expected, target_file_bytes), name, PLACE, list(expected))
    return list(expected)
