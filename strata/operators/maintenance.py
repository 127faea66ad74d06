"""Table maintenance on lake tables: compaction, Z-order clustering,
retention and sweeping of superseded versions.

Each rewrite reads the live version and publishes a new one, so readers
switch from the old files to the new ones at once; the old version
stays on storage until it is swept.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.partitions import PLACE, TARGET_FILE_BYTES, in_sized_files, partition_sizes
from strata.sinks.lake import VERSION_PREFIX, Lake
from strata.sources.manifest import list_files

ZORDER_BUCKET_BITS = 6
ZORDER_SAMPLE_ROWS = 100_000


def live_bytes(lake: Lake, name: str) -> int:
    """Total bytes of the table's live files (a listing aggregate)."""
    location = lake.location(name)
    if location is None:
        raise ValueError(f"{name} is not a table of this lake")
    parts = lake.partition_columns(name)
    if parts:
        # partitions may lie in folders of several versions
        return sum(stored for _, stored in partition_sizes(lake.read(name), parts).values())
    row = list_files(lake.spark, location).agg(F.sum("length")).collect()[0][0]
    return int(row or 0)


def file_count_for(total_bytes: int, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_file_bytes))


def compact(lake: Lake, name: str, target_file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite the table, or each of its partitions, into about ceil(bytes / target) files; rows unchanged."""
    parts, df = lake.partition_columns(name), lake.read(name)
    if not parts:
        return lake.publish(df.repartition(file_count_for(live_bytes(lake, name), target_file_bytes)), name)
    sizes = {values: stored for values, (_, stored) in partition_sizes(df, parts).items()}
    return lake.publish(in_sized_files(df, parts, sizes, target_file_bytes).drop(PLACE), name, parts, laid_out=True)


def sampled_boundaries(df: DataFrame, columns: Sequence[str], buckets: int,
                       sample_rows: int = ZORDER_SAMPLE_ROWS) -> dict[str, list]:
    """Per column, up to ``buckets - 1`` split values from one bounded random sample.

    One sample of at most about ``sample_rows`` rows serves every column,
    so what reaches the driver is bounded whatever the table size. Works
    for any orderable type (strings and timestamps included).
    """
    total = df.count()
    if total == 0:
        return {c: [] for c in columns}
    fraction = min(1.0, sample_rows / total)
    rows = df.select(*columns).sample(fraction=fraction, seed=17).collect()
    out = {}
    for i, c in enumerate(columns):
        values = sorted(r[i] for r in rows if r[i] is not None)
        cuts: list = []
        for k in range(1, buckets):
            if not values:
                break
            v = values[min(len(values) - 1, (k * len(values)) // buckets)]
            if not cuts or v != cuts[-1]:
                cuts.append(v)
        out[c] = cuts
    return out


def bucket_of(column: str, boundaries: Sequence) -> Column:
    """Index of the value among sorted boundaries (0 for NULL)."""
    if not boundaries:
        return F.lit(0)
    bounds = F.array(*[F.lit(b) for b in boundaries])
    return F.size(F.filter(bounds, lambda b: b <= F.col(column)))


def interleave(buckets: Sequence[Column], bits: int) -> Column:
    """Morton (Z-order) code of small integer bucket ids."""
    code = F.lit(0).cast("bigint")
    n = len(buckets)
    for i in range(bits):
        for j, b in enumerate(buckets):
            bit = F.shiftright(b.cast("bigint"), i).bitwiseAND(F.lit(1))
            code = code.bitwiseOR(F.shiftleft(bit, i * n + j))
    return code


def zorder(
    lake: Lake,
    name: str,
    columns: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
    bits: int = ZORDER_BUCKET_BITS,
    keep: Column | None = None,
) -> str:
    """Cluster the table on several columns together; rows unchanged, but for those that ``keep`` drops.

    Each column is cut into 2^bits ranges by sampled boundaries, the range
    ids are bit-interleaved into one Z-value, and the rows are range
    partitioned and sorted by it, so each file covers a narrow range of
    every column and min/max statistics let filters skip files. In a
    partitioned table this holds within each partition.
    """
    df, parts = lake.read(name), lake.partition_columns(name)
    df = df if keep is None else df.where(keep)
    bounds = sampled_boundaries(df, list(columns), 1 << bits)
    ids = [bucket_of(c, bounds[c]) for c in columns]
    n = max(min_files, file_count_for(live_bytes(lake, name), target_file_bytes))
    z = "__strata_z"
    clustered = (
        df.withColumn(z, interleave(ids, bits))
        .repartitionByRange(n, *parts, z, *columns)
        .sortWithinPartitions(*parts, z, *columns)
        .drop(z)
    )
    return lake.publish(clustered, name, parts, laid_out=True)


def retention_cutoff(as_of: str | dt.datetime | None, interval: str) -> Column:
    """``as_of - interval``; year-month intervals count calendar months."""
    now = F.current_timestamp() if as_of is None else F.to_timestamp(F.lit(str(as_of)))
    return now - F.expr(f"INTERVAL {interval}")


def within_retention(column: str, interval: str, as_of=None) -> Column:
    """True at or after the cut-off and for NULL times."""
    return F.col(column).isNull() | (F.col(column) >= retention_cutoff(as_of, interval))


def retained(df: DataFrame, column: str, interval: str, as_of=None) -> DataFrame:
    """Rows at or after the cut-off; NULL times are kept."""
    return df.where(within_retention(column, interval, as_of))


def apply_retention(lake: Lake, name: str, column: str, interval: str, as_of=None) -> str:
    """Delete rows older than ``as_of - interval`` by publishing the kept rows."""
    return lake.publish(retained(lake.read(name), column, interval, as_of), name, lake.partition_columns(name))


_VERSION = re.compile(rf"/({VERSION_PREFIX}(\d{{13}})-[0-9a-f]{{6}})(/|$)")


def stale_files(lake: Lake, name: str, retention_hours: float = 168, as_of: dt.datetime | None = None) -> DataFrame:
    """Files of versions superseded for longer than the retention period.

    A version is superseded when its successor was written; its age runs
    from that write, never from its own. The live version and anything
    newer are never listed. Output: path, version, superseded_at, length.
    """
    spark = lake.spark
    live = lake.location(name)
    if live is None:
        raise ValueError(f"{name} is not a table of this lake")
    m = _VERSION.search(live)
    live_stamp = int(m.group(2)) if m else None
    files = list_files(spark, lake.table_root(name))
    pattern = rf"/({VERSION_PREFIX}\d{{13}}-[0-9a-f]{{6}})/"
    files = files.withColumn("version", F.regexp_extract("path", pattern, 1)).where(F.col("version") != "")
    stamp = F.substring("version", 2, 13).cast("bigint")
    versions = files.select("version").distinct().withColumn("stamp", stamp)
    # each version's successor is the next newer one; version folders are
    # few per table, so this small ordered window is cheap
    nxt = versions.withColumn("next_stamp", F.lead("stamp").over(Window.orderBy("stamp")))
    moment = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    limit_ms = int((moment - dt.datetime(1970, 1, 1)).total_seconds() * 1000 - retention_hours * 3600 * 1000)
    stale = nxt.where(
        F.col("next_stamp").isNotNull()
        & (F.col("next_stamp") <= F.lit(limit_ms))
        & ((F.col("stamp") < F.lit(live_stamp)) if live_stamp is not None else F.lit(False))
    )
    return files.join(stale.select("version", "next_stamp"), "version").select(
        "path",
        "version",
        F.timestamp_millis("next_stamp").alias("superseded_at"),
        "length",
    )


def _uri(path: str) -> str:
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


def _delete_batches(batches):
    from pyarrow import fs as pafs

    for pdf in batches:
        done = []
        for p in pdf["path"]:
            try:
                filesystem, inner = pafs.FileSystem.from_uri(_uri(p))
                filesystem.delete_file(inner)
                done.append(True)
            except (OSError, ValueError):
                done.append(False)
        yield pd.DataFrame({"path": pdf["path"], "deleted": done})


def sweep(lake: Lake, name: str, retention_hours: float = 168, as_of=None, delete: bool = False) -> DataFrame:
    """List stale files; with ``delete`` remove those this lake wrote.

    Only files under the table's root, in versions this Lake object wrote
    in this process, are removed; others are listed with deleted=false.
    The listing is written to a report folder before anything is removed,
    and the removal runs as a Spark job, each task deleting its share.
    """
    spark = lake.spark
    report = lake.report_folder(f"sweep-{name}")
    stale_files(lake, name, retention_hours, as_of).write.parquet(f"{report}/listed")
    files = spark.read.parquet(f"{report}/listed")
    if not delete:
        return files.withColumn("deleted", F.lit(False))
    mine = [v.rstrip("/").rsplit("/", 1)[-1] for v in lake.written]
    root = lake.table_root(name).split(":", 1)[-1]
    own = files.where(F.col("version").isin(*mine) & F.col("path").contains(root))
    own.select("path").mapInPandas(_delete_batches, "path string, deleted boolean").write.parquet(f"{report}/deleted")
    deleted = spark.read.parquet(f"{report}/deleted")
    return files.join(deleted, "path", "left").withColumn("deleted", F.coalesce("deleted", F.lit(False)))
