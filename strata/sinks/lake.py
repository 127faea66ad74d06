"""Catalog tables stored as Parquet under one root folder.

A table ``schema.name`` lives under ``<root>/<schema>/<name>/``. Each full
rewrite goes to a fresh version folder ``v<epoch-ms>-<id>`` and the
catalog entry is then repointed to it (*publishing*; one ``SET LOCATION``
when the layout is unchanged): a failed write leaves the previous
version in place, readers see the old or the new files, never a mix,
and the old folders stay until they are swept. This assumes one writer
per table; it is not a transactional table format.

Appends add files to the current version folder. Views are plain
catalog views.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.manifest import list_files

VERSION_PREFIX = "v"
# folder of a table that a streaming query writes (with its sink log)
STREAM_FOLDER = "stream"


def _plain(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
            break
    return "/" + p.strip("/")


def _ddl(schema: T.StructType, partition_by: Sequence[str]) -> str:
    fields = [f for f in schema.fields if f.name not in partition_by]
    fields += [schema[c] for c in partition_by]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def _literal(value) -> str:
    """A partition value in SQL."""
    if value is None:
        return "NULL"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


class Lake:
    """Tables of one lake root, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: list[str] = []

    # ------------------------------------------------------------ naming
    @staticmethod
    def split(name: str) -> tuple[str, str]:
        parts = name.replace("`", "").split(".")
        if len(parts) != 2:
            raise ValueError(f"table names are schema.table, got {name!r}")
        return parts[0], parts[1]

    def stream_location(self, name: str) -> str:
        return f"{self.table_root(name)}/{STREAM_FOLDER}"

    def table_root(self, name: str) -> str:
        schema, table = self.split(name)
        return f"{self.root}/{schema}/{table}"

    def ensure_schema(self, schema: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{self.root}/{schema}'")

    # ----------------------------------------------------------- catalog
    def location(self, name: str) -> str | None:
        """Storage folder of a table of this lake; None for views or others."""
        if not self.spark.catalog.tableExists(name):
            return None
        rows = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._q(name)}")
            .where(F.col("col_name") == "Location")
            .select("data_type")
            .collect()
        )
        if not rows:
            return None
        loc = rows[0][0]
        return loc if _plain(loc).startswith(_plain(self.root) + "/") else None

    def exists(self, name: str) -> bool:
        """True when ``name`` is a table stored in this lake, or a view."""
        if not self.spark.catalog.tableExists(name):
            return False
        return self.location(name) is not None or self.is_view(name)

    def is_view(self, name: str) -> bool:
        if not self.spark.catalog.tableExists(name):
            return False
        return self.spark.catalog.getTable(name).tableType == "VIEW"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._q(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    @staticmethod
    def _q(name: str) -> str:
        schema, table = Lake.split(name)
        return f"`{schema}`.`{table}`"

    def _same_layout(self, name: str, schema: T.StructType, partition_by: Sequence[str]) -> bool:
        """Whether this lake's table ``name`` has exactly these columns, unpartitioned."""
        if partition_by or self.location(name) is None or self.partition_columns(name):
            return False
        have = [(f.name, f.dataType.simpleString()) for f in self.read(name).schema.fields]
        return have == [(f.name, f.dataType.simpleString()) for f in schema.fields]

    def _register(self, name: str, location: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
        q = self._q(name)
        if self._same_layout(name, schema, partition_by):
            # one catalog change: readers switch from the old files to the new ones
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(q)
            return
        if self.is_view(name):
            self.spark.sql(f"DROP VIEW IF EXISTS {q}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {q}")
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {q} ({_ddl(schema, partition_by)}) USING parquet{parts} LOCATION '{location}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(q)

    # ------------------------------------------------------------ writes
    def new_version(self, name: str) -> str:
        stamp = int(time.time() * 1000)
        return f"{self.table_root(name)}/{VERSION_PREFIX}{stamp:013d}-{uuid.uuid4().hex[:6]}"

    def publish(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), laid_out: bool = False) -> str:
        """Write ``df`` as a new version of the table and switch the table to it.

        With ``laid_out`` the rows stay in the tasks and the order they come in.
        """
        schema, _ = self.split(name)
        self.ensure_schema(schema)
        location = self.new_version(name)
        if partition_by and not laid_out:
            # one task per partition value writes few, large files
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        self.written.append(location)
        self._register(name, location, df.schema, list(partition_by))
        return location

    def replace_partitions(self, df: DataFrame, name: str, place: str, partitions: Sequence[Sequence]) -> str:
        """Replace all rows of some partitions; the files of the others stay where they are.

        ``partitions`` lists their values, and column ``place`` of ``df`` says for each row
        to which of them it belongs. All files are written before the catalog
        is pointed to them, so a failed write leaves the table as it was.
        """
        parts = self.partition_columns(name)
        location = self.new_version(name)
        df.drop(*parts).write.partitionBy(place).parquet(location)
        self.written.append(location)
        folder = F.regexp_extract("path", f"/{place}=([0-9]+)/", 1).cast("int")
        filled = {r[0] for r in list_files(self.spark, location).select(folder).distinct().collect()}
        specs = []
        for i, values in enumerate(partitions):
            if i not in filled:
                # all rows have left this partition
                df.drop(*parts, place).limit(0).write.parquet(f"{location}/{place}={i}")
            spec = ", ".join(f"`{c}` = {_literal(v)}" for c, v in zip(parts, values, strict=True))
            specs.append(f"PARTITION ({spec}) {{}}LOCATION '{location}/{place}={i}'")
        q = self._q(name)
        self.spark.sql(f"ALTER TABLE {q} ADD IF NOT EXISTS {' '.join(s.format('') for s in specs)}")
        for s in specs:
            self.spark.sql(f"ALTER TABLE {q} {s.format('SET ')}")
        self.spark.catalog.refreshTable(q)
        return location

    def publish_split(self, df: DataFrame, accepted: Column, names: tuple[str, str]) -> None:
        """Write ``df`` once and publish the rows that ``accepted`` is true for as the first table, all others as the second."""
        flag = "__accepted"
        location = f"{self.root}/_split/{uuid.uuid4().hex}"
        df.withColumn(flag, F.coalesce(accepted, F.lit(False))).write.partitionBy(flag).parquet(location)
        for name, side in zip(names, ("true", "false"), strict=True):
            self.ensure_schema(self.split(name)[0])
            self._register(name, f"{location}/{flag}={side}", df.schema, [])

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        """Append rows; creates the table on first use.

        Columns are matched by name. The batch must carry every table
        column; see ``add_columns`` for new ones.
        """
        location = self.location(name)
        if location is None:
            return self.publish(df, name, partition_by)
        if location.rstrip("/").endswith(f"/{STREAM_FOLDER}"):
            raise ValueError(
                f"{name} is written by a stream; its readers see only files committed in the sink log, "
                "so a batch append would be invisible"
            )
        table = self.read(name)
        missing = [c for c in table.columns if c not in df.columns]
        if missing:
            raise ValueError(f"append to {name} lacks columns {missing}")
        parts = self.partition_columns(name)
        rows = df.select(*table.columns)
        if parts:
            # as in publish: few, large files per partition value; the catalog knows the folder of each
            rows.hint("rebalance", *parts).write.insertInto(self._q(name))
        else:
            rows.write.mode("append").parquet(location)
        self.spark.catalog.refreshTable(self._q(name))
        return location

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        return self.publish(df, name, partition_by)

    def add_columns(self, name: str, fields: Sequence[T.StructField]) -> None:
        """Add columns to a table; rows written before read NULL in them."""
        if not fields:
            return
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"ALTER TABLE {self._q(name)} ADD COLUMNS ({cols})")
        self.spark.catalog.refreshTable(self._q(name))

    def partition_columns(self, name: str) -> list[str]:
        schema, table = self.split(name)
        return [c.name for c in self.spark.catalog.listColumns(f"{schema}.{table}") if c.isPartition]

    def create_view(self, name: str, sql: str) -> None:
        """Create or replace a view from SQL text (a trailing ';' is fine)."""
        schema, _ = self.split(name)
        self.ensure_schema(schema)
        body = sql.strip().rstrip(";").strip()
        q = self._q(name)
        if self.spark.catalog.tableExists(name) and not self.is_view(name):
            self.spark.sql(f"DROP TABLE {q}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {q} AS {body}")

    def materialize(self, name: str, sql: str) -> str:
        """Create or replace a table from SQL text."""
        return self.publish(self.spark.sql(sql.strip().rstrip(";")), name)

    def report_folder(self, label: str) -> str:
        """A fresh folder for job reports, outside every table root."""
        return f"{self.root}/_reports/{label}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:6]}"
