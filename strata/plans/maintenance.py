"""Maintenance jobs for audit and raw tables.

The audit tables are maintained in this order: compact, cluster and
delete rows past retention (one Z-ordered rewrite), then list (and on
request delete) files of superseded versions. ``migration_logs`` is
clustered by (source_name, run_time), kept 180 days and swept after
168 hours; ``schema_registry`` by (source_name, ingest_time), kept 2
years and swept after 720 hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import maintenance as mt
from strata.session import configure, fresh_folder, read_table
from strata.sinks.lake import Lake

AUDIT_MAINTENANCE = (
    {"table": "system.migration_logs", "cluster_by": ("source_name", "run_time"), "time_column": "run_time",
     "retention": "180 DAYS", "sweep_hours": 168},
    {"table": "system.schema_registry", "cluster_by": ("source_name", "ingest_time"), "time_column": "ingest_time",
     "retention": "2 YEARS", "sweep_hours": 720},
)

# Moments the sample jobs are run at.
RETENTION_AS_OF = "2024-07-01 00:00:00"
MAINTENANCE_AS_OF = "2024-12-10 00:00:00"


def maintain(lake: Lake, spec: dict, as_of: str | None = None, delete: bool = False) -> dict:
    """Cluster, apply retention and sweep one table; returns row counts and the sweep listing."""
    name = spec["table"]
    before = lake.read(name).count()
    kept = mt.within_retention(spec["time_column"], spec["retention"], as_of)
    mt.zorder(lake, name, spec["cluster_by"], keep=kept)
    after = lake.read(name).count()
    moment = None if as_of is None else dt.datetime.fromisoformat(as_of)
    swept = mt.sweep(lake, name, spec["sweep_hours"], moment, delete=delete)
    return {"table_name": name.split(".")[-1], "rows_before": before, "rows_after": after, "swept": swept}


def _lake_with(spark: SparkSession, folder: str, label: str, tables: dict[str, str]) -> Lake:
    configure(spark)
    lake = Lake(spark, fresh_folder(spark, label))
    for source, target in tables.items():
        lake.publish(read_table(spark, folder, source), target)
    return lake


def audit_table_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the two audit tables; one row per table with rows before and after."""
    lake = _lake_with(spark, folder, "audit-maintenance",
                      {"migration_logs": "system.migration_logs", "schema_registry": "system.schema_registry"})
    rows = [maintain(lake, spec, MAINTENANCE_AS_OF) for spec in AUDIT_MAINTENANCE]
    return spark.createDataFrame(
        [(r["table_name"], r["rows_before"], r["rows_after"]) for r in rows],
        "table_name string, rows_before bigint, rows_after bigint",
    )


AUDIT_TABLE_MAINTENANCE_SQL = """
SELECT 'migration_logs' AS table_name, COUNT(*) AS rows_before,
       COUNT(*) FILTER (WHERE run_time IS NULL OR run_time >= TIMESTAMPTZ '2024-06-13 00:00:00+00') AS rows_after
FROM migration_logs
UNION ALL
SELECT 'schema_registry', COUNT(*),
       COUNT(*) FILTER (WHERE ingest_time IS NULL OR ingest_time >= TIMESTAMPTZ '2022-12-10 00:00:00+00')
FROM schema_registry
"""


def zorder_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest log clustered on (source_name, run_time), read back."""
    lake = _lake_with(spark, folder, "zorder", {"migration_logs": "system.migration_logs"})
    mt.zorder(lake, "system.migration_logs", ["source_name", "run_time"], min_files=8)
    return lake.read("system.migration_logs")


ZORDER_TABLE_SQL = "SELECT * FROM migration_logs"


def apply_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest log after deleting rows more than 7 days old."""
    lake = _lake_with(spark, folder, "retention", {"migration_logs": "system.migration_logs"})
    mt.apply_retention(lake, "system.migration_logs", "run_time", "7 DAYS", RETENTION_AS_OF)
    return lake.read("system.migration_logs")


APPLY_RETENTION_SQL = """
SELECT * FROM migration_logs WHERE run_time IS NULL OR run_time >= TIMESTAMPTZ '2024-06-24 00:00:00+00'
"""


def sweep_stale_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the ingest log twice, then list and delete the superseded files.

    The table keeps exactly its rows; the listing names every file of the
    two superseded versions (retention 0 hours, as of now) with whether
    it was deleted.
    """
    lake = _lake_with(spark, folder, "sweep", {"migration_logs": "system.migration_logs"})
    name = "system.migration_logs"
    mt.compact(lake, name)
    mt.zorder(lake, name, ["source_name", "run_time"])
    listing = mt.sweep(lake, name, retention_hours=0, delete=True)
    return listing.select(
        F.regexp_replace("path", r"^.*/(v\d{13}-[0-9a-f]{6}/)", "$1").alias("file"),
        "version", "superseded_at", "length", "deleted",
    )
