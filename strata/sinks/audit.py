"""The audit tables (schema ``system``) and their one-row-per-event appends.

Jobs append a bounded number of rows per run (one per rule, per run, per
source edge), so these rows are built on the driver and appended; the
tables themselves are read with Spark like any other table.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sinks.lake import Lake

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS = {
    "migration_logs": _schema(
        ("source_name", _S), ("source_type", _S), ("target_table", _S), ("format", _S),
        ("file_count", _L), ("total_size_bytes", _L), ("validation_results", _S), ("run_time", _TS),
    ),
    "schema_registry": _schema(("source_name", _S), ("schema_json", _S), ("ingest_time", _TS)),
    "incremental_tracker": _schema(("source_name", _S), ("last_value", _TS), ("processed_at", _TS)),
    "transformation_validations": _schema(
        ("transformation_name", _S), ("rule", _S), ("invalid_count", _L), ("action", _S), ("run_time", _TS),
    ),
    "transformation_lineage": _schema(
        ("transformation_name", _S), ("source_table", _S), ("target_table", _S), ("rules", _S), ("run_time", _TS),
    ),
    "pipeline_runs": _schema(
        ("run_id", _S), ("stage", _S), ("status", _S), ("start_time", _TS), ("end_time", _TS), ("details", _S),
    ),
    # every file for which a landed batch was refused
    "landing_rejections": _schema(("source_name", _S), ("check_name", _S), ("path", _S), ("length", _L), ("run_time", _TS)),
    # every stored definition that gives no lineage
    "lineage_rejections": _schema(("name", _S), ("type", _S), ("run_time", _TS)),
    # micro-batches of streaming queries whose audit rows were written
    "stream_batches": _schema(("query_name", _S), ("batch_id", _L), ("logged_at", _TS)),
}


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def as_time(value) -> dt.datetime | None:
    """A naive UTC datetime from a datetime or 'yyyy-MM-dd HH:mm:ss' text."""
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


class Audit:
    """Appends to and reads from the audit tables of a lake."""

    def __init__(self, lake: Lake, schema: str = "system"):
        self.lake = lake
        self.schema = schema

    def name(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def table(self, table: str) -> DataFrame:
        """The audit table, or an empty frame of its schema before first use."""
        df = self.lake.read_or_none(self.name(table))
        if df is None:
            return self.lake.spark.createDataFrame([], SCHEMAS[table])
        return df

    def append_rows(self, table: str, rows: Iterable[Sequence]) -> None:
        rows = list(rows)
        if rows:
            df = self.lake.spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1)
            self.lake.append(df, self.name(table))

    def append_frame(self, table: str, df: DataFrame) -> None:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields]
        self.lake.append(df.select(*cols), self.name(table))

    # ------------------------------------------------------------ events
    def log_ingest(self, source_name, source_type, target_table, fmt=None, file_count=None,
                   total_size_bytes=None, validation_results: Mapping | None = None, run_time=None) -> None:
        results = None if validation_results is None else json.dumps(validation_results, separators=(",", ":"))
        self.append_rows("migration_logs", [(source_name, source_type, target_table, fmt, file_count,
                                             total_size_bytes, results, as_time(run_time) or now())])

    def log_snapshot(self, source_name: str, schema: Mapping[str, str], ingest_time=None) -> None:
        self.append_rows("schema_registry", [(source_name, json.dumps(dict(schema), separators=(",", ":")),
                                              as_time(ingest_time) or now())])

    def latest_snapshot(self, source_name: str) -> dict | None:
        """The newest parseable snapshot of a source, or None."""
        rows = (
            self.table("schema_registry")
            .where(F.col("source_name") == source_name)
            .orderBy(F.col("ingest_time").desc_nulls_last())
            .select("schema_json")
            .limit(1)
            .collect()
        )
        if not rows or rows[0][0] is None:
            return None
        try:
            value = json.loads(rows[0][0])
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    def log_validations(self, rows: Iterable[Mapping], run_time=None) -> None:
        t = as_time(run_time) or now()
        self.append_rows("transformation_validations", [
            (r["transformation_name"], r["rule"], r["invalid_count"], r["action"], t) for r in rows
        ])

    def log_lineage(self, transformation_name, source_table, target_table, rules=None, run_time=None) -> None:
        text = rules if rules is None or isinstance(rules, str) else json.dumps(rules, separators=(",", ":"), default=str)
        self.append_rows("transformation_lineage", [(transformation_name, source_table, target_table, text,
                                                     as_time(run_time) or now())])

    def log_run(self, run_id, stage, status, start_time, end_time=None, details=None) -> None:
        text = details if details is None or isinstance(details, str) else json.dumps(details, default=str)
        self.append_rows("pipeline_runs", [(run_id, stage, status, as_time(start_time), as_time(end_time), text)])

    # ------------------------------------------------------------- marks
    def tracker(self, checkpoint_table: str | None = None) -> DataFrame:
        """The table of marks: the one a spec names, else ``incremental_tracker``; empty before first use."""
        df = self.lake.read_or_none(checkpoint_table or self.name("incremental_tracker"))
        return df if df is not None else self.lake.spark.createDataFrame([], SCHEMAS["incremental_tracker"])

    def mark(self, transformation_name: str, checkpoint_table: str | None = None):
        """Greatest non-NULL high-water mark of a transformation, or None."""
        row = (
            self.tracker(checkpoint_table)
            .where(F.col("source_name") == transformation_name)
            .agg(F.max("last_value"))
            .collect()
        )
        return row[0][0] if row else None

    def log_mark(self, transformation_name: str, value, processed_at=None, checkpoint_table: str | None = None) -> None:
        row = (transformation_name, as_time(value), as_time(processed_at) or now())
        df = self.lake.spark.createDataFrame([row], SCHEMAS["incremental_tracker"]).coalesce(1)
        self.lake.append(df, checkpoint_table or self.name("incremental_tracker"))
