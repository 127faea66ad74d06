"""Dashboard and alert queries over the audit tables.

Inputs: ``migration_logs`` (one row per landing load or raw ingest),
``schema_registry`` (schema snapshots), ``transformation_validations``
(one row per rule per run), ``transformation_lineage`` (one row per run)
and ``pipeline_runs`` (orchestrator log). Every query takes an ``as_of``
moment in place of the clock, and top-k lists break ties on the output
columns so that the result is deterministic.

Each report is a filter / aggregate / top-k plan: the filters reach the
Parquet scan, aggregates are partial map-side, and ``orderBy().limit()``
runs as a per-partition top-k, never a global sort of the log.

The ``*_SQL`` constants state the same reports in DuckDB SQL over views
named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import json_field
from strata.functions.text import mebibytes
from strata.operators.dedupe import keep_first
from strata.session import configure, read_table

# Reporting moment of the audit snapshot the dashboards are run against.
AS_OF = "2024-07-01 00:00:00"
TOP_K = 50


def _ts(as_of: str | None) -> Column:
    return F.current_timestamp() if as_of is None else F.to_timestamp(F.lit(as_of))


def _since(as_of: str | None, interval: str) -> Column:
    return _ts(as_of) - F.expr(f"INTERVAL {interval}")


def _logs(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- landing


def files_per_landing_source(logs: DataFrame) -> DataFrame:
    """Files, MB and latest run per landing source and format, newest first."""
    out = (
        logs.where(F.col("source_type") == "landing")
        .groupBy("source_name", "format")
        .agg(
            F.sum("file_count").cast("bigint").alias("total_files"),
            mebibytes(F.sum("total_size_bytes")).alias("size_MB"),
            F.max("run_time").alias("last_run"),
        )
    )
    return out.orderBy(
        F.col("last_run").desc_nulls_last(),
        F.col("source_name").asc_nulls_first(),
        F.col("format").asc_nulls_first(),
        F.col("total_files").asc_nulls_first(),
        F.col("size_MB").asc_nulls_first(),
    )


LANDING_FILES_PER_SOURCE_SQL = """
SELECT source_name, format, CAST(SUM(file_count) AS BIGINT) AS total_files,
       ROUND(SUM(total_size_bytes) / 1048576.0, 2) AS size_MB, MAX(run_time) AS last_run
FROM migration_logs WHERE source_type = 'landing'
GROUP BY source_name, format
ORDER BY last_run DESC, source_name, format
"""


def landing_files_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Landing dashboard: files, megabytes and latest run per source and format."""
    return files_per_landing_source(_logs(spark, folder, "migration_logs"))


def recent_landing_loads(logs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` newest landing loads with file count and size in MB."""
    out = logs.where(F.col("source_type") == "landing").select(
        "source_name", "target_table", "format", "file_count",
        mebibytes("total_size_bytes").alias("size_MB"), "run_time",
    )
    return out.orderBy(
        F.col("run_time").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ("source_name", "target_table", "format", "file_count", "size_MB")],
    ).limit(k)


LANDING_RECENT_RUNS_SQL = """
SELECT source_name, target_table, format, file_count,
       ROUND(total_size_bytes / 1048576.0, 2) AS size_MB, run_time
FROM migration_logs WHERE source_type = 'landing'
ORDER BY run_time DESC, source_name NULLS FIRST, target_table NULLS FIRST, format NULLS FIRST,
         file_count NULLS FIRST, size_MB NULLS FIRST
LIMIT 50
"""


def landing_recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Landing dashboard: the 50 newest landing loads."""
    return recent_landing_loads(_logs(spark, folder, "migration_logs"))


def landed_volume_per_day(logs: DataFrame) -> DataFrame:
    """Landed MB per UTC day of run_time, oldest first."""
    return (
        logs.where(F.col("source_type") == "landing")
        .groupBy(F.date_trunc("day", "run_time").alias("day"))
        .agg(mebibytes(F.sum("total_size_bytes")).alias("volume_MB"))
        .orderBy(F.col("day").asc_nulls_first())
    )


LANDING_DAILY_VOLUME_SQL = """
SELECT date_trunc('day', run_time) AS day, ROUND(SUM(total_size_bytes) / 1048576.0, 2) AS volume_MB
FROM migration_logs WHERE source_type = 'landing'
GROUP BY 1 ORDER BY 1
"""


def landing_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Landing dashboard: landed megabytes per day."""
    return landed_volume_per_day(_logs(spark, folder, "migration_logs"))


def landing_loads_with_results(logs: DataFrame) -> DataFrame:
    """Landing loads that recorded validation results, newest first."""
    return (
        logs.where((F.col("source_type") == "landing") & F.col("validation_results").isNotNull())
        .select("source_name", "run_time", "validation_results")
        .orderBy(F.col("run_time").desc_nulls_last())
    )


LANDING_VALIDATION_ISSUES_SQL = """
SELECT source_name, run_time, validation_results FROM migration_logs
WHERE source_type = 'landing' AND validation_results IS NOT NULL
ORDER BY run_time DESC
"""


def landing_validation_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Landing dashboard: landing loads with validation results."""
    return landing_loads_with_results(_logs(spark, folder, "migration_logs"))


# ------------------------------------------------------------ raw ingest


def recent_ingests(logs: DataFrame, k: int | None = TOP_K) -> DataFrame:
    """The newest ingest log rows of any type (all of them with ``k=None``)."""
    out = logs.select("source_name", "source_type", "target_table", "run_time", "validation_results").orderBy(
        F.col("run_time").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ("source_name", "source_type", "target_table", "validation_results")],
    )
    return out if k is None else out.limit(k)


INGEST_RECENT_RUNS_SQL = """
SELECT source_name, source_type, target_table, run_time, validation_results FROM migration_logs
ORDER BY run_time DESC, source_name NULLS FIRST, source_type NULLS FIRST, target_table NULLS FIRST,
         validation_results NULLS FIRST
LIMIT 50
"""


def ingest_recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Migration dashboard: the 50 newest ingest log rows."""
    return recent_ingests(_logs(spark, folder, "migration_logs"))


def recorded_row_counts(logs: DataFrame) -> DataFrame:
    """The row_count recorded in each log row's validation results, newest first."""
    return logs.select(
        "source_name", "target_table", "run_time", json_field("validation_results", "row_count").alias("row_count")
    ).orderBy(F.col("run_time").desc_nulls_last())


# DuckDB reads only double-quoted JSON; single-quoted log rows are
# rewritten with double quotes first, as the Spark reader accepts both.
_LENIENT_JSON = (
    "(CASE WHEN json_valid(validation_results) THEN validation_results"
    " WHEN json_valid(replace(validation_results, '''', '\"'))"
    " THEN replace(validation_results, '''', '\"') END)"
)

INGEST_ROW_COUNTS_SQL = f"""
SELECT source_name, target_table, run_time,
       CASE WHEN json_type({_LENIENT_JSON}, '$.row_count') IN ('VARCHAR')
            THEN json_extract_string({_LENIENT_JSON}, '$.row_count')
            ELSE CAST(json_extract({_LENIENT_JSON}, '$.row_count') AS VARCHAR) END AS row_count
FROM migration_logs ORDER BY run_time DESC
"""


def ingest_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Migration dashboard: recorded row counts, newest first."""
    return recorded_row_counts(_logs(spark, folder, "migration_logs"))


def drift_events(logs: DataFrame, source_type: str | None = None, also_exclude=()) -> DataFrame:
    """Log rows whose recorded schema_drift is present and not a first run.

    ``source_type`` restricts the rows; ``also_exclude`` lists more drift
    texts to leave out. An object of three empty lists is kept (it is how
    an unchanged schema is recorded).
    """
    drift = json_field("validation_results", "schema_drift")
    out = logs
    if source_type is not None:
        out = out.where(F.col("source_type") == source_type)
    excluded = ["first_run", *also_exclude]
    out = out.select("source_name", "run_time", drift.alias("schema_drift")).where(
        F.col("schema_drift").isNotNull() & ~F.col("schema_drift").isin(*excluded)
    )
    return out.orderBy(F.col("run_time").desc_nulls_last())


_DRIFT_TEXT = f"""CASE WHEN json_type({_LENIENT_JSON}, '$.schema_drift') = 'VARCHAR'
            THEN json_extract_string({_LENIENT_JSON}, '$.schema_drift')
            WHEN json_type({_LENIENT_JSON}, '$.schema_drift') = 'NULL' THEN NULL
            ELSE CAST(json_extract({_LENIENT_JSON}, '$.schema_drift') AS VARCHAR) END"""

INGEST_DRIFT_EVENTS_SQL = f"""
SELECT * FROM (SELECT source_name, run_time, {_DRIFT_TEXT} AS schema_drift FROM migration_logs)
WHERE schema_drift IS NOT NULL AND schema_drift <> 'first_run'
ORDER BY run_time DESC
"""


def ingest_drift_events(spark: SparkSession, folder: str) -> DataFrame:
    """Migration dashboard: recorded schema drift other than first runs."""
    return drift_events(_logs(spark, folder, "migration_logs"))


def snapshots_newest_first(registry: DataFrame) -> DataFrame:
    """Every schema snapshot, newest first."""
    return registry.select("source_name", "ingest_time", "schema_json").orderBy(F.col("ingest_time").desc_nulls_last())


SCHEMA_HISTORY_SQL = """
SELECT source_name, ingest_time, schema_json FROM schema_registry ORDER BY ingest_time DESC
"""


def schema_history(spark: SparkSession, folder: str) -> DataFrame:
    """Migration dashboard: every schema snapshot."""
    return snapshots_newest_first(_logs(spark, folder, "schema_registry"))


# -------------------------------------------------------------- streaming


def runs_since(logs: DataFrame, as_of: str | None = AS_OF, interval: str = "1 HOUR") -> DataFrame:
    """Ingest runs at or after ``as_of - interval`` with row counts as text."""
    return (
        logs.where(F.col("run_time") >= _since(as_of, interval))
        .select("source_name", "target_table", "run_time", json_field("validation_results", "row_count").alias("rows"))
        .orderBy(F.col("run_time").desc_nulls_last())
    )


STREAM_RUNS_LAST_HOUR_SQL = f"""
SELECT source_name, target_table, run_time,
       CASE WHEN json_type({_LENIENT_JSON}, '$.row_count') = 'VARCHAR'
            THEN json_extract_string({_LENIENT_JSON}, '$.row_count')
            ELSE CAST(json_extract({_LENIENT_JSON}, '$.row_count') AS VARCHAR) END AS rows
FROM migration_logs WHERE run_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 1 HOUR
ORDER BY run_time DESC
"""


def stream_runs_last_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming dashboard: ingest runs of the last hour."""
    return runs_since(_logs(spark, folder, "migration_logs"), AS_OF, "1 HOUR")


def rows_per_run(logs: DataFrame, as_of: str | None = AS_OF, interval: str = "1 DAY") -> DataFrame:
    """Rows written per ingest run since ``as_of - interval``, oldest first."""
    rows = json_field("validation_results", "row_count")
    return (
        logs.where(F.col("run_time") >= _since(as_of, interval))
        .select("source_name", "run_time", rows.try_cast("bigint").alias("rows"))
        .orderBy(F.col("run_time").asc_nulls_last())
    )


STREAM_ROWS_PER_TRIGGER_SQL = f"""
SELECT source_name, run_time,
       TRY_CAST(CASE WHEN json_type({_LENIENT_JSON}, '$.row_count') = 'VARCHAR'
            THEN json_extract_string({_LENIENT_JSON}, '$.row_count')
            ELSE CAST(json_extract({_LENIENT_JSON}, '$.row_count') AS VARCHAR) END AS BIGINT) AS rows
FROM migration_logs WHERE run_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 1 DAY
ORDER BY run_time
"""


def stream_rows_per_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming dashboard: rows per ingest run over the last day."""
    return rows_per_run(_logs(spark, folder, "migration_logs"), AS_OF, "1 DAY")


STREAM_DRIFT_ALERTS_SQL = f"""
SELECT * FROM (SELECT source_name, run_time, {_DRIFT_TEXT} AS schema_drift
               FROM migration_logs WHERE source_type = 'storage')
WHERE schema_drift IS NOT NULL AND schema_drift NOT IN ('first_run', '[]')
ORDER BY run_time DESC
"""


def stream_drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming dashboard: storage ingests with recorded drift."""
    return drift_events(_logs(spark, folder, "migration_logs"), source_type="storage", also_exclude=("[]",))


# --------------------------------------------------------- transformation


def recent_lineage(lineage: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` newest lineage rows."""
    return (
        lineage.select("transformation_name", "source_table", "target_table", "run_time")
        .orderBy(
            F.col("run_time").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in ("transformation_name", "source_table", "target_table")],
        )
        .limit(k)
    )


TRANSFORM_RECENT_RUNS_SQL = """
SELECT transformation_name, source_table, target_table, run_time FROM transformation_lineage
ORDER BY run_time DESC, transformation_name, source_table, target_table LIMIT 50
"""


def transform_recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Transformation dashboard: the 50 newest lineage rows."""
    return recent_lineage(_logs(spark, folder, "transformation_lineage"))


def invalid_rows_since(validations: DataFrame, as_of: str | None = AS_OF, interval: str = "1 DAY") -> DataFrame:
    """Invalid rows per transformation and rule since ``as_of - interval``."""
    return (
        validations.where(F.col("run_time") >= _since(as_of, interval))
        .groupBy("transformation_name", "rule")
        .agg(F.sum("invalid_count").cast("bigint").alias("invalid_rows"))
        .orderBy(F.col("invalid_rows").desc_nulls_last(), "transformation_name", "rule")
    )


VALIDATION_TOTALS_24H_SQL = """
SELECT transformation_name, rule, CAST(SUM(invalid_count) AS BIGINT) AS invalid_rows
FROM transformation_validations WHERE run_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 1 DAY
GROUP BY 1, 2 ORDER BY invalid_rows DESC NULLS LAST
"""


def validation_totals_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Transformation dashboard: invalid rows per rule over the last day."""
    return invalid_rows_since(_logs(spark, folder, "transformation_validations"), AS_OF, "1 DAY")


def all_lineage(lineage: DataFrame) -> DataFrame:
    """Every lineage row, newest first, not deduplicated."""
    return lineage.select("transformation_name", "source_table", "target_table", "run_time").orderBy(
        F.col("run_time").desc_nulls_last()
    )


LINEAGE_EDGES_SQL = """
SELECT transformation_name, source_table, target_table, run_time FROM transformation_lineage ORDER BY run_time DESC
"""


def lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Transformation dashboard: every lineage row."""
    return all_lineage(_logs(spark, folder, "transformation_lineage"))


# ----------------------------------------------------------- orchestrator

RUN_COLUMNS = ("run_id", "stage", "status", "start_time", "end_time", "details")


def recent_run_log(runs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` newest run log rows by start time."""
    return (
        runs.select(*RUN_COLUMNS)
        .orderBy(
            F.col("start_time").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in ("run_id", "stage", "status", "end_time", "details")],
        )
        .limit(k)
    )


RUN_LOG_RECENT_SQL = """
SELECT run_id, stage, status, start_time, end_time, details FROM pipeline_runs
ORDER BY start_time DESC, run_id NULLS FIRST, stage NULLS FIRST, status NULLS FIRST, end_time NULLS FIRST,
         details NULLS FIRST
LIMIT 50
"""


def run_log_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Orchestrator dashboard: the 50 newest run log rows."""
    return recent_run_log(_logs(spark, folder, "pipeline_runs"))


def latest_per_run(runs: DataFrame) -> DataFrame:
    """Only the last log row of each run (its outcome, or ``running``).

    The log writes two rows per finished run; counting this instead of
    the raw log counts each run once.
    """
    finished_first = F.when(F.col("status") == "running", 0).otherwise(1)
    order = [finished_first.desc(), F.col("end_time").desc_nulls_last(), F.col("status").desc_nulls_last(),
             F.col("details").desc_nulls_last()]
    return keep_first(runs, ["run_id"], order)


def rows_per_status(runs: DataFrame) -> DataFrame:
    """Run log rows per status (a finished run counts as running too)."""
    return runs.groupBy("status").agg(F.count(F.lit(1)).alias("run_count"))


RUN_STATUS_COUNTS_SQL = "SELECT status, COUNT(*) AS run_count FROM pipeline_runs GROUP BY status"


def run_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orchestrator dashboard: run log rows per status."""
    return rows_per_status(_logs(spark, folder, "pipeline_runs"))


def rows_per_stage(runs: DataFrame) -> DataFrame:
    """Run log rows per stage, largest first."""
    return runs.groupBy("stage").agg(F.count(F.lit(1)).alias("run_count")).orderBy(F.col("run_count").desc(), "stage")


RUN_STAGE_COUNTS_SQL = "SELECT stage, COUNT(*) AS run_count FROM pipeline_runs GROUP BY stage ORDER BY run_count DESC"


def run_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orchestrator dashboard: run log rows per stage."""
    return rows_per_stage(_logs(spark, folder, "pipeline_runs"))


def mean_success_runtime(runs: DataFrame) -> DataFrame:
    """Mean seconds of successful runs per stage, longest first.

    Both ends are cut to whole epoch seconds before subtracting.
    """
    seconds = F.unix_timestamp("end_time") - F.unix_timestamp("start_time")
    return (
        runs.where(F.col("status") == "success")
        .groupBy("stage")
        .agg(F.round(F.avg(seconds), 2).alias("avg_runtime_sec"))
        .orderBy(F.col("avg_runtime_sec").desc_nulls_last(), "stage")
    )


RUN_AVG_RUNTIME_SQL = """
SELECT stage, ROUND(AVG(CAST(epoch(date_trunc('second', end_time)) AS BIGINT)
                        - CAST(epoch(date_trunc('second', start_time)) AS BIGINT)), 2) AS avg_runtime_sec
FROM pipeline_runs WHERE status = 'success' GROUP BY stage ORDER BY avg_runtime_sec DESC NULLS LAST
"""


def run_avg_runtime(spark: SparkSession, folder: str) -> DataFrame:
    """Orchestrator dashboard: mean successful runtime per stage."""
    return mean_success_runtime(_logs(spark, folder, "pipeline_runs"))


def last_success_per_stage(runs: DataFrame) -> DataFrame:
    """Latest successful end time per stage."""
    return runs.where(F.col("status") == "success").groupBy("stage").agg(F.max("end_time").alias("last_success_time"))


RUN_LAST_SUCCESS_SQL = """
SELECT stage, MAX(end_time) AS last_success_time FROM pipeline_runs WHERE status = 'success' GROUP BY stage
"""


def run_last_success(spark: SparkSession, folder: str) -> DataFrame:
    """Orchestrator dashboard: latest successful end time per stage."""
    return last_success_per_stage(_logs(spark, folder, "pipeline_runs"))


def recent_validations(validations: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` newest validation results, passing ones included."""
    cols = ("transformation_name", "rule", "invalid_count", "action", "run_time")
    return (
        validations.select(*cols)
        .orderBy(F.col("run_time").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in cols[:4]])
        .limit(k)
    )


DQ_RECENT_RESULTS_SQL = """
SELECT transformation_name, rule, invalid_count, action, run_time FROM transformation_validations
ORDER BY run_time DESC, transformation_name NULLS FIRST, rule NULLS FIRST, invalid_count NULLS FIRST,
         action NULLS FIRST
LIMIT 50
"""


def dq_recent_results(spark: SparkSession, folder: str) -> DataFrame:
    """Orchestrator dashboard: the 50 newest validation results."""
    return recent_validations(_logs(spark, folder, "transformation_validations"))


# ----------------------------------------------------------------- alerts


def failed_runs_since(runs: DataFrame, as_of: str | None = AS_OF, interval: str = "1 HOUR") -> DataFrame:
    """Failed runs started at or after ``as_of - interval``; fires when not empty."""
    return runs.where((F.col("status") == "failed") & (F.col("start_time") >= _since(as_of, interval))).select(*RUN_COLUMNS)


ALERT_FAILED_RUNS_SQL = """
SELECT run_id, stage, status, start_time, end_time, details FROM pipeline_runs
WHERE status = 'failed' AND start_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 1 HOUR
"""


def alert_failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Alert: failed runs of the last hour."""
    return failed_runs_since(_logs(spark, folder, "pipeline_runs"), AS_OF, "1 HOUR")


def stale_stages(runs: DataFrame, as_of: str | None = AS_OF, threshold: str = "6 HOURS", expected_stages=None) -> DataFrame:
    """Stages whose latest success ended before ``as_of - threshold``.

    A stage with no success is not reported unless it is listed in
    ``expected_stages``, in which case it is reported with a NULL time.
    """
    last = last_success_per_stage(runs)
    stale = last.where(F.col("last_success_time") < _since(as_of, threshold))
    if expected_stages:
        spark = runs.sparkSession
        expected = spark.createDataFrame([(s,) for s in expected_stages], "stage string")
        never = expected.join(last.where(F.col("last_success_time").isNotNull()), "stage", "left_anti")
        stale = stale.unionByName(never.withColumn("last_success_time", F.lit(None).cast("timestamp")))
    return stale


ALERT_STALE_STAGES_SQL = """
SELECT stage, MAX(end_time) AS last_success_time FROM pipeline_runs WHERE status = 'success'
GROUP BY stage HAVING MAX(end_time) < TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 6 HOUR
"""


def alert_stale_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Alert: stages without a success in the last six hours."""
    return stale_stages(_logs(spark, folder, "pipeline_runs"), AS_OF, "6 HOURS")


def quality_failures_since(validations: DataFrame, as_of: str | None = AS_OF, interval: str = "1 HOUR") -> DataFrame:
    """Validation rows since ``as_of - interval`` whose count is not 0 (NULL included).

    Rows with a count of 0 are passes and do not fire the alert.
    """
    return validations.where(
        (F.col("run_time") >= _since(as_of, interval)) & ~F.coalesce(F.col("invalid_count") == 0, F.lit(False))
    ).select("transformation_name", "rule", "invalid_count", "run_time")


ALERT_DQ_FAILURES_SQL = """
SELECT transformation_name, rule, invalid_count, run_time FROM transformation_validations
WHERE run_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 1 HOUR
  AND (invalid_count IS NULL OR invalid_count <> 0)
"""


def alert_dq_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Alert: validation results of the last hour that found invalid rows."""
    return quality_failures_since(_logs(spark, folder, "transformation_validations"), AS_OF, "1 HOUR")


# ------------------------------------------ corrected variants of the reports


def outcomes_per_run(runs: DataFrame) -> DataFrame:
    """Runs per outcome, each run counted once by its last log row.

    The run log holds a ``running`` row and an outcome row per finished
    run; this counts a finished run only under its outcome, and a run
    with no outcome row as ``running``.
    """
    return latest_per_run(runs).groupBy("status").agg(F.count(F.lit(1)).alias("run_count"))


RUN_OUTCOME_COUNTS_SQL = """
SELECT status, COUNT(*) AS run_count FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY CASE WHEN status = 'running' THEN 0 ELSE 1 END DESC,
                               end_time DESC NULLS LAST, status DESC NULLS LAST, details DESC NULLS LAST) AS rn
  FROM pipeline_runs) WHERE rn = 1
GROUP BY status
"""


def run_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orchestrator dashboard: runs per outcome, each run once."""
    return outcomes_per_run(_logs(spark, folder, "pipeline_runs"))


_DRIFT_LISTS = "struct<added:array<string>,removed:array<string>,changed_types:array<string>>"


def real_drift_events(logs: DataFrame) -> DataFrame:
    """Recorded drift that is neither a first run nor an unchanged schema.

    An object whose added, removed and changed_types lists are all empty
    records an unchanged schema and is left out; error texts are kept.
    """
    events = drift_events(logs)
    parsed = F.from_json(F.col("schema_drift"), _DRIFT_LISTS)
    empty = F.coalesce(
        (F.coalesce(F.size(parsed["added"]), F.lit(0)) + F.coalesce(F.size(parsed["removed"]), F.lit(0))
         + F.coalesce(F.size(parsed["changed_types"]), F.lit(0))) == 0,
        F.lit(False),
    )
    is_object = F.col("schema_drift").startswith("{")
    return events.where(~(is_object & empty))


INGEST_DRIFT_CHANGES_SQL = f"""
SELECT * FROM ({INGEST_DRIFT_EVENTS_SQL.replace('ORDER BY run_time DESC', '')})
WHERE NOT COALESCE(CASE WHEN starts_with(schema_drift, '{{') AND json_valid(schema_drift)
                        THEN COALESCE(json_array_length(schema_drift, '$.added'), 0)
                           + COALESCE(json_array_length(schema_drift, '$.removed'), 0)
                           + COALESCE(json_array_length(schema_drift, '$.changed_types'), 0) = 0 END, false)
"""


def ingest_drift_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Migration dashboard: ingests whose schema really changed (or failed to compare)."""
    return real_drift_events(_logs(spark, folder, "migration_logs"))


def stages_without_recent_success(runs: DataFrame, as_of: str | None = AS_OF, threshold: str = "6 HOURS") -> DataFrame:
    """Stages of the log with no success ending after ``as_of - threshold``.

    Unlike ``stale_stages`` a stage that never succeeded is reported too,
    with a NULL time.
    """
    last = runs.groupBy("stage").agg(
        F.max(F.when(F.col("status") == "success", F.col("end_time"))).alias("last_success_time")
    )
    return last.where(F.col("last_success_time").isNull() | (F.col("last_success_time") < _since(as_of, threshold)))


STALE_STAGES_ALL_SQL = """
SELECT stage, MAX(end_time) FILTER (WHERE status = 'success') AS last_success_time FROM pipeline_runs GROUP BY stage
HAVING MAX(end_time) FILTER (WHERE status = 'success') IS NULL
    OR MAX(end_time) FILTER (WHERE status = 'success') < TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 6 HOUR
"""


def stale_stages_all(spark: SparkSession, folder: str) -> DataFrame:
    """Alert: stages without a recent success, never-succeeded stages included."""
    return stages_without_recent_success(_logs(spark, folder, "pipeline_runs"), AS_OF, "6 HOURS")
