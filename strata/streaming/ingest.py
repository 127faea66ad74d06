"""Streaming ingestion and transformation into lake tables.

Sources are file streams with a fixed schema (a file stream cannot infer
one; schema changes happen between restarts). Sinks are Spark's
exactly-once file sink registered as a catalog table: each micro-batch's
files are committed in the sink's metadata log, so a restarted query
never duplicates rows, and readers of the table see committed batches
only. Partition columns are honoured with ``partitionBy``.

Per-batch audit rows (rows written, validation counts) come from the
query's progress: every batch reports its observed metrics, computed
inside the batch itself. ``log_batches`` appends one audit row per batch
id not logged before, so a replayed batch is never logged twice.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators.validate import Rule, apply_drop_rules, validation_metrics
from strata.plans.transform import apply_rules
from strata.sinks.audit import Audit, now
from strata.sinks.lake import Lake
from strata.sources.files import read_storage

METRICS = "batch_metrics"
RECENT_PROGRESS = "10000"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the files arriving under ``path`` (subfolders included)."""
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if options:
        reader = reader.options(**{k: str(v) for k, v in options.items()})
    return reader.load(path)


def table_stream(lake: Lake, name: str) -> DataFrame:
    """The rows of a lake table as a stream, those still to be appended included.

    Of a table that a stream writes, exactly the batches committed in its
    sink log are read.
    """
    location = lake.location(name)
    if location is None:
        raise ValueError(f"{name} is not a table of this lake and cannot be streamed")
    return lake.spark.readStream.schema(lake.read(name).schema).parquet(location)


def default_checkpoint(lake: Lake, table: str, base: str | None = None) -> str:
    """``<base>/checkpoints/<schema>/<table>``, base defaulting to the lake root."""
    schema, name = Lake.split(table)
    return f"{(base or lake.root).rstrip('/')}/checkpoints/{schema}/{name}"


def start_append(
    lake: Lake,
    df: DataFrame,
    table: str,
    checkpoint: str | None = None,
    trigger: str | None = "availableNow",
    partition_by: Sequence[str] = (),
    metrics: Sequence[Column] = (),
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending a stream to a lake table; returns the running query.

    ``trigger`` is "availableNow", "once", a processing-time interval
    such as "5 minutes", or None for back-to-back micro-batches.
    ``metrics`` are aggregate columns observed per micro-batch.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", RECENT_PROGRESS)
    schema, _ = Lake.split(table)
    lake.ensure_schema(schema)
    sink = lake.stream_location(table)
    if spark.catalog.tableExists(table) and lake.location(table) is None:
        # the name belongs to a table of another lake root: re-register it
        # here, as writing into that table's sink would clash with its log
        spark.sql(f"DROP TABLE {Lake._q(table)}")
    rows = [F.count(F.lit(1)).alias("rows"), *metrics]
    observed = df.observe(METRICS, *rows)
    writer = (
        observed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint or default_checkpoint(lake, table))
        .option("path", sink)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.toTable(table)


def batch_metrics(query: StreamingQuery) -> list[dict]:
    """(batch_id, timestamp, metrics) of every executed batch in the query's progress."""
    out = {}
    for p in query.recentProgress:
        groups = p.get("observedMetrics") or {}
        if METRICS not in groups:
            continue
        values: dict = {}
        for observed in groups.values():
            values.update(observed.asDict() if hasattr(observed, "asDict") else dict(observed))
        out[int(p["batchId"])] = {"batch_id": int(p["batchId"]), "timestamp": p.get("timestamp"), **values}
    return [out[k] for k in sorted(out)]


def _logged_ids(audit: Audit, query_name: str, batches: Sequence[Mapping]) -> set[int]:
    """Which of these batches have been logged; no more ids are read than there are batches."""
    ids = [b["batch_id"] for b in batches]
    if not ids:
        return set()
    known = audit.table("stream_batches").where((F.col("query_name") == query_name) & F.col("batch_id").between(min(ids), max(ids)))
    return {int(r[0]) for r in known.select("batch_id").distinct().collect()}


def _batch_time(b: Mapping) -> dt.datetime:
    ts = b.get("timestamp")
    if not ts:
        return now()
    return dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def log_batches(lake: Lake, query: StreamingQuery, query_name: str, to_rows: Callable[[Mapping], list[tuple[str, tuple]]]) -> int:
    """Append audit rows for batches not logged before; returns how many batches were logged.

    ``to_rows(batch)`` gives (audit table, row) pairs for one batch.
    """
    audit = Audit(lake)
    batches = batch_metrics(query)
    done = _logged_ids(audit, query_name, batches)
    new = [b for b in batches if b["batch_id"] not in done]
    by_table: dict[str, list] = {}
    for b in new:
        for table, row in to_rows(b):
            by_table.setdefault(table, []).append(row)
    for table, rows in by_table.items():
        audit.append_rows(table, rows)
    audit.append_rows("stream_batches", [(query_name, b["batch_id"], now()) for b in new])
    return len(new)


def log_until_done(
    lake: Lake, query: StreamingQuery, name: str, to_rows: Callable[[Mapping], list[tuple[str, tuple]]], poll_s: int = 30
) -> int:
    """Wait until the query ends and log its batches as they complete; returns how many were logged.

    Batches are keyed by the query's id, which its checkpoint keeps, so a
    restart goes on with the same numbers and logs none of them twice.
    Logging while the query runs keeps up with any number of batches.
    """
    key, logged = f"{name} {query.id}", 0
    while not query.awaitTermination(poll_s):
        logged += log_batches(lake, query, key, to_rows)
    return logged + log_batches(lake, query, key, to_rows)


def ends_by_itself(streaming: Mapping, default: str | None = None) -> bool:
    return streaming.get("trigger", default) in ("availableNow", "once")


def ingest_log_rows(source_name: str, target: str, fmt: str = "parquet"):
    """Per batch: one migration_logs row with the batch id and its row count."""

    def rows(b: Mapping):
        results = json.dumps({"row_count": int(b["rows"]), "batch_id": b["batch_id"]}, separators=(",", ":"))
        return [("migration_logs", (source_name, "storage", target, fmt, None, None, results, _batch_time(b)))]

    return rows


def validation_log_rows(name: str, rules: Sequence[tuple[str, str, str]]):
    """Per batch: one transformation_validations row per (rule, action, metric)."""

    def rows(b: Mapping):
        t = _batch_time(b)
        return [("transformation_validations", (name, rule, int(b[metric]), action, t)) for rule, action, metric in rules]

    return rows


def _finish(query: StreamingQuery) -> StreamingQuery:
    if query.isActive:
        query.stop()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def drain(query: StreamingQuery) -> StreamingQuery:
    """Process everything available, then stop (back-to-back micro-batches)."""
    if query.isActive:
        query.processAllAvailable()
    return _finish(query)


def stop_after_first_trigger(query: StreamingQuery, timeout_s: float = 3600, poll_s: float = 0.5) -> StreamingQuery:
    """Wait for the first trigger of this start to finish, then stop the query.

    A processing-time query's first trigger fires at start and takes every
    file already landed (without a per-trigger file cap), so this resumes
    a stopped query, catches up, and stops without waiting a whole
    interval for the next trigger.
    """
    deadline = time.monotonic() + timeout_s
    while query.isActive and (not query.recentProgress or query.status.get("isTriggerActive")):
        if time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} had no trigger in {timeout_s} s")
        query.awaitTermination(poll_s)
    return _finish(query)


# ------------------------------------------------------------------ jobs


def ingest_files(
    lake: Lake,
    spark: SparkSession,
    path: str,
    schema: str,
    table: str,
    source_name: str,
    trigger: str | None = "availableNow",
    checkpoint: str | None = None,
    partition_by: Sequence[str] = (),
    derive: Mapping[str, Column] | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream landed files into a raw table; returns the running query.

    ``derive`` adds columns (such as ``ingest_date``) before the write.
    """
    stream = file_stream(spark, path, schema, fmt, max_files_per_trigger=max_files_per_trigger)
    if derive:
        stream = stream.withColumns(dict(derive))
    return start_append(lake, stream, table, checkpoint, trigger, partition_by, query_name=None)


CLAIMS_STREAM_RULES = (("policy_id IS NOT NULL", "drop", "invalid_policy"),)


def transform_claims_stream(stream: DataFrame) -> DataFrame:
    """Claims rules for a stream: drop rows without a policy, trim text.

    The drop rule's violations are counted per micro-batch (observed
    metric ``invalid_policy``) before the rows are removed. No dedupe
    across batches, which would need unbounded state.
    """
    counted = stream.observe("claims_validation", F.count_if(F.col("policy_id").isNull()).alias("invalid_policy"))
    return counted.where(F.col("policy_id").isNotNull()).withColumns(
        {"claim_status": F.trim("claim_status"), "description": F.trim("description")}
    )


# ------------------------------------------------------ spec-driven streams


def stream_raw_source(spark: SparkSession, lake: Lake, src: Mapping, base: str | None = None) -> StreamingQuery:
    """Start the stream of a raw ``storage`` source spec with ``streaming.enabled``.

    A file stream needs a fixed schema: the spec's DDL, else the schema of
    the files present now. The checkpoint is ``streaming.checkpoint`` or
    ``<base>/checkpoints/<schema>/<table>``; partition columns are honoured
    (``ingest_date`` is derived from the arrival time when absent).
    """
    if src.get("type") != "storage":
        raise ValueError("only storage sources can be streamed; read databases and feeds incrementally")
    stream_cfg = src.get("streaming") or {}
    tgt = src["target"]
    table = f"{tgt['schema']}.{tgt['table']}"
    schema: str | StructType = (src.get("schema") or "").strip()
    if not schema:
        schema = read_storage(spark, src["storage_path"], src["storage_format"], src.get("options")).schema
    stream = file_stream(spark, src["storage_path"], schema, src["storage_format"].lower(), src.get("options"))
    parts = list(tgt.get("partition_columns") or [])
    if "ingest_date" in parts and "ingest_date" not in stream.columns:
        stream = stream.withColumn("ingest_date", F.current_date())
    checkpoint = stream_cfg.get("checkpoint") or default_checkpoint(lake, table, base)
    return start_append(lake, stream, table, checkpoint, stream_cfg.get("trigger", "availableNow"), parts)


def stream_transformation(lake: Lake, spec: Mapping, stream: DataFrame) -> StreamingQuery:
    """Start a transformation spec over a stream; returns the running query.

    Column rules apply per micro-batch. Deduplication across batches would
    need unbounded state and is rejected, as are fail rules (a stream
    cannot stop before writing a batch). Drop and warn rules are counted
    per batch as observed metrics (``c0``, ``c1``, ...; see
    ``validation_log``). The checkpoint is ``streaming.checkpoint_path``;
    ``auto`` or none derives it from the target table.
    """
    rules = dict(spec.get("rules") or {})
    if rules.get("drop_duplicates"):
        raise ValueError("deduplication across micro-batches is not supported on a stream")
    checks = [Rule.of(v) for v in spec.get("validations") or []]
    if any(r.action == "fail" for r in checks):
        raise ValueError("fail rules cannot gate a stream; use drop or warn")
    batch = apply_rules(stream.sparkSession, stream, rules)
    if checks:
        batch = apply_drop_rules(batch.observe("rule_counts", *validation_metrics(checks)), checks)
    cfg = spec.get("streaming") or {}
    checkpoint = cfg.get("checkpoint_path")
    if not checkpoint or checkpoint == "auto":
        checkpoint = default_checkpoint(lake, spec["target_table"])
    return start_append(lake, batch, spec["target_table"], checkpoint, cfg.get("trigger"),
                        spec.get("partition_columns") or ())


def validation_log(spec: Mapping):
    """Per batch: one transformation_validations row per rule of the spec."""
    checks = [Rule.of(v) for v in spec.get("validations") or []]
    return validation_log_rows(spec["name"], [(r.predicate, r.action, f"c{i}") for i, r in enumerate(checks)])


def run_streaming_transformation(lake: Lake, spec: Mapping, stream: DataFrame | None = None) -> StreamingQuery:
    """Run a transformation spec with ``streaming.enabled`` over its source table as a stream.

    A query with an ``availableNow`` or ``once`` trigger is waited for and
    its batches are logged; another is returned running, for the caller to
    pass to ``log_until_done``.
    """
    source = stream if stream is not None else table_stream(lake, spec["source_table"])
    query = stream_transformation(lake, spec, source)
    if ends_by_itself(spec["streaming"]):
        log_until_done(lake, query, spec["name"], validation_log(spec))
    return query
