"""The transformation job: rules applied in a fixed order, then a write.

Order, whatever the order of keys in the spec: incremental slice ->
select -> rename -> drop -> derive -> filter -> cast -> joins -> dedupe ->
standardize (names, trim, fill) -> final columns -> validations -> write
(overwrite, append, or merge) -> high-water mark -> one lineage row.

All rules build one lazy plan, so Catalyst pushes the mark and filters
into the scan and prunes columns. Validation counts for all rules are one
set of aggregates: observed metrics of the write itself when no rule can
fail the run, or one aggregate over a checkpointed batch when a fail rule
(or a merge) must be decided before writing.

Spec keys: name, source_table, target_table, mode (overwrite, append,
merge, ignore, error), merge_strategy, incremental{column}, rules{...},
validations[{rule, action, column?}], log_lineage, partition_columns,
streaming{enabled, trigger, checkpoint_path}.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import merge as merging
from strata.operators import transforms as tr
from strata.operators.dedupe import drop_duplicates, keep_first, order_term
from strata.operators.joins import apply_joins
from strata.operators.partitions import merge_partitions
from strata.operators.validate import (
    Rule,
    apply_drop_rules,
    raise_on_failures,
    report_rows,
    validation_metrics,
    validation_report,
)
from strata.session import checkpoint_root
from strata.sinks.audit import Audit
from strata.sinks.lake import Lake


def incremental_slice(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly above the mark; all rows when there is none.

    ``run_transformation`` also bounds the slice above by its greatest
    value, fixed before the read, and records that bound as the new mark.

    With a mark, NULL values are excluded. The mark is a literal, so the
    filter is pushed into the Parquet scan.
    """
    if mark is None:
        return df
    return df.where(F.col(column) > F.lit(mark))


def apply_rules(spark: SparkSession, df: DataFrame, rules: Mapping) -> DataFrame:
    """The column rules of a spec, in the fixed order."""
    if rules.get("select_columns"):
        df = tr.select_columns(df, rules["select_columns"])
    if rules.get("rename_columns"):
        df = tr.rename_columns(df, rules["rename_columns"])
    if rules.get("drop_columns"):
        df = tr.drop_columns(df, rules["drop_columns"])
    if rules.get("derive_columns"):
        df = tr.derive_columns(df, rules["derive_columns"])
    if rules.get("filter"):
        df = tr.filter_rows(df, rules["filter"])
    if rules.get("cast_columns"):
        df = tr.cast_columns(df, rules["cast_columns"])
    if rules.get("joins"):
        df = apply_joins(spark, df, rules["joins"])
    dd = rules.get("drop_duplicates")
    if dd:
        subset = dd.get("subset") or None
        order = dd.get("order_by")
        if order:
            df = keep_first(df, subset or df.columns, [order_term(o) for o in order])
        else:
            df = drop_duplicates(df, subset)
    if rules.get("standardize"):
        df = tr.standardize(df, rules["standardize"])
    if rules.get("final_columns"):
        df = tr.select_columns(df, rules["final_columns"])
    return df


@dataclass
class TransformResult:
    """What a run did: the validation rows, the mark it advanced to, and the query of a streaming run."""

    report: list
    mark: object
    target_table: str
    query: object = None


def run_transformation(
    spark: SparkSession,
    lake: Lake,
    spec: Mapping,
    source: DataFrame | None = None,
    run_time: dt.datetime | None = None,
) -> TransformResult:
    """Run one transformation spec against the lake.

    ``source`` replaces reading ``spec['source_table']`` from the catalog.
    Raises ``ValidationFailed`` (after logging the validation rows) when a
    fail rule finds rows; then nothing is written.

    With ``streaming.enabled`` the source table is read as a stream, except
    in merge mode, and every batch logs what its rules found.
    """
    audit = Audit(lake)
    name = spec["name"]
    target = spec["target_table"]
    if spec.get("mode") == "ignore" and lake.exists(target):
        return TransformResult([], None, target)
    if (spec.get("streaming") or {}).get("enabled") and spec.get("mode") != "merge":
        # imported here because streams apply the rules of this module
        from strata.streaming.ingest import run_streaming_transformation

        query = run_streaming_transformation(lake, spec, source)
        if spec.get("log_lineage", True):
            audit.log_lineage(name, spec.get("source_table"), target, spec.get("rules"), run_time)
        return TransformResult([], None, target, query)
    src = source if source is not None else lake.read(spec["source_table"])

    inc = spec.get("incremental")
    if inc and (spec.get("mode", "overwrite") == "overwrite" or spec.get("merge_strategy") == "full_refresh"):
        warnings.warn(
            f"transformation {name!r} is incremental but replaces its target, which keeps only the newest slice",
            stacklevel=2,
        )
    marks = inc.get("checkpoint_table") if inc else None
    mark = audit.mark(name, marks) if inc else None
    upper = None
    if inc:
        # Fix the slice's upper bound before reading it, so rows that land
        # while the job runs are left for the next run instead of being
        # passed over by a mark taken after the write.
        column = F.col(inc["column"])
        src = incremental_slice(src, inc["column"], mark)
        upper = src.agg(F.max(column)).collect()[0][0]
        if upper is not None:
            src = src.where((column <= F.lit(upper)) | column.isNull())

    batch = apply_rules(spark, src, spec.get("rules") or {})
    rules = [Rule.of(v) for v in spec.get("validations") or []]
    report = []
    gated = any(r.action == "fail" for r in rules) or spec.get("mode") == "merge"
    if rules and gated:
        # The counts must be known before writing: materialize the batch once
        # in the shared checkpoint folder so the gate and the write read the
        # same rows and a lost executor does not recompute the rules.
        checkpoint_root(spark)
        batch = batch.checkpoint(eager=True)
        report = [r.asDict() for r in validation_report(batch, rules, name).collect()]
        audit.log_validations(report, run_time)
        raise_on_failures(report)
        write_output(lake, apply_drop_rules(batch, rules), spec)
    elif rules:
        # No rule can stop the run: count the rules as metrics of the write.
        observation = Observation(f"validate_{name}")
        observed = batch.observe(observation, *validation_metrics(rules))
        write_output(lake, apply_drop_rules(observed, rules), spec)
        report = report_rows(observation.get, rules, name)
        audit.log_validations(report, run_time)
    else:
        write_output(lake, batch, spec)

    if upper is not None:
        audit.log_mark(name, upper, run_time, marks)
    if spec.get("log_lineage", True):
        audit.log_lineage(name, spec.get("source_table"), target, spec.get("rules"), run_time)
    return TransformResult(report, upper, target)


def write_output(lake: Lake, df: DataFrame, spec: Mapping) -> None:
    """Write a batch by the spec's mode; merge mode takes precedence."""
    target = spec["target_table"]
    mode = spec.get("mode", "overwrite")
    parts = spec.get("partition_columns") or ()
    if mode == "merge":
        keys = spec.get("merge_keys") or (spec.get("rules", {}).get("drop_duplicates") or {}).get("subset")
        if not keys:
            raise ValueError(f"merge into {target} needs merge keys (drop_duplicates.subset)")
        strategy = spec.get("merge_strategy", "insert_update")
        current = lake.read_or_none(target)
        if strategy in ("insert_update", "update_only"):
            if current is not None and parts and lake.partition_columns(target) == list(parts):
                merge_partitions(lake, target, df, keys, strategy)
                return
            merging.reject_duplicate_keys(df, keys)
        if strategy == "insert_only" and current is not None:
            lake.append(merging.new_rows(current, df, keys), target)
            return
        lake.publish(merging.merge(current, df, keys, strategy), target, parts)
    elif mode == "append":
        lake.append(df, target, parts)
    elif mode == "overwrite":
        lake.publish(df, target, parts)
    elif mode in ("ignore", "error", "errorifexists"):
        if lake.exists(target):
            if mode == "ignore":
                return
            raise ValueError(f"table {target} already exists")
        lake.publish(df, target, parts)
    else:
        raise ValueError(f"unknown write mode {mode!r}")
