"""Row-level validation rules with warn, drop and fail actions.

All rules of a transformation are counted in ONE aggregate over the data.
Rule *i* is counted on the rows that survive the drop rules before it, so
the counts equal running the rules one after another, without re-running
the plan per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIONS = ("warn", "drop", "fail")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("transformation_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("invalid_count", T.LongType()),
        T.StructField("action", T.StringType()),
    ]
)


class ValidationFailed(RuntimeError):
    """A rule with action ``fail`` found violating rows."""


@dataclass(frozen=True)
class Rule:
    predicate: str
    action: str = "warn"
    column: str | None = None

    @staticmethod
    def of(spec: Mapping | Rule) -> Rule:
        if isinstance(spec, Rule):
            return spec
        action = (spec.get("action") or "warn").lower()
        if action not in ACTIONS:
            action = "warn"
        return Rule(spec["rule"], action, spec.get("column"))


def _violates(rule: Rule, null_is_invalid: bool) -> Column:
    outcome = F.expr(rule.predicate)
    if null_is_invalid:
        return ~F.coalesce(outcome, F.lit(False))
    return ~F.coalesce(outcome, F.lit(True))


def survivors_mask(rules: Sequence[Rule], null_is_invalid: bool = False) -> Column:
    """TRUE for rows that no drop rule removes."""
    keep = F.lit(True)
    for r in rules:
        if r.action == "drop":
            keep = keep & ~_violates(r, null_is_invalid)
    return keep


def validation_metrics(rules: Sequence[Mapping | Rule], null_is_invalid: bool = False) -> list[Column]:
    """One count per rule (``c0``, ``c1``, ...), each under the earlier drop rules' mask."""
    rules = [Rule.of(r) for r in rules]
    counts = []
    alive = F.lit(True)
    for i, r in enumerate(rules):
        bad = _violates(r, null_is_invalid)
        counts.append(F.count_if(alive & bad).alias(f"c{i}"))
        if r.action == "drop":
            alive = alive & ~bad
    return counts


def report_rows(metrics: Mapping, rules: Sequence[Mapping | Rule], transformation_name: str) -> list[dict]:
    """Report rows from the per-rule counts of ``validation_metrics``."""
    rules = [Rule.of(r) for r in rules]
    return [
        {"transformation_name": transformation_name, "rule": r.predicate,
         "invalid_count": int(metrics.get(f"c{i}") or 0), "action": r.action}
        for i, r in enumerate(rules)
    ]


def validation_report(
    df: DataFrame,
    rules: Sequence[Mapping | Rule],
    transformation_name: str,
    null_is_invalid: bool = False,
) -> DataFrame:
    """One row per rule: (transformation_name, rule, invalid_count, action).

    A row violates a rule when the predicate is FALSE; a NULL outcome is
    not a violation (unless ``null_is_invalid``). Computed in one pass.
    """
    rules = [Rule.of(r) for r in rules]
    if not rules:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    one_row = df.agg(*validation_metrics(rules, null_is_invalid))
    entries = [
        F.struct(
            F.lit(transformation_name).alias("transformation_name"),
            F.lit(r.predicate).alias("rule"),
            F.col(f"c{i}").cast("bigint").alias("invalid_count"),
            F.lit(r.action).alias("action"),
        )
        for i, r in enumerate(rules)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def apply_drop_rules(df: DataFrame, rules: Sequence[Mapping | Rule], null_is_invalid: bool = False) -> DataFrame:
    """Remove the rows that violate any drop rule."""
    rules = [Rule.of(r) for r in rules]
    if not any(r.action == "drop" for r in rules):
        return df
    return df.where(survivors_mask(rules, null_is_invalid))


def raise_on_failures(report_rows: Sequence) -> None:
    """Raise naming each fail rule with a non-zero count."""
    bad = [r for r in report_rows if r["action"] == "fail" and (r["invalid_count"] or 0) > 0]
    if bad:
        detail = "; ".join(f"rule {r['rule']!r} found {r['invalid_count']} invalid rows" for r in bad)
        raise ValidationFailed(f"validation failed: {detail}")
