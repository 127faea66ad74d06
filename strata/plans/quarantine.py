"""Checking every row of a feed and setting rejected rows aside with their reasons."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.session import configure, fresh_folder, read_table
from strata.sinks.audit import Audit
from strata.sinks.lake import Lake

#: The rule of each checked column. A rule that is NULL for a row is not broken.
FEED_RULES = {
    "policies": {"PremiumAmount": "PremiumAmount >= 0", "CustomerID": "CustomerID IS NOT NULL"},
    "customers": {"Email": "contains(Email, '@')", "CustomerName": "trim(CustomerName) <> ''"},
    "claims": {"claim_amount": "claim_amount >= 0", "policy_id": "policy_id IS NOT NULL"},
    "payments": {"amount": "amount > 0"},
}
REASONS = "failed_columns"


def failed_columns(rules: Mapping[str, str]) -> Column:
    """The columns whose rule a row breaks, in ascending order."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(F.expr(rules[c]), F.lit(True)), F.lit(c)) for c in sorted(rules)]))


def split_feed(lake: Lake, feed: str, rows: DataFrame, rules: Mapping[str, str], run_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish the accepted rows as ``accepted.<feed>`` and the rejected ones, with their reasons, as ``quarantine.<feed>``.

    The rules are evaluated once per row, in one write that feeds both
    tables and counts what each rule found for the log. All columns stay as
    they are; a feed that has a column of the reasons' name is refused.
    """
    if REASONS in rows.columns:
        raise ValueError(f"{feed} has a column {REASONS!r} of its own")
    found = Observation(f"rules_{feed}")
    counts = [F.count_if(F.array_contains(REASONS, c)).alias(c) for c in rules]
    checked = rows.withColumn(REASONS, failed_columns(rules)).observe(found, *counts)
    accepted, rejected = f"accepted.{feed}", f"quarantine.{feed}"
    lake.publish_split(checked, F.size(REASONS) == 0, (accepted, rejected))
    report = [{"transformation_name": f"quarantine_{feed}", "rule": rule, "invalid_count": found.get[c], "action": "drop"} for c, rule in rules.items()]
    Audit(lake).log_validations(report, run_time)
    return lake.read(accepted).drop(REASONS), lake.read(rejected)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected rows of all business feeds: feed, first column as text, and the columns whose rule they break."""
    configure(spark)
    lake, parts = Lake(spark, fresh_folder(spark, "quarantine")), []
    for feed, rules in FEED_RULES.items():
        _, rejected = split_feed(lake, feed, read_table(spark, folder, feed), rules)
        parts.append(rejected.select(F.lit(feed).alias("source_table"), F.col(rejected.columns[0]).cast("string").alias("record_id"), REASONS))
    return reduce(DataFrame.union, parts)


QUARANTINE_REJECTED_ROWS_SQL = """
SELECT source_table, record_id, failed_columns FROM (
  SELECT 'policies' AS source_table, CAST(PolicyID AS VARCHAR) AS record_id,
         list_filter([CASE WHEN CustomerID IS NULL THEN 'CustomerID' END, CASE WHEN PremiumAmount < 0 THEN 'PremiumAmount' END],
                     lambda x: x IS NOT NULL) AS failed_columns FROM policies
  UNION ALL SELECT 'customers', CAST(CustomerID AS VARCHAR),
         list_filter([CASE WHEN trim(CustomerName, ' ') = '' THEN 'CustomerName' END, CASE WHEN NOT contains(Email, '@') THEN 'Email' END],
                     lambda x: x IS NOT NULL) FROM customers
  UNION ALL SELECT 'claims', CAST(claim_id AS VARCHAR),
         list_filter([CASE WHEN claim_amount < 0 THEN 'claim_amount' END, CASE WHEN policy_id IS NULL THEN 'policy_id' END],
                     lambda x: x IS NOT NULL) FROM claims
  UNION ALL SELECT 'payments', payment_ref, list_filter([CASE WHEN NOT amount > 0 THEN 'amount' END], lambda x: x IS NOT NULL) FROM payments)
WHERE len(failed_columns) > 0
"""
