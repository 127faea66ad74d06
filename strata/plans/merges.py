"""Merging a later policy batch into an earlier one, by strategy.

The earlier batch ``t`` (rows extracted before a cut-off) is the curated
table; the later batch ``s`` is merged into it on (PolicyID, CustomerID).
Both are first reduced to one row per key by the policy version order.
Each job publishes the merged table and returns it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import merge as merging
from strata.operators.dedupe import keep_first, latest
from strata.plans.harmonize import POLICY_VERSION_ORDER
from strata.session import configure, fresh_folder, read_table
from strata.sinks.lake import Lake

MERGE_KEYS = ("PolicyID", "CustomerID")
# Batches of the policy feed split at this arrival time.
BATCH_CUTOFF = "2024-04-01 00:00:00"
TARGET = "curated.policies"


def one_per_key(df: DataFrame, keys=MERGE_KEYS) -> DataFrame:
    """One row per key (NULL a value of its own) by the policy version order."""
    order = [latest(c) for c in POLICY_VERSION_ORDER if c not in keys]
    return keep_first(df, list(keys), order)


def split_batches(policies: DataFrame, cutoff: str = BATCH_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(earlier, later) batches by extracted_at, each one row per key."""
    at = F.to_timestamp(F.lit(cutoff))
    return one_per_key(policies.where(F.col("extracted_at") < at)), one_per_key(policies.where(F.col("extracted_at") >= at))


def merge_into(lake: Lake, target: str, s: DataFrame, keys, strategy: str) -> DataFrame:
    """Merge ``s`` into ``target`` by strategy and publish; a missing target is empty."""
    if strategy in ("insert_update", "update_only"):
        merging.reject_duplicate_keys(s, keys)
    t = lake.read_or_none(target)
    if strategy == "insert_only" and t is not None:
        lake.append(merging.new_rows(t, s, keys), target)
    else:
        lake.publish(merging.merge(t, s, keys, strategy), target)
    return lake.read(target)


def _merge_job(spark: SparkSession, folder: str, strategy: str) -> DataFrame:
    configure(spark)
    lake = Lake(spark, fresh_folder(spark, f"merge-{strategy}"))
    t, s = split_batches(read_table(spark, folder, "policies"))
    lake.publish(t, TARGET)
    return merge_into(lake, TARGET, s, list(MERGE_KEYS), strategy)


def merge_upsert_policies(spark: SparkSession, folder: str) -> DataFrame:
    """insert_update of the later batch into the earlier one."""
    return _merge_job(spark, folder, "insert_update")


def merge_insert_only_policies(spark: SparkSession, folder: str) -> DataFrame:
    """insert_only of the later batch: only unmatched rows are added."""
    return _merge_job(spark, folder, "insert_only")


def merge_update_only_policies(spark: SparkSession, folder: str) -> DataFrame:
    """update_only of the later batch: matched rows take its values."""
    return _merge_job(spark, folder, "update_only")


def merge_full_refresh_policies(spark: SparkSession, folder: str) -> DataFrame:
    """full_refresh: the later batch replaces the table."""
    return _merge_job(spark, folder, "full_refresh")


_BATCHES = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY PolicyID, CustomerID, extracted_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
             ORDER BY last_updated_date DESC NULLS LAST, extracted_at DESC NULLS LAST, PremiumAmount DESC NULLS LAST,
                      Status DESC NULLS LAST, PolicyHolder DESC NULLS LAST, PolicyDate DESC NULLS LAST) AS rn
           FROM policies),
t AS (SELECT * EXCLUDE (rn) FROM r WHERE rn = 1 AND extracted_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
s AS (SELECT * EXCLUDE (rn) FROM r WHERE rn = 1 AND extracted_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00')
"""

MERGE_UPSERT_POLICIES_SQL = _BATCHES + """
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.PolicyID = t.PolicyID AND s.CustomerID = t.CustomerID)
UNION ALL SELECT * FROM s
"""

MERGE_INSERT_ONLY_POLICIES_SQL = _BATCHES + """
SELECT * FROM t
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE s.PolicyID = t.PolicyID AND s.CustomerID = t.CustomerID)
"""

MERGE_UPDATE_ONLY_POLICIES_SQL = _BATCHES + """
SELECT COALESCE(s.PolicyID, t.PolicyID) AS PolicyID, CASE WHEN s.PolicyID IS NULL THEN t.CustomerID ELSE s.CustomerID END AS CustomerID,
       CASE WHEN s.PolicyID IS NULL THEN t.PolicyHolder ELSE s.PolicyHolder END AS PolicyHolder,
       CASE WHEN s.PolicyID IS NULL THEN t.PolicyDate ELSE s.PolicyDate END AS PolicyDate,
       CASE WHEN s.PolicyID IS NULL THEN t.Status ELSE s.Status END AS Status,
       CASE WHEN s.PolicyID IS NULL THEN t.PremiumAmount ELSE s.PremiumAmount END AS PremiumAmount,
       CASE WHEN s.PolicyID IS NULL THEN t.last_updated_date ELSE s.last_updated_date END AS last_updated_date,
       CASE WHEN s.PolicyID IS NULL THEN t.extracted_at ELSE s.extracted_at END AS extracted_at
FROM t LEFT JOIN s ON s.PolicyID = t.PolicyID AND s.CustomerID = t.CustomerID
"""

MERGE_FULL_REFRESH_POLICIES_SQL = _BATCHES + "SELECT * FROM s"
