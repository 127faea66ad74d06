"""Bringing batches of claims into the tables that readers use."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import merge as merging
from strata.operators.dedupe import keep_first, latest
from strata.operators.expectations import expectation_terms
from strata.operators.partitions import merge_partitions
from strata.plans.config import find_spec
from strata.session import checkpoint_root, configure, fresh_folder, read_table
from strata.sinks.audit import Audit
from strata.sinks.lake import Lake

#: Of several rows of a claim the first in this order counts; larger values come first, NULL last.
CLAIM_ORDER = ("reported_at", "claim_amount", "claim_date", "policy_id", "claim_status", "description")
# Reports from here on are the batch that is merged into the older ones.
BATCH_FROM = "2024-06-01 00:00:00"
BY_MONTH, CHECKED, HELD_BACK = "curated.claims_by_month", "curated.claims_checked", "quarantine.claims_held_back"

CHECKS = {
    "expectations": [{
        "name": "claims_batch",
        "rules": [
            {"column": "claim_amount", "max": 100000, "severity": "critical"},
            {"column": "claim_amount", "min": 0, "severity": "warning"},
        ],
    }]
}


def one_per_claim(claims: DataFrame) -> DataFrame:
    return keep_first(claims, ["claim_id"], [latest(c) for c in CLAIM_ORDER])


def merge_claims_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new and revised claims into a table partitioned by month; per month its claims and whether it was rewritten."""
    configure(spark)
    lake = Lake(spark, fresh_folder(spark, "claims-by-month"))
    claims = read_table(spark, folder, "claims").withColumn("claim_month", F.trunc("claim_date", "month"))
    new = F.col("reported_at") >= F.lit(BATCH_FROM).cast("timestamp")
    lake.publish(one_per_claim(claims.where(~new)), BY_MONTH, ["claim_month"])
    checkpoint_root(spark)
    touched = merge_partitions(lake, BY_MONTH, one_per_claim(claims.where(new)).checkpoint(), ["claim_id"])
    # one row per month
    months = spark.createDataFrame(touched, "month date").withColumn("touched", F.lit(True))
    found = lake.read(BY_MONTH).groupBy("claim_month").agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("claimed_amount"))
    marked = found.join(F.broadcast(months), F.col("claim_month").eqNullSafe(F.col("month")), "left")
    return marked.select("claim_month", "claims", "claimed_amount", F.coalesce("touched", F.lit(False)).alias("rewritten"))


def _all_hold(rules: Sequence[Mapping], severity: str) -> Column:
    """Whether every expectation of a severity holds, from the column ``checks`` with one result per rule."""
    return reduce(and_, [F.col("checks")[i]["success"] for i, r in enumerate(rules) if r["severity"] == severity], F.lit(True))


def publish_batches(
    lake: Lake, rows: DataFrame, batch: str, suite: Mapping, key: str, order: Sequence[Column], target: str, held_back: str
) -> DataFrame:
    """Check every batch and publish those that meet the critical expectations; one report row per batch.

    Column ``batch`` tells batches apart and orders them. An accepted batch is
    merged into ``target`` on ``key``, later batches last, and any other goes
    to ``held_back`` whole. All batches are handled in one pass with the result
    of one run each. The report has the batch, its ``row_count``, one entry of
    ``checks`` per rule, ``warned``, ``published`` and ``table_rows``, the
    rows of the target after that batch. Each rule needs exactly one
    expectation and a ``severity``, ``critical`` or ``warning``.
    """
    rules = suite["rules"]
    terms = [expectation_terms(rows, r)[0] for r in rules]
    checked = rows.groupBy(batch).agg(F.count("*").alias("row_count"), F.array(*terms).alias("checks"))
    checked = checked.withColumn("warned", ~_all_hold(rules, "warning")).withColumn("published", _all_hold(rules, "critical"))
    checkpoint_root(lake.spark)
    checked = checked.checkpoint()
    actions = F.array(*[F.lit("fail" if r["severity"] == "critical" else "warn") for r in rules])
    log = checked.select(batch, F.explode(F.arrays_zip("checks", actions.alias("action"))).alias("x"))
    Audit(lake).append_frame("transformation_validations", log.select(
        F.concat_ws(" ", F.lit(suite["name"]), F.col(batch).cast("string")).alias("transformation_name"),
        F.concat_ws(" ", "x.checks.column", "x.checks.expectation").alias("rule"),
        F.col("x.checks.invalid_count").alias("invalid_count"), "x.action", F.current_timestamp().alias("run_time"),
    ))

    verdicts = checked.select(F.col(batch).alias("__batch"), "published")
    judged = rows.join(verdicts, F.col(batch).eqNullSafe(F.col("__batch"))).drop("__batch")
    accepted = judged.where("published").drop("published")
    lake.append(judged.where("not published").drop("published"), held_back)
    before = lake.read_or_none(target)
    first = accepted.groupBy(key).agg(F.min(batch).alias(batch))
    if before is not None:
        first = first.join(before.select(key), key, "left_anti")
    added = first.groupBy(batch).agg(F.count("*").alias("__added")).withColumnRenamed(batch, "__batch")
    known = 0 if before is None else before.count()
    # one row per batch
    so_far = F.sum(F.coalesce("__added", F.lit(0))).over(Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, 0))
    report = checked.join(added, F.col(batch).eqNullSafe(F.col("__batch")), "left").withColumn("table_rows", so_far + known)
    report = report.drop("__batch", "__added").checkpoint()
    newest = keep_first(accepted, [key], [latest(batch), *order])
    lake.publish(merging.merge(before, newest, [key]), target)
    return report


def publish_checked_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each day's claims only if no amount is above the allowed maximum; one row per day."""
    configure(spark)
    lake = Lake(spark, fresh_folder(spark, "checked-claims"))
    claims = read_table(spark, folder, "claims").withColumn("batch_day", F.to_date("reported_at"))
    order = [latest(c) for c in CLAIM_ORDER]
    suite = find_spec(CHECKS, "expectations", "claims_batch")
    report = publish_batches(lake, claims, "batch_day", suite, "claim_id", order, CHECKED, HELD_BACK)
    highest, lowest = (F.col("checks")[i]["observed"] for i in range(2))
    return report.select(
        "batch_day", "row_count", lowest.alias("lowest_amount"), highest.alias("highest_amount"), "warned", "published",
        F.col("table_rows").alias("table_claims"),
    )


MERGE_CLAIMS_BY_MONTH_SQL = """
WITH r AS (SELECT *, date_trunc('month', claim_date)::DATE AS claim_month, reported_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AS new FROM claims),
d AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY claim_id, new ORDER BY reported_at DESC NULLS LAST,
        claim_amount DESC NULLS LAST, claim_date DESC NULLS LAST) = 1),
replaced AS (SELECT * FROM d WHERE NOT new AND claim_id IN (SELECT claim_id FROM d WHERE new)),
touched AS (SELECT claim_month FROM d WHERE new UNION SELECT claim_month FROM replaced)
SELECT claim_month, COUNT(*) AS claims, SUM(claim_amount) AS claimed_amount,
       EXISTS (SELECT 1 FROM touched t WHERE t.claim_month IS NOT DISTINCT FROM m.claim_month) AS rewritten
FROM (SELECT * FROM d WHERE new OR claim_id NOT IN (SELECT claim_id FROM replaced)) m GROUP BY claim_month
"""

PUBLISH_CHECKED_CLAIMS_SQL = """
WITH b AS (SELECT CAST(reported_at AS DATE) AS batch_day, COUNT(*) AS row_count, MIN(claim_amount) AS lowest_amount,
                  MAX(claim_amount) AS highest_amount FROM claims GROUP BY 1),
p AS (SELECT *, NOT COALESCE(lowest_amount >= 0, FALSE) AS warned, COALESCE(highest_amount <= 100000, FALSE) AS published FROM b),
f AS (SELECT claim_id, MIN(batch_day) AS first_day FROM claims JOIN p ON batch_day = CAST(reported_at AS DATE) WHERE published GROUP BY 1)
SELECT *, (SELECT COUNT(*) FROM f WHERE first_day <= batch_day) AS table_claims FROM p
"""
