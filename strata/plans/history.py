"""The history of policies: every version with its span of validity, and what follows from it.

``update_policy_history`` reads the rows that arrived since the last run
and recomputes the spans of the policies they name; all other policies
keep their rows as they are. A late version ends the span of the version
before it and starts its own, so it makes no difference in how many runs
the feed is read.

Claims find the version that was valid at the loss, and the monthly
portfolio counts policies and premium, both from this table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedupe import keep_first, latest
from strata.operators.ordered import carried_forward
from strata.plans import harmonize as hz
from strata.plans.transform import incremental_slice
from strata.session import configure, fresh_folder, read_table
from strata.sinks.audit import Audit
from strata.sinks.lake import Lake

POLICY_HISTORY = {
    "name": "policy_history",
    "source_table": "raw.policies",
    "target_table": "curated.policy_history",
    "incremental": {"column": "extracted_at", "checkpoint_table": "system.policy_history_marks"},
}

VALUES = {
    "PolicyID": "policy_id", "CustomerID": "customer_id", "PolicyHolder": "policy_holder",
    "PolicyDate": "policy_date", "Status": "status", "PremiumAmount": "premium_amount", "last_updated_date": "valid_from",
}
#: Which row counts of those with the same policy and change time: the latest arrival, then the largest values.
VERSION_ORDER = ("extracted_at", "PremiumAmount", "Status", "CustomerID", "PolicyDate", "PolicyHolder")


def versions(policies: DataFrame) -> DataFrame:
    """One row per policy and change time; rows without a change time are left out."""
    dated = policies.where(F.col("last_updated_date").isNotNull())
    best = keep_first(dated, ["PolicyID", "last_updated_date"], [latest(c) for c in VERSION_ORDER])
    return best.select(*[F.col(old).alias(new) for old, new in VALUES.items()])


def with_spans(rows: DataFrame) -> DataFrame:
    """Versions with the time until which they were valid, NULL on the last of each policy."""
    following = F.lead("valid_from").over(Window.partitionBy("policy_id").orderBy("valid_from"))
    spans = rows.withColumn("valid_to", following)
    return spans.withColumn("is_current", F.col("valid_to").isNull())


def merged_history(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The history after new versions: their policies' spans are computed anew, the others' rows are kept.

    A new version replaces one with the same policy and change time.
    """
    if current is None:
        return with_spans(batch)
    touched = batch.select("policy_id").distinct()
    kept = current.join(touched, "policy_id", "left_anti").select(*current.columns)
    old = current.join(touched, "policy_id", "left_semi").join(batch.select("policy_id", "valid_from"), ["policy_id", "valid_from"], "left_anti")
    return kept.unionByName(with_spans(old.select(*batch.columns).unionByName(batch)))


def update_policy_history(
    lake: Lake, policies: DataFrame | None = None, spec: Mapping = POLICY_HISTORY, run_time: dt.datetime | None = None
) -> DataFrame:
    """Bring the history table up to date with the rows above the stored mark, and return it.

    The table is written before the mark, so a run that stops in between is
    repeated by the next one and changes nothing twice. The mark lies in the
    table that the spec names.
    """
    audit, name, inc = Audit(lake), spec["name"], spec["incremental"]
    source = policies if policies is not None else lake.read(spec["source_table"])
    arrived = incremental_slice(source, inc["column"], audit.mark(name, inc.get("checkpoint_table")))
    upper = arrived.agg(F.max(inc["column"])).first()[0]
    target = spec["target_table"]
    if upper is not None or not lake.exists(target):
        batch = versions(arrived.where(F.col(inc["column"]) <= F.lit(upper)) if upper is not None else arrived)
        lake.publish(merged_history(lake.read_or_none(target), batch), target)
    if upper is not None:
        audit.log_mark(name, upper, run_time, inc.get("checkpoint_table"))
        audit.log_lineage(name, spec["source_table"], target, run_time=run_time)
    return lake.read(target)


#: The feed is loaded in two runs: what arrived before this moment, then the rest.
SECOND_RUN_FROM = "2024-04-01 00:00:00"


def policy_history(spark: SparkSession, folder: str) -> DataFrame:
    """The policy history after two runs, the second with the rows that arrived from April 2024 on."""
    configure(spark)
    lake = Lake(spark, fresh_folder(spark, "policy-history"))
    policies = read_table(spark, folder, "policies")
    update_policy_history(lake, policies.where(F.col("extracted_at") < F.lit(SECOND_RUN_FROM).cast("timestamp")))
    return update_policy_history(lake, policies)


POLICY_HISTORY_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY PolicyID, last_updated_date ORDER BY extracted_at DESC NULLS LAST,
             PremiumAmount DESC NULLS LAST, Status DESC NULLS LAST, CustomerID DESC NULLS LAST, PolicyDate DESC NULLS LAST,
             PolicyHolder DESC NULLS LAST) AS rn
           FROM policies WHERE last_updated_date IS NOT NULL),
h AS (SELECT *, lead(last_updated_date) OVER (PARTITION BY PolicyID ORDER BY last_updated_date) AS valid_to FROM v WHERE rn = 1)
SELECT PolicyID AS policy_id, CustomerID AS customer_id, PolicyHolder AS policy_holder, PolicyDate AS policy_date,
       Status AS status, PremiumAmount AS premium_amount, last_updated_date AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM h
"""


# ------------------------------------------------------------ cover at loss


def cover_at_loss(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Every claim with the policy version valid on its claim date, and whether that was active.

    Versions and claims are put into one order of policy and day, in which
    the last version before a claim is carried forward to it. So a policy
    with very many claims is neither multiplied by its versions nor sorted
    in one task.
    """
    version = F.struct("policy_id", "valid_from", "status", "premium_amount")
    events = history.select("policy_id", F.to_date("valid_from").alias("day"), F.lit(0).alias("side"), "valid_from", version.alias("version"))
    claim = F.struct("claim_id", "policy_id", "claim_date", "claim_amount")
    losses = claims.select("policy_id", F.col("claim_date").alias("day"), F.lit(1).alias("side"), claim.alias("claim"))
    both = events.unionByName(losses, allowMissingColumns=True)
    found = carried_forward(both, ["policy_id", "day", "side", "valid_from"], "version").where("claim IS NOT NULL")
    valid = (F.col("version.policy_id") == F.col("claim.policy_id")) & F.col("claim.claim_date").isNotNull()
    status = F.lower(F.trim("version.status"))
    rows = found.select(
        "claim.*",
        F.when(valid, F.col("version.valid_from")).alias("version_from"),
        F.when(valid, status).alias("status_at_loss"),
        F.when(valid, F.col("version.premium_amount")).alias("premium_at_loss"),
    )
    return rows.withColumn("covered", F.col("status_at_loss") == "active")


def claims_cover_at_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonized claims with the policy version that was valid on their claim date."""
    claims = hz.claims_frame(spark, read_table(spark, folder, "claims"))
    return cover_at_loss(claims, policy_history(spark, folder))


CLAIMS_COVER_AT_LOSS_SQL = f"""
WITH h AS ({POLICY_HISTORY_SQL}), c AS ({hz.CLAIMS_CLEANED_SQL}),
m AS (SELECT c.claim_id, h.*, row_number() OVER (PARTITION BY c.claim_id ORDER BY h.valid_from DESC) AS rn
      FROM c JOIN h ON h.policy_id = c.policy_id AND CAST(h.valid_from AS DATE) <= c.claim_date)
SELECT c.claim_id, c.policy_id, c.claim_date, c.claim_amount, m.valid_from AS version_from,
       lower(trim(m.status, ' ')) AS status_at_loss, m.premium_amount AS premium_at_loss,
       lower(trim(m.status, ' ')) = 'active' AS covered
FROM c LEFT JOIN m ON m.claim_id = c.claim_id AND m.rn = 1
"""


# ------------------------------------------------------- monthly portfolio


def portfolio_movement(history: DataFrame) -> DataFrame:
    """Policies active at the start and end of each month with changes, those gained and lost, and the closing premium.

    A version matters only if it is the valid one at the end of some month,
    from its first to its last such month. Versions are added up by that
    span, so a policy has no row per month, and a month's premium is the sum
    over the few spans that it lies in.
    """
    month = F.trunc("valid_from", "month")
    until = F.trunc("valid_to", "month")
    active = F.coalesce(F.lower(F.trim("status")) == "active", F.lit(False))
    months = history.select(month.alias("month")).distinct()
    lasting = history.where(until.isNull() | (until > month)).select("policy_id", "valid_from", "premium_amount", month.alias("first"), until.alias("until"), active.alias("active"))
    before = F.coalesce(F.lag("active").over(Window.partitionBy("policy_id").orderBy("valid_from")), F.lit(False))
    changes = (
        lasting.withColumn("before", before)
        .groupBy(F.col("first").alias("month"))
        .agg(F.count_if(F.expr("active AND NOT before")).alias("gained"), F.count_if(F.expr("before AND NOT active")).alias("lost"))
    )
    spans = lasting.where("active").groupBy("first", "until").agg(F.sum("premium_amount").alias("premium"))
    inside = (F.col("first") <= F.col("month")) & (F.col("until").isNull() | (F.col("until") > F.col("month")))
    # both sides have rows for calendar months only
    premium = months.join(F.broadcast(spans), inside).groupBy("month").agg(F.sum("premium").alias("closing_premium"))
    rows = months.join(changes, "month", "left").join(premium, "month", "left").na.fill(0, ["gained", "lost"])
    moved = F.col("gained") - F.col("lost")
    closing = F.sum(moved).over(Window.orderBy("month"))
    return rows.select("month", (closing - moved).alias("opening"), "gained", "lost", closing.alias("closing"), "closing_premium")


def portfolio_movement_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The active policy portfolio month by month."""
    return portfolio_movement(policy_history(spark, folder))


PORTFOLIO_MOVEMENT_MONTHLY_SQL = f"""
WITH h AS ({POLICY_HISTORY_SQL}),
m AS (SELECT DISTINCT date_trunc('month', valid_from) AS start FROM h),
a AS (SELECT * FROM h WHERE lower(trim(status, ' ')) = 'active'),
o AS (SELECT m.start, a.policy_id FROM m JOIN a ON a.valid_from < m.start AND (a.valid_to IS NULL OR a.valid_to >= m.start)),
c AS (SELECT m.start, a.policy_id, a.premium_amount FROM m
      JOIN a ON a.valid_from < m.start + INTERVAL 1 MONTH AND (a.valid_to IS NULL OR a.valid_to >= m.start + INTERVAL 1 MONTH)),
b AS (SELECT COALESCE(o.start, c.start) AS start, o.policy_id AS op, c.policy_id AS cp, c.premium_amount
      FROM o FULL JOIN c ON c.start = o.start AND c.policy_id = o.policy_id)
SELECT CAST(m.start AS DATE) AS month, COUNT(op) AS opening, COUNT(*) FILTER (op IS NULL AND cp IS NOT NULL) AS gained,
       COUNT(*) FILTER (cp IS NULL AND op IS NOT NULL) AS lost, COUNT(cp) AS closing, SUM(premium_amount) AS closing_premium
FROM m LEFT JOIN b ON b.start = m.start GROUP BY m.start
"""
