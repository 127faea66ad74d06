"""Cross-feed analyses of policies, claims, customers and payments.

Joins are planned so that skewed keys do not load one task: the many
side is aggregated per key before it meets the other side (claims per
policy, policies per customer), and adaptive execution splits any
remaining skewed join partition or broadcasts a side measured small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_instant
from strata.operators.dedupe import keep_first, latest
from strata.operators.ordered import previous_in_order
from strata.plans import harmonize as hz
from strata.session import configure, read_table

CLAIM_COLUMNS = ("claim_id", "policy_id", "claim_amount", "claim_date", "claim_status", "description", "reported_at")


def _load(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, folder, n) for n in names]


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims whose policy_id is NULL or names no policy (any version)."""
    known = policies.select(F.col("PolicyID").alias("policy_id")).distinct()
    return claims.join(known, "policy_id", "left_anti").select(*CLAIM_COLUMNS)


CLAIMS_WITHOUT_POLICY_SQL = """
SELECT * FROM claims c WHERE c.policy_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM policies p WHERE p.PolicyID = c.policy_id)
"""


def claims_without_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Claims pointing to no known policy, NULL policy included."""
    claims, policies = _load(spark, folder, "claims", "policies")
    return orphan_claims(claims, policies)


def claimed_policies(current: DataFrame, claims: DataFrame) -> DataFrame:
    """Current policies with at least one claim, once each (a semi join)."""
    return current.join(claims.select(F.col("policy_id").alias("PolicyID")), "PolicyID", "left_semi").select(
        F.col("PolicyID").alias("policy_id"),
        F.col("CustomerID").alias("customer_id"),
        F.col("PolicyHolder").alias("policy_holder"),
        F.col("Status").alias("status"),
    )


POLICIES_WITH_CLAIMS_SQL = f"""
SELECT PolicyID AS policy_id, CustomerID AS customer_id, PolicyHolder AS policy_holder, Status AS status
FROM ({hz.CURRENT_POLICIES_SQL}) p WHERE EXISTS (SELECT 1 FROM claims c WHERE c.policy_id = p.PolicyID)
"""


def policies_with_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Current policies that have a claim."""
    policies, claims = _load(spark, folder, "policies", "claims")
    return claimed_policies(hz.current_policies(policies), claims)


def policy_id_reconciliation(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Every non-NULL policy id of either feed with its row count on each side.

    Each side is counted per id first (partial aggregation), then the two
    count tables are full-outer joined on the id.
    """
    p = policies.groupBy(F.col("PolicyID").alias("policy_id")).agg(F.count(F.lit(1)).alias("policy_rows"))
    c = (
        claims.where(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).alias("claim_rows"))
    )
    return p.join(c, "policy_id", "full_outer").select(
        "policy_id",
        F.coalesce("policy_rows", F.lit(0)).cast("bigint").alias("policy_rows"),
        F.coalesce("claim_rows", F.lit(0)).cast("bigint").alias("claim_rows"),
    )


CLAIMS_POLICY_RECONCILIATION_SQL = """
SELECT COALESCE(p.policy_id, c.policy_id) AS policy_id, COALESCE(p.n, 0) AS policy_rows, COALESCE(c.n, 0) AS claim_rows
FROM (SELECT PolicyID AS policy_id, COUNT(*) AS n FROM policies GROUP BY 1) p
FULL OUTER JOIN (SELECT policy_id, COUNT(*) AS n FROM claims WHERE policy_id IS NOT NULL GROUP BY 1) c
  ON p.policy_id = c.policy_id
"""


def claims_policy_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Policy ids of both feeds with row counts per side."""
    policies, claims = _load(spark, folder, "policies", "claims")
    return policy_id_reconciliation(policies, claims)


def claims_predating_policy(claims_clean: DataFrame, current: DataFrame) -> DataFrame:
    """Cleaned claims dated before their current policy's start date."""
    pol = current.select(F.col("PolicyID").alias("policy_id"), F.col("PolicyDate").alias("policy_date"))
    return (
        claims_clean.select("claim_id", "policy_id", "claim_date")
        .join(pol, "policy_id")
        .where(F.col("claim_date") < F.col("policy_date"))
        .select("claim_id", "policy_id", "claim_date", "policy_date")
    )


_CLEAN_CTES = f"""
WITH cur AS ({hz.CURRENT_POLICIES_SQL}),
     cust AS ({hz.CUSTOMERS_CLEANED_SQL}),
     clm AS ({hz.CLAIMS_CLEANED_SQL})
"""

CLAIMS_BEFORE_POLICY_START_SQL = _CLEAN_CTES + """
SELECT c.claim_id, c.policy_id, c.claim_date, p.PolicyDate AS policy_date
FROM clm c JOIN cur p ON p.PolicyID = c.policy_id WHERE c.claim_date < p.PolicyDate
"""


def claims_before_policy_start(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned claims dated before their policy started."""
    claims, policies = _load(spark, folder, "claims", "policies")
    return claims_predating_policy(hz.claims_frame(spark, claims), hz.current_policies(policies))


def enrich_claims(claims_clean: DataFrame, current: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Each cleaned claim with its current policy and that policy's customer.

    Left joins keep claims that match neither. Policies are unique per id
    and customers per id, so each join keeps one row per claim.
    """
    pol = current.select(
        F.col("PolicyID").alias("policy_id"),
        F.trim("PolicyHolder").alias("policy_holder"),
        F.trim("Status").alias("policy_status"),
        F.col("CustomerID").alias("customer_id"),
    )
    cust = customers_clean.select("customer_id", "customer_name", "customer_segment")
    return (
        claims_clean.select("claim_id", "policy_id", "claim_amount", "claim_date")
        .join(pol, "policy_id", "left")
        .join(cust, "customer_id", "left")
        .select(
            "claim_id", "policy_id", "claim_amount", "claim_date", "policy_holder", "policy_status",
            "customer_id", "customer_name", "customer_segment",
        )
    )


CLAIMS_ENRICHED_SQL = _CLEAN_CTES + """
SELECT c.claim_id, c.policy_id, c.claim_amount, c.claim_date, trim(p.PolicyHolder, ' ') AS policy_holder,
       trim(p.Status, ' ') AS policy_status, p.CustomerID AS customer_id, u.customer_name, u.customer_segment
FROM clm c LEFT JOIN cur p ON p.PolicyID = c.policy_id LEFT JOIN cust u ON u.customer_id = p.CustomerID
"""


def claims_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned claims with their current policy and customer attached."""
    claims, policies, customers = _load(spark, folder, "claims", "policies", "customers")
    return enrich_claims(hz.claims_frame(spark, claims), hz.current_policies(policies), hz.customers_frame(spark, customers))


def segment_exposure(customers_clean: DataFrame, current: DataFrame, claims_clean: DataFrame) -> DataFrame:
    """Per customer segment: customers, policies, premium, claims, claimed amount, loss ratio.

    Claims are first reduced to one row per policy and policies to one
    row per customer, so the skewed fleet customer and fleet policies
    are summed map-side before any join.
    """
    claims_per_policy = claims_clean.groupBy(F.col("policy_id").alias("PolicyID")).agg(
        F.count(F.lit(1)).alias("n_claims"), F.sum("claim_amount").alias("claimed")
    )
    per_customer = (
        current.where(F.col("CustomerID").isNotNull())
        .select("PolicyID", "CustomerID", "PremiumAmount")
        .join(claims_per_policy, "PolicyID", "left")
        .groupBy(F.col("CustomerID").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("policies"),
            F.sum("PremiumAmount").alias("premium"),
            F.sum(F.coalesce("n_claims", F.lit(0))).alias("claims"),
            F.sum("claimed").alias("claim_amount"),
        )
    )
    seg = (
        customers_clean.select("customer_id", "customer_segment")
        .join(per_customer, "customer_id", "left")
        .groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("policies"), F.lit(0)).cast("bigint").alias("policies"),
            F.sum("premium").alias("premium"),
            F.coalesce(F.sum("claims"), F.lit(0)).cast("bigint").alias("claims"),
            F.sum("claim_amount").alias("claim_amount"),
        )
    )
    ratio = F.when(F.col("premium") != 0, F.col("claim_amount") / F.col("premium"))
    return seg.select("customer_segment", "customers", "policies", "premium", "claims", "claim_amount",
                      ratio.alias("loss_ratio"))


SEGMENT_CLAIMS_EXPOSURE_SQL = _CLEAN_CTES + """
, pol AS (SELECT p.PolicyID, u.customer_segment, p.PremiumAmount FROM cur p JOIN cust u ON u.customer_id = p.CustomerID)
, per_seg_pol AS (SELECT customer_segment, COUNT(*) AS policies, SUM(PremiumAmount) AS premium FROM pol GROUP BY 1)
, per_seg_clm AS (SELECT pol.customer_segment, COUNT(*) AS claims, SUM(c.claim_amount) AS claim_amount
                  FROM clm c JOIN pol ON pol.PolicyID = c.policy_id GROUP BY 1)
, per_seg_cust AS (SELECT customer_segment, COUNT(*) AS customers FROM cust GROUP BY 1)
SELECT s.customer_segment, s.customers, COALESCE(p.policies, 0) AS policies, p.premium,
       COALESCE(c.claims, 0) AS claims, c.claim_amount,
       CASE WHEN p.premium <> 0 THEN c.claim_amount / p.premium END AS loss_ratio
FROM per_seg_cust s LEFT JOIN per_seg_pol p USING (customer_segment) LEFT JOIN per_seg_clm c USING (customer_segment)
"""


def segment_claims_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Premium written and amount claimed per customer segment."""
    customers, policies, claims = _load(spark, folder, "customers", "policies", "claims")
    return segment_exposure(hz.customers_frame(spark, customers), hz.current_policies(policies), hz.claims_frame(spark, claims))


def payment_totals(customers_clean: DataFrame, payments_clean: DataFrame) -> DataFrame:
    """Payments per (customer, currency) plus customers without payments.

    Payments are summed per (customer_id, currency) before the join, so
    the fleet customer's many payments become one row per currency.
    """
    totals = payments_clean.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")
    )
    names = customers_clean.select("customer_id", "customer_name")
    paid = totals.join(names, "customer_id", "left")
    unpaid = names.join(totals.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id", "left_anti")
    unpaid = unpaid.select(
        "customer_id", "customer_name", F.lit(None).cast("string").alias("currency"),
        F.lit(0).cast("bigint").alias("payments"), F.lit(None).cast("double").alias("amount"),
    )
    cols = ["customer_id", "customer_name", "currency", "payments", "amount"]
    return paid.select(*cols).unionByName(unpaid.select(*cols))


CUSTOMER_PAYMENT_TOTALS_SQL = f"""
WITH cust AS ({hz.CUSTOMERS_CLEANED_SQL}),
     pay AS (SELECT customer_id, upper(trim(currency, ' ')) AS currency, amount
             FROM (SELECT *, row_number() OVER (PARTITION BY payment_ref) AS rn FROM payments) WHERE rn = 1),
     tot AS (SELECT customer_id, currency, COUNT(*) AS payments, SUM(amount) AS amount FROM pay GROUP BY 1, 2)
SELECT t.customer_id, c.customer_name, t.currency, t.payments, t.amount
FROM tot t LEFT JOIN cust c ON c.customer_id = t.customer_id
UNION ALL
SELECT c.customer_id, c.customer_name, NULL, 0, NULL FROM cust c
WHERE NOT EXISTS (SELECT 1 FROM tot t WHERE t.customer_id = c.customer_id)
"""


def customer_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer view of harmonized customers and deduplicated payments."""
    customers, payments = _load(spark, folder, "customers", "payments")
    return payment_totals(hz.customers_frame(spark, customers), hz.payments_frame(payments))


def status_changes(policies: DataFrame) -> DataFrame:
    """Each change of a policy's status between consecutive versions.

    A version is one row per (PolicyID, last_updated_date), chosen by the
    policy version order; rows without a change time are left out.
    Statuses compare trimmed and upper-cased, so padding and case variants
    are not changes. Consecutive versions are paired by a range-partitioned
    lag, so a policy with very many versions does not load one task.
    """
    order = [latest(c) for c in hz.POLICY_VERSION_ORDER if c != "last_updated_date"]
    versions = keep_first(policies.where(F.col("last_updated_date").isNotNull()), ["PolicyID", "last_updated_date"], order)
    versions = versions.select("PolicyID", "last_updated_date", F.upper(F.trim("Status")).alias("status"))
    paired = previous_in_order(versions, ["PolicyID", "last_updated_date"], ["PolicyID", "status"])
    return paired.where(
        (F.col("prev_PolicyID") == F.col("PolicyID")) & ~F.col("prev_status").eqNullSafe(F.col("status"))
    ).select(
        F.col("PolicyID").alias("policy_id"),
        F.col("last_updated_date").alias("changed_at"),
        F.col("prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
    )


POLICY_STATUS_CHANGES_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PolicyID, last_updated_date
             ORDER BY extracted_at DESC NULLS LAST, PremiumAmount DESC NULLS LAST, Status DESC NULLS LAST,
                      PolicyHolder DESC NULLS LAST, CustomerID DESC NULLS LAST, PolicyDate DESC NULLS LAST) AS rn
           FROM policies WHERE last_updated_date IS NOT NULL) WHERE rn = 1),
p AS (SELECT PolicyID, last_updated_date, upper(trim(Status, ' ')) AS status,
             lag(upper(trim(Status, ' '))) OVER (PARTITION BY PolicyID ORDER BY last_updated_date) AS prev_status,
             row_number() OVER (PARTITION BY PolicyID ORDER BY last_updated_date) AS pos
      FROM v)
SELECT PolicyID AS policy_id, last_updated_date AS changed_at, prev_status AS from_status, status AS to_status
FROM p WHERE pos > 1 AND prev_status IS DISTINCT FROM status
"""


def policy_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes of every policy across its versions."""
    (policies,) = _load(spark, folder, "policies")
    return status_changes(policies)


def unparsed_payment_times(payments: DataFrame) -> DataFrame:
    """Payments (one per payment_ref) whose paid_at fits no accepted layout, per text shape.

    The shape is the text with every digit replaced by '9', so
    '16/06/2024 2:47pm' and '01/01/2023 9:15am' share a shape. NULL
    paid_at forms its own group. Output: shape, payments, example (the
    smallest text of the shape).
    """
    texts = payments.select("payment_ref", F.col("paid_at").alias("text")).dropDuplicates(["payment_ref"])
    bad = texts.where(parse_instant("text").isNull())
    return bad.groupBy(F.regexp_replace("text", "[0-9]", "9").alias("shape")).agg(
        F.count(F.lit(1)).alias("payments"), F.min("text").alias("example")
    )


PAYMENTS_UNPARSED_TIMES_SQL = f"""
WITH c AS ({hz.PAYMENTS_CLEANED_SQL}),
     t AS (SELECT payment_ref, paid_at AS text FROM (SELECT *, row_number() OVER (PARTITION BY payment_ref) AS rn
                                                   FROM payments) WHERE rn = 1)
SELECT regexp_replace(t.text, '[0-9]', '9', 'g') AS shape, COUNT(*) AS payments, MIN(t.text) AS example
FROM t JOIN c USING (payment_ref) WHERE c.paid_at IS NULL GROUP BY 1
"""


def payments_unparsed_times(spark: SparkSession, folder: str) -> DataFrame:
    """Payment times that no accepted layout reads, grouped by shape."""
    (payments,) = _load(spark, folder, "payments")
    return unparsed_payment_times(payments)


CUSTOMER_TRACKED = ("CustomerName", "Segment", "Email", "SignupDate", "Balance")


def customer_changes(customers: DataFrame) -> DataFrame:
    """Per customer, the attributes that differ from the previous extract version.

    A version is one row per (CustomerID, updated_at) (exact repeats
    collapse; ties keep the larger values). Text compares trimmed of
    spaces, NULL equal to NULL. Output: customer_id, changed_at,
    changed_columns (sorted names), one row per version with a change.
    """
    versions = keep_first(
        customers.where(F.col("updated_at").isNotNull()), ["CustomerID", "updated_at"],
        [latest(c) for c in CUSTOMER_TRACKED],
    )
    norm = versions.select(
        "CustomerID", "updated_at",
        *[(F.trim(c) if c != "Balance" else F.col(c)).alias(c) for c in CUSTOMER_TRACKED],
    )
    paired = previous_in_order(norm, ["CustomerID", "updated_at"], ["CustomerID", *CUSTOMER_TRACKED])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in CUSTOMER_TRACKED
    ]))
    return (
        paired.where(F.col("prev_CustomerID") == F.col("CustomerID"))
        .select(F.col("CustomerID").alias("customer_id"), F.col("updated_at").alias("changed_at"),
                F.array_sort(changed).alias("changed_columns"))
        .where(F.size("changed_columns") > 0)
    )


CUSTOMER_VERSION_CHANGES_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID, updated_at
             ORDER BY CustomerName DESC NULLS LAST, Segment DESC NULLS LAST, Email DESC NULLS LAST,
                      SignupDate DESC NULLS LAST, Balance DESC NULLS LAST) AS rn
           FROM customers WHERE updated_at IS NOT NULL) WHERE rn = 1),
n AS (SELECT CustomerID, updated_at, trim(CustomerName, ' ') AS CustomerName, trim(Segment, ' ') AS Segment,
             trim(Email, ' ') AS Email, trim(SignupDate, ' ') AS SignupDate, Balance FROM v),
p AS (SELECT *, row_number() OVER w AS pos,
             lag(CustomerName) OVER w AS p_name, lag(Segment) OVER w AS p_seg, lag(Email) OVER w AS p_email,
             lag(SignupDate) OVER w AS p_signup, lag(Balance) OVER w AS p_balance
      FROM n WINDOW w AS (PARTITION BY CustomerID ORDER BY updated_at)),
c AS (SELECT CustomerID, updated_at, list_sort(list_filter([
          CASE WHEN Balance IS DISTINCT FROM p_balance THEN 'Balance' END,
          CASE WHEN CustomerName IS DISTINCT FROM p_name THEN 'CustomerName' END,
          CASE WHEN Email IS DISTINCT FROM p_email THEN 'Email' END,
          CASE WHEN Segment IS DISTINCT FROM p_seg THEN 'Segment' END,
          CASE WHEN SignupDate IS DISTINCT FROM p_signup THEN 'SignupDate' END], lambda x: x IS NOT NULL)) AS cols
      FROM p WHERE pos > 1)
SELECT CustomerID AS customer_id, updated_at AS changed_at, cols AS changed_columns FROM c WHERE len(cols) > 0
"""


def customer_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes that changed between consecutive customer extract versions."""
    (customers,) = _load(spark, folder, "customers")
    return customer_changes(customers)


def reporting_lag(claims_clean: DataFrame) -> DataFrame:
    """Days from claim date to report, per claim status (trimmed, upper-cased).

    Over harmonized claims with both dates: claims, mean and largest lag in
    whole UTC days, and how many were reported more than 30 days late.
    """
    lag_days = F.datediff(F.to_date("reported_at"), F.col("claim_date"))
    return (
        claims_clean.where(F.col("claim_date").isNotNull())
        .select(F.upper(F.col("claim_status")).alias("claim_status"), lag_days.alias("lag_days"))
        .groupBy("claim_status")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.round(F.avg("lag_days"), 2).alias("avg_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
            F.count_if(F.col("lag_days") > 30).alias("late_claims"),
        )
    )


CLAIMS_REPORTING_LAG_SQL = _CLEAN_CTES + """
SELECT upper(claim_status) AS claim_status, COUNT(*) AS claims,
       ROUND(AVG(datediff('day', claim_date, CAST(reported_at AS DATE))), 2) AS avg_lag_days,
       CAST(MAX(datediff('day', claim_date, CAST(reported_at AS DATE))) AS INTEGER) AS max_lag_days,
       COUNT(*) FILTER (WHERE datediff('day', claim_date, CAST(reported_at AS DATE)) > 30) AS late_claims
FROM clm WHERE claim_date IS NOT NULL GROUP BY 1
"""


def claims_reporting_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How long after the claim date claims get reported, per status."""
    (claims,) = _load(spark, folder, "claims")
    return reporting_lag(hz.claims_frame(spark, claims))


def method_mix(payments_clean: DataFrame) -> DataFrame:
    """Deduplicated payments and amounts per currency, method kind and wallet.

    ``wallet`` is only filled for wallet payments; a NULL method gives a
    NULL kind. One partial aggregate, so a hot customer or currency is
    combined map-side.
    """
    return payments_clean.groupBy(
        "currency",
        F.col("method.kind").alias("method_kind"),
        F.col("method.wallet").alias("wallet"),
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))


PAYMENT_METHOD_MIX_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_ref) AS rn FROM payments) WHERE rn = 1)
SELECT upper(trim(currency, ' ')) AS currency, method.kind AS method_kind, method.wallet AS wallet,
       COUNT(*) AS payments, SUM(amount) AS amount
FROM p GROUP BY 1, 2, 3
"""


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and amounts per currency, payment method and wallet."""
    (payments,) = _load(spark, folder, "payments")
    return method_mix(hz.payments_frame(payments))
