"""Harmonize layer: cleaned customers, claims, payments and policies.

Each cleaning is a transformation spec (the same shape a YAML config
gives) run by ``strata.plans.transform``; the pure ``*_frame`` helpers
apply the same rules to a DataFrame without writing, for reuse by the
refined layer and the analytics.

Version choice is deterministic: every dedupe names a total order
(latest change first, NULL lowest), so reruns pick the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import INSTANT_FORMATS, parse_instant
from strata.operators.dedupe import keep_first, latest
from strata.operators.validate import ValidationFailed, apply_drop_rules
from strata.plans.transform import apply_rules, run_transformation
from strata.session import configure, fresh_folder, read_table
from strata.sinks.audit import Audit
from strata.sinks.lake import Lake

# ------------------------------------------------------------- policies

# Current version of a policy: latest change, then latest arrival, then
# larger premium, then larger status; NULL lowest throughout. The other
# columns break any remaining tie so that reruns choose the same row.
POLICY_VERSION_ORDER = (
    "last_updated_date", "extracted_at", "PremiumAmount", "Status", "PolicyHolder", "CustomerID", "PolicyDate",
)


#: The same for the one current row of a policy, where larger ids and later dates come before names.
CURRENT_ORDER = (
    "last_updated_date", "extracted_at", "PremiumAmount", "Status", "CustomerID", "PolicyDate", "PolicyHolder",
)


def current_policies(policies: DataFrame) -> DataFrame:
    """One row per PolicyID: its current version, all columns as delivered."""
    return keep_first(policies, ["PolicyID"], [latest(c) for c in CURRENT_ORDER])


POLICIES_STANDARDIZED = {
    "name": "policies_standardized",
    "source_table": "raw.policies",
    "target_table": "harmonize.policies_standardized",
    "mode": "overwrite",
    "rules": {
        "rename_columns": {
            "PolicyID": "policy_id", "CustomerID": "customer_id", "PolicyHolder": "policy_holder",
            "PolicyDate": "policy_date", "Status": "status", "PremiumAmount": "premium_amount",
        },
        "drop_duplicates": {
            "subset": ["policy_id"],
            "order_by": [
                "last_updated_date DESC NULLS LAST", "extracted_at DESC NULLS LAST",
                "premium_amount DESC NULLS LAST", "status DESC NULLS LAST",
                "customer_id DESC NULLS LAST", "policy_date DESC NULLS LAST", "policy_holder DESC NULLS LAST",
            ],
        },
        "final_columns": ["policy_id", "customer_id", "policy_holder", "policy_date", "status", "premium_amount"],
    },
}


def standardized_policies_frame(spark: SparkSession, policies: DataFrame) -> DataFrame:
    """Current policies under snake-case names (policy_id ... premium_amount)."""
    return apply_rules(spark, policies, POLICIES_STANDARDIZED["rules"])


POLICIES_CURATED = {
    "name": "policies_curated",
    "source_table": "raw.policies",
    "target_table": "curated.policies",
    "mode": "merge",
    "merge_strategy": "insert_update",
    "incremental": {"column": "last_updated_date", "checkpoint_table": "system.incremental_tracker"},
    "rules": {
        "select_columns": ["PolicyID", "CustomerID", "PolicyHolder", "PolicyDate", "Status", "PremiumAmount",
                           "last_updated_date", "extracted_at"],
        "rename_columns": {
            "PolicyID": "policy_id", "CustomerID": "customer_id", "PolicyHolder": "policy_holder",
            "PolicyDate": "policy_date", "Status": "status", "PremiumAmount": "premium_amount",
        },
        "drop_duplicates": {
            "subset": ["policy_id", "customer_id"],
            "order_by": [
                "last_updated_date DESC NULLS LAST", "extracted_at DESC NULLS LAST",
                "premium_amount DESC NULLS LAST", "status DESC NULLS LAST",
                "policy_holder DESC NULLS LAST", "policy_date DESC NULLS LAST",
            ],
        },
        "final_columns": ["policy_id", "customer_id", "policy_holder", "policy_date", "status",
                          "premium_amount", "last_updated_date"],
    },
    "validations": [
        {"column": "premium_amount", "rule": "premium_amount >= 0", "action": "fail"},
        {"column": "customer_id", "rule": "customer_id IS NOT NULL", "action": "drop"},
    ],
    "log_lineage": True,
}

# ------------------------------------------------------------ customers

CUSTOMERS_CLEANED = {
    "name": "customers_cleaned",
    "source_table": "raw.customers",
    "target_table": "harmonize.customers_cleaned",
    "mode": "overwrite",
    "rules": {
        "select_columns": ["CustomerID", "CustomerName", "Segment", "Email", "Balance", "SignupDate", "updated_at"],
        "rename_columns": {
            "CustomerID": "customer_id", "CustomerName": "customer_name", "Segment": "customer_segment",
            "Email": "email", "Balance": "balance", "SignupDate": "signup_date",
        },
        # year-month-day with 1- or 2-digit month and day; anything else is NULL
        "derive_columns": {
            "signup_date": "CASE WHEN signup_date RLIKE '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$' "
                           "THEN try_to_date(signup_date, 'yyyy-M-d') END",
        },
        "drop_duplicates": {
            "subset": ["customer_id"],
            "order_by": ["updated_at DESC NULLS LAST", "customer_segment DESC NULLS LAST",
                         "customer_name DESC NULLS LAST", "email DESC NULLS LAST", "balance DESC NULLS LAST",
                         "signup_date DESC NULLS LAST"],
        },
        "standardize": {"trim_strings": True, "fill_nulls": {"customer_segment": "'Unknown'"}},
    },
    "log_lineage": True,
}


def customers_frame(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Harmonized customers without writing them."""
    return apply_rules(spark, customers, CUSTOMERS_CLEANED["rules"])


# --------------------------------------------------------------- claims

CLAIMS_CLEANED = {
    "name": "claims_cleaned",
    "source_table": "raw.claims",
    "target_table": "harmonize.claims",
    "mode": "overwrite",
    "rules": {
        "drop_duplicates": {
            "subset": ["claim_id"],
            "order_by": ["reported_at DESC NULLS LAST", "claim_amount DESC NULLS LAST",
                         "policy_id DESC NULLS LAST", "claim_date DESC NULLS LAST",
                         "claim_status DESC NULLS LAST", "description DESC NULLS LAST"],
        },
        "standardize": {"trim_strings": True},
    },
    "validations": [
        {"column": "policy_id", "rule": "policy_id IS NOT NULL", "action": "drop"},
        {"column": "claim_amount", "rule": "claim_amount >= 0", "action": "warn"},
    ],
    "log_lineage": True,
}


def claims_frame(spark: SparkSession, claims: DataFrame) -> DataFrame:
    """Harmonized claims (latest revision, with a policy, text trimmed)."""
    return apply_drop_rules(apply_rules(spark, claims, CLAIMS_CLEANED["rules"]), CLAIMS_CLEANED["validations"])


# ------------------------------------------------------------- payments

#: The same cleaning as ``payments_frame``, as a transformation of the landed payments.
PAYMENTS_CLEANED = {
    "name": "payments_cleaned",
    "source_table": "landing.payments",
    "target_table": "harmonize.payments",
    "mode": "overwrite",
    "rules": {
        "derive_columns": {
            "currency": "upper(trim(currency))",
            "paid_at": "coalesce(" + ", ".join(f'try_to_timestamp(paid_at, "{f}")' for f in INSTANT_FORMATS) + ")",
        },
        "drop_duplicates": {"subset": ["payment_ref"]},
        "final_columns": ["payment_ref", "customer_id", "amount", "currency", "paid_at", "method", "tags"],
    },
    "log_lineage": True,
}


def payments_frame(payments: DataFrame) -> DataFrame:
    """One row per payment_ref, currency trimmed and upper-cased, paid_at parsed.

    Repeated payment_refs are identical copies, so any copy will do; the
    dedupe is an aggregate that collapses copies map-side.
    """
    return payments.dropDuplicates(["payment_ref"]).select(
        "payment_ref", "customer_id", "amount",
        F.upper(F.trim("currency")).alias("currency"),
        parse_instant("paid_at").alias("paid_at"),
        "method", "tags",
    )


# ---------------------------------------------------------------- jobs


def new_lake(spark: SparkSession, label: str) -> Lake:
    """A lake rooted in a fresh folder under the shared checkpoint folder."""
    configure(spark)
    return Lake(spark, fresh_folder(spark, label))


def harmonize_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the customer extract into harmonize.customers_cleaned and read it back."""
    lake = new_lake(spark, "harmonize-customers")
    run_transformation(spark, lake, CUSTOMERS_CLEANED, source=read_table(spark, folder, "customers"))
    return lake.read(CUSTOMERS_CLEANED["target_table"])


def harmonize_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the claims feed into harmonize.claims and read it back."""
    lake = new_lake(spark, "harmonize-claims")
    run_transformation(spark, lake, CLAIMS_CLEANED, source=read_table(spark, folder, "claims"))
    return lake.read(CLAIMS_CLEANED["target_table"])


def harmonize_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean payment records into harmonize.payments and read them back."""
    lake = new_lake(spark, "harmonize-payments")
    lake.publish(payments_frame(read_table(spark, folder, "payments")), "harmonize.payments")
    Audit(lake).log_lineage("payments_cleaned", "raw.payments", "harmonize.payments")
    return lake.read("harmonize.payments")


def harmonize_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Run the curated-policies transformation once against the stored marks.

    The stored marks are the folder's incremental_tracker table. Returns
    the validation rows the run logged; when the fail rule finds rows the
    run writes nothing else (the failure is reported by those rows).
    """
    lake = new_lake(spark, "harmonize-policies")
    audit = Audit(lake)
    audit.append_frame("incremental_tracker", read_table(spark, folder, "incremental_tracker"))
    try:
        run_transformation(spark, lake, POLICIES_CURATED, source=read_table(spark, folder, "policies"))
    except ValidationFailed:
        pass
    return audit.table("transformation_validations").select("transformation_name", "rule", "invalid_count", "action")


# ------------------------------------------------- the same, as DuckDB SQL

CUSTOMERS_CLEANED_SQL = """
SELECT CustomerID AS customer_id, trim(CustomerName, ' ') AS customer_name,
       COALESCE(trim(Segment, ' '), 'Unknown') AS customer_segment, trim(Email, ' ') AS email, Balance AS balance,
       CASE WHEN regexp_full_match(SignupDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(SignupDate, '%Y-%m-%d') AS DATE) END AS signup_date,
       updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY updated_at DESC NULLS LAST,
                                   Segment DESC NULLS LAST, CustomerName DESC NULLS LAST, Email DESC NULLS LAST,
                                   Balance DESC NULLS LAST,
                                   CASE WHEN regexp_full_match(SignupDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                        THEN CAST(try_strptime(SignupDate, '%Y-%m-%d') AS DATE) END
                                        DESC NULLS LAST) AS rn
      FROM customers)
WHERE rn = 1
"""

CLAIMS_CLEANED_SQL = """
SELECT claim_id, policy_id, claim_amount, claim_date, trim(claim_status, ' ') AS claim_status,
       trim(description, ' ') AS description, reported_at
FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY reported_at DESC NULLS LAST,
                                   claim_amount DESC NULLS LAST, policy_id DESC NULLS LAST,
                                   claim_date DESC NULLS LAST, claim_status DESC NULLS LAST,
                                   description DESC NULLS LAST) AS rn
      FROM claims)
WHERE rn = 1 AND policy_id IS NOT NULL
"""

PAYMENTS_CLEANED_SQL = r"""
SELECT payment_ref, customer_id, amount, upper(trim(currency, ' ')) AS currency,
       CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
              THEN CAST(replace(paid_at, 'Z', '+00:00') AS TIMESTAMPTZ)
            WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(paid_at, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC'
            WHEN regexp_full_match(paid_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
              THEN try_strptime(paid_at, '%d/%m/%Y %H:%M') AT TIME ZONE 'UTC' END AS paid_at,
       method, tags
FROM (SELECT *, row_number() OVER (PARTITION BY payment_ref) AS rn FROM payments) WHERE rn = 1
"""

# Current policy rows, as used by the refined views and the analytics.
CURRENT_POLICIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY PolicyID ORDER BY last_updated_date DESC NULLS LAST,
         extracted_at DESC NULLS LAST, PremiumAmount DESC NULLS LAST, Status DESC NULLS LAST,
         CustomerID DESC NULLS LAST, PolicyDate DESC NULLS LAST, PolicyHolder DESC NULLS LAST) AS rn
  FROM policies) WHERE rn = 1
"""

HARMONIZE_POLICIES_SQL = """
WITH mark AS (SELECT MAX(last_value) AS m FROM incremental_tracker WHERE source_name = 'policies_curated'),
s AS (SELECT * FROM policies WHERE (SELECT m FROM mark) IS NULL OR last_updated_date > (SELECT m FROM mark)),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PolicyID, CustomerID
        ORDER BY last_updated_date DESC NULLS LAST, extracted_at DESC NULLS LAST, PremiumAmount DESC NULLS LAST,
                 Status DESC NULLS LAST, PolicyHolder DESC NULLS LAST, PolicyDate DESC NULLS LAST) AS rn FROM s)
      WHERE rn = 1)
SELECT 'policies_curated' AS transformation_name, 'premium_amount >= 0' AS rule,
       COUNT(*) FILTER (WHERE PremiumAmount < 0) AS invalid_count, 'fail' AS action FROM d
UNION ALL
SELECT 'policies_curated', 'customer_id IS NOT NULL', COUNT(*) FILTER (WHERE CustomerID IS NULL), 'drop' FROM d
"""
