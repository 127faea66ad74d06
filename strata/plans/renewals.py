"""The renewal list, built by one configured transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import harmonize as hz
from strata.plans.refined import CLAIMS_SUMMARY, apply_consumption, build_harmonized
from strata.plans.transform import run_transformation
from strata.session import configure, fresh_folder, read_table
from strata.sinks.lake import Lake

#: Active policies with the month of their renewal, their customer and their claims. Rules run in a fixed order, not in this one.
POLICY_RENEWALS = {
    "name": "policy_renewals",
    "source_table": "harmonize.policies_current",
    "target_table": "harmonize.policy_renewals",
    "mode": "overwrite",
    "rules": {
        "select_columns": ["PolicyID", "CustomerID", "PolicyDate", "Status", "PremiumAmount", "PolicyHolder"],
        "rename_columns": {
            "PolicyID": "policy_id", "CustomerID": "customer_id", "PolicyDate": "policy_date",
            "Status": "status", "PremiumAmount": "premium_amount",
        },
        "drop_columns": ["PolicyHolder"],
        "derive_columns": {"renewal_month": "month(policy_date)"},
        "filter": "trim(status) = 'Active'",
        "cast_columns": {"premium_amount": "decimal(12,2)"},
        "joins": [
            {"with": "harmonize.customers_cleaned", "alias": "customer", "how": "left", "on": "main.customer_id = customer.customer_id",
             "select_columns": ["customer_name", "customer_segment"]},
            {"with": "refined.claims_summary", "alias": "claims", "how": "left", "on": "main.policy_id = claims.policy_id",
             "select_columns": ["total_claims", "total_amount"]},
        ],
        "drop_duplicates": {"subset": ["policy_id"]},
        "standardize": {"trim_strings": True, "fill_nulls": {"customer_segment": "'Unknown'", "total_claims": 0}},
    },
    "log_lineage": True,
}


def policy_renewals_from_config(spark: SparkSession, folder: str) -> DataFrame:
    """Build the renewal list with its inputs and read it back."""
    configure(spark)
    lake = Lake(spark, fresh_folder(spark, "renewals"))
    build_harmonized(spark, lake, folder, ["customers", "claims"])
    apply_consumption(lake, CLAIMS_SUMMARY)
    lake.publish(hz.current_policies(read_table(spark, folder, "policies")), POLICY_RENEWALS["source_table"])
    run_transformation(spark, lake, POLICY_RENEWALS)
    return lake.read(POLICY_RENEWALS["target_table"])


POLICY_RENEWALS_SQL = f"""
WITH cust AS ({hz.CUSTOMERS_CLEANED_SQL}),
clm AS (SELECT policy_id, COUNT(*) AS total_claims, SUM(claim_amount) AS total_amount FROM ({hz.CLAIMS_CLEANED_SQL}) GROUP BY policy_id)
SELECT p.PolicyID AS policy_id, p.CustomerID AS customer_id, p.PolicyDate AS policy_date, trim(p.Status, ' ') AS status,
       TRY_CAST(p.PremiumAmount AS DECIMAL(12, 2)) AS premium_amount, CAST(month(p.PolicyDate) AS INTEGER) AS renewal_month,
       cust.customer_name, COALESCE(cust.customer_segment, 'Unknown') AS customer_segment,
       COALESCE(clm.total_claims, 0) AS total_claims, clm.total_amount
FROM ({hz.CURRENT_POLICIES_SQL}) p LEFT JOIN cust ON cust.customer_id = p.CustomerID LEFT JOIN clm ON clm.policy_id = p.PolicyID
WHERE trim(p.Status, ' ') = 'Active'
"""
