"""Refined layer: reporting tables and views defined as Spark SQL.

Each refined job is a consumption spec ``{name, type, target_table, sql}``:
``table`` specs are materialized (published as a new table version),
``view`` specs become catalog views, and any other type is rejected. The
source tables named in the SQL are recorded as lineage edges.

The SQL aggregates the many side before joining (policies per customer,
claims per policy), so a hot customer or policy is reduced by partial
aggregation instead of loading one join task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import harmonize as hz
from strata.plans.lineage import source_edges
from strata.plans.transform import run_transformation
from strata.session import configure, fresh_folder, read_table
from strata.sinks.audit import Audit, now
from strata.sinks.lake import Lake

POLICY_KPIS = {
    "name": "policy_kpis",
    "type": "table",
    "target_table": "refined.policy_kpis",
    "sql": """
SELECT CAST(year(policy_date) AS INT) AS policy_year,
       COUNT(*) AS total_policies,
       AVG(premium_amount) AS avg_premium,
       COUNT_IF(trim(status) = 'Active') AS active_policies
FROM harmonize.policies_standardized
GROUP BY year(policy_date)
""",
}

CUSTOMER_360 = {
    "name": "customer360",
    "type": "view",
    "target_table": "refined.customer360",
    "sql": """
SELECT c.customer_id, c.customer_name, c.customer_segment,
       COALESCE(p.total_policies, 0) AS total_policies, p.total_premium
FROM harmonize.customers_cleaned c
LEFT JOIN (SELECT customer_id, COUNT(*) AS total_policies, SUM(premium_amount) AS total_premium
           FROM harmonize.policies_standardized
           WHERE customer_id IS NOT NULL
           GROUP BY customer_id) p
  ON c.customer_id = p.customer_id
""",
}

CLAIMS_SUMMARY = {
    "name": "claims_summary",
    "type": "view",
    "target_table": "refined.claims_summary",
    "sql": """
SELECT policy_id, COUNT(*) AS total_claims, SUM(claim_amount) AS total_amount, AVG(claim_amount) AS avg_amount
FROM harmonize.claims
GROUP BY policy_id
""",
}

POLICY_OVERVIEW = {
    "name": "policy_overview",
    "type": "view",
    "target_table": "refined.policy_overview",
    "sql": """
SELECT p.policy_id, trim(p.policy_holder) AS policy_holder,
       COALESCE(c.num_claims, 0) AS num_claims, c.last_claim_date
FROM harmonize.policies_standardized p
LEFT JOIN (SELECT policy_id, COUNT(*) AS num_claims, MAX(claim_date) AS last_claim_date
           FROM harmonize.claims
           GROUP BY policy_id) c
  ON p.policy_id = c.policy_id
""",
}

REFINED_JOBS = (POLICY_KPIS, CUSTOMER_360, CLAIMS_SUMMARY, POLICY_OVERVIEW)


class UnknownConsumptionType(ValueError):
    """A consumption spec whose type is neither table nor view."""


def apply_consumption(lake: Lake, spec: Mapping, log_lineage: bool = True, run_time=None) -> DataFrame:
    """Create or replace the spec's table or view and record its lineage."""
    kind = str(spec.get("type", "")).lower()
    if kind == "table":
        lake.materialize(spec["target_table"], spec["sql"])
    elif kind == "view":
        lake.create_view(spec["target_table"], spec["sql"])
    else:
        raise UnknownConsumptionType(f"consumption {spec.get('name')!r} has unknown type {spec.get('type')!r}")
    if log_lineage:
        defs = lake.spark.createDataFrame(
            [(spec["name"], kind, spec["target_table"], spec["sql"])], "name string, type string, target_table string, sql string"
        )
        edges = source_edges(defs).withColumn("run_time", F.lit(run_time or now()).cast("timestamp"))
        Audit(lake).append_frame("transformation_lineage", edges)
    return lake.read(spec["target_table"])


def build_harmonized(spark: SparkSession, lake: Lake, folder: str, needs: Sequence[str]) -> None:
    """Run the harmonize jobs the refined SQL reads, from the folder's feeds."""
    if "policies" in needs:
        run_transformation(spark, lake, hz.POLICIES_STANDARDIZED, source=read_table(spark, folder, "policies"))
    if "customers" in needs:
        run_transformation(spark, lake, hz.CUSTOMERS_CLEANED, source=read_table(spark, folder, "customers"))
    if "claims" in needs:
        run_transformation(spark, lake, hz.CLAIMS_CLEANED, source=read_table(spark, folder, "claims"))


def _refined(spark: SparkSession, folder: str, spec: Mapping, needs: Sequence[str]) -> DataFrame:
    configure(spark)
    lake = Lake(spark, fresh_folder(spark, f"refined-{spec['name']}"))
    build_harmonized(spark, lake, folder, needs)
    return apply_consumption(lake, spec)


def refined_policy_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly policy KPIs over current policies, as table refined.policy_kpis."""
    return _refined(spark, folder, POLICY_KPIS, ["policies"])


def refined_customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with their current policies' count and premium, as a view."""
    return _refined(spark, folder, CUSTOMER_360, ["policies", "customers"])


def refined_claims_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per policy over harmonized claims, as a view."""
    return _refined(spark, folder, CLAIMS_SUMMARY, ["claims"])


def refined_policy_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Current policies with claim count and latest claim date, as a view."""
    return _refined(spark, folder, POLICY_OVERVIEW, ["policies", "claims"])


def relation_row_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(table_name, row_count) per relation; views are counted like tables."""
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n.split(".")[-1]).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refined_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four refined relations and count each one's rows."""
    configure(spark)
    lake = Lake(spark, fresh_folder(spark, "refined-all"))
    build_harmonized(spark, lake, folder, ["policies", "customers", "claims"])
    for spec in REFINED_JOBS:
        apply_consumption(lake, spec)
    return relation_row_counts(spark, [s["target_table"] for s in REFINED_JOBS])


def configured_jobs(definitions: DataFrame) -> DataFrame:
    """The stored refined jobs: name, target_table, type, whatever the type."""
    return definitions.select("name", "target_table", "type")


REFINED_JOBS_SQL = "SELECT name, target_table, type FROM sql_definitions"


def refined_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Refined dashboard: the stored refined job definitions."""
    configure(spark)
    return configured_jobs(read_table(spark, folder, "sql_definitions"))


# --------------------------------------- the refined relations in DuckDB SQL

_HARMONIZED_CTES = f"""
WITH cur AS ({hz.CURRENT_POLICIES_SQL}),
     cust AS ({hz.CUSTOMERS_CLEANED_SQL}),
     clm AS ({hz.CLAIMS_CLEANED_SQL})
"""

POLICY_KPIS_SQL = _HARMONIZED_CTES + """
SELECT CAST(year(PolicyDate) AS INTEGER) AS policy_year, COUNT(*) AS total_policies,
       AVG(PremiumAmount) AS avg_premium,
       CAST(SUM(CASE WHEN trim(Status, ' ') = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS active_policies
FROM cur GROUP BY 1
"""

CUSTOMER_360_SQL = _HARMONIZED_CTES + """
SELECT c.customer_id, c.customer_name, c.customer_segment, COUNT(p.PolicyID) AS total_policies,
       SUM(p.PremiumAmount) AS total_premium
FROM cust c LEFT JOIN cur p ON p.CustomerID = c.customer_id
GROUP BY c.customer_id, c.customer_name, c.customer_segment
"""

CLAIMS_SUMMARY_SQL = _HARMONIZED_CTES + """
SELECT policy_id, COUNT(*) AS total_claims, SUM(claim_amount) AS total_amount, AVG(claim_amount) AS avg_amount
FROM clm GROUP BY policy_id
"""

POLICY_OVERVIEW_SQL = _HARMONIZED_CTES + """
SELECT p.PolicyID AS policy_id, trim(p.PolicyHolder, ' ') AS policy_holder, COUNT(c.claim_id) AS num_claims,
       MAX(c.claim_date) AS last_claim_date
FROM cur p LEFT JOIN clm c ON c.policy_id = p.PolicyID
GROUP BY p.PolicyID, trim(p.PolicyHolder, ' ')
"""

REFINED_ROW_COUNTS_SQL = f"""
SELECT 'policy_kpis' AS table_name, COUNT(*) AS row_count FROM ({POLICY_KPIS_SQL})
UNION ALL SELECT 'customer360', COUNT(*) FROM ({CUSTOMER_360_SQL})
UNION ALL SELECT 'claims_summary', COUNT(*) FROM ({CLAIMS_SUMMARY_SQL})
UNION ALL SELECT 'policy_overview', COUNT(*) FROM ({POLICY_OVERVIEW_SQL})
"""
