"""Harmonize, refined and analytics jobs against DuckDB statements."""

import pytest

from strata.plans import analytics as a
from strata.plans import harmonize as hz
from strata.plans import lineage as ln
from strata.plans import refined as rf
from tests.oracle import assert_same

CASES = [
    (hz.harmonize_customers, hz.CUSTOMERS_CLEANED_SQL),
    (hz.harmonize_claims, hz.CLAIMS_CLEANED_SQL),
    (hz.harmonize_payments, hz.PAYMENTS_CLEANED_SQL),
    (rf.refined_policy_kpis, rf.POLICY_KPIS_SQL),
    (rf.refined_customer_360, rf.CUSTOMER_360_SQL),
    (rf.refined_claims_summary, rf.CLAIMS_SUMMARY_SQL),
    (rf.refined_policy_overview, rf.POLICY_OVERVIEW_SQL),
    (rf.refined_row_counts, rf.REFINED_ROW_COUNTS_SQL),
    (rf.refined_jobs, rf.REFINED_JOBS_SQL),
    (ln.refined_lineage_from_sql, ln.LINEAGE_FROM_SQL_SQL),
    (a.claims_without_policy, a.CLAIMS_WITHOUT_POLICY_SQL),
    (a.policies_with_claims, a.POLICIES_WITH_CLAIMS_SQL),
    (a.claims_policy_reconciliation, a.CLAIMS_POLICY_RECONCILIATION_SQL),
    (a.claims_before_policy_start, a.CLAIMS_BEFORE_POLICY_START_SQL),
    (a.claims_enriched, a.CLAIMS_ENRICHED_SQL),
    (a.segment_claims_exposure, a.SEGMENT_CLAIMS_EXPOSURE_SQL),
    (a.customer_payment_totals, a.CUSTOMER_PAYMENT_TOTALS_SQL),
    (a.policy_status_changes, a.POLICY_STATUS_CHANGES_SQL),
    (a.payments_unparsed_times, a.PAYMENTS_UNPARSED_TIMES_SQL),
    (a.customer_version_changes, a.CUSTOMER_VERSION_CHANGES_SQL),
    (a.claims_reporting_lag, a.CLAIMS_REPORTING_LAG_SQL),
    (a.payment_method_mix, a.PAYMENT_METHOD_MIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_layer_matches_sql(spark, request, where, query, sql):
    folder = request.getfixturevalue(where)
    assert_same(query(spark, folder), folder, sql)


def test_claims_job_logs_rule_counts(spark, sf01):
    from strata.plans.transform import run_transformation
    from strata.session import fresh_folder, read_table
    from strata.sinks.audit import Audit
    from strata.sinks.lake import Lake
    from tests.oracle import duckdb_rows

    lake = Lake(spark, fresh_folder(spark, "t-claims-log"))
    run_transformation(spark, lake, hz.CLAIMS_CLEANED, source=read_table(spark, sf01, "claims"))
    logged = {r.rule: r.invalid_count for r in Audit(lake).table("transformation_validations").collect()}
    dedup = hz.CLAIMS_CLEANED_SQL.replace("WHERE rn = 1 AND policy_id IS NOT NULL", "WHERE rn = 1")
    _, rows = duckdb_rows(sf01, f"""
        SELECT COUNT(*) FILTER (WHERE policy_id IS NULL),
               COUNT(*) FILTER (WHERE policy_id IS NOT NULL AND claim_amount < 0) FROM ({dedup})""")
    assert logged == {"policy_id IS NOT NULL": rows[0][0], "claim_amount >= 0": rows[0][1]}
