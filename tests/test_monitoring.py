"""Dashboard and alert reports against their DuckDB statements."""

import pytest

from strata.plans import monitoring as m
from tests.oracle import assert_same

CASES = [
    (m.landing_files_per_source, m.LANDING_FILES_PER_SOURCE_SQL, True),
    (m.landing_recent_runs, m.LANDING_RECENT_RUNS_SQL, True),
    (m.landing_daily_volume, m.LANDING_DAILY_VOLUME_SQL, True),
    (m.landing_validation_issues, m.LANDING_VALIDATION_ISSUES_SQL, False),
    (m.ingest_recent_runs, m.INGEST_RECENT_RUNS_SQL, True),
    (m.ingest_row_counts, m.INGEST_ROW_COUNTS_SQL, False),
    (m.ingest_drift_events, m.INGEST_DRIFT_EVENTS_SQL, False),
    (m.schema_history, m.SCHEMA_HISTORY_SQL, False),
    (m.stream_runs_last_hour, m.STREAM_RUNS_LAST_HOUR_SQL, False),
    (m.stream_rows_per_trigger, m.STREAM_ROWS_PER_TRIGGER_SQL, False),
    (m.stream_drift_alerts, m.STREAM_DRIFT_ALERTS_SQL, False),
    (m.transform_recent_runs, m.TRANSFORM_RECENT_RUNS_SQL, True),
    (m.validation_totals_24h, m.VALIDATION_TOTALS_24H_SQL, False),
    (m.lineage_edges, m.LINEAGE_EDGES_SQL, False),
    (m.run_log_recent, m.RUN_LOG_RECENT_SQL, True),
    (m.run_status_counts, m.RUN_STATUS_COUNTS_SQL, False),
    (m.run_stage_counts, m.RUN_STAGE_COUNTS_SQL, True),
    (m.run_avg_runtime, m.RUN_AVG_RUNTIME_SQL, False),
    (m.run_last_success, m.RUN_LAST_SUCCESS_SQL, False),
    (m.dq_recent_results, m.DQ_RECENT_RESULTS_SQL, True),
    (m.alert_failed_runs, m.ALERT_FAILED_RUNS_SQL, False),
    (m.alert_stale_stages, m.ALERT_STALE_STAGES_SQL, False),
    (m.alert_dq_failures, m.ALERT_DQ_FAILURES_SQL, False),
    (m.run_outcome_counts, m.RUN_OUTCOME_COUNTS_SQL, False),
    (m.ingest_drift_changes, m.INGEST_DRIFT_CHANGES_SQL, False),
    (m.stale_stages_all, m.STALE_STAGES_ALL_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_report_matches_sql(spark, request, where, query, sql, ordered):
    folder = request.getfixturevalue(where)
    assert_same(query(spark, folder), folder, sql, ordered=ordered)
