"""Physical plans: pushed filters, single scans, no Python UDFs."""

import contextlib
import datetime as dt
import io

import pytest

from strata.operators.expectations import run_suite
from strata.plans import  monitoring
from strata.plans.transform import incremental_slice
from strata.session import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_mark_is_pushed_into_the_scan(spark, sf01):
    policies = read_table(spark, sf01, "policies")
    plan = plan_of(incremental_slice(policies, "last_updated_date", dt.datetime(2024, 6, 1)))
    assert "GreaterThan(last_updated_date" in plan


def test_reports_read_only_needed_columns(spark, sf01):
    plan = plan_of(monitoring.alert_failed_runs(spark, sf01))
    assert "EqualTo(status,failed)" in plan and "GreaterThanOrEqual(start_time" in plan
    plan = plan_of(monitoring.run_status_counts(spark, sf01))
    assert "ReadSchema: struct<status:string>" in plan
