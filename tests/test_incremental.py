"""Merges, name normalization and incremental loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import harmonize as hz
from strata.plans import incremental as inc
from strata.plans import merges as mg
from strata.plans import standardize as st
from strata.session import fresh_folder
from strata.sinks.lake import Lake
from tests.oracle import assert_same, normalized

CASES = [
    (hz.harmonize_policies, hz.HARMONIZE_POLICIES_SQL),
    (mg.merge_upsert_policies, mg.MERGE_UPSERT_POLICIES_SQL),
    (mg.merge_insert_only_policies, mg.MERGE_INSERT_ONLY_POLICIES_SQL),
    (mg.merge_update_only_policies, mg.MERGE_UPDATE_ONLY_POLICIES_SQL),
    (mg.merge_full_refresh_policies, mg.MERGE_FULL_REFRESH_POLICIES_SQL),
    (st.normalize_column_names_policies, st.NORMALIZE_COLUMN_NAMES_POLICIES_SQL),
    (inc.late_rows_skipped, inc.LATE_ROWS_SKIPPED_SQL),
    (inc.harmonize_policies_daily_runs, inc.HARMONIZE_POLICIES_DAILY_RUNS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_job_matches_sql(spark, request, where, query, sql):
    folder = request.getfixturevalue(where)
    assert_same(query(spark, folder), folder, sql)


def _policy(pid, cid, lud, arrived, premium=100.0, status="Active", holder="h"):
    return (pid, cid, holder, dt.date(2020, 1, 1), status, premium, lud, arrived)


POLICY_SCHEMA = (
    "PolicyID bigint, CustomerID bigint, PolicyHolder string, PolicyDate date, Status string, "
    "PremiumAmount double, last_updated_date timestamp, extracted_at timestamp"
)


def test_catch_up_equals_day_by_day_runs(spark):
    d = dt.datetime
    rows = [
        _policy(1, 10, d(2024, 1, 1, 9), d(2024, 1, 1, 10)),
        _policy(1, 10, d(2024, 1, 2, 9), d(2024, 1, 2, 10), premium=-5.0),
        _policy(2, None, d(2024, 1, 1, 8), d(2024, 1, 1, 11)),
        _policy(3, 30, d(2023, 12, 30, 9), d(2024, 1, 3, 10)),  # late: below the mark
        _policy(3, 30, None, d(2024, 1, 3, 12)),  # NULL change time with a mark
        _policy(4, 40, d(2024, 1, 3, 9), d(2024, 1, 3, 13), status="Expired"),
        _policy(4, 40, d(2024, 1, 3, 9), d(2024, 1, 3, 13), status="Expired"),  # exact repeat
        _policy(1, 11, d(2024, 1, 3, 9), d(2024, 1, 3, 14)),
    ]
    policies = spark.createDataFrame(rows, POLICY_SCHEMA)
    one_pass = inc.catch_up(Lake(spark, fresh_folder(spark, "t-catchup")), policies)
    lake = Lake(spark, fresh_folder(spark, "t-daily"))
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        inc.run_day(spark, lake, policies, day)
    stepwise = lake.read(inc.DAILY_TARGET).select(*inc.OUTPUT_COLUMNS)
    assert normalized(one_pass.collect()) == normalized(stepwise.collect())
    # replaying a day changes nothing
    inc.run_day(spark, lake, policies, "2024-01-02")
    assert normalized(lake.read(inc.DAILY_TARGET).collect()) == normalized(stepwise.collect())


def test_upsert_twice_only_repeats_null_keys(spark):
    t = spark.createDataFrame([_policy(1, 10, None, None), _policy(2, None, None, None)], POLICY_SCHEMA)
    s = spark.createDataFrame([_policy(1, 10, None, None, premium=5.0), _policy(3, None, None, None)], POLICY_SCHEMA)
    from strata.operators import merge as m

    once = m.upsert(t, s, ["PolicyID", "CustomerID"])
    twice = m.upsert(once, s, ["PolicyID", "CustomerID"])
    assert once.count() == 3
    assert twice.count() == 4
    assert once.where(F.col("PolicyID") == 1).first().PremiumAmount == 5.0


def test_duplicate_source_keys_rejected(spark):
    from strata.operators import merge as m

    s = spark.createDataFrame([_policy(1, 10, None, None), _policy(1, 10, None, None, premium=3.0)], POLICY_SCHEMA)
    with pytest.raises(m.DuplicateSourceKeys):
        m.reject_duplicate_keys(s, ["PolicyID", "CustomerID"])


def test_name_collision_raises(spark):
    from strata.functions.names import normalized_names

    with pytest.raises(ValueError):
        normalized_names(["PolicyID", "policy_i_d"])
    assert normalized_names(["Policy Date", "a.b", "already_snake"]) == ["policy__date", "a_b", "already_snake"]


def test_catch_up_logs_like_daily_runs(spark):
    from strata.sinks.audit import Audit

    d = dt.datetime
    rows = [
        _policy(1, 10, d(2024, 1, 1, 9), d(2024, 1, 1, 10), premium=-1.0),
        _policy(2, None, d(2024, 1, 1, 8), d(2024, 1, 1, 11)),
        _policy(3, 30, d(2023, 12, 30, 9), d(2024, 1, 2, 10)),  # late: the whole day is skipped
        _policy(4, 40, d(2024, 1, 3, 9), d(2024, 1, 3, 13)),
    ]
    policies = spark.createDataFrame(rows, POLICY_SCHEMA)

    def audit_view(lake):
        a = Audit(lake)
        marks = sorted(r.last_value for r in a.table("incremental_tracker").collect())
        counts = sorted((r.rule, r.invalid_count) for r in a.table("transformation_validations").collect()
                        if r.invalid_count)
        return marks, counts

    one = Lake(spark, fresh_folder(spark, "t-catchup-log"))
    inc.catch_up(one, policies)
    in_one_pass = audit_view(one)  # read before another lake takes over the catalog names
    step = Lake(spark, fresh_folder(spark, "t-daily-log"))
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        inc.run_day(spark, step, policies, day)
    assert in_one_pass == audit_view(step)
    assert in_one_pass[0]


def test_backlogs_in_turn_equal_one_run_and_replays_change_nothing(spark):
    from strata.sinks.audit import Audit

    d = dt.datetime
    first = [_policy(1, 10, d(2024, 1, 1, 9), d(2024, 1, 1, 10)), _policy(2, 20, d(2024, 1, 1, 9), d(2024, 1, 1, 10))]
    second = [_policy(1, 10, d(2024, 1, 2, 9), d(2024, 1, 2, 10), premium=7.0), _policy(3, 30, d(2024, 1, 2, 8), d(2024, 1, 2, 9))]
    table = lambda rows: spark.createDataFrame(rows, POLICY_SCHEMA)
    combined = sorted(map(tuple, inc.catch_up(Lake(spark, fresh_folder(spark, "t-once")), table(first + second)).collect()))
    lake = Lake(spark, fresh_folder(spark, "t-turns"))
    inc.catch_up(lake, table(first))

    def state():
        names = ("incremental_tracker", "transformation_validations", "transformation_lineage")
        return sorted(map(tuple, lake.read(inc.DAILY_TARGET).collect())), [Audit(lake).table(n).count() for n in names]

    inc.catch_up(lake, table(second))
    before = state()
    assert before[0] == combined
    inc.catch_up(lake, table(second))
    assert state() == before
