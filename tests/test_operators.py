"""Rule-level operators on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import expectations as ex
from strata.operators import joins as jn
from strata.operators import transforms as tr
from strata.operators import validate as va
from strata.operators.dedupe import keep_first, latest, order_term
from strata.plans.transform import apply_rules, incremental_slice, run_transformation
from strata.session import fresh_folder
from strata.sinks.audit import Audit
from strata.sinks.lake import Lake


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        (1, "  Ann ", "\tgold", 10.0, "2024-01-01"),
        (2, None, "silver", None, "2024-1-5"),
        (3, "Bob", None, -3.0, "n/a"),
        (3, "Bob", None, -3.0, "n/a"),
    ]
    return spark.createDataFrame(rows, "id int, Name string, Tier string, amount double, since string")


def test_select_rename_drop(people):
    out = tr.select_columns(people, ["Tier", "id"])
    assert out.columns == ["Tier", "id"]
    chained = tr.rename_columns(people, {"Name": "b", "b": "c", "missing": "x"})
    assert chained.columns == ["id", "c", "Tier", "amount", "since"]
    assert tr.drop_columns(people, ["Tier", "nope"]).columns == ["id", "Name", "amount", "since"]


def test_derive_sees_earlier_and_replaces(people):
    out = tr.derive_columns(people, {"double": "amount * 2", "amount": "double + 1"})
    row = out.where("id = 1").first()
    assert row.double == 20.0 and row.amount == 21.0


def test_filter_keeps_only_true(people):
    assert tr.filter_rows(people, "amount > 0").count() == 1


def test_cast_is_lenient_and_skips_absent(spark):
    df = spark.createDataFrame([("1",), ("1.5",), ("x",), (None,)], "v string")
    out = tr.cast_columns(df, {"v": "int", "absent": "int"})
    assert [r.v for r in out.collect()] == [1, None, None, None]
    with pytest.raises(Exception):
        tr.cast_columns(df, {"v": "int"}, strict=True).collect()


def test_trim_spaces_not_tabs_and_fill(people):
    out = tr.fill_nulls(tr.trim_strings(people), {"Tier": "'none'", "amount": 0.0, "absent": "1"})
    rows = {r.id: r for r in out.collect()}
    assert rows[1].Name == "Ann" and rows[1].Tier == "\tgold"
    assert rows[3].Tier == "none" and rows[2].amount == 0.0 and rows[2].Name is None


def test_normalize_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`PolicyID` int, `Policy Date` int, `a.b` int")
    assert tr.normalize_column_names(df).columns == ["policy_i_d", "policy__date", "a_b"]


def test_keep_first_orders_nulls_lowest(spark):
    rows = [(1, None, 5.0), (1, dt.datetime(2024, 1, 1), 1.0), (2, None, None), (2, None, 3.0)]
    df = spark.createDataFrame(rows, "k int, t timestamp, v double")
    out = {r.k: r.v for r in keep_first(df, ["k"], [latest("t"), latest("v")]).collect()}
    assert out == {1: 1.0, 2: 3.0}
    assert str(order_term("t DESC NULLS LAST")) == str(F.col("t").desc_nulls_last())


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id int, l string")
    right = spark.createDataFrame([(1, "x"), (3, "z"), (None, "m")], "id int, r string")
    return left, right


@pytest.mark.parametrize(
    "how,expected",
    [("inner", 1), ("left", 3), ("right", 3), ("full", 5), ("left_semi", 1), ("left_anti", 2)],
)
def test_join_types_never_match_null_keys(sides, how, expected):
    left, right = sides
    out = jn.join_table(left.alias("main"), right, "main.id = right.id", how=how)
    assert out.count() == expected


def test_theta_join_and_lookup_columns(sides):
    left, right = sides
    theta = jn.join_table(left.alias("main"), right, "main.id < right.id", how="inner")
    assert theta.count() == 2
    picked = jn.join_table(left.alias("main"), right, "main.id = right.id", how="left", select_columns=["r"])
    assert picked.columns == ["id", "l", "r"]


def test_join_chain_through_catalog(spark):
    lake = Lake(spark, fresh_folder(spark, "t-joins"))
    lake.publish(spark.createDataFrame([(1, 10)], "id int, cust int"), "raw.links")
    lake.publish(spark.createDataFrame([(10, "acme")], "cust int, name string"), "raw.custs")
    base = spark.createDataFrame([(1, "p1"), (2, "p2")], "id int, policy string")
    out = jn.apply_joins(spark, base, [
        {"with": "raw.links", "on": "main.id = lk.id", "alias": "lk", "how": "left"},
        {"with": "raw.custs", True: "lk.cust = c.cust", "alias": "c", "how": "left", "select_columns": ["name"]},
    ])
    assert sorted((r.policy, r.name) for r in out.collect()) == [("p1", "acme"), ("p2", None)]


def test_validation_counts_false_only_and_drop_before_fail(spark):
    df = spark.createDataFrame([(1, 5.0), (2, -1.0), (None, -2.0), (4, None)], "id int, amount double")
    rules = [{"rule": "id IS NOT NULL", "action": "drop"}, {"rule": "amount >= 0", "action": "fail"}]
    report = {r.rule: r.invalid_count for r in va.validation_report(df, rules, "t").collect()}
    assert report == {"id IS NOT NULL": 1, "amount >= 0": 1}
    kept = va.apply_drop_rules(df, rules)
    assert sorted(r.id for r in kept.collect()) == [1, 2, 4]
    with pytest.raises(va.ValidationFailed):
        va.raise_on_failures([{"rule": "amount >= 0", "action": "fail", "invalid_count": 1}])
    assert va.validation_report(df.limit(0), rules, "t").collect()[0].invalid_count == 0


def test_unknown_action_falls_back_to_warn():
    assert va.Rule.of({"rule": "x > 0", "action": "WARN"}).action == "warn"
    assert va.Rule.of({"rule": "x > 0", "action": None}).action == "warn"


def test_expectations_suite_one_row_each(spark):
    df = spark.createDataFrame([(1, 5.0, dt.date(2024, 1, 1), "2024-1-2"), (None, None, None, "2022-02-30")],
                               "id int, v double, d date, s string")
    rules = [{"column": "id", "not_null": True}, {"column": "v", "min": 0, "max": 4},
             {"column": "d", "type": "date"}, {"column": "s", "type": "DATE"}]
    out = {(r.column, r.expectation): r for r in ex.run_suite(df, rules).collect()}
    assert out[("id", "not_null")].invalid_count == 1 and not out[("id", "not_null")].success
    assert out[("v", "min")].success and out[("v", "min")].observed == 5.0
    assert not out[("v", "max")].success and out[("v", "max")].invalid_count == 1
    assert out[("d", "date")].success and out[("s", "date")].invalid_count == 1
    empty = {(r.column, r.expectation): r for r in ex.run_suite(df.where("v > 100"), rules).collect()}
    assert empty[("v", "min")].observed is None and not empty[("v", "min")].success
    with pytest.raises(ValueError):
        ex.run_suite(df, [{"column": "s", "type": "email"}])


def test_incremental_slice_and_mark(spark):
    d = dt.datetime
    src = spark.createDataFrame([(1, d(2024, 1, 1)), (2, d(2024, 1, 3)), (3, None)], "id int, t timestamp")
    assert incremental_slice(src, "t", None).count() == 3
    assert [r.id for r in incremental_slice(src, "t", d(2024, 1, 1)).collect()] == [2]
    lake = Lake(spark, fresh_folder(spark, "t-incremental"))
    lake.publish(src, "raw.s")
    spec = {"name": "s_job", "source_table": "raw.s", "target_table": "harmonize.s", "mode": "append",
            "incremental": {"column": "t"}, "rules": {}}
    run_transformation(spark, lake, spec)
    run_transformation(spark, lake, spec)
    assert lake.read("harmonize.s").count() == 3
    assert Audit(lake).mark("s_job") == d(2024, 1, 3)


def test_rules_run_in_fixed_order(spark):
    df = spark.createDataFrame([(1, "A ", 2), (1, "A ", 2), (2, "B", 3)], "Id int, Name string, n int")
    rules = {"standardize": {"trim_strings": True, "normalize_column_names": True},
             "filter": "n > 2 OR Id = 1", "drop_duplicates": {"subset": ["Id"]},
             "rename_columns": {"n": "count_n"}, "derive_columns": {"twice": "count_n * 2"}}
    out = apply_rules(spark, df, rules)
    assert out.columns == ["id", "name", "count_n", "twice"]
    assert sorted((r.id, r.name) for r in out.collect()) == [(1, "A"), (2, "B")]


def test_acronym_aware_names():
    from strata.functions.names import normalize_name

    assert normalize_name("PolicyID", acronyms=True) == "policy_id"
    assert normalize_name("HTTPStatusCode", acronyms=True) == "http_status_code"
    assert normalize_name("PolicyID") == "policy_i_d"


def test_yaml_specs_drive_a_transformation(spark, tmp_path):
    from strata.plans.config import find_spec, load_config

    spec_file = tmp_path / "jobs.yaml"
    spec_file.write_text(
        "transformations:\n"
        "  - name: enrich\n"
        "    source_table: raw.orders\n"
        "    target_table: harmonize.orders\n"
        "    mode: overwrite\n"
        "    rules:\n"
        "      joins:\n"
        "        - with: raw.owners\n"
        "          alias: o\n"
        "          on: main.owner = o.owner\n"
        "          how: left\n"
        "          select_columns: [owner_name]\n"
    )
    config = load_config(str(spec_file))
    spec = find_spec(config, "transformations", "enrich")
    assert True in spec["rules"]["joins"][0]
    lake = Lake(spark, fresh_folder(spark, "t-yaml"))
    lake.publish(spark.createDataFrame([(1, 7), (2, 8)], "id int, owner int"), "raw.orders")
    lake.publish(spark.createDataFrame([(7, "ann")], "owner int, owner_name string"), "raw.owners")
    run_transformation(spark, lake, spec)
    assert sorted(tuple(r) for r in lake.read("harmonize.orders").collect()) == [(1, 7, "ann"), (2, 8, None)]


def test_incremental_edges(spark):
    d = dt.datetime
    lake = Lake(spark, fresh_folder(spark, "t-incremental-edges"))
    src = spark.createDataFrame([(1, d(2024, 1, 1)), (2, d(2024, 1, 2))], "id int, t timestamp")
    lake.publish(src, "raw.e")
    spec = {"name": "e_job", "source_table": "raw.e", "target_table": "harmonize.e", "mode": "append",
            "incremental": {"column": "t"}, "rules": {"select_columns": ["id"]}}
    first = run_transformation(spark, lake, spec)
    assert first.mark == d(2024, 1, 2)  # taken from the source slice although select drops the column
    again = run_transformation(spark, lake, spec)  # value equal to the mark is skipped: empty batch
    assert again.mark is None
    tracker = Audit(lake).table("incremental_tracker").where("source_name = 'e_job'").count()
    assert tracker == 1 and lake.read("harmonize.e").count() == 2


def test_stale_stages_with_expected_list(spark):
    from strata.plans import monitoring as m

    d = dt.datetime
    # run log rows made up for the test
    runs = spark.createDataFrame(
        [("r1", "raw", "success", d(2024, 6, 30, 1), d(2024, 6, 30, 2), None),
         ("r2", "refined", "success", d(2024, 6, 30, 20), d(2024, 6, 30, 21), None),
         ("r3", "landing", "failed", d(2024, 6, 30, 22), d(2024, 6, 30, 23), "boom")],
        "run_id string, stage string, status string, start_time timestamp, end_time timestamp, details string",
    )
    plain = {r.stage for r in m.stale_stages(runs, "2024-07-01 00:00:00").collect()}
    assert plain == {"raw"}
    listed = {(r.stage, r.last_success_time) for r in
              m.stale_stages(runs, "2024-07-01 00:00:00", expected_stages=["raw", "landing", "refined"]).collect()}
    assert listed == {("raw", d(2024, 6, 30, 2)), ("landing", None)}
    assert {r.stage for r in m.stages_without_recent_success(runs, "2024-07-01 00:00:00").collect()} == {"raw", "landing"}
    assert m.recent_ingests(
        spark.createDataFrame([("s", "api", "t", d(2024, 1, 1), None)] * 60,
                              "source_name string, source_type string, target_table string, run_time timestamp, "
                              "validation_results string"), k=None).count() == 60
