"""Compaction, clustering, retention and sweeping keep the right rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import maintenance as mt
from strata.plans import maintenance as pm
from strata.session import fresh_folder, read_table
from strata.sinks.lake import Lake
from strata.sources.manifest import list_files
from tests.oracle import assert_same, normalized


@pytest.mark.parametrize(
    "query,sql",
    [(pm.apply_retention, pm.APPLY_RETENTION_SQL), (pm.zorder_table, pm.ZORDER_TABLE_SQL),
     (pm.audit_table_maintenance, pm.AUDIT_TABLE_MAINTENANCE_SQL)],
    ids=["apply_retention", "zorder_table", "audit_table_maintenance"],
)
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_maintenance_matches_sql(spark, request, where, query, sql):
    folder = request.getfixturevalue(where)
    assert_same(query(spark, folder), folder, sql)


def test_compaction_keeps_rows_and_cuts_files(spark, sf01):
    lake = Lake(spark, fresh_folder(spark, "t-compact"))
    src = read_table(spark, sf01, "policies")
    lake.publish(src.repartition(50), "raw.p")
    before = list_files(spark, lake.location("raw.p")).count()
    mt.compact(lake, "raw.p", target_file_bytes=256 * 1024)
    after = list_files(spark, lake.location("raw.p")).count()
    assert before >= 50 and after < before
    assert normalized(lake.read("raw.p").collect()) == normalized(src.collect())


def test_zorder_lets_filters_skip_files(spark, sf01):
    lake = Lake(spark, fresh_folder(spark, "t-zorder"))
    lake.publish(read_table(spark, sf01, "migration_logs").repartition(16), "system.logs")
    mt.zorder(lake, "system.logs", ["source_name", "run_time"], min_files=16)
    logs = lake.read("system.logs")
    files_total = logs.select(F.input_file_name()).distinct().count()
    one_source = logs.where(F.col("source_name") == "claims_db_policies").select(F.input_file_name()).distinct().count()
    one_day = (
        logs.where(F.to_date("run_time") == F.lit("2024-06-15").cast("date")).select(F.input_file_name()).distinct().count()
    )
    assert files_total >= 8
    assert one_source < files_total and one_day < files_total


def test_retention_keeps_boundary_and_nulls(spark):
    rows = [(1, dt.datetime(2024, 6, 24)), (2, dt.datetime(2024, 6, 23, 23, 59, 59)), (3, None), (4, dt.datetime(2024, 6, 30))]
    df = spark.createDataFrame(rows, "id int, t timestamp")
    kept = sorted(r.id for r in mt.retained(df, "t", "7 DAYS", "2024-07-01 00:00:00").collect())
    assert kept == [1, 3, 4]
    kept_years = sorted(r.id for r in mt.retained(df, "t", "1 YEAR", "2025-06-24 00:00:00").collect())
    assert kept_years == [1, 3, 4]


def test_sweep_removes_only_superseded_files(spark, sf001):
    lake = Lake(spark, fresh_folder(spark, "t-sweep"))
    src = read_table(spark, sf001, "migration_logs")
    lake.publish(src, "system.m")
    mt.compact(lake, "system.m")
    assert mt.sweep(lake, "system.m", retention_hours=168).count() == 0
    listing = mt.sweep(lake, "system.m", retention_hours=0, delete=True).collect()
    assert listing and all(r.deleted for r in listing)
    assert normalized(lake.read("system.m").collect()) == normalized(src.collect())


def test_republish_switches_location_in_one_step(spark, sf001):
    lake = Lake(spark, fresh_folder(spark, "t-switch"))
    src = read_table(spark, sf001, "migration_logs")
    first = lake.publish(src, "system.s")
    before = lake.read("system.s")
    second = lake.publish(src.where(F.col("source_type") == "api"), "system.s")
    assert first != second and lake.location("system.s").endswith(second.rsplit("/", 1)[-1])
    assert before.count() == src.count()  # a reader that resolved the table earlier keeps its files
    assert lake.read("system.s").count() == src.where(F.col("source_type") == "api").count()
    third = lake.publish(src.select("source_name"), "system.s")  # new schema: table re-created
    assert lake.read("system.s").columns == ["source_name"] and third != second
