"""Changes to single partitions leave the others alone, and layouts hold within partitions."""

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import maintenance as mt
from strata.operators.dedupe import latest
from strata.operators.partitions import merge_partitions
from strata.plans import claims_batches, outages
from strata.sinks import Audit, Lake
from strata.sources.manifest import list_files
from strata.streaming.current import start_current
from tests.oracle import assert_same

REPORTS = [
    (claims_batches.merge_claims_by_month, claims_batches.MERGE_CLAIMS_BY_MONTH_SQL),
    (claims_batches.publish_checked_claims, claims_batches.PUBLISH_CHECKED_CLAIMS_SQL),
    (outages.stage_outages, outages.STAGE_OUTAGES_SQL),
]
SCHEMA = "id long, part string, v double"


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_equal_to_sql(spark, report, sql, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert_same(report(spark, folder), folder, sql)


def rows(df):
    return sorted((tuple(r) for r in df.select("id", "part", "v").collect()), key=repr)


def files(lake, name, part):
    table = lake.read(name).where(F.col("part").eqNullSafe(part))
    return {r[0] for r in table.select("_metadata.file_path").distinct().collect()}


def test_merge_rewrites_touched_partitions_only(spark, tmp_path):
    lake, name = Lake(spark, str(tmp_path)), "t_parts.merged"
    stored = [(1, "a/b", 1.0), (2, "a/b", 2.0), (3, "it's", 3.0), (4, None, 4.0), (5, "gone", 5.0), (None, "x", 6.0), (7, "x", 7.0)]
    lake.publish(spark.createDataFrame(stored, SCHEMA), name, ["part"])
    untouched = files(lake, name, "a/b"), files(lake, name, "x")
    batch = spark.createDataFrame([(3, "it's", None), (4, "new", 4.5), (5, None, 5.5), (9, "it's", 9.0)], SCHEMA)
    for _ in range(2):
        touched = merge_partitions(lake, name, batch, ["id"])
        assert rows(lake.read(name)) == rows(spark.createDataFrame([*stored[:2], *stored[5:]], SCHEMA).union(batch))
        assert (files(lake, name, "a/b"), files(lake, name, "x")) == untouched
    assert {t[0] for t in touched} == {"it's", "new", None}
    # a partition that became empty can be filled again without its old rows
    lake.append(spark.createDataFrame([(8, "gone", 8.0), (10, "it's", 1.0)], SCHEMA), name)
    assert rows(lake.read(name).where("part = 'gone'")) == [(8, "gone", 8.0)]
    assert lake.read(name).where("part = \"it's\"").count() == 3
    assert merge_partitions(lake, name, spark.createDataFrame([(10, "it's", 2.0), (77, "a/b", 0.0)], SCHEMA), ["id"], "update_only") == [("it's",)]
    assert lake.read(name).where("id = 77 or v = 1.0").count() == 1
    assert merge_partitions(lake, name, batch.limit(0), ["id"]) == []


def test_failed_merge_changes_nothing(spark, tmp_path):
    lake, name = Lake(spark, str(tmp_path)), "t_parts.failed"
    lake.publish(spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], SCHEMA), name, ["part"])
    before = rows(lake.read(name))
    bad = spark.createDataFrame([(1, "b", 3.0)], SCHEMA).withColumn("v", F.when(F.col("v") > 2, F.raise_error(F.lit("broken"))).cast("double"))
    with pytest.raises(Exception, match="broken"):
        merge_partitions(lake, name, bad, ["id"])
    assert rows(lake.read(name)) == before


def test_layout_holds_within_partitions(spark, tmp_path):
    lake, name = Lake(spark, str(tmp_path)), "t_parts.laid_out"
    data = spark.range(40000).selectExpr("id", "if(id % 4 = 0, null, 'p' || id % 2) as part", "rand(1) as v")
    lake.publish(data, name, ["part"])
    wanted, size = rows(lake.read(name)), mt.live_bytes(lake, name)
    mt.compact(lake, name, size // 12)
    assert 10 <= list_files(spark, lake.location(name)).count() <= 18
    assert rows(lake.read(name)) == wanted
    mt.zorder(lake, name, ["id", "v"], min_files=24)
    ranges = lake.read(name).groupBy("_metadata.file_path").agg(F.min("id").alias("low"), F.min("v").alias("least"))
    total = ranges.count()
    # narrow filters on either column skip files, which rows in any other order would not allow
    assert total >= 24 and ranges.where("low < 2000").count() < 0.7 * total and ranges.where("least < 0.05").count() < 0.7 * total
    assert rows(lake.read(name)) == wanted


def test_batches_held_back(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    suite = {"name": "s", "rules": [{"column": "v", "max": 10, "severity": "critical"}, {"column": "v", "min": 0, "severity": "warning"}]}
    days = [(1, "d1", 1.0), (1, "d2", 2.0), (2, "d2", -1.0), (3, "d3", 11.0), (4, "d4", None), (5, "d5", 5.0), (5, "d5", 5.0), (3, "d6", float("nan"))]
    report = []
    for part in (days[:3], days[3:]):
        batches = spark.createDataFrame(part, SCHEMA)
        report += claims_batches.publish_batches(lake, batches, "part", suite, "id", [latest("v")], "t_parts.ok", "t_parts.held").collect()
    assert [(r.part, r.warned, r.published, r.table_rows) for r in sorted(report)] == [
        ("d1", False, True, 1), ("d2", True, True, 2), ("d3", False, False, 2), ("d4", True, False, 2), ("d5", False, True, 3), ("d6", False, False, 3)
    ]
    assert rows(lake.read("t_parts.ok")) == [(1, "d2", 2.0), (2, "d2", -1.0), (5, "d5", 5.0)]
    assert lake.read("t_parts.held").count() == 3
    assert Audit(lake).table("transformation_validations").count() == 12


def test_current_rows_in_any_order(spark, tmp_path):
    changes = [(1, "b", 1.0), (1, "c", 0.0), (2, None, 1.0), (1, "a", 9.0), (1, "c", 0.0), (2, "a", None)]
    for run, lots in enumerate([[changes], [changes[3:], changes[:3]], [[c] for c in reversed(changes)]]):
        lake, landing = Lake(spark, str(tmp_path / f"lake{run}")), str(tmp_path / f"in{run}")
        for lot in lots:
            spark.createDataFrame(lot, SCHEMA).write.mode("append").parquet(landing)
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
            start_current(lake, stream, f"t_parts.now{run}", ["id"], [latest("part"), latest("v")], str(tmp_path / f"mark{run}")).awaitTermination()
        assert rows(lake.read(f"t_parts.now{run}")) == [(1, "c", 0.0), (2, "a", None)]
