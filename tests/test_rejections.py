"""What a job refuses is reported in full."""

import pytest

from strata.plans import lineage
from strata.session import fresh_folder
from strata.sinks.audit import Audit
from strata.sinks.lake import Lake


def test_every_definition_without_lineage_is_listed(spark):
    lake = Lake(spark, fresh_folder(spark, "t-lineage"))
    rows = [(f"d{i}", "macro" if i else "view", "refined.t", "SELECT * FROM raw.a") for i in range(30)]
    definitions = spark.createDataFrame(rows, "name string, type string, target_table string, sql string")
    assert lineage.record_lineage(lake, definitions).count() == 1
    assert Audit(lake).table("lineage_rejections").count() == 29


def test_appends_write_few_files_per_partition(spark):
    lake = Lake(spark, fresh_folder(spark, "t-append"))
    rows = spark.range(4000).selectExpr("id", "id % 3 AS part")
    lake.publish(rows, "raw.parted", ["part"])
    lake.append(rows.repartition(16), "raw.parted")
    table = lake.read("raw.parted")
    assert table.count() == 8000
    assert len(table.inputFiles()) <= 2 * 3
