"""Streams started by the normal jobs from their specs."""

import os

import pytest
from pyspark.sql import functions as F

from strata.functions import json_field
from strata.plans.transform import run_transformation
from strata.sinks import Audit, Lake

SOURCE = {
    "name": "readings", "type": "storage", "storage_format": "parquet", "schema": "id long, note string",
    "target": {"schema": "staging", "table": "readings"}, "streaming": {"enabled": True, "trigger": "availableNow"},
}
LIVE = {
    "name": "readings_live", "source_table": "staging.readings", "target_table": "harmonize.readings_live",
    "rules": {"derive_columns": {"note": "trim(note)"}}, "validations": [{"rule": "id IS NOT NULL", "action": "drop"}],
    "streaming": {"enabled": True, "trigger": "availableNow", "checkpoint_path": "auto"},
}


def land(spark, folder, rows):
    spark.createDataFrame(rows, "id long, note string").coalesce(1).write.mode("append").parquet(folder)


def totals(lake):
    audit = Audit(lake)
    logged = audit.table("migration_logs").agg(F.sum(json_field("validation_results", "row_count").cast("long"))).first()[0]
    dropped = audit.table("transformation_validations").agg(F.sum("invalid_count")).first()[0]
    return lake.read("staging.readings").count(), logged, lake.read("harmonize.readings_live").count(), dropped


def test_only_tables_of_the_lake_are_streamed(spark, tmp_path):
    with pytest.raises(ValueError):
        run_transformation(spark, Lake(spark, str(tmp_path)), dict(LIVE, source_table="staging.unknown"))
