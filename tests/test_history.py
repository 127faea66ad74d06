"""Policy history, cover at loss and the monthly portfolio."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import history
from strata.sinks import Audit, Lake
from tests.oracle import assert_same, normalized


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", ["policy_history", "claims_cover_at_loss", "portfolio_movement_monthly"])
def test_equal_to_sql(spark, name, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert_same(getattr(history, name)(spark, folder), folder, getattr(history, f"{name.upper()}_SQL"))


def test_any_split_gives_the_same_history(spark, odd, tmp_path):
    policies = spark.read.parquet(f"{odd}/policies.parquet")
    whole = history.update_policy_history(Lake(spark, f"{tmp_path}/whole"), policies).collect()
    lake = Lake(spark, f"{tmp_path}/parts")
    for day in ("2024-02-10", "2024-02-11", "2024-05-30", "2099-01-01"):
        table = history.update_policy_history(lake, policies.where(F.col("extracted_at") < F.lit(day).cast("timestamp")))
    assert normalized(table.collect()) == normalized(whole)
    # a repeated run finds nothing above the mark and leaves the table alone
    before = lake.location("curated.policy_history")
    history.update_policy_history(lake, policies)
    assert lake.location("curated.policy_history") == before
    assert Audit(lake).mark("policy_history", "system.policy_history_marks") == policies.agg(F.max("extracted_at")).first()[0]
    assert Audit(lake).mark("policy_history") is None


def test_late_version_splits_a_span_and_others_stay(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    schema = "policy_id long, valid_from timestamp, status string"
    first = history.with_spans(spark.createDataFrame([(1, day(1), "a"), (1, day(9), "b"), (2, day(3), "c")], schema))
    merged = history.merged_history(first, spark.createDataFrame([(1, day(5), "late"), (1, day(9), "again")], schema))
    rows = sorted((r.policy_id, r.valid_from.day, r.status, r.valid_to and r.valid_to.day, r.is_current) for r in merged.collect())
    assert rows == [(1, 1, "a", 5, False), (1, 5, "late", 9, False), (1, 9, "again", None, True), (2, 3, "c", None, True)]


def test_one_policy_with_most_claims(spark):
    versions = [(7, dt.datetime(2024, 1, d), "Active " if d % 2 else "x", float(d)) for d in range(1, 20)]
    table = spark.createDataFrame(versions, "policy_id long, valid_from timestamp, status string, premium_amount double")
    losses = spark.range(2000).select(
        F.col("id").alias("claim_id"), F.lit(7).cast("long").alias("policy_id"), F.date_add(F.lit("2023-12-30").cast("date"), (F.col("id") % 30).cast("int")).alias("claim_date"), F.lit(1.0).alias("claim_amount")
    )
    for r in history.cover_at_loss(losses, table).collect():
        day = min((r.claim_date - dt.date(2023, 12, 31)).days, 19)
        assert (r.premium_at_loss, r.covered) == ((float(day), day % 2 == 1) if day > 0 else (None, None))
