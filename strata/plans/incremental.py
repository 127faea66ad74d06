"""Incremental policy loads by arrival day, and the late rows they skip.

A daily run reads the rows that arrived that day (UTC date of
extracted_at), keeps those whose change time is above the stored mark,
merges them into the curated table (insert_update on policy and
customer) and then advances the mark to the greatest change time seen.

``catch_up`` processes a whole backlog of arrival days in one pass with
exactly the result of running the days one after another: the mark
before each day is a running maximum over a per-day aggregate (one row
per day), and the table after the last day keeps, per key, the best row
of the last day that had a kept row. ``run_day`` is the single-day job.
"""

from __future__ import annotations

import copy
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import merge as merging
from strata.operators.dedupe import keep_first, latest
from strata.plans import harmonize as hz
from strata.plans.transform import run_transformation
from strata.session import checkpoint_root, configure, fresh_folder, read_table
from strata.sinks.audit import Audit, now
from strata.sinks.lake import Lake

DAILY_NAME = "policies_daily"
DAILY_TARGET = "curated.policies"

# The curated-policies transformation with the premium rule as a warning.
DAILY_SPEC = copy.deepcopy(hz.POLICIES_CURATED)
DAILY_SPEC["name"] = DAILY_NAME
DAILY_SPEC["target_table"] = DAILY_TARGET
DAILY_SPEC["validations"] = [
    {"column": "premium_amount", "rule": "premium_amount >= 0", "action": "warn"},
    {"column": "customer_id", "rule": "customer_id IS NOT NULL", "action": "drop"},
]
OUTPUT_COLUMNS = DAILY_SPEC["rules"]["final_columns"]


def arrival_day() -> F.Column:
    return F.to_date("extracted_at")


def day_marks(policies: DataFrame, stored_mark: dt.datetime | None = None) -> DataFrame:
    """Per arrival day: rows arrived, greatest change time, and the mark before it.

    ``stored_mark`` is the mark that earlier runs left.

    The running maximum runs over the per-day aggregate, which has one
    row per calendar day, so the unpartitioned window is small whatever
    the size of the feed.
    """
    per_day = policies.groupBy(arrival_day().alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("arrived"), F.max("last_updated_date").alias("day_max")
    )
    before = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.lit(stored_mark).cast("timestamp")
    return per_day.withColumn("mark", F.greatest(earlier, F.max("day_max").over(before)))


def _with_marks(policies: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    marks = (marks if marks is not None else day_marks(policies)).select("arrival_day", "mark")
    # one row per calendar day of arrivals: a small, bounded side
    return policies.withColumn("arrival_day", arrival_day()).join(F.broadcast(marks), "arrival_day")


def _skipped(mark: F.Column, value: F.Column) -> F.Column:
    return mark.isNotNull() & (value.isNull() | (value <= mark))


def late_rows(policies: DataFrame) -> DataFrame:
    """Per arrival day: rows arrived, rows skipped as at or below the mark, share."""
    rows = _with_marks(policies)
    out = rows.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count_if(_skipped(F.col("mark"), F.col("last_updated_date"))).alias("skipped"),
    )
    return out.select(
        "arrival_day", "arrived", "skipped", (F.col("skipped") / F.col("arrived")).alias("late_share")
    )


LATE_ROWS_SKIPPED_SQL = """
WITH d AS (SELECT CAST(extracted_at AS DATE) AS arrival_day, MAX(last_updated_date) AS day_max FROM policies GROUP BY 1),
m AS (SELECT arrival_day, MAX(day_max) OVER (ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM d)
SELECT m.arrival_day, COUNT(*) AS arrived,
       COUNT(*) FILTER (WHERE m.mark IS NOT NULL AND (p.last_updated_date IS NULL OR p.last_updated_date <= m.mark)) AS skipped,
       COUNT(*) FILTER (WHERE m.mark IS NOT NULL AND (p.last_updated_date IS NULL OR p.last_updated_date <= m.mark))
         / COUNT(*) AS late_share
FROM policies p JOIN m ON m.arrival_day = CAST(p.extracted_at AS DATE)
GROUP BY m.arrival_day
"""


def late_rows_skipped(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day, policy rows an incremental run skips as late."""
    configure(spark)
    return late_rows(read_table(spark, folder, "policies"))


def replay_days(policies: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """The curated table after merging every arrival day in order, in one pass."""
    rows = _with_marks(policies, marks)
    kept = rows.where(~_skipped(F.col("mark"), F.col("last_updated_date")) & F.col("CustomerID").isNotNull())
    order = [F.col("arrival_day").desc()] + [latest(c) for c in hz.POLICY_VERSION_ORDER if c not in ("CustomerID",)]
    best = keep_first(kept, ["PolicyID", "CustomerID"], order)
    return best.select(
        F.col("PolicyID").alias("policy_id"),
        F.col("CustomerID").alias("customer_id"),
        F.col("PolicyHolder").alias("policy_holder"),
        F.col("PolicyDate").alias("policy_date"),
        F.col("Status").alias("status"),
        F.col("PremiumAmount").alias("premium_amount"),
        "last_updated_date",
    )


def daily_audit_rows(policies: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Per arrival day with a non-empty slice: the new mark and the rule counts.

    The mark is the slice's greatest change time (NULL when all are NULL);
    the counts are over the day's slice deduplicated per (policy,
    customer), as each day's run would count them. One aggregate.
    """
    rows = _with_marks(policies, marks)
    slice_rows = rows.where(~_skipped(F.col("mark"), F.col("last_updated_date")))
    order = [latest(c) for c in hz.POLICY_VERSION_ORDER if c != "CustomerID"]
    deduped = keep_first(slice_rows, ["arrival_day", "PolicyID", "CustomerID"], order)
    return deduped.groupBy("arrival_day").agg(
        F.max("last_updated_date").alias("last_value"),
        F.count_if(F.col("PremiumAmount") < 0).cast("bigint").alias("premium"),
        F.count_if(F.col("CustomerID").isNull()).cast("bigint").alias("customer"),
    )


def catch_up(lake: Lake, policies: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Process every arrival day of ``policies`` in one pass, from the stored mark on.

    What earlier runs curated stays and is merged with, so two backlogs in
    turn give what one combined run gives, and a day that was processed
    before changes neither the table nor the audit rows.

    Reads the feed three times: the per-day marks (one row per day, kept
    in the shared checkpoint folder), the merged table, and one aggregate
    for the audit rows. Writes the curated table first, then the marks,
    validation rows and one lineage row per day, so a crash before the
    marks replays safely.
    """
    audit = Audit(lake)
    t = run_time or now()
    checkpoint_root(lake.spark)
    marks = day_marks(policies, audit.mark(DAILY_NAME)).checkpoint(eager=True)
    batch = replay_days(policies, marks)
    current = lake.read_or_none(DAILY_TARGET)
    lake.publish(merging.merge(current, batch, ["policy_id", "customer_id"], "insert_update"), DAILY_TARGET)
    per_day = daily_audit_rows(policies, marks).checkpoint(eager=True)
    stamp = F.lit(t).cast("timestamp")
    lineage = audit.table("transformation_lineage").where(F.col("transformation_name") == DAILY_NAME)
    known_days = lineage.select("rules").distinct().checkpoint(eager=True)
    audit.append_frame(
        "incremental_tracker",
        per_day.where(F.col("last_value").isNotNull())
        .select(F.lit(DAILY_NAME).alias("source_name"), "last_value", stamp.alias("processed_at")),
    )
    entries = F.array(
        F.struct(F.lit("premium_amount >= 0").alias("rule"), F.col("premium").alias("invalid_count"),
                 F.lit("warn").alias("action")),
        F.struct(F.lit("customer_id IS NOT NULL").alias("rule"), F.col("customer").alias("invalid_count"),
                 F.lit("drop").alias("action")),
    )
    audit.append_frame(
        "transformation_validations",
        per_day.select(F.inline(entries)).select(
            F.lit(DAILY_NAME).alias("transformation_name"), "rule", "invalid_count", "action", stamp.alias("run_time")
        ),
    )
    audit.append_frame(
        "transformation_lineage",
        marks.join(known_days, F.concat(F.lit("arrival_day="), F.col("arrival_day").cast("string")) == known_days["rules"], "left_anti")
        .select(F.lit(DAILY_NAME).alias("transformation_name"), F.lit("raw.policies").alias("source_table"),
                     F.lit(DAILY_TARGET).alias("target_table"),
                     F.concat(F.lit("arrival_day="), F.col("arrival_day").cast("string")).alias("rules"),
                     stamp.alias("run_time")),
    )
    return lake.read(DAILY_TARGET)


def run_day(spark: SparkSession, lake: Lake, policies: DataFrame, day: dt.date | str):
    """The single-day incremental run: slice above the mark, merge, advance."""
    day_rows = policies.where(arrival_day() == F.lit(str(day)).cast("date"))
    return run_transformation(spark, lake, DAILY_SPEC, source=day_rows)


def harmonize_policies_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The curated policy table after one incremental run per arrival day."""
    configure(spark)
    lake = Lake(spark, fresh_folder(spark, "policies-daily"))
    return catch_up(lake, read_table(spark, folder, "policies"))


HARMONIZE_POLICIES_DAILY_RUNS_SQL = """
WITH d AS (SELECT CAST(extracted_at AS DATE) AS arrival_day, MAX(last_updated_date) AS day_max FROM policies GROUP BY 1),
m AS (SELECT arrival_day, MAX(day_max) OVER (ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM d),
k AS (SELECT p.*, m.arrival_day FROM policies p JOIN m ON m.arrival_day = CAST(p.extracted_at AS DATE)
      WHERE (m.mark IS NULL OR p.last_updated_date > m.mark) AND p.CustomerID IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY PolicyID, CustomerID ORDER BY arrival_day DESC,
        last_updated_date DESC NULLS LAST, extracted_at DESC NULLS LAST, PremiumAmount DESC NULLS LAST,
        Status DESC NULLS LAST, PolicyHolder DESC NULLS LAST, PolicyDate DESC NULLS LAST) AS rn FROM k)
SELECT PolicyID AS policy_id, CustomerID AS customer_id, PolicyHolder AS policy_holder, PolicyDate AS policy_date,
       Status AS status, PremiumAmount AS premium_amount, last_updated_date
FROM b WHERE rn = 1
"""
