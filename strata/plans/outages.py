"""Outages of pipeline stages: from a first failed run to the next success."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ordered import carried_forward
from strata.session import configure, read_table


def outages(runs: DataFrame) -> DataFrame:
    """Every outage of each stage in a run log: start, end (NULL while it lasts) and number of failed runs.

    Failures with the same next success belong to one outage. The success is
    carried back in time over the order of all runs, so a stage with most of
    the log is spread over many tasks. At equal times failures come first.
    Runs that are neither ``success`` nor ``failed`` or have not ended don't count.
    """
    ended = runs.where("status in ('success', 'failed') and end_time is not null and stage is not null")
    failed = F.col("status") == "failed"
    # from the newest run back; repeated successes at one moment are one
    moments = ended.select("stage", (-F.unix_micros("end_time")).alias("back"), failed.alias("failed"), F.when(failed, F.col("run_id")).alias("run_id"))
    success = F.when(~F.col("failed"), F.struct(F.col("stage").alias("of"), F.col("back").alias("at")))
    carried = carried_forward(moments.distinct().withColumn("success", success), ["stage", "back", "failed"], "success")
    end = F.when(F.col("success.of") == F.col("stage"), F.timestamp_micros(-F.col("success.at")))
    failures = carried.where("failed").withColumn("ended_at", end)
    found = failures.groupBy("stage", "ended_at").agg(
        F.timestamp_micros(-F.max("back")).alias("started_at"), F.count_distinct("run_id").alias("failed_runs")
    )
    return found.select("stage", "started_at", "ended_at", "failed_runs")


def stage_outages(spark: SparkSession, folder: str) -> DataFrame:
    """The outages in the run log."""
    configure(spark)
    return outages(read_table(spark, folder, "pipeline_runs"))


STAGE_OUTAGES_SQL = """
SELECT stage, MIN(end_time) AS started_at, ended_at, COUNT(DISTINCT run_id) AS failed_runs
FROM (SELECT *, MIN(end_time) FILTER (WHERE status = 'success') OVER (
        PARTITION BY stage ORDER BY end_time RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at
      FROM pipeline_runs WHERE status IN ('success', 'failed') AND end_time IS NOT NULL)
WHERE status = 'failed' GROUP BY stage, ended_at
"""
