"""How claims of a month of loss developed as later reports came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import configure, read_table


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def development_triangle(claims: DataFrame) -> DataFrame:
    """Per month of loss and later month: the claims known by then and their amount as known by then.

    Each claim has one row per month in which it was reported or revised,
    valid until the next such month. These spans are added up before they
    meet the months that they cover, so a claim has no row for months
    without news, and sums don't lose digits as running differences would.
    """
    reported = month_number(F.col("reported_at"))
    latest = F.max(F.struct("reported_at", "claim_amount")).alias("latest")
    monthly = claims.groupBy("claim_id", reported.alias("reported")).agg(latest, F.min("claim_date").alias("dated"))
    loss = F.trunc(F.min("dated").over(Window.partitionBy("claim_id")), "month")
    dated = monthly.withColumn("loss_month", loss).where("loss_month IS NOT NULL")
    development = F.greatest(F.col("reported") - month_number(F.col("loss_month")), F.lit(0))
    revisions = dated.groupBy("claim_id", "loss_month", development.alias("development_month")).agg(F.max("latest").alias("latest"))
    until = F.lead("development_month").over(Window.partitionBy("claim_id").orderBy("development_month"))
    spans = (
        revisions.withColumn("until", until)
        .groupBy("loss_month", F.col("development_month").alias("since"), "until")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("latest.claim_amount").alias("amount"))
    )
    cells = spans.select("loss_month", F.col("since").alias("development_month")).distinct()
    covered = (F.col("since") <= F.col("development_month")) & (F.col("until").isNull() | (F.col("until") > F.col("development_month")))
    return (
        cells.join(spans, "loss_month")
        .where(covered)
        .groupBy("loss_month", "development_month")
        .agg(F.sum("claims").alias("known_claims"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("claimed_amount"))
    )


def claims_development_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """The development triangle of all claims, revisions included."""
    configure(spark)
    return development_triangle(read_table(spark, folder, "claims"))


CLAIMS_DEVELOPMENT_TRIANGLE_SQL = """
WITH l AS (SELECT claim_id, date_trunc('month', MIN(claim_date)) AS loss FROM claims GROUP BY claim_id HAVING MIN(claim_date) IS NOT NULL),
r AS (SELECT c.*, l.loss, greatest((year(reported_at) - year(loss)) * 12 + month(reported_at) - month(loss), 0) AS d
      FROM claims c JOIN l USING (claim_id)),
g AS (SELECT DISTINCT loss, d FROM r),
k AS (SELECT g.loss, g.d, r.claim_id, r.claim_amount,
             row_number() OVER (PARTITION BY g.loss, g.d, r.claim_id ORDER BY r.reported_at DESC, r.claim_amount DESC NULLS LAST) AS rn
      FROM g JOIN r ON r.loss = g.loss AND r.d <= g.d)
SELECT CAST(loss AS DATE) AS loss_month, CAST(d AS INTEGER) AS development_month, COUNT(*) AS known_claims,
       COALESCE(SUM(claim_amount), 0) AS claimed_amount
FROM k WHERE rn = 1 GROUP BY loss, d
"""
