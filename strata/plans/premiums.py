"""Premiums that lie far outside what is usual in their customer segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quantiles import group_quantiles
from strata.plans import harmonize as hz
from strata.session import configure, read_table

#: How many times the distance between the quartiles a premium may lie outside of them.
REACH = 3
ANY_SPACE = r"[\s\p{Z}]+"


def outliers(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Current policies with a premium outside their segment's range, and all refunds (negative premiums).

    ``policies`` are current rows as delivered, ``customers`` harmonized
    ones. Refunds don't shape the ranges; missing and NaN premiums are left
    out. Segments differ neither by case nor by white space.
    """
    segment = F.lower(F.trim(F.regexp_replace("customer_segment", ANY_SPACE, " ")))
    known = customers.select(F.col("customer_id").alias("known_id"), segment.alias("segment"))
    premium = F.col("PremiumAmount")
    rows = (
        policies.where(premium.isNotNull() & ~F.isnan(premium))
        .join(known, F.col("CustomerID") == F.col("known_id"), "left")
        .select(
            F.col("PolicyID").alias("policy_id"), F.col("CustomerID").alias("customer_id"),
            F.coalesce("segment", F.lit("unknown")).alias("segment"), premium.alias("premium_amount"),
        )
    )
    ranges = group_quantiles(rows.where("premium_amount >= 0"), "segment", "premium_amount", {"q1": 0.25, "q3": 0.75})
    width = (F.col("q3") - F.col("q1")) * REACH
    bounds = ranges.select("segment", (F.col("q1") - width).alias("lower"), (F.col("q3") + width).alias("upper"))
    value = F.col("premium_amount")
    kind = F.when(value < 0, "refund").when(value < F.col("lower"), "low").when(value > F.col("upper"), "high")
    found = rows.join(bounds, "segment", "left").withColumn("kind", kind).where("kind IS NOT NULL")
    shown = [F.when(F.col("kind") != "refund", F.col(side)).alias(f"{side}_bound") for side in ("lower", "upper")]
    return found.select("policy_id", "customer_id", "segment", "premium_amount", "kind", *shown)


def premium_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds and unusual premiums among the current policies."""
    configure(spark)
    policies = hz.current_policies(read_table(spark, folder, "policies"))
    return outliers(policies, hz.customers_frame(spark, read_table(spark, folder, "customers")))


PREMIUM_OUTLIERS_SQL = rf"""
WITH c AS ({hz.CUSTOMERS_CLEANED_SQL}),
p AS (SELECT p.PolicyID AS policy_id, p.CustomerID AS customer_id, p.PremiumAmount AS premium_amount,
             COALESCE(lower(trim(regexp_replace(c.customer_segment, '[\s\p{{Z}}]+', ' ', 'g'), ' ')), 'unknown') AS segment
      FROM ({hz.CURRENT_POLICIES_SQL}) p LEFT JOIN c ON c.customer_id = p.CustomerID
      WHERE p.PremiumAmount IS NOT NULL AND NOT isnan(p.PremiumAmount)),
q AS (SELECT segment, quantile_cont(premium_amount, 0.25) AS q1, quantile_cont(premium_amount, 0.75) AS q3
      FROM p WHERE premium_amount >= 0 GROUP BY segment),
b AS (SELECT segment, q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound FROM q)
SELECT policy_id, customer_id, segment, premium_amount, 'refund' AS kind, CAST(NULL AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound
FROM p WHERE premium_amount < 0
UNION ALL
SELECT policy_id, customer_id, segment, premium_amount, CASE WHEN premium_amount < lower_bound THEN 'low' ELSE 'high' END, lower_bound, upper_bound
FROM p JOIN b USING (segment) WHERE premium_amount >= 0 AND (premium_amount < lower_bound OR premium_amount > upper_bound)
"""
