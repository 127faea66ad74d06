"""Column-name standardization of the policy feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.transforms import normalize_column_names
from strata.session import configure, read_table

def normalize_column_names_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Every policies row under snake-cased names (PolicyID -> policy_i_d).

    Raises before anything is written when two names would collide.
    """
    configure(spark)
    return normalize_column_names(read_table(spark, folder, "policies"))


NORMALIZE_COLUMN_NAMES_POLICIES_SQL = """
SELECT PolicyID AS policy_i_d, CustomerID AS customer_i_d, PolicyHolder AS policy_holder, PolicyDate AS policy_date,
       Status AS status, PremiumAmount AS premium_amount, last_updated_date, extracted_at
FROM policies
"""
