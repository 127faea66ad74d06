"""Table-level lineage from stored SQL definitions.

Source names are found by a keyword heuristic, not a SQL parser: every
name after FROM or JOIN (any case). Known limits: CTE names and the
column in ``EXTRACT(x FROM col)`` are caught too, and comma joins,
back-quoted and parenthesised sources are missed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import reachable
from strata.session import configure, fresh_folder, read_table
from strata.sinks.audit import Audit, now
from strata.sinks.lake import Lake

# Name after a FROM or JOIN keyword: letters, digits, '_' and '.'.
SOURCE_PATTERN = r"(?i)(?:FROM|JOIN)\s+([\p{L}\p{N}_.]+)"
LINEAGE_TYPES = ("table", "view")

log = logging.getLogger(__name__)


def source_edges(definitions: DataFrame) -> DataFrame:
    """One edge per (definition, distinct source name); 'unknown' if none.

    Input columns: name, type, target_table, sql. Only table and view
    definitions give edges. Output: transformation_name, source_table,
    target_table, rules (the SQL text).
    """
    names = F.array_distinct(F.regexp_extract_all(F.col("sql"), F.lit(SOURCE_PATTERN), 1))
    return (
        definitions.where(F.lower(F.col("type")).isin(*LINEAGE_TYPES))
        .select(
            F.col("name").alias("transformation_name"),
            F.explode_outer(names).alias("source_table"),
            "target_table",
            F.col("sql").alias("rules"),
        )
        .withColumn("source_table", F.coalesce("source_table", F.lit("unknown")))
        .select("transformation_name", "source_table", "target_table", "rules")
    )


def rejected_definitions(definitions: DataFrame) -> DataFrame:
    """Definitions whose type is neither table nor view (they give no edge)."""
    return definitions.where(~F.lower(F.col("type")).isin(*LINEAGE_TYPES) | F.col("type").isNull())


LINEAGE_FROM_SQL_SQL = r"""
SELECT name AS transformation_name, COALESCE(src, 'unknown') AS source_table, target_table, sql AS rules
FROM (SELECT *, UNNEST(CASE WHEN len(srcs) = 0 THEN [NULL] ELSE srcs END) AS src
      FROM (SELECT *, list_distinct(regexp_extract_all(sql, '(?i)(?:FROM|JOIN)\s+([\p{L}\p{N}_.]+)', 1)) AS srcs
            FROM sql_definitions WHERE lower(type) IN ('table', 'view')))
"""


def record_lineage(lake: Lake, definitions: DataFrame, run_time=None) -> DataFrame:
    """Append the definitions' edges to the lineage audit table.

    Definitions of another type give no edge; all of them go to the
    lineage rejections table, and the log has their number.
    """
    audit, moment = Audit(lake), F.lit(run_time or now()).cast("timestamp")
    rejected = rejected_definitions(definitions)
    total = rejected.count()
    if total:
        audit.append_frame("lineage_rejections", rejected.withColumn("run_time", moment))
        log.warning("%d definitions are neither table nor view; see %s", total, audit.name("lineage_rejections"))
    edges = source_edges(definitions)
    audit.append_frame("transformation_lineage", edges.withColumn("run_time", moment))
    return edges


def refined_lineage_from_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage edges of the stored refined SQL, appended to the lineage table."""
    configure(spark)
    lake = Lake(spark, fresh_folder(spark, "lineage"))
    record_lineage(lake, read_table(spark, folder, "sql_definitions"))
    return Audit(lake).table("transformation_lineage").drop("run_time")


def dependent_tables(lineage: DataFrame, definitions: DataFrame) -> DataFrame:
    """Every table with all tables and views that depend on it, however indirectly, and the fewest steps between them.

    Dependencies are those logged and those of the stored SQL. Names are
    lower-cased; a name without a schema is a query's own (a CTE, a column)
    and is left out.
    """
    edges = lineage.select("source_table", "target_table").union(source_edges(definitions).select("source_table", "target_table"))
    edges = edges.select(F.lower("source_table").alias("source"), F.lower("target_table").alias("target"))
    edges = edges.where(F.col("source").contains(".") & F.col("target").contains("."))
    return reachable(edges).select(F.col("source").alias("source_table"), F.col("target").alias("dependent_table"), "hops")


def lineage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What a change of each table reaches, from the lineage log and the stored SQL."""
    configure(spark)
    return dependent_tables(read_table(spark, folder, "transformation_lineage"), read_table(spark, folder, "sql_definitions"))


LINEAGE_IMPACT_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT lower(source_table) AS s, lower(target_table) AS t
  FROM (SELECT source_table, target_table FROM transformation_lineage
        UNION ALL SELECT source_table, target_table FROM ({LINEAGE_FROM_SQL_SQL}))
  WHERE contains(source_table, '.') AND contains(target_table, '.')),
r AS (SELECT s, t, 1 AS hops FROM e UNION SELECT r.s, e.t, r.hops + 1 FROM r JOIN e ON e.s = r.t WHERE r.hops < 12)
SELECT s AS source_table, t AS dependent_table, MIN(hops) AS hops FROM r GROUP BY s, t
"""
