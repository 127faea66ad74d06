"""strata: layered insurance ETL on Apache Spark.

Data moves landing -> raw -> harmonize -> refined. Every step is a
DataFrame / SQL / Structured Streaming job; audit tables record what ran,
and monitoring queries read those audit tables.

Subpackages:
    functions   column expressions (text, JSON, dates, hashing, names)
    sources     readers: table folders, files, JDBC, paged REST, manifests
    operators   DataFrame -> DataFrame building blocks (rules, joins,
                dedupe, merges, validation, expectations, maintenance)
    sinks       the lake (catalog tables that are published atomically
                per table) and the audit tables
    plans       the jobs of each layer and the monitoring reports
    streaming   Structured Streaming ingest and transform jobs
"""

__version__ = "0.1.0"
