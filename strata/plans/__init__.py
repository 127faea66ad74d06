"""Jobs of each layer and the reports over the audit tables.

    landing      file checks on a manifest and the landing load
    raw          raw ingestion with one-pass profiles, drift and schema evolution
    transform    the rule engine behind every harmonize job
    harmonize    cleaned customers, claims, payments and policies
    incremental  daily policy loads, their one-pass catch-up, late rows
    merges       merging a later policy batch by strategy
    standardize  column-name normalization of the policy feed
    refined      reporting tables and views from SQL, with lineage
    lineage      table-level lineage from stored SQL
    analytics    cross-feed analyses of policies, claims, customers, payments
    quality      duplicate, key, presence, profile, checksum, drift, suites
    maintenance  compaction, clustering, retention and sweeping of audit tables
    monitoring   dashboard and alert queries over the audit tables
    orchestrate  one logged run through the selected layers
    config       job specs from YAML files

Each module has pure DataFrame functions and ``(spark, folder)`` jobs that
read the named Parquet tables of a folder.
"""
