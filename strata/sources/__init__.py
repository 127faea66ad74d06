"""Readers: files in any Spark format, JDBC tables, paged REST feeds and file listings."""
