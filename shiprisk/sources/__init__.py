"""Readers and writers: Parquet tables, CSV, JSON lines, documents, JDBC, streams."""
