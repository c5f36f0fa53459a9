"""Queries that stream the topic to Parquet and recover from shutdowns and crashes."""
