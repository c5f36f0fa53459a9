"""Spark jobs for retail invoice lines: ingestion (CSV to topic to Parquet) and downstream processing."""

__version__ = "0.1.0"
