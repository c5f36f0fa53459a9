"""Ingestion queries that read, cast, encode and publish data."""
