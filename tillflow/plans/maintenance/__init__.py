"""Queries that write a copy of the landed lines and run table maintenance on it."""
