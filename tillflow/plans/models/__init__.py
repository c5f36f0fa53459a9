"""Queries that train, save and apply models."""
