"""Queries that report on revenue, products and customers."""
