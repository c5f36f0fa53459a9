"""Queries that check the data quality of exports, the topic and landed lines."""
