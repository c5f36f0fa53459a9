"""Conversions between raw export values, typed records and topic messages."""
