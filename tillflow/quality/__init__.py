"""Data quality checks for exports, the topic and landed lines."""
