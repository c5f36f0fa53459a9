"""Predefined pipelines that run the corpus operators on a directory of Parquet tables."""
