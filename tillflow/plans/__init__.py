"""Predefined queries that run each job against a directory of retail tables.

Each is a function `(spark, data_dir) -> DataFrame` in its subpackage's `queries` module. Any output
is written to a new path in the shared directory (see `operators.staging`). Deterministic queries
have an independent SQL reference implementation in `<function>.sql` next to the module.
"""
