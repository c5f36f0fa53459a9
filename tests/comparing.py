"""Helpers for comparing Spark and DuckDB results over the same tables."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.plans.definitions import expand_fragments
from tillflow.sources.tables import TABLE_SCHEMAS, table_path


def data_dir(scale: str) -> str:
    """Return the directory of shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(sf_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `sf_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(str(sf_dir), name))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{pattern}')"
                )
        return connection.sql(expand_fragments(statement)).to_arrow_table()


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted row tuples, comparing float columns last to tolerate rounding differences."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(records, key=lambda row: [_sort_key(row[i]) for i in column_order])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(rows(actual), rows(expected), strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def _sort_key(value: object) -> tuple:
    if value is None:
        return (1,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (0, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"{field.type.value_type}[]"
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
