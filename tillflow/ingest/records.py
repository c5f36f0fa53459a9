"""Parse the eight raw string columns into typed records and add derived columns."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.cells import (
    is_missing,
    is_number,
    nearest_double,
    present,
    whole_number,
)
from tillflow.functions.clock import INVOICE_DATE_FORMAT
from tillflow.functions.lines import amount
from tillflow.operators.lines import with_invoice_time
from tillflow.operators.staging import expand_once
from tillflow.schema import FIELDS, UNKNOWN

log = logging.getLogger(__name__)

NUMERIC_FIELDS = ("quantity", "unit_price", "customer_id")


def validate_cells(raw_df: DataFrame) -> DataFrame:
    """Parse and validate each row's cells, preserving all input rows and columns.

    Adds `record` (the typed fields), `faults` (an error code per numeric field: `missing`,
    `not_number`, `out_of_range` or null) and `rejected` (true if any field has an error).
    """
    numeric_exprs = (
        f"{whole_number('quantity', 'int')} AS typed_quantity",
        f"{nearest_double('unit_price')} AS typed_unit_price",
        f"{whole_number('customer_id', 'bigint')} AS typed_customer_id",
    )
    record_exprs = {
        name: f"coalesce({present(name)}, '{UNKNOWN}')" for name in FIELDS
    } | {
        "description": present("description"),
        "quantity": "typed_quantity",
        "unit_price": "coalesce(typed_unit_price, double('NaN'))",
        "customer_id": "typed_customer_id",
    }
    error_exprs = {
        "quantity": _validation_error_sql("quantity", if_missing="'missing'"),
        "unit_price": _validation_error_sql("unit_price"),
        "customer_id": _validation_error_sql("customer_id"),
    }
    return raw_df.select(
        "*", expand_once(F.struct(*map(F.expr, numeric_exprs)))
    ).selectExpr(
        f"* EXCEPT ({', '.join(f'typed_{name}' for name in NUMERIC_FIELDS)})",
        f"{_struct_sql(record_exprs)} AS record",
        f"{_struct_sql(error_exprs)} AS faults",
        f"coalesce({', '.join(error_exprs.values())}) IS NOT NULL AS rejected",
    )


def _validation_error_sql(name: str, if_missing: str = "NULL") -> str:
    return f"""CASE
        WHEN typed_{name} IS NOT NULL THEN NULL
        WHEN {is_missing(name)} THEN {if_missing}
        WHEN {is_number(name)} THEN 'out_of_range'
        ELSE 'not_number'
    END"""


def _struct_sql(fields: dict[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def format_validation_errors() -> Column:
    """The faults that `check_cells` found, as text such as `quantity not_number`."""
    return F.concat_ws(
        ", ", *(F.expr(f"'{name} ' || faults.{name}") for name in NUMERIC_FIELDS)
    )


def normalize(raw_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return valid rows with raw cells replaced by typed fields, preserving other columns.

    With `strict`, a rejected row fails the job instead of being dropped.
    """
    is_rejected = F.col("rejected")
    passthrough_columns = [name for name in raw_df.columns if name not in FIELDS]
    if strict:
        row_json = F.to_json(F.struct(*raw_df.columns))
        error = F.raise_error(
            F.format_string(
                "rejected row (%s): %s", format_validation_errors(), row_json
            )
        )
        is_rejected = F.when(is_rejected, error).otherwise(False)
    return (
        validate_cells(raw_df)
        .filter(~is_rejected)
        .select(*passthrough_columns, "record.*")
    )


def count_rejected(raw_df: DataFrame) -> int:
    """Log and return the number of rows `normalize` drops. Reads only the numeric columns."""
    rejected_count = validate_cells(raw_df).filter("rejected").count()
    log.info("%d rows are rejected", rejected_count)
    return rejected_count


def enrich(records_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add `invoice_date_parsed` and the unrounded `total_amount`.

    An invalid date parses to null, or fails the job if `strict` is set.
    """
    invoice_time = F.col("invoice_time")
    if strict:
        message = F.format_string(
            f"invoice date '%s' is not {INVOICE_DATE_FORMAT}", "invoice_date"
        )
        is_invalid = invoice_time.isNull() & F.col("invoice_date").isNotNull()
        invoice_time = F.when(is_invalid, F.raise_error(message)).otherwise(
            invoice_time
        )
    return with_invoice_time(records_df).select(
        *records_df.columns,
        invoice_time.alias("invoice_date_parsed"),
        amount().alias("total_amount"),
    )
