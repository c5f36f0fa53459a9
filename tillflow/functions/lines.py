"""Business rules for invoice lines, defined as column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schema import UNKNOWN

# Spark orders NaN above infinity, so the upper bound also excludes NaN.
_IS_PRICED_SQL = "unit_price > 0 AND unit_price < double('inf')"
_IS_SALE_SQL = f"{_IS_PRICED_SQL} AND quantity > 0"
_IS_RETURN_SQL = f"{_IS_PRICED_SQL} AND quantity < 0"
_AMOUNT_SQL = "quantity * unit_price"


def is_priced() -> Column:
    """Return whether the unit price is finite and positive."""
    return F.expr(_IS_PRICED_SQL)


def is_sale() -> Column:
    """Return whether the line is priced and has a positive quantity."""
    return F.expr(_IS_SALE_SQL)


def is_return() -> Column:
    """Return whether the line is priced and has a negative quantity."""
    return F.expr(_IS_RETURN_SQL)


def is_known(column: str) -> Column:
    """Return whether a string column has a value other than the `UNKNOWN` placeholder."""
    return F.expr(f"{column} != '{UNKNOWN}'")


def has_customer() -> Column:
    """Return whether the line belongs to a customer account rather than a guest."""
    return F.isnotnull("customer_id")


def amount() -> Column:
    """Return quantity times unit price, unrounded. The amount is negative for returns."""
    return F.expr(_AMOUNT_SQL)


def sale_cents() -> Column:
    """Return the sale amount in whole cents, rounded half up without a per-row decimal cast."""
    unrounded_cents = f"{_AMOUNT_SQL} * 100"
    return F.expr(f"floor({unrounded_cents}) + int({unrounded_cents} % 1 >= 0.5)")


def total_sales() -> Column:
    """Sum the sale amounts in a group; 0 if it has no sales."""
    return F.expr(f"sum(if({_IS_SALE_SQL}, {_AMOUNT_SQL}, 0))")


def total_returns() -> Column:
    """Sum the return amounts in a group as a positive value; 0 if it has no returns."""
    return F.expr(f"sum(if({_IS_RETURN_SQL}, -({_AMOUNT_SQL}), 0))")


def clean_description() -> Column:
    """Trim the description, collapse repeated spaces and uppercase ASCII letters; null if blank."""
    collapsed = F.regexp_replace(F.trim("description"), " {2,}", " ")
    uppercased = F.translate(collapsed, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(F.trim("description") != "", uppercased)
