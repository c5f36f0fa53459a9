"""Common invoice line filters used by most jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import parse_invoice_date
from tillflow.functions.lines import has_customer, is_known, is_priced, is_sale
from tillflow.operators.staging import expand_once


def with_invoice_time(lines: DataFrame) -> DataFrame:
    """Add `invoice_time`, which is null where the date is invalid."""
    invoice_time = parse_invoice_date().alias("invoice_time")
    return lines.select("*", expand_once(F.struct(invoice_time)))


def filter_valid_dates(lines: DataFrame) -> DataFrame:
    """Return the lines with a valid date, parsed into `invoice_time`."""
    return with_invoice_time(lines).filter("invoice_time IS NOT NULL")


def filter_sales_and_returns(lines: DataFrame) -> DataFrame:
    """Return the priced lines with a non-zero quantity, covering both sales and returns."""
    return lines.filter(is_priced()).filter("quantity != 0")


def filter_product_sales(lines: DataFrame) -> DataFrame:
    """Return the sales with a known stock code."""
    return lines.filter(is_sale() & is_known("stock_code"))


def filter_customer_sales(lines: DataFrame) -> DataFrame:
    """Return the sales with a known customer and a valid date."""
    return filter_valid_dates(lines.filter(is_sale() & has_customer()))
