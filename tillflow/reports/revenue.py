"""Revenue by invoice, day, month and country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import truncate_to_day, truncate_to_month
from tillflow.functions.lines import (
    amount,
    is_known,
    is_sale,
    total_returns,
    total_sales,
)
from tillflow.operators.grouping import aggregate_in_bounded_tasks
from tillflow.operators.lines import (
    filter_valid_dates,
    filter_sales_and_returns,
    with_invoice_time,
)
from tillflow.operators.ranking import most_frequent


def build_invoice_headers(lines: DataFrame) -> DataFrame:
    """Build one row per known invoice number; `conflicting` flags mixed countries or customers.

    Each header takes the earliest valid time, the lowest customer ID and the most frequent country.
    """
    invoiced_lines = lines.filter(is_known("invoice_no"))
    per_country = (
        with_invoice_time(invoiced_lines)
        .groupBy("invoice_no", "country")
        .agg(
            F.count("*").alias("lines"),
            F.min("invoice_time").alias("invoice_time"),
            F.min("customer_id").alias("lowest_customer"),
            F.max("customer_id").alias("highest_customer"),
            total_sales().alias("sales_amount"),
            total_returns().alias("return_amount"),
        )
    )
    has_multiple_customers = ~F.min("lowest_customer").eqNullSafe(
        F.max("highest_customer")
    )
    headers = per_country.groupBy("invoice_no").agg(
        F.sum("lines").alias("line_count"),
        F.min("invoice_time").alias("invoice_time"),
        F.min("lowest_customer").alias("customer_id"),
        most_frequent("country", "lines").alias("country"),
        ((F.count("*") > 1) | has_multiple_customers).alias("conflicting"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("return_amount").alias("return_amount"),
    )
    product_counts = aggregate_in_bounded_tasks(
        invoiced_lines, "invoice_no", _count_products_per_invoice
    )
    invoice_no, line_count, *other_columns = headers.columns
    return headers.join(product_counts, "invoice_no").select(
        invoice_no, line_count, "products", *other_columns
    )


def _count_products_per_invoice(lines: DataFrame) -> DataFrame:
    return lines.groupBy("invoice_no").agg(
        F.count_distinct("stock_code").alias("products")
    )


def grain() -> Column:
    """Return the aggregation level of a row in a cube over `country` and `invoice_month`."""
    grains = F.lit(["country_month", "country", "month", "total"])
    return F.get(grains, F.grouping_id().cast("int")).alias("grain")


def compute_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate sales, returns, invoices and customers by country and month, with all subtotals.

    Lines are pre-aggregated per invoice, because the cube expands every input row and each date
    then only needs parsing once per invoice. Lines without a valid date are excluded.
    """
    invoices = (
        filter_sales_and_returns(lines)
        .groupBy("country", "invoice_date", "invoice_no", "customer_id")
        .agg(
            total_sales().alias("sales_amount"),
            total_returns().alias("return_amount"),
            F.count("*").alias("line_count"),
        )
    )
    sum_columns = ["sales_amount", "return_amount", "line_count"]
    with_month = filter_valid_dates(invoices).withColumn(
        "invoice_month", truncate_to_month("invoice_time")
    )
    cube = with_month.cube("country", "invoice_month").agg(
        grain(),
        *(F.sum(name).alias(name) for name in sum_columns),
        F.count_distinct(F.when(is_known("invoice_no"), F.col("invoice_no"))).alias(
            "invoices"
        ),
        F.count_distinct("customer_id").alias("customers"),
    )
    return cube.select(
        "grain", "country", "invoice_month", *sum_columns, "invoices", "customers"
    )


def compute_daily_trend(lines: DataFrame) -> DataFrame:
    """Compute daily sales per country, with a 7-day moving average, YTD total and 7-day lag.

    The windows run over one row per day, and days without sales count as 0.
    """
    daily_sales = (
        filter_valid_dates(lines.filter(is_sale()))
        .groupBy("country", truncate_to_day("invoice_time").alias("invoice_day"))
        .agg(F.sum(amount()).alias("sales_amount"))
    )
    sales = F.sum("sales_amount")
    epoch_day = F.unix_date("invoice_day")
    day_window = Window.partitionBy("country").orderBy(epoch_day)
    ytd_window = Window.partitionBy("country", F.year("invoice_day")).orderBy(epoch_day)
    return daily_sales.select(
        "*",
        (sales.over(day_window.rangeBetween(-6, 0)) / 7).alias("average_7d"),
        sales.over(ytd_window).alias("year_to_date"),
        F.coalesce(sales.over(day_window.rangeBetween(-7, -7)), F.lit(0.0)).alias(
            "week_earlier"
        ),
    )


def estimate_order_value_percentiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per country, with relative rank error up to 1 / `accuracy`."""
    orders = (
        lines.filter(is_sale() & is_known("invoice_no"))
        .groupBy("country", "invoice_no")
        .agg(F.sum(amount()).alias("value"))
    )
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], accuracy
    )
    per_country = orders.groupBy("country").agg(
        F.count("*").alias("order_count"), estimates.alias("approx_value")
    )
    percentile_pairs = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "approx_value")
    )
    exploded = per_country.select("country", "order_count", percentile_pairs)
    return exploded.select("country", "pct", "order_count", "approx_value")
