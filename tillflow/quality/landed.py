"""Data quality checks on landed lines, for defects that ingestion does not catch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import (
    interval_literal,
    minutes_between,
    parse_invoice_date,
)
from tillflow.functions.lines import has_customer, is_known, is_priced
from tillflow.maintenance.duplicates import deduplicate_records
from tillflow.operators.copies import content_fingerprint
from tillflow.operators.lines import filter_customer_sales, filter_product_sales
from tillflow.operators.lookup import LookupTable
from tillflow.operators.running import (
    magnitude_block,
    running_max,
    running_sum,
    group_total,
    with_running_aggregates,
    with_global_running_aggregates,
)
from tillflow.operators.staging import expand_once, materialize
from tillflow.schema import FIELDS


def build_quality_report(lines: DataFrame) -> DataFrame:
    """Count the rows failing each quality check, per country. A row may fail several checks."""
    defects = {
        "unknown_keys": ~is_known("invoice_no") | ~is_known("stock_code"),
        "no_description": F.col("description").isNull() | (F.trim("description") == ""),
        "no_customer": ~has_customer(),
        "bad_dates": parse_invoice_date().isNull(),
        "bad_prices": ~is_priced(),
        "negative_quantities": F.col("quantity") < 0,
        "zero_quantities": F.col("quantity") == 0,
    }
    copy_count = F.col("copies")
    records = deduplicate_records(lines)
    return records.groupBy("country").agg(
        F.sum(copy_count).alias("row_count"),
        *(
            F.sum(F.when(condition, copy_count).otherwise(0)).alias(name)
            for name, condition in defects.items()
        ),
        F.sum(copy_count - 1).alias("surplus_copies"),
    )


def reconcile(export_records: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each exported invoice with its landed lines, matching identical records one to one.

    Landed invoices that are not in the export are filtered out before the comparison.
    """
    export = materialize(
        export_records.filter(is_known("invoice_no")).select(*FIELDS), "export"
    )
    export_invoices = LookupTable(export.select("invoice_no").distinct(), "invoice_no")
    landed = export_invoices.join(lines.select(*FIELDS), "left_semi")
    record_counts = (
        export.withColumn("from_export", F.lit(True))
        .unionByName(landed.withColumn("from_export", F.lit(False)))
        .groupBy(*FIELDS)
        .agg(
            F.count_if("from_export").alias("in_export"),
            F.count_if(~F.col("from_export")).alias("in_landed"),
        )
    )
    count_diff = F.col("in_export") - F.col("in_landed")
    status = (
        F.when(F.col("landed_lines") == 0, "not_landed")
        .when(F.col("only_in_export") + F.col("only_in_landed") == 0, "same")
        .otherwise("different")
    )
    invoice_counts = record_counts.groupBy("invoice_no").agg(
        F.sum("in_export").alias("export_lines"),
        F.sum("in_landed").alias("landed_lines"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("only_in_export"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("only_in_landed"),
    )
    return invoice_counts.withColumn("status", status)


def find_invoice_number_gaps(lines: DataFrame) -> DataFrame:
    """Find gaps in the invoice number sequence. All letter prefixes share one sequence."""
    digits = F.regexp_extract("invoice_no", r"\A[A-Z]?([0-9]{1,18})\z", 1)
    numbers = lines.select(
        expand_once(F.struct(digits.try_cast("bigint").alias("number")))
    )
    with_previous = with_global_running_aggregates(
        numbers.filter("number IS NOT NULL").distinct(),
        order=["number"],
        previous=running_max("number"),
    )
    return with_previous.select(
        (F.col("previous") + 1).alias("gap_start"),
        (F.col("number") - 1).alias("gap_end"),
        (F.col("number") - F.col("previous") - 1).alias("missing_numbers"),
    ).filter(F.col("missing_numbers") > 0)


def find_duplicate_orders(
    lines: DataFrame, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find orders that duplicate the same customer's recent order under another invoice number.

    An order is a customer's sales with valid dates on one invoice. Orders are sorted globally so
    that duplicates are adjacent, which spreads even a heavily duplicated order across tasks.
    """
    orders = (
        filter_customer_sales(lines.filter(is_known("invoice_no")))
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_time").alias("invoice_time"),
            F.count("*").alias("line_count"),
            content_fingerprint("stock_code", "quantity", "unit_price").alias(
                "content"
            ),
        )
    )
    sort_keys = ["customer_id", "content", "invoice_time", "invoice_no"]
    minutes_apart = minutes_between("previous.invoice_time", "invoice_time")
    return (
        with_global_running_aggregates(
            orders, order=sort_keys, previous=running_max(F.struct(*sort_keys))
        )
        .filter("previous.customer_id = customer_id AND previous.content = content")
        .filter(
            F.col("invoice_time")
            <= F.col("previous.invoice_time") + interval_literal(within)
        )
        .select(
            "customer_id",
            "invoice_no",
            "invoice_time",
            F.col("previous.invoice_no").alias("previous_invoice_no"),
            minutes_apart.cast("int").alias("minutes_apart"),
            "line_count",
        )
    )


def compute_median_prices(lines: DataFrame) -> DataFrame:
    """Compute each product's exact lower `median_price` and `sale_count` from counts per price."""
    price_counts = (
        filter_product_sales(lines).groupBy("stock_code", "unit_price").count()
    )
    cumulative_counts = with_running_aggregates(
        materialize(price_counts.withColumnRenamed("count", "sales"), "price-counts"),
        by=["stock_code"],
        order=["unit_price"],
        block=magnitude_block("unit_price"),
        cheaper=running_sum("sales"),
        sale_count=group_total("sales"),
    )
    median_rank = F.shiftright(F.col("sale_count") + 1, 1)
    is_median = median_rank.between(
        F.col("cheaper") + 1, F.col("cheaper") + F.col("sales")
    )
    median = F.col("unit_price").alias("median_price")
    return cumulative_counts.filter(is_median).select(
        "stock_code", median, "sale_count"
    )


def find_price_outliers(
    lines: DataFrame, factor: float = 5.0, min_sales: int = 10
) -> DataFrame:
    """Find sales priced more than `factor` times above or below their product's median."""
    eligible_products = compute_median_prices(lines).filter(
        F.col("sale_count") >= min_sales
    )
    medians = LookupTable(eligible_products, "stock_code")
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        medians.join(filter_product_sales(lines))
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
        .select(
            "invoice_no",
            "stock_code",
            "invoice_date",
            "quantity",
            price,
            median,
            "direction",
        )
    )
