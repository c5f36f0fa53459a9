"""Product reports: descriptions, prices, sales and returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import truncate_to_day, truncate_to_month
from tillflow.functions.lines import (
    amount,
    clean_description,
    has_customer,
    is_known,
    sale_cents,
)
from tillflow.operators.graph import connected_components
from tillflow.operators.lines import (
    filter_valid_dates,
    filter_product_sales,
    filter_sales_and_returns,
    with_invoice_time,
)
from tillflow.operators.lookup import LookupTable
from tillflow.operators.ranking import most_frequent, top_per_group
from tillflow.operators.running import (
    row_count,
    running_sum,
    group_total,
    with_global_running_aggregates,
)
from tillflow.operators.staging import materialize


def count_descriptions(lines: DataFrame) -> DataFrame:
    """Count `sales` per product and cleaned `description`, including null descriptions.

    Lines are pre-aggregated, so cleaning runs once per raw description instead of once per line.
    """
    return _count_cleaned_descriptions(
        filter_product_sales(lines).groupBy("stock_code", "description").count()
    )


def get_canonical_descriptions(lines: DataFrame) -> DataFrame:
    """Return each product's most frequent cleaned `description` and its number of variants."""
    return _select_canonical_descriptions(count_descriptions(lines))


def get_most_frequent_prices(lines: DataFrame) -> DataFrame:
    """Return each product's `sales` count and `usual_price` (most frequent, lowest on ties)."""
    price_counts = (
        filter_product_sales(lines).groupBy("stock_code", "unit_price").count()
    )
    usual_price = most_frequent("unit_price", "count").alias("usual_price")
    return price_counts.groupBy("stock_code").agg(
        usual_price, F.sum("count").alias("sales")
    )


def catalog(lines: DataFrame) -> DataFrame:
    """Build one row per product sold: canonical description, usual price and sales statistics."""
    variants = (
        with_invoice_time(filter_product_sales(lines))
        .groupBy("stock_code", "description", "unit_price")
        .agg(
            F.count("*").alias("count"),
            F.min("invoice_time").alias("first"),
            F.max("invoice_time").alias("last"),
        )
    )
    variants = materialize(variants, "variants")
    price_stats = variants.groupBy("stock_code", "unit_price").agg(
        F.sum("count").alias("sales"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    product_stats = price_stats.groupBy("stock_code").agg(
        most_frequent("unit_price", "sales").alias("usual_price"),
        F.sum("sales").alias("sale_count"),
        F.min("first").alias("first_sold_at"),
        F.max("last").alias("last_sold_at"),
    )
    return _select_canonical_descriptions(_count_cleaned_descriptions(variants)).join(
        product_stats, "stock_code"
    )


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history; `valid_to` is exclusive, and null for the current price.

    A product's daily price is its most frequent one that day. Days without sales do not end a period.
    """
    daily_prices = (
        filter_valid_dates(filter_product_sales(lines))
        .groupBy(
            "stock_code", truncate_to_day("invoice_time").alias("day"), "unit_price"
        )
        .count()
        .groupBy("stock_code", "day")
        .agg(most_frequent("unit_price", "count").alias("unit_price"))
    )
    product_window = Window.partitionBy("stock_code")
    day_window = product_window.orderBy("day")
    with_change_flag = daily_prices.select(
        "*",
        (~F.col("unit_price").eqNullSafe(F.lag("unit_price").over(day_window))).alias(
            "changes"
        ),
        (F.count("*").over(product_window) - F.row_number().over(day_window) + 1).alias(
            "days_left"
        ),
    )
    return with_change_flag.filter("changes").select(
        "stock_code",
        F.col("day").alias("valid_from"),
        F.lead("day").over(day_window).alias("valid_to"),
        "unit_price",
        (F.col("days_left") - F.lead("days_left", 1, 0).over(day_window)).alias(
            "selling_days"
        ),
    )


def find_best_sellers(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the `top_n` products by units sold in each country and month."""
    totals = (
        filter_valid_dates(filter_product_sales(lines))
        .groupBy(
            "country",
            truncate_to_month("invoice_time").alias("invoice_month"),
            "stock_code",
        )
        .agg(F.sum("quantity").alias("units"), F.sum(amount()).alias("sales_amount"))
    )
    group_keys = ["country", "invoice_month"]
    ranked = top_per_group(
        totals,
        by=group_keys,
        order=[F.desc("units"), "stock_code"],
        count=top_n,
        rank="sales_rank",
    )
    return ranked.select(
        *group_keys, "sales_rank", "stock_code", "units", "sales_amount"
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the revenue share of those ranked higher."""
    revenue = (
        filter_product_sales(lines)
        .groupBy("stock_code")
        .agg(F.sum(sale_cents()).alias("cents"))
    )
    decimal_cents = F.col("cents").cast("decimal(19, 0)")
    ranked = with_global_running_aggregates(
        revenue.filter(F.col("cents") > 0),
        order=[F.desc("cents"), "stock_code"],
        position=row_count(),
        ahead=running_sum(decimal_cents),
        total=group_total(decimal_cents),
    )
    preceding_cents = F.col("ahead")
    total_cents = F.col("total")
    abc_class = (
        F.when(preceding_cents * 100 < total_cents * a_percent, "A")
        .when(preceding_cents * 100 < total_cents * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        F.col("cents").alias("revenue_cents"),
        (F.col("position") + 1).alias("revenue_rank"),
        (
            (preceding_cents + decimal_cents).cast("double")
            / total_cents.cast("double")
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_return_rates(lines: DataFrame) -> DataFrame:
    """Compute each product's units sold and returned, return rate and customer counts."""
    quantity = F.col("quantity").cast("bigint")
    per_customer = (
        filter_sales_and_returns(lines.filter(is_known("stock_code")))
        .groupBy("stock_code", "customer_id")
        .agg(
            F.sum(F.greatest(quantity, F.lit(0))).alias("sold"),
            F.sum(F.greatest(-quantity, F.lit(0))).alias("returned"),
        )
    )
    return per_customer.groupBy("stock_code").agg(
        F.sum("sold").alias("units_sold"),
        F.sum("returned").alias("units_returned"),
        F.try_divide(F.sum("returned"), F.sum("sold")).alias("return_rate"),
        F.count_if(has_customer() & (F.col("sold") > 0)).alias("buyers"),
        F.count_if(has_customer() & (F.col("returned") > 0)).alias("returners"),
    )


def group_product_families(
    lines: DataFrame, min_sales: int = 2, share_denominator: int = 10
) -> DataFrame:
    """Group renamed or relisted stock codes into families connected by shared descriptions.

    A description must appear on at least `min_sales` and at least 1 / `share_denominator` of a
    code's sales, which stops typos from linking unrelated products. Each code gets an edge only to
    the smallest code with the same description, so the edge count is linear in the number of codes.
    """
    description_counts = materialize(count_descriptions(lines), "descriptions")
    totals = description_counts.groupBy("stock_code").agg(
        F.sum("sales").alias("all_sales")
    )
    totals_lookup = LookupTable(totals, "stock_code")
    candidates = description_counts.filter(
        F.col("description").isNotNull() & (F.col("sales") >= min_sales)
    )
    product_names = totals_lookup.join(candidates).filter(
        F.col("sales") * share_denominator >= F.col("all_sales")
    )

    name_stats = product_names.groupBy("description").agg(
        F.min("stock_code").alias("first_code"), F.count("*").alias("codes")
    )
    edges = LookupTable(name_stats.filter("codes > 1"), "description").join(
        product_names
    )
    components = connected_components(
        edges.selectExpr("stock_code AS a", "first_code AS b")
    )
    families = components.groupBy("component").agg(
        F.min("node").alias("family_code"), F.count("*").alias("family_size")
    )
    family_members = LookupTable(families, "component").join(components)
    return totals_lookup.rows.join(
        family_members, F.col("stock_code") == F.col("node"), "left"
    ).select(
        "stock_code",
        F.coalesce("family_code", "stock_code").alias("family_code"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def _count_cleaned_descriptions(raw_counts: DataFrame) -> DataFrame:
    by_description = raw_counts.groupBy(
        "stock_code", clean_description().alias("description")
    )
    return by_description.agg(F.sum("count").alias("sales"))


def _select_canonical_descriptions(description_counts: DataFrame) -> DataFrame:
    return description_counts.groupBy("stock_code").agg(
        most_frequent("description", "sales").alias("description"),
        F.count("description").alias("description_variants"),
    )
