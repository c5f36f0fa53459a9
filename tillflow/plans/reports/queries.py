"""Reports on the landed lines. Tables go to `output` (must not exist yet) or to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.staging import scratch_path, write_parquet_table
from tillflow.plans.inputs import read_landed_lines
from tillflow.reports import customers, products, revenue, sampling

SCORING_DAY = date(2024, 4, 1)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per invoice."""
    return revenue.build_invoice_headers(read_landed_lines(spark, data_dir))


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, returns, invoices and customers by country and month, with subtotals."""
    return revenue.compute_monthly_revenue(read_landed_lines(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per country with 7-day average, year-to-date and prior-week values."""
    return revenue.compute_daily_trend(read_landed_lines(spark, data_dir))


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value in each country."""
    return revenue.estimate_order_value_percentiles(read_landed_lines(spark, data_dir))


def product_catalog_from_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return a catalog with each product's canonical description and typical price."""
    catalog = products.catalog(read_landed_lines(spark, data_dir))
    return write_parquet_table(catalog, output or scratch_path(spark, "products"))


def product_price_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return each product's price history as validity intervals."""
    history = products.build_price_history(read_landed_lines(spark, data_dir))
    return write_parquet_table(history, output or scratch_path(spark, "price-history"))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and month."""
    return products.find_best_sellers(read_landed_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign each an ABC class."""
    return products.assign_abc_classes(read_landed_lines(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and the number of customers who returned it."""
    return products.compute_return_rates(read_landed_lines(spark, data_dir))


def link_relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes into product families, linked transitively by shared descriptions."""
    return products.group_product_families(read_landed_lines(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, *, as_of: date = SCORING_DAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_landed_lines(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who buy in each later month."""
    return customers.compute_cohort_retention(read_landed_lines(spark, data_dir))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line to the customer's most recent prior purchase of that product."""
    return customers.match_returns_to_latest_purchase(
        read_landed_lines(spark, data_dir)
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write distinct-customer sketches per country and month, and estimate every subtotal."""
    sketches = customers.build_customer_sketches(read_landed_lines(spark, data_dir))
    return customers.estimate_distinct_customers(
        write_parquet_table(sketches, output or scratch_path(spark, "sketches"))
    )


def sample_invoices_by_country(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.1,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Return a reproducible sample of invoices, stratified by country, and write their lines."""
    lines = read_landed_lines(spark, data_dir)
    path = output or scratch_path(spark, "sample")
    return sampling.write_sample(lines, path, share=share, seed=seed)
