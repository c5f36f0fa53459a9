"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.lines import filter_product_sales


def fit_demand_curves(
    lines: DataFrame, min_sales: int = 30, min_price_ratio: float = 1.01
) -> DataFrame:
    """Fit ln(quantity) = `intercept` + `elasticity` * ln(price) per product, by least squares.

    The fits use aggregate functions, so a high-volume product's lines are never shuffled to a single
    task. Products with few sales, constant quantity or little price variation are excluded as
    uninformative.
    """
    log_quantity = F.log("quantity")
    log_price = F.log("unit_price")
    is_informative = (
        (F.count("*") >= min_sales)
        & (F.max("quantity") > F.min("quantity"))
        & (F.max("unit_price") > min_price_ratio * F.min("unit_price"))
    )
    fits = (
        filter_product_sales(lines)
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("sale_count"),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            is_informative.alias("informative"),
        )
    )
    return fits.filter("informative").drop("informative")
