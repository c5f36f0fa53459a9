"""Customer reports: RFM scores, cohort retention, returns and distinct counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import truncate_to_day, truncate_to_month
from tillflow.functions.lines import (
    amount,
    has_customer,
    is_known,
    is_return,
    is_sale,
    sale_cents,
)
from tillflow.operators.lines import filter_customer_sales, filter_valid_dates
from tillflow.operators.lookup import LookupTable
from tillflow.operators.running import (
    magnitude_block,
    running_sum,
    group_total,
    with_running_aggregates,
)
from tillflow.operators.staging import materialize
from tillflow.reports.revenue import grain

_NUM_SCORE_BUCKETS = 5


def compute_rfm_scores(lines: DataFrame, as_of: date) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and spend, using sales before `as_of`.

    Each score is a quintile based on the fraction of customers ranked strictly lower, so ties get
    the same score.
    """
    day = truncate_to_day("invoice_time")
    invoices = (
        filter_customer_sales(lines)
        .filter(day < F.lit(as_of))
        .groupBy("customer_id", "invoice_no")
        .agg(F.max(day).alias("day"), F.sum(sale_cents()).alias("cents"))
    )
    customers = invoices.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("day")).alias("recency_days"),
        F.count_if(is_known("invoice_no")).alias("invoices"),
        F.sum("cents").alias("spend_cents"),
    )
    return _with_quintile_scores(
        materialize(customers, "customers"),
        recency_score=-F.col("recency_days"),
        frequency_score=F.col("invoices"),
        spend_score=F.col("spend_cents"),
    )


def _with_quintile_scores(customers: DataFrame, **metrics: Column) -> DataFrame:
    """Add a quintile score per metric, using exact thresholds to avoid sorting the customers."""
    value_counts = (
        customers.select(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        by=["name"],
        order=["merit"],
        block=F.signum("merit").cast("int") * magnitude_block(F.abs("merit")),
        worse=running_sum("count"),
        everyone=group_total("count"),
    )
    score = F.expr(f"1 + {_NUM_SCORE_BUCKETS} * worse DIV everyone").alias("score")
    thresholds = cumulative_counts.groupBy("name", score).agg(F.min("merit")).collect()

    scores = {name: F.lit(1) for name in metrics}
    for name, quintile, lower_bound in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= lower_bound, quintile).otherwise(
            scores[name]
        )
    return customers.withColumns(scores)


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first purchase month."""
    customer_months = (
        filter_customer_sales(lines)
        .groupBy("customer_id", truncate_to_month("invoice_time").alias("month"))
        .agg(F.sum(amount()).alias("sales_amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_age = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity = customer_months.groupBy("cohort_month", cohort_age).agg(
        F.count("*").alias("active_customers"),
        F.sum("sales_amount").alias("sales_amount"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "sales_amount",
    )


def match_returns_to_latest_purchase(lines: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that product at or before it.

    Sales and returns are unioned into one row per customer, product and minute, and the latest sale
    is forward-filled. Each return matches at most one sale.
    """
    join_keys = ["customer_id", "stock_code"]
    keyed_lines = lines.filter(has_customer() & is_known("stock_code"))
    returns = filter_valid_dates(keyed_lines.filter(is_return()))
    returns = materialize(
        returns.select("invoice_no", *join_keys, "quantity", "invoice_time"), "returns"
    )
    return_keys = LookupTable(returns.select(*join_keys).distinct(), *join_keys)
    sales = filter_valid_dates(
        return_keys.join(keyed_lines.filter(is_sale()), "left_semi")
    )

    sale = F.struct("invoice_time", "invoice_no", "unit_price").alias("sale")
    timeline = (
        sales.select(*join_keys, "invoice_time", sale)
        .unionByName(
            returns.select(*join_keys, "invoice_time"), allowMissingColumns=True
        )
        .groupBy(*join_keys, "invoice_time")
        .agg(
            F.max("sale").alias("sale"),
            F.max(F.col("sale").isNull()).alias("has_return"),
        )
    )
    latest_sale = F.max("sale").over(
        Window.partitionBy(*join_keys).orderBy("invoice_time")
    )
    matches = timeline.withColumn("sale", latest_sale).filter("has_return")
    matched_returns = LookupTable(matches, *join_keys, "invoice_time").join(returns)
    return matched_returns.select(
        "invoice_no",
        *join_keys,
        "quantity",
        F.col("invoice_time").alias("returned_at"),
        F.col("sale.invoice_no").alias("sale_invoice_no"),
        F.col("sale.invoice_time").alias("sold_at"),
        F.col("sale.unit_price").alias("sale_price"),
    )


def build_customer_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog `sketch` of customers and a `line_count` per country and month.

    A sketch takes at most 2^`precision` bytes; at precision 14 its standard error is 0.8%. Sketches
    from incremental loads can be appended to the stored ones.
    """
    return (
        filter_valid_dates(lines.filter(has_customer()))
        .groupBy("country", truncate_to_month("invoice_time").alias("invoice_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", precision).alias("sketch"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by country and month, with all subtotals.

    `sketches` is the output of `build_customer_sketches`.
    """
    cube = sketches.cube("country", "invoice_month").agg(
        grain(),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )
    return cube.select(
        "grain", "country", "invoice_month", "line_count", "approx_customers"
    )
