"""Models trained on the landed lines. Those with a cutoff are evaluated on the lines after it.

Models are saved to `output`, which must not exist yet, or to scratch space by default.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import anomalies, forecast, purchases, segments
from tillflow.models.categories import DEFAULT_CATEGORIES, CategoryModel
from tillflow.models.elasticity import fit_demand_curves
from tillflow.models.recommender import (
    Recommender,
    count_held_out_hits,
    split_purchase_history,
)
from tillflow.operators.staging import materialize, scratch_path
from tillflow.plans.inputs import read_landed_lines
from tillflow.reports.products import get_canonical_descriptions

TRAINING_CUTOFF = date(2024, 1, 1)
FORECAST_CUTOFF = date(2024, 3, 4)
SEGMENTING_DAY = date(2024, 4, 1)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = SEGMENTING_DAY,
    output: str | None = None
) -> DataFrame:
    """Assign each customer to one of five segments, numbered by ascending mean spend."""
    rfm_features = segments.compute_rfm_features(
        read_landed_lines(spark, data_dir), as_of
    )
    customers = materialize(rfm_features, "customers")
    model = segments.SegmentModel.fit(customers)
    model.save(spark, output or scratch_path(spark, "segment-model"))
    return model.assign(customers)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before `cutoff`."""
    train_purchases, held_out_purchases = split_purchase_history(
        read_landed_lines(spark, data_dir), cutoff
    )
    model_path = output or scratch_path(spark, "recommender")
    Recommender.fit(train_purchases).save(model_path)
    recommendations = Recommender.load(spark, model_path).recommend(train_purchases)
    baseline = Recommender.by_popularity(train_purchases).recommend(train_purchases)
    count_held_out_hits(held_out_purchases, model=recommendations, baseline=baseline)
    return recommendations


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for 90 days from `cutoff`."""
    snapshots = purchases.Snapshots.at(read_landed_lines(spark, data_dir), cutoff)
    model = purchases.RepeatPurchaseModel.fit(snapshots.training)
    model.save(spark, output or scratch_path(spark, "repeat-purchase-model"))
    predictions = model.predict(snapshots.current)
    purchases.evaluate_repeat_purchase_predictions(predictions)
    return predictions.select(
        "customer_id", "recency_days", "purchase_days", "bought_again", "probability"
    )


def predict_customer_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None
) -> DataFrame:
    """Return each customer's predicted and actual spend for 90 days from `cutoff`."""
    snapshots = purchases.Snapshots.at(read_landed_lines(spark, data_dir), cutoff)
    model = purchases.SpendModel.fit(snapshots.training)
    model.save(spark, output or scratch_path(spark, "spend-model"))
    predictions = model.predict(snapshots.current)
    purchases.evaluate_spend_predictions(predictions)
    return predictions.select(
        "customer_id", "previous_spend", "actual_spend", "predicted_spend"
    )


def forecast_country_orders(
    spark: SparkSession, data_dir: str, *, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily orders per country for four weeks from `cutoff`."""
    orders = materialize(
        forecast.count_daily_orders(read_landed_lines(spark, data_dir)), "daily-orders"
    )
    predictions = forecast.with_actuals_and_baseline(
        forecast.forecast_orders(orders, cutoff), orders, cutoff
    )
    predictions = materialize(predictions, "forecast")
    forecast.evaluate_forecast(predictions)
    return predictions.select(
        "country", "forecast_day", "actual_orders", "forecast_orders"
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a demand curve for each product."""
    return fit_demand_curves(read_landed_lines(spark, data_dir))


def invoice_anomaly_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each invoice from its line count, units and amount."""
    invoices = materialize(
        anomalies.compute_invoice_features(read_landed_lines(spark, data_dir)),
        "invoices",
    )
    model = anomalies.ShapeModel.fit(invoices)
    model.save(spark, output or scratch_path(spark, "invoice-shape-model"))
    return model.score(invoices)


def group_products_by_description(
    spark: SparkSession, data_dir: str, *, categories: int = DEFAULT_CATEGORIES
) -> DataFrame:
    """Assign each product sold to a category learned from the canonical descriptions."""
    descriptions = get_canonical_descriptions(read_landed_lines(spark, data_dir)).drop(
        "description_variants"
    )
    products = materialize(descriptions, "products")
    return CategoryModel.fit(products, categories).assign(products)
