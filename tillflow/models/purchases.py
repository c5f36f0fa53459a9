"""Predict repeat purchases and future customer spend.

Both models are trained on earlier cutoffs whose labels were already known at the prediction cutoff.
This prevents data leakage from lines on or after that cutoff.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import truncate_to_day
from tillflow.functions.lines import amount
from tillflow.models.storage import JsonModel
from tillflow.operators.lines import filter_customer_sales
from tillflow.operators.staging import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 90

# Use durations and rates rather than totals, which would drift as history grows between cutoffs.
FEATURES = {
    "recency": "ln(1 + recency_days)",
    "tenure": "ln(1 + tenure_days)",
    "purchase_rate": "ln(purchase_days / (tenure_days + 90))",
    "recent_days": "ln(1 + previous_days)",
    "recent_spend": "ln(1 + previous_spend)",
    "spend_per_day": "ln(1 + spend / purchase_days)",
    "missed_purchases": "ln(1 + recency_days * purchase_days / (tenure_days + 90))",
}

_TRAINING_CUTOFFS = 2
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class Snapshots:
    """Customer snapshots at earlier cutoffs (`training`) and at the prediction cutoff (`current`).

    Each row holds the feature inputs and the labels `bought_again` and `actual_spend`, measured
    over the horizon starting at its cutoff.
    """

    training: DataFrame
    current: DataFrame

    @classmethod
    def at(
        cls, lines: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
    ) -> "Snapshots":
        """Build all snapshots in one pass over daily sales per customer."""
        daily_sales = (
            filter_customer_sales(lines)
            .groupBy("customer_id", truncate_to_day("invoice_time").alias("day"))
            .agg(F.sum(amount()).alias("amount"))
        )
        cutoffs = [
            cutoff - timedelta(n * horizon_days) for n in range(_TRAINING_CUTOFFS + 1)
        ]
        age_days = F.datediff("cutoff", "day")
        is_past = age_days > 0
        is_recent = age_days.between(1, horizon_days)
        in_horizon = age_days.between(1 - horizon_days, 0)

        def sum_spend(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("amount")).otherwise(0.0))

        customers = (
            daily_sales.withColumn("cutoff", F.explode(F.lit(cutoffs)))
            .groupBy("customer_id", "cutoff")
            .agg(
                F.min(F.when(is_past, age_days)).alias("recency_days"),
                F.max(age_days).alias("tenure_days"),
                F.count_if(is_past).alias("purchase_days"),
                F.count_if(is_recent).alias("previous_days"),
                sum_spend(is_past).alias("spend"),
                sum_spend(is_recent).alias("previous_spend"),
                F.max(in_horizon).alias("bought_again"),
                sum_spend(in_horizon).alias("actual_spend"),
            )
        )
        snapshots = materialize(customers.filter("purchase_days > 0"), "snapshots")
        is_current = F.col("cutoff") == F.lit(cutoff)
        return cls(
            training=snapshots.filter(~is_current), current=snapshots.filter(is_current)
        )


@dataclass(frozen=True)
class _LinearModel(JsonModel):
    intercept: float
    weights: dict[str, float]

    @classmethod
    def _fit(cls, estimator, train_df: DataFrame, label: Column):
        features = array_to_vector(F.array(*map(F.expr, FEATURES.values())))
        model = estimator.fit(
            train_df.select(features.alias("features"), label.alias("label"))
        )
        return cls(
            model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        )

    def _response(self) -> Column:
        terms = (
            weight * F.expr(FEATURES[name]) for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))


class RepeatPurchaseModel(_LinearModel):
    """Logistic regression for whether a customer buys within the horizon."""

    @classmethod
    def fit(cls, train_df: DataFrame) -> "RepeatPurchaseModel":
        """Fit the model, falling back to the smoothed base rate if either class is absent."""
        num_samples, num_positives = train_df.agg(
            F.count("*"), F.count_if("bought_again")
        ).first()
        if num_positives in (0, num_samples):
            return cls(
                math.log((num_positives + 1) / (num_samples - num_positives + 1)), {}
            )
        # With so few features, Newton's method needs far fewer passes than gradient-based solvers.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-3
        )
        return cls._fit(estimator, train_df, F.col("bought_again").cast("double"))

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add the `probability` of a repeat purchase."""
        return customers.withColumn("probability", 1 / (1 + F.exp(-self._response())))


class SpendModel(_LinearModel):
    """Ridge regression for ln(1 + spend) within the horizon."""

    @classmethod
    def fit(cls, train_df: DataFrame) -> "SpendModel":
        """Fit the model, falling back to a constant if the labels are absent or all equal."""
        label = F.log1p("actual_spend")
        min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
        if min_label == max_label:
            return cls(min_label or 0.0, {})
        return cls._fit(
            LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"), train_df, label
        )

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add `predicted_spend`."""
        spend = F.greatest(F.expm1(self._response()), F.lit(0.0))
        return customers.withColumn("predicted_spend", spend)


def evaluate_repeat_purchase_predictions(
    predictions: DataFrame,
) -> dict[str, float | None]:
    """Log and return the holdout ROC AUC and the Brier scores of the model and the best constant."""
    label = F.col("bought_again").cast("double")
    metrics_df = predictions.agg(
        F.avg((F.col("probability") - label) ** 2).alias("squared_error"),
        F.var_pop(label).alias("constant_squared_error"),
    )
    metrics = metrics_df.first().asDict() | {"area_under_roc": None}
    if metrics["constant_squared_error"]:
        scored_df = predictions.select("probability", label).toDF(
            "rawPrediction", "label"
        )
        metrics["area_under_roc"] = BinaryClassificationEvaluator().evaluate(scored_df)
    log.info("repeat purchases, held out: %s", metrics)
    return metrics


def evaluate_spend_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Log and return the holdout RMSLE of the model and the previous-spend and constant baselines."""
    log_actual = F.log1p("actual_spend")

    def compute_rmsle(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.log1p(prediction_col) - log_actual) ** 2))

    metrics_df = predictions.agg(
        compute_rmsle("predicted_spend").alias("model"),
        compute_rmsle("previous_spend").alias("previous_spend"),
        F.stddev_pop(log_actual).alias("best_constant"),
    )
    metrics = metrics_df.first().asDict()
    log.info("customer spend, held-out errors: %s", metrics)
    return metrics
