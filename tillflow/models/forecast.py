"""Forecast daily order counts per country.

A forecast is a weekly level times the weekday's share of weekly orders. The level is an exponentially
weighted mean of past weeks, with the decay chosen by backtesting on the most recent weeks. Weekday
shares are shrunk towards the global shares, more strongly for countries with fewer orders.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import truncate_to_day
from tillflow.functions.lines import is_known, is_sale
from tillflow.operators.lines import filter_valid_dates

log = logging.getLogger(__name__)

DECAYS = (0.3, 0.5, 0.7, 0.8, 0.9, 0.95)

# Weekly decay factor applied to past orders when estimating weekday shares.
_PROFILE_DECAY = 0.98
_PROFILE_PRIOR_ORDERS = 500
_WEEKDAYS = range(7)


def count_daily_orders(lines: DataFrame) -> DataFrame:
    """Count `orders` (distinct known invoice numbers with a sale) per `country` and `day`."""
    sales = filter_valid_dates(lines.filter(is_sale() & is_known("invoice_no")))
    by_country_day = sales.groupBy(
        "country", truncate_to_day("invoice_time").alias("day")
    )
    return by_country_day.agg(F.count_distinct("invoice_no").alias("orders"))


def forecast_orders(orders: DataFrame, cutoff: date, weeks: int = 4) -> DataFrame:
    """Predict `forecast_orders` per country and `forecast_day` from `cutoff`, using only prior days."""
    history = orders.filter(F.col("day") < F.lit(cutoff))
    levels = history.groupBy("country").agg(
        _weekly_level(cutoff, _select_best_decay(history, cutoff, weeks)).alias(
            "level"
        ),
        _orders_by_weekday(cutoff).alias("profile"),
    )
    global_counts = [
        (count or 0) + 1 for count in history.agg(_orders_by_weekday(cutoff)).first()[0]
    ]
    prior = [
        _PROFILE_PRIOR_ORDERS * count / sum(global_counts) for count in global_counts
    ]
    profile = [F.col("profile")[weekday] + prior[weekday] for weekday in _WEEKDAYS]
    weekday_share = F.get(F.array(*profile), F.weekday("forecast_day")) / sum(profile)

    forecast_days = F.explode(F.lit([cutoff + timedelta(n) for n in range(7 * weeks)]))
    return levels.withColumn("forecast_day", forecast_days).select(
        "country",
        "forecast_day",
        (F.col("level") * weekday_share).alias("forecast_orders"),
    )


def with_actuals_and_baseline(
    forecast: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Add `actual_orders` and seasonal naive `baseline_orders`, repeating the week before `cutoff`."""
    actuals = orders.selectExpr(
        "country", "day AS forecast_day", "orders AS actual_orders"
    )
    baseline = orders.selectExpr(
        "country", "day AS model_day", "orders AS baseline_orders"
    )
    baseline_day = F.date_add(
        F.lit(cutoff), F.datediff("forecast_day", F.lit(cutoff)) % 7 - 7
    )
    return (
        forecast.withColumn("model_day", baseline_day)
        .join(baseline, ["country", "model_day"], "left")
        .join(actuals, ["country", "forecast_day"], "left")
        .fillna(0, ["actual_orders", "baseline_orders"])
        .drop("model_day")
    )


def evaluate_forecast(predictions: DataFrame) -> dict[str, float | None]:
    """Log and return the holdout RMSE of the forecast and the baseline."""
    squared_errors = {
        name: (F.col(f"{name}_orders") - F.col("actual_orders")) ** 2
        for name in ("forecast", "baseline")
    }
    metrics_df = predictions.agg(
        *(F.sqrt(F.avg(sq)).alias(name) for name, sq in squared_errors.items())
    )
    metrics = metrics_df.first().asDict()
    log.info("daily orders, held-out errors: %s", metrics)
    return metrics


def _weeks_before(cutoff: date) -> Column:
    """Return the age in weeks: 0 for the seven days before `cutoff`, negative on or after it."""
    return F.floor((F.datediff(F.lit(cutoff), "day") - 1) / 7)


def _weekly_level(cutoff: date, decay: float) -> Column:
    """Aggregate the weighted mean of weekly orders since the first order; empty weeks count as 0."""
    age_weeks = F.when(_weeks_before(cutoff) >= 0, _weeks_before(cutoff))
    total_weight = (1 - F.pow(F.lit(decay), F.max(age_weeks) + 1)) / (1 - decay)
    return F.sum(F.col("orders") * F.pow(F.lit(decay), age_weeks)) / total_weight


def _orders_by_weekday(cutoff: date) -> Column:
    weighted_orders = F.col("orders") * F.pow(
        F.lit(_PROFILE_DECAY), _weeks_before(cutoff)
    )
    weekday_orders = (
        F.when(F.weekday("day") == day, weighted_orders) for day in _WEEKDAYS
    )
    return F.array(*(F.sum(orders.otherwise(0)) for orders in weekday_orders))


def _select_best_decay(history: DataFrame, cutoff: date, weeks: int) -> float:
    """Backtest all decays on the last `weeks` in one pass and return the one with the lowest error."""
    backtest_cutoff = cutoff - timedelta(weeks=weeks)
    holdout = F.when(F.col("day") >= F.lit(backtest_cutoff), F.col("orders")).otherwise(
        0
    )
    residuals = (
        _weekly_level(backtest_cutoff, decay) - F.sum(holdout) / weeks
        for decay in DECAYS
    )
    backtest_df = history.groupBy("country").agg(F.array(*residuals).alias("miss"))
    errors = backtest_df.agg(
        *(F.sum(F.col("miss")[i] ** 2) for i in range(len(DECAYS)))
    ).first()
    return min(zip((error or 0.0 for error in errors), DECAYS, strict=True))[1]
