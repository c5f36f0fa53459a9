"""Tests that models beat simple baselines on held-out data and handle minimal input."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_tables_equal, data_dir, rows, run_sql
from tests.samples import columns, make_line, write_tables
from tillflow.models import purchases
from tillflow.models.anomalies import ShapeModel, compute_invoice_features
from tillflow.models.categories import UNCATEGORISED, CategoryModel
from tillflow.models.forecast import forecast_orders
from tillflow.models.recommender import Recommender
from tillflow.models.segments import MEASURES, SegmentModel
from tillflow.plans.inputs import read_landed_lines
from tillflow.plans.models import queries
from tillflow.sources.tables import table_path

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, stock_code FROM ${customer_sales}
    WHERE stock_code <> 'nan' AND invoice_time
"""


@pytest.fixture(scope="module")
def shop() -> str:
    return data_dir("sf0.01")


def copy_lines_before(source_dir: str, cutoff: object, output_dir) -> str:
    """Copy the invoice lines dated before `cutoff` to `output_dir` and return its path."""
    history = run_sql(
        source_dir,
        "SELECT ${fields} FROM ${lines} WHERE invoice_time < " + f"'{cutoff}'",
    )
    pq.write_table(history, table_path(str(output_dir), "invoice_lines"))
    return str(output_dir)


def load_current_snapshot(spark, source_dir: str):
    return purchases.Snapshots.at(
        read_landed_lines(spark, source_dir), queries.TRAINING_CUTOFF
    ).current


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def area_under_roc(scores, labels) -> float:
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def test_segments_have_lower_inertia_than_spend_quintiles(spark, shop):
    result = queries.customer_segments(spark, shop)
    sql = """
        SELECT customer_id, min(age) AS recency_days, count(DISTINCT age) AS purchase_days,
            sum(amount) AS spend
        FROM (SELECT *, DATE '2024-04-01' - invoice_time::DATE AS age FROM ${customer_sales})
        WHERE age > 0 GROUP BY customer_id
    """
    assert np.allclose(
        rows(result.drop("segment")), rows(run_sql(shop, sql)), rtol=1e-12
    )
    customers = result.toPandas().sort_values("spend")
    log_features = np.log1p(customers[list(MEASURES)].astype(float))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(clusters) -> float:
        return (
            ((scaled - scaled.groupby(clusters).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    mean_spend = customers.groupby("segment").spend.mean()
    assert list(mean_spend.sort_values().index) == [1, 2, 3, 4, 5]
    assert compute_inertia(customers.segment) < compute_inertia(
        np.arange(len(scaled)) * 5 // len(scaled)
    )
    centroids = scaled.groupby(customers.segment).mean().to_numpy()
    nearest = (
        np.linalg.norm(scaled.to_numpy()[:, None] - centroids, axis=2).argmin(axis=1)
        + 1
    )
    assert np.mean(nearest == customers.segment) >= 0.95


@pytest.mark.parametrize(
    "spends", [[1.0] * 50 + [2.0, 3.0], [1.0] * 500 + [2.0, 3.0, 4.0, 5.0]]
)
def test_few_distinct_feature_vectors_get_separate_segments(spark, tmp_path, spends):
    ones = [1] * len(spends)
    customers = columns(spark, recency_days=ones, purchase_days=ones, spend=spends)
    SegmentModel.fit(customers).save(spark, f"{tmp_path}/model")
    assigned = SegmentModel.load(spark, f"{tmp_path}/model").assign(customers)
    assert all(
        spend == segment for spend, segment in rows(assigned.select("spend", "segment"))
    )


def test_recommendations_beat_popularity_baseline(spark, shop):
    train_pairs = set(
        rows(run_sql(shop, f"{PURCHASES_SQL} < '{queries.TRAINING_CUTOFF}'"))
    )
    test_pairs = set(
        rows(run_sql(shop, f"{PURCHASES_SQL} >= '{queries.TRAINING_CUTOFF}'"))
    )
    codes, buyer_counts = np.unique(
        [code for _, code in train_pairs], return_counts=True
    )
    popular = codes[np.argsort(-buyer_counts, kind="stable")]
    baseline = set()
    for customer in {customer for customer, _ in train_pairs}:
        baseline.update(
            [(customer, c) for c in popular if (customer, c) not in train_pairs][:10]
        )

    recommendations = (
        queries.recommend_products(spark, shop).toPandas().sort_values("pick_rank")
    )
    predicted_pairs = set(
        zip(recommendations.customer_id, recommendations.stock_code, strict=True)
    )
    assert (
        len(recommendations) == len(predicted_pairs) == len(baseline)
        and not predicted_pairs & train_pairs
    )
    assert recommendations.groupby("customer_id").score.is_monotonic_decreasing.all()
    assert len(predicted_pairs & test_pairs) >= 1.1 * len(baseline & test_pairs) > 100


def test_recommendations_do_not_leak_future_data(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    history_only = queries.recommend_products(
        spark, copy_lines_before(source_dir, queries.TRAINING_CUTOFF, tmp_path)
    )
    assert_tables_equal(history_only, queries.recommend_products(spark, source_dir))


def test_blockwise_scoring_returns_exact_top_n(spark):
    rng = np.random.default_rng(0)
    user_factors = rng.normal(size=(20, 3))
    item_factors = rng.normal(size=(30, 3)) * rng.exponential(size=(30, 1))
    codes = [f"P{n:02}" for n in range(30)]
    model = Recommender(
        columns(spark, customer_id=range(20), factors=user_factors.tolist()),
        columns(spark, stock_code=codes, factors=item_factors.tolist()),
    )
    purchased = columns(
        spark, customer_id=[0] * 29 + [1], stock_code=codes[:29] + ["P05"]
    )
    scores = user_factors @ item_factors.T
    scores[0, :29] = scores[1, 5] = -np.inf
    expected = [
        (customer, rank, codes[product])
        for customer, row in enumerate(scores)
        for rank, product in enumerate(np.argsort(-row)[:3], 1)
        if np.isfinite(row[product])
    ]
    assert (
        rows(model.recommend(purchased, count=3, products_per_block=8).drop("score"))
        == expected
    )


def test_repeat_purchase_model_beats_baselines_without_leakage(spark, shop, tmp_path):
    result = queries.predict_repeat_purchase(spark, shop, output=f"{tmp_path}/model")
    sql = """
        SELECT customer_id, min(age) FILTER (age > 0), count(DISTINCT age) FILTER (age > 0),
            bool_or(age BETWEEN -89 AND 0)
        FROM (SELECT *, DATE '2024-01-01' - invoice_time::DATE AS age FROM ${customer_sales})
        GROUP BY customer_id HAVING max(age) > 0
    """
    assert rows(result.drop("probability")) == rows(run_sql(shop, sql))
    reloaded = purchases.RepeatPurchaseModel.load(spark, f"{tmp_path}/model")
    assert_tables_equal(
        reloaded.predict(load_current_snapshot(spark, shop)).select(result.columns),
        result,
    )

    arrays = {name: column.to_numpy() for name, column in result.toPandas().items()}
    labels = arrays["bought_again"]
    probability = arrays["probability"]
    assert area_under_roc(probability, labels) > area_under_roc(
        -arrays["recency_days"], labels
    )
    assert root_mean_square(probability - labels) < labels.std()
    expected_metrics = {
        "squared_error": root_mean_square(probability - labels) ** 2,
        "constant_squared_error": labels.var(),
        "area_under_roc": area_under_roc(probability, labels),
    }
    assert purchases.evaluate_repeat_purchase_predictions(result) == pytest.approx(
        expected_metrics, rel=1e-3
    )

    history_only = queries.predict_repeat_purchase(
        spark, copy_lines_before(shop, queries.TRAINING_CUTOFF, tmp_path)
    )
    assert_tables_equal(history_only.drop("bought_again"), result.drop("bought_again"))


def test_spend_model_beats_baselines_without_leakage(spark, shop, tmp_path):
    result = queries.predict_customer_spend(spark, shop, output=f"{tmp_path}/model")
    reloaded = purchases.SpendModel.load(spark, f"{tmp_path}/model")
    assert_tables_equal(
        reloaded.predict(load_current_snapshot(spark, shop)).select(result.columns),
        result,
    )
    sql = """
        SELECT customer_id,
            coalesce(sum(amount) FILTER (age BETWEEN 1 AND 90), 0) AS previous_spend,
            coalesce(sum(amount) FILTER (age BETWEEN -89 AND 0), 0) AS actual_spend
        FROM (SELECT *, DATE '2024-01-01' - invoice_time::DATE AS age FROM ${customer_sales})
        GROUP BY customer_id HAVING max(age) > 0
    """
    assert_tables_equal(result.drop("predicted_spend"), run_sql(shop, sql))
    log_spend = np.log1p(result.drop("customer_id").toPandas())
    rmsle = root_mean_square(log_spend.predicted_spend - log_spend.actual_spend)
    assert rmsle < root_mean_square(log_spend.previous_spend - log_spend.actual_spend)
    assert rmsle < log_spend.actual_spend.std(ddof=0)
    assert purchases.evaluate_spend_predictions(result)["model"] == pytest.approx(rmsle)

    history_only = queries.predict_customer_spend(
        spark, copy_lines_before(shop, queries.TRAINING_CUTOFF, tmp_path)
    )
    assert_tables_equal(history_only.drop("actual_spend"), result.drop("actual_spend"))


def test_forecast_beats_seasonal_naive_baseline(spark, shop, tmp_path):
    sql = """
        SELECT country, invoice_time::DATE - DATE '2024-03-04', count(DISTINCT invoice_no)
        FROM ${lines} WHERE is_sale AND invoice_no <> 'nan' AND invoice_time IS NOT NULL
        GROUP BY ALL
    """
    orders = {(country, day): count for country, day, count in rows(run_sql(shop, sql))}
    result = queries.forecast_country_orders(spark, shop)
    errors, baseline_errors = [], []
    for country, date, actual, forecast in rows(result):
        day = (date - queries.FORECAST_CUTOFF).days
        assert actual == orders.get((country, day), 0) and forecast >= 0
        errors.append(forecast - actual)
        baseline_errors.append(orders.get((country, day % 7 - 7), 0) - actual)
    assert len(errors) == 28 * len({country for country, day in orders if day < 0})
    assert root_mean_square(errors) < root_mean_square(baseline_errors)

    history_only = queries.forecast_country_orders(
        spark, copy_lines_before(shop, queries.FORECAST_CUTOFF, tmp_path)
    )
    assert_tables_equal(
        history_only.drop("actual_orders"), result.drop("actual_orders")
    )


def test_old_orders_contribute_to_weekly_seasonality(spark):
    cutoff = queries.FORECAST_CUTOFF
    days = [cutoff - timedelta(weeks=150, days=1), cutoff - timedelta(days=3)]
    orders = columns(spark, country=["Chad"] * 2, day=days, orders=[1000, 1])
    peak = (
        forecast_orders(orders, cutoff, weeks=1).orderBy("forecast_orders").tail(1)[0]
    )
    assert peak.forecast_day.weekday() == days[0].weekday()


def test_reloaded_anomaly_model_returns_same_scores(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    model_path = f"{tmp_path}/model"
    scored = queries.invoice_anomaly_scores(spark, source_dir, output=model_path)
    invoices = compute_invoice_features(read_landed_lines(spark, source_dir))
    assert_tables_equal(ShapeModel.load(spark, model_path).score(invoices), scored)


def test_category_model_learns_many_small_clusters(spark):
    descriptions = [a + b for a in "bcdfghjklm" for b in "aeiouyzx"]
    products = columns(spark, description=descriptions * 2 + ["towel"] * 2000)
    assigned = CategoryModel.fit(products, categories=len(descriptions) + 1).assign(
        products
    )
    assert assigned.where("category_name = description").distinct().count() > 70


def test_anomaly_scores_are_null_for_collinear_features(spark):
    invoices = columns(
        spark, line_count=[1, 2, 5, 9], units=[2, 4, 10, 18], sales_amount=[3.0] * 4
    )
    scored = ShapeModel.fit(invoices).score(invoices)
    assert set(rows(scored.select("score", "unusual"))) == {(None, False)}


def test_categories_generalize_to_held_out_products(spark):
    categories = ["TEA TOWEL", "WALL CLOCK", "BIRD FEEDER"]
    variants = [f"{a}{b}" for a in "KLMN" for b in "AEIOU"]
    train_descriptions = [
        f"{category} {variant}{category[0]}"
        for category in categories
        for variant in variants
    ]
    model = CategoryModel.fit(
        columns(spark, description=train_descriptions), categories=3
    )

    held_out = columns(
        spark,
        description=[*(f"NEW {category}" for category in categories), "???", None],
    )
    *assigned, no_tokens, null_description = model.assign(held_out).collect()
    assert [set(p.category_name.upper().split()) for p in assigned] == [
        set(c.split()) for c in categories
    ]
    assert no_tokens[1:] == null_description[1:] == (None, UNCATEGORISED)


def test_products_are_uncategorised_when_all_descriptions_are_identical(spark):
    products = columns(spark, description=["TEA TOWEL"] * 5)
    assigned = CategoryModel.fit(products).assign(products)
    assert set(rows(assigned.select("category_name"))) == {(UNCATEGORISED,)}


def test_most_descriptions_share_a_token_with_their_category_name(spark, shop):
    products = queries.group_products_by_description(spark, shop).collect()
    matching = [
        product
        for product in products
        if set(product.category_name.split())
        & set((product.description or "").lower().split())
    ]
    assert len(matching) > 0.7 * len(products)
    assert len({product.category_id for product in matching}) > 10


@pytest.mark.parametrize("lines", [0, 1])
@pytest.mark.parametrize(
    ("query", "rows_per_line"),
    [
        (queries.customer_segments, 1),
        (queries.recommend_products, 0),
        (queries.predict_repeat_purchase, 1),
        (queries.predict_customer_spend, 1),
        (queries.forecast_country_orders, 28),
        (queries.invoice_anomaly_scores, 1),
        (queries.group_products_by_description, 1),
    ],
)
def test_models_handle_empty_and_single_row_input(
    spark, tmp_path, query, rows_per_line, lines
):
    source_dir = write_tables(
        tmp_path, invoice_lines=[make_line(invoice_date="12/1/2023 9:00")] * lines
    )
    result = rows(query(spark, source_dir))
    assert len(result) == rows_per_line * lines
    assert np.isfinite(
        [value for row in result for value in row if isinstance(value, float)]
    ).all()
