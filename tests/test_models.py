"""Test that the ML models beat their baselines on holdout periods, avoid data leakage and handle small datasets."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse import Star, StoredTable
from tallyhouse.models.churn import churn_risk_model
from tallyhouse.models.clusters import customer_clusters
from tallyhouse.models.forecast import demand_forecast
from tallyhouse.models.recommender import product_recommender
from tests.compare import assert_same_rows, expected_result, sorted_tuples
from tests.rows import customer, line, order, product, seller, write_tables


def read_quality_metrics(spark, target, model: str):
    return StoredTable(spark, target, f"{model}_quality").read().first()


def cutoff(folder: str) -> date:
    return max(expected_result(folder, "deliveries")["fecha"].to_pylist())


def with_and_without_orders_after(
    spark, folder: str, split_date: date
) -> tuple[Star, Star]:
    """Return the star schema with and without orders after ``split_date``.

    Orders on the dataset's cutoff date are kept in both because they determine the as-of date.
    """
    star = Star.open(spark, folder)
    filtered_df = star.orders.filter(
        (col("fecha") <= split_date) | (col("fecha") == cutoff(folder))
    )
    return star, star.with_tables({"fact_pedido": filtered_df})


@pytest.fixture(scope="module")
def two_twins(tmp_path_factory) -> str:
    """Two customers who bought the only product on the same two days, a year apart."""
    orders = [
        order(key, ["2025-03-03", "2026-03-03"][key % 2], 1 + key // 2)
        for key in range(4)
    ]
    return write_tables(
        tmp_path_factory.mktemp("twins"),
        dim_vendedor=[seller(1)],
        dim_producto=[product(1)],
        dim_cliente=[customer(1), customer(2)],
        fact_pedido=orders,
        fact_pedido_item=[line(key) for key in range(4)],
    )


@pytest.fixture(params=["awkward", "two_twins", "empty"])
def scant(request) -> str:
    return request.getfixturevalue(request.param)


def run_and_check_risks(spark, folder: str, **options):
    customer_ids = set(
        Star.open(spark, folder).customers.toArrow()["cliente_id"].to_pylist()
    )
    order_ages = defaultdict(list)
    for customer_id, age in sorted_tuples(
        expected_result(folder, "deliveries").select(["cliente_id", "age"])
    ):
        order_ages[customer_id].append(age - 75)
    eligible = {
        key: ages
        for key, ages in order_ages.items()
        if key in customer_ids and max(ages) >= 0
    }
    expected = [
        (key, min(age for age in ages if age >= 0), min(ages) >= 0)
        for key, ages in eligible.items()
    ]
    rows = sorted_tuples(churn_risk_model(spark, folder, **options))
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] <= 1 for row in rows)
    return np.array([row[2] for row in rows]), np.array([row[3] for row in rows])


def test_churn_risk_beats_constant_baseline(spark, generated, tmp_path):
    churned, risk = run_and_check_risks(spark, generated, target=tmp_path)
    roc_auc = (np.sign(risk[churned, None] - risk[~churned]).mean() + 1) / 2
    brier_score = ((risk - churned) ** 2).mean()
    assert roc_auc >= 0.8 and brier_score <= 0.75 * churned.var()
    metrics = tuple(read_quality_metrics(spark, tmp_path, "churn_risk_model"))
    assert metrics == pytest.approx(
        (len(risk), roc_auc, brier_score, churned.var()), rel=1e-3
    )


def test_churn_risk_on_small_datasets(spark, scant):
    run_and_check_risks(spark, scant)


def test_churn_risk_ignores_orders_after_scoring_date(spark, generated):
    stars = with_and_without_orders_after(
        spark, generated, cutoff(generated) - timedelta(75)
    )
    assert_same_rows(
        *(churn_risk_model(spark, star).select("cliente_id", "risk") for star in stars)
    )


def run_and_check_clusters(spark, folder: str) -> list[tuple]:
    rows = sorted_tuples(customer_clusters(spark, folder))
    expected = expected_result(folder, "rfm_scores").select(
        ["cliente_id", "recency_days", "frequency", "monetary"]
    )
    assert [row[:4] for row in rows] == sorted_tuples(expected)
    assert all(1 <= row[4] <= 7 for row in rows)
    return rows


def test_clusters_are_compact_and_ordered_by_margin(spark, generated):
    rows = np.array(run_and_check_clusters(spark, generated), dtype=float)
    features, labels = np.log1p(rows[:, 1:4].clip(0)), rows[:, 4].astype(int) - 1
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(7))
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(7)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.25 * (features**2).sum()
    assert centroids[:, 2].argmax() == 0 and centroids[:, 2].argmin() == 6


def test_clusters_on_small_datasets(spark, scant):
    run_and_check_clusters(spark, scant)


def run_and_check_suggestions(spark, folder: str, **options) -> tuple[int, int]:
    """Validate the recommendations and return hit counts for the model and the best-seller baseline."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer_id, item, age in sorted_tuples(
        expected_result(folder, "sale_lines").select(
            ["cliente_id", "producto_id", "age"]
        )
    ):
        (history if age >= 90 else holdout)[customer_id].add(item)
    buyer_counts = Counter(item for items in history.values() for item in items)
    popular = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        customer_id: [item for item in popular if item not in items][:5]
        for customer_id, items in history.items()
    }

    rows = sorted_tuples(product_recommender(spark, folder, **options))
    assert [row[:2] for row in rows] == [
        (customer_id, n + 1)
        for customer_id, items in baseline.items()
        for n in range(len(items))
    ]
    assert len({(customer_id, item) for customer_id, _, item, _ in rows}) == len(rows)
    for customer_id, _, item, bought_later in rows:
        assert (
            item in buyer_counts
            and item not in history[customer_id]
            and bought_later == (item in holdout[customer_id])
        )
    return sum(row[3] for row in rows), sum(
        len(holdout[customer_id].intersection(items))
        for customer_id, items in baseline.items()
    )


def test_recommender_beats_best_seller_baseline(spark, generated, tmp_path):
    hits, baseline_hits = run_and_check_suggestions(spark, generated, target=tmp_path)
    assert hits >= 1.2 * baseline_hits
    metrics = read_quality_metrics(spark, tmp_path, "product_recommender")
    assert (metrics.hits, metrics.baseline_hits) == (hits, baseline_hits)


def test_recommender_on_small_datasets(at_scale, scant):
    run_and_check_suggestions(at_scale, scant)


def test_recommender_ignores_holdout_sales(spark, generated):
    stars = with_and_without_orders_after(
        spark, generated, cutoff(generated) - timedelta(90)
    )
    assert_same_rows(
        *(product_recommender(spark, star).drop("bought_later") for star in stars)
    )


def run_and_check_forecasts(spark, folder: str, **options) -> list[tuple]:
    monthly_sales = expected_result(folder, "product_month_figures").select(
        ["producto_id", "month", "units"]
    )
    units = {
        (item, 12 * month.year + month.month - 1): n
        for item, month, n in sorted_tuples(monthly_sales)
    }
    holdout_start = max((month for _, month in units), default=0) - 2
    expected = [
        (
            item,
            f"{month // 12}-{month % 12 + 1:02}",
            units.get((item, month), 0),
            units.get((item, month - 12), 0),
        )
        for item in sorted({item for item, month in units if month < holdout_start})
        for month in range(holdout_start, holdout_start + 3)
    ]
    rows = sorted_tuples(demand_forecast(spark, folder, **options))
    assert [row[:4] for row in rows] == expected
    assert all(0 <= row[4] < float("inf") for row in rows)
    return rows


def test_forecast_beats_seasonal_naive_baseline(spark, generated, tmp_path):
    actual, last_year, forecast = np.array(
        [row[2:] for row in run_and_check_forecasts(spark, generated, target=tmp_path)]
    ).T
    error = abs(forecast - actual).sum()
    baseline_error = abs(last_year - actual).sum()
    assert error < 0.9 * baseline_error
    metrics = tuple(read_quality_metrics(spark, tmp_path, "demand_forecast"))
    assert metrics == pytest.approx((len(actual), error, baseline_error))


def test_forecast_on_small_datasets(spark, scant):
    run_and_check_forecasts(spark, scant)


def test_forecast_ignores_holdout_months(spark, generated):
    train_end_date = cutoff(generated)
    for _ in range(3):
        train_end_date = train_end_date.replace(day=1) - timedelta(1)
    stars = with_and_without_orders_after(spark, generated, train_end_date)
    assert_same_rows(
        *(demand_forecast(spark, star).drop("actual_units") for star in stars)
    )
