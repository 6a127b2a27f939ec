"""Tests for the models, using NumPy reference implementations and held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from shardmill.models.category_imputer import impute_missing_category
from shardmill.models.order_anomalies import order_anomaly_scores
from shardmill.models.price_bands import clipped_price_bands
from shardmill.models.revenue_forecast import forecast_daily_revenue
from shardmill.models.segments import customer_segments
from shardmill.plans import analytics
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    fact,
    facts,
    collect_sorted_rows,
    read_sample_table,
)

HELD_OUT_FROM = date(2025, 10, 1)


def _group_orders_by(orders: list[dict], column: str) -> dict:
    groups = defaultdict(list)
    for order in orders:
        groups[order[column]].append(order)
    return groups


def _reference_price_bands(orders: list[dict]):
    for category, rows in _group_orders_by(orders, "category").items():
        log_prices = np.log([row["unit_price"] for row in rows])
        iterations = 0
        while (
            np.ptp(log_prices)
            and (
                is_outlier := abs(log_prices - log_prices.mean()) > 3 * log_prices.std()
            ).any()
        ):
            log_prices = log_prices[~is_outlier]
            iterations = iterations + 1
        band = np.exp(log_prices.mean() + np.array([-3, 0, 3]) * log_prices.std())
        yield category, len(rows), len(rows) - len(log_prices), iterations, *band


@pytest.mark.usefixtures("either_size")
def test_price_bands_clip_until_no_outliers_remain(spark):
    prices = {
        "layered": [*[10.0, 11.0, 12.0] * 20, 30.0, 1e3, 1e9, 0.011],
        "equal after clipping": [*[0.1] * 30, 5.0],
        None: [0.7] * 7,
        "": [3.0],
    }
    orders = [
        fact(category=category, unit_price=price)
        for category in prices
        for price in prices[category]
    ]
    expected = list(_reference_price_bands(orders))
    assert expected[0][3] >= 3
    assert_same_rows(clipped_price_bands(facts(spark, orders)), expected)


def test_price_bands_match_reference_on_full_datasets(spark, any_dataset):
    expected = list(
        _reference_price_bands(read_dataset_rows(any_dataset, "stored_orders"))
    )
    assert_same_rows(analytics.clipped_price_bands(spark, any_dataset), expected)


def test_forecast_matches_least_squares_fit(spark, any_dataset):
    start_date = date(2024, 1, 1)
    days = np.arange(731 + 28)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
    train_rows = [
        row
        for row in read_dataset_rows(any_dataset, "stored_orders")
        if row["order_date"].year in (2024, 2025)
    ]
    expected = []
    for region, rows in _group_orders_by(train_rows, "region").items():
        daily_revenue = np.bincount(
            [(row["order_date"] - start_date).days for row in rows],
            [row["revenue"] for row in rows],
            731,
        )
        fitted = design_matrix @ np.linalg.lstsq(design_matrix[:731], daily_revenue)[0]
        rmse = np.sqrt(np.mean((fitted[:731] - daily_revenue) ** 2))
        expected += [
            (region, start_date + timedelta(int(day)), fitted[day], rmse)
            for day in days[731:]
        ]
    assert_same_rows(analytics.forecast_daily_revenue(spark, any_dataset), expected)


def test_forecast_requires_at_least_eight_training_days(spark):
    with pytest.raises(ValueError, match="at least 8 days"):
        forecast_daily_revenue(facts(spark, []), date(2025, 1, 1), date(2025, 1, 7))


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, any_dataset
):
    expected_features = [
        (
            name,
            len(rows),
            np.mean([row["quantity"] for row in rows]),
            np.mean([row["unit_price"] for row in rows]),
        )
        for name, rows in _group_orders_by(
            read_dataset_rows(any_dataset, "stored_orders"), "customer"
        ).items()
        if name
    ]
    result_df = analytics.customer_segments(spark, any_dataset)
    assert_same_rows(result_df.drop("segment"), expected_features)

    rows = np.array([row[1:] for row in collect_sorted_rows(result_df)])
    log_features = np.log(rows[:, :3])
    segments = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.95
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize(
    ("prices", "segments"), [([1.0], 1), ([2.0, 2.0], 1), ([1.0, 1.0, 9.0], 2)]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, prices, segments
):
    orders = [
        fact(customer=f"C{i}", unit_price=price) for i, price in enumerate(prices)
    ]
    labels = collect_sorted_rows(
        customer_segments(
            facts(spark, [*orders, fact(customer=None), fact(customer="")])
        ),
        "segment",
    )
    assert (len(labels), len(set(labels))) == (len(prices), segments)


def test_imputer_beats_majority_class_baseline_on_held_out_orders(spark, sample):
    orders = read_dataset_rows(sample, "stored_orders")
    train_counts = Counter(
        row["category"]
        for row in orders
        if row["category"] and row["order_date"] < HELD_OUT_FROM
    )
    predictions = collect_sorted_rows(
        analytics.impute_missing_category(spark, sample), "category", "predicted"
    )
    assert len(predictions) == len(orders) - train_counts.total()
    assert {predicted for _, predicted in predictions} <= train_counts.keys()
    ((majority_class, _),) = train_counts.most_common(1)
    accuracy_gains = [
        (actual == predicted) - (actual == majority_class)
        for actual, predicted in predictions
        if actual
    ]
    assert np.mean(accuracy_gains) >= 0.15


@pytest.mark.usefixtures("either_size")
def test_held_out_labels_do_not_leak_into_training(spark):
    train_rows = [fact(category="toys", unit_price=5.0)] * 12 + [
        fact(category="tools", unit_price=500.0)
    ] * 10
    test_rows = [
        fact("unlabelled", category=None, unit_price=500.0),
        fact("unseen quantity", category="", unit_price=500.0, quantity=2**31 - 1),
        *[
            fact(
                "unseen price",
                category="novelties",
                unit_price=1e-9,
                order_date=HELD_OUT_FROM,
            )
        ]
        * 30,
    ]
    predictions_df = impute_missing_category(
        facts(spark, train_rows + test_rows), HELD_OUT_FROM
    )
    assert collect_sorted_rows(predictions_df, "order_id", "predicted") == [
        ("unlabelled", "tools"),
        *[("unseen price", "toys")] * 30,
        ("unseen quantity", "tools"),
    ]
    assert (
        collect_sorted_rows(
            impute_missing_category(facts(spark, test_rows), HELD_OUT_FROM), "predicted"
        )
        == [(None,)] * 32
    )


@pytest.mark.usefixtures("either_size")
def test_anomaly_scores_flag_misparsed_numbers_and_account_for_customer_history(spark):
    rng = random.Random(0)

    def create_typical_order(category, base_price: float) -> dict:
        price = base_price * rng.lognormvariate(0, 0.3)
        customer = rng.choice([None, "", *"abcdefgh"])
        return fact(
            "usual",
            category=category,
            customer=customer,
            quantity=rng.randint(1, 4),
            unit_price=price,
        )

    orders = [
        create_typical_order(*params)
        for params in [("toys", 10.0), (None, 1000.0)]
        for _ in range(400)
    ]
    orders += [fact("habit", customer="wholesaler", quantity=20)] * 20
    orders += [
        fact("lost point", customer="a", quantity=25),
        fact("lost thousands", category=None, unit_price=1.25),
        fact("wrong category", customer=None, unit_price=1000.0),
        fact("alone", category="", customer="new"),
    ]
    scored_df = order_anomaly_scores(facts(spark, orders))
    assert collect_sorted_rows(
        scored_df.filter("is_anomaly"), "order_id", "reason"
    ) == [
        ("lost point", "quantity_high"),
        ("lost thousands", "price_low"),
        ("wrong category", "price_high"),
    ]


def test_all_orders_have_finite_scores_and_anomaly_rate_is_low(spark, any_dataset):
    scores = np.array(
        collect_sorted_rows(
            analytics.order_anomaly_scores(spark, any_dataset), "score", "is_anomaly"
        ),
        float,
    )
    assert len(scores) == len(read_dataset_rows(any_dataset, "stored_orders"))
    assert np.isfinite(scores).all() and scores[:, 1].mean() < 0.05


def test_segmentation_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        customer_segments(read_sample_table(spark, "stored_orders"), max_iterations=1)
