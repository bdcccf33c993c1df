"""Tests for model accuracy on held-out data and for leakage of future data into training."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starmart.execution import create_small_df
from starmart.functions.dates import parse_date
from starmart.models import queries
from starmart.models.delivery_risk import predict_undelivered
from starmart.models.forecast import (
    forecast_country_revenue,
    robust_weights,
    seasonal_factors,
)
from starmart.models.segments import segment_clients
from starmart.reports.sales import RawSales
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import consolidated_orders
from tests.samples import line, make_raw_zone

PATTERNS_SCHEMA = "bk_customer_id string, recency_days int, orders int, revenue int"


def test_segments_are_compact_and_do_not_depend_on_row_order(spark, medium_zone):
    result = queries.segment_clients(spark, medium_zone)
    rows = result.collect()
    features = np.array(
        [
            (r.recency_days, np.log1p(r.orders), np.log1p(max(float(r.revenue), 0)))
            for r in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert centroids[:, 2].argmax() == 0
    assert sorted(segment_clients(result.repartition(5, "orders")).collect()) == sorted(
        rows
    )


def test_segmentation_recovers_synthetic_clusters(spark):
    rng = random.Random(6)
    rfm_profiles = [
        (5, 900, 10**7),
        (10, 30, 10**5),
        (2000, 30, 10**4),
        (10, 1, 100),
        (2000, 1, -50),
    ]
    rows = [
        (
            f"{segment}-{i}",
            recency + rng.randrange(20),
            orders,
            int(revenue * rng.uniform(0.9, 1.1)),
        )
        for segment, (recency, orders, revenue) in enumerate(rfm_profiles)
        for i in range(40)
    ]
    actual = segment_clients(create_small_df(spark, rows, PATTERNS_SCHEMA)).collect()
    assert all(row.bk_customer_id.startswith(f"{row.segment}-") for row in actual)


@pytest.mark.parametrize(("orders", "segments"), [([], 0), ([1, 1], 1), ([1, 1, 9], 2)])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(
    spark, orders, segments
):
    rows = [
        (str(customer_id), 0, count, -5) for customer_id, count in enumerate(orders)
    ]
    rfm_df = create_small_df(spark, rows, PATTERNS_SCHEMA)
    assert {row.segment for row in segment_clients(rfm_df).collect()} == set(
        range(segments)
    )


@pytest.fixture
def forecast(spark):
    """Return a function that forecasts 2024 revenue from one sale per month, starting in January of `first_year`."""

    def run_forecast(amounts, first_year=2020):
        orders = [
            (n, None, None, f"{first_year + n // 12}-{n % 12 + 1:02}-15", None)
            for n in range(len(amounts))
        ]
        raw = make_raw_zone(
            spark,
            a_orders=orders,
            a_order_details=[line(*entry) for entry in enumerate(amounts)],
        )
        rows = (
            forecast_country_revenue(RawSales(raw), date(2024, 1, 1))
            .orderBy("year_month")
            .collect()
        )
        return [row.forecast_revenue for row in rows]

    return run_forecast


def test_forecast_captures_trend_and_seasonality_without_leakage(forecast):
    def revenue(month):
        return (1000 + 10 * month) * (2 if month % 12 == 5 else 1)

    history = [revenue(month) for month in range(48)]
    assert (
        forecast(history)
        == forecast([*history, 10**9])
        == pytest.approx([revenue(m) for m in range(48, 57)], rel=0.02)
    )
    assert forecast([*history[:40], sum(history) // 2, *history[41:]]) == pytest.approx(
        forecast(history), rel=0.02
    )
    assert forecast([900, 100]) == [0] * 9


def test_eight_year_old_observation_affects_forecast(forecast):
    assert forecast([1000] * 96, first_year=2016) == pytest.approx([1000] * 9)
    january, february, *_ = forecast([2000] + [1000] * 95, first_year=2016)
    assert january > 1050 and february < 990


def test_seasonal_factor_grows_smoothly_with_history_length():
    def june_factor(num_months):
        history = {
            month: 200.0 if month % 12 == 5 else 100.0 for month in range(num_months)
        }
        return seasonal_factors(history, robust_weights(history))[5]

    assert 1.5 < june_factor(11) < june_factor(23) < june_factor(47) < 2
    assert june_factor(23) == pytest.approx(june_factor(24), rel=0.02)
    assert 0 < robust_weights({0: 1.0, 1: 1e9, 2: 1.0})[1] < 1e-9


@pytest.fixture(scope="module")
def risks(spark, medium_zone):
    return queries.predict_undelivered_orders(spark, medium_zone).collect()


def area_under_curve(predictions):
    positives, negatives = (
        np.array([row.risk for row in predictions if row.undelivered == label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_undelivered_orders_rank_higher_than_delivered_ones(risks):
    assert all(0 <= row.risk <= 1 for row in risks) and area_under_curve(risks) >= 0.6


def test_risk_model_learns_synthetic_signal_despite_dirty_rows(spark):
    rng = random.Random(7)
    failure_rates = {None: 0.9, 1: 0.9, 2: 0.1, 3: 0.1}
    orders = [
        (
            order_id,
            f"c{order_id}",
            employee,
            f"{2023 + order_id % 2}-05-05",
            " " if rng.random() < rate else "sent",
        )
        for order_id, (employee, rate) in enumerate(
            rng.choices(list(failure_rates.items()), k=600)
        )
    ]
    dirty_rows = [
        (None, None, 1, "2024-05-05", None),
        (900, None, 1, "junk", None),
        orders[1],
    ]
    predictions = predict_undelivered(
        consolidated_orders(make_raw_zone(spark, a_orders=orders + dirty_rows)),
        queries.CUTOFF,
    ).collect()
    assert sorted(row.order_id for row in predictions) == list(range(1, 600, 2))
    assert area_under_curve(predictions) >= 0.8


def test_post_cutoff_outcomes_do_not_leak_into_risk_scores(spark, medium_zone, risks):
    orders = (
        RawZone.at(spark, medium_zone)
        .open("access_orders")
        .rows.repartition(3, "row_no")
    )
    is_before_cutoff = parse_date("order_date") < queries.CUTOFF
    masked_columns = {
        name: when(is_before_cutoff, col(name))
        for name in ("shipped_date", "paid_date", "shipper_id", "status_id")
    }
    masked_orders = consolidated_orders(
        RawZone.of(spark, {"access_orders": orders.withColumns(masked_columns)})
    )
    predictions = predict_undelivered(masked_orders, queries.CUTOFF).select(
        "order_id", "risk"
    )
    assert dict(predictions.collect()) == {row.order_id: row.risk for row in risks}


@pytest.mark.parametrize("past", [[], ["sent"], ["sent", None]])
def test_orders_are_scored_with_little_or_no_training_data(spark, past):
    orders = [
        (order_id, None, None, "2023-01-01", shipped)
        for order_id, shipped in enumerate(past)
    ]
    raw = make_raw_zone(spark, a_orders=[*orders, (9, "unseen", 5, "2024-01-01", None)])
    (prediction,) = predict_undelivered(
        consolidated_orders(raw), queries.CUTOFF
    ).collect()
    assert 0 <= prediction.risk <= 1
