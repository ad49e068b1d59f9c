"""Tests for labels and features, using order histories small enough to verify by hand."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ebbtide.functions.timestamps import timestamp
from ebbtide.operators import features, labels, totals
from ebbtide.operators.cleaning import uncapped_history
from ebbtide.operators.features import FeatureSpec
from ebbtide.operators.gaps import order_gaps, repurchase_curve
from ebbtide.plans import shop
from ebbtide.sources.schemas import FEATURE_REQUESTS
from tests.odd_shop import CUTOFF
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_customers_df,
    day,
    make_df,
    make_orders_df,
)


@pytest.fixture(scope="module")
def history(spark):
    """Orders for active, churned, one-time and new customers, plus a first order at the cutoff."""
    active_orders = [(1, day(n), 100.0) for n in range(0, 900, 10)]
    churned_orders = [(2, day(n), 50.0) for n in range(0, 380, 20)]
    single_orders = [(3, day(719), 75.0), (99, day(885), 10.0), (4, day(800), 1.0)]
    return uncapped_history(
        make_orders_df(spark, active_orders + churned_orders + single_orders)
    )


def test_labels_include_customers_with_orders_at_or_before_cutoff(history):
    labels_by_customer = collect_by_key(labels.churn_labels(history))
    assert {key: row.is_churned for key, row in labels_by_customer.items()} == {
        1: 0,
        2: 1,
        3: 1,
        4: 1,
    }
    assert (labels_by_customer[1].cutoff, labels_by_customer[1].t_max) == (
        day(800),
        day(890),
    )


def test_feature_values(spark, history):
    profiles = [(1, day(0), "US", "gold", "email"), (2, day(900), "us", None, "")]
    customers = make_customers_df(spark, profiles)
    matrix = collect_by_key(
        features.feature_matrix(history.orders, customers, history.cutoff())
    )
    assert set(matrix) == {1, 2, 3}
    assert matrix[1][1:8] == (10, 80, 8000.0, 100.0, 100.0, 10.0, 0.0)
    assert matrix[1][8:15] == (3, 300.0, 6, 600.0, 9, 900.0, 0.3)
    assert matrix[1][15:] == (-0.342857, -34.285714, 2.3333, 0.5833, 800, 2, 2, 7)
    assert matrix[2][1:] == (440, 19, 950.0, 50.0, 50.0, 20.0, *[0] * 13, -1, -1, -1)
    assert matrix[3][12:] == (1, 75.0, 0.0, -0.028571, -2.142857, 0.0, 0.0, 0, 0, 0, 0)


def test_gap_days_count_full_24_hour_periods(spark):
    # Daylight saving time starts in the session time zone between the last two orders.
    order_times = [
        datetime(2021, 3, 12, 23),
        datetime(2021, 3, 13, 1),
        datetime(2021, 3, 15, 1),
    ]
    gaps = collect_by_key(
        order_gaps(make_orders_df(spark, [(1, ts, 1.0) for ts in order_times])),
        "order_no",
    )
    assert [gaps[n].gap_days for n in (1, 2, 3)] == [None, 0, 2]


def test_repurchase_curve_right_censors_open_gaps(spark):
    # Completed gaps: 10 and 30 days. Right-censored gaps: 0, 20 and 40 days.
    order_days = [(1, 0), (1, 10), (1, 40), (2, 20), (3, 0)]
    history = uncapped_history(
        make_orders_df(
            spark, [(customer_id, day(n), 1.0) for customer_id, n in order_days]
        )
    )
    assert sorted(repurchase_curve(history).collect()) == [
        (0, 5, 0, 1, 0.0),
        (10, 4, 1, 0, 0.25),
        (20, 3, 0, 1, 0.25),
        (30, 2, 1, 0, 0.625),
        (40, 1, 0, 1, 0.625),
    ]


@pytest.mark.parametrize(
    ("cutoff", "last_month"),
    [
        (datetime(2023, 3, 1), date(2023, 2, 1)),
        (datetime(2023, 3, 1, 18), date(2023, 2, 1)),
        (datetime(2023, 3, 2), date(2023, 3, 1)),
    ],
)
def test_trend_window_ends_in_month_of_day_before_cutoff(history, cutoff, last_month):
    monthly_df = features.monthly_activity(history.orders, cutoff)
    assert monthly_df.agg(F.max("month_start")).first()[0] == last_month


def test_custom_windows_produce_matching_columns_and_zero_ratio(history):
    row = collect_by_key(
        features.time_features(history.orders, history.cutoff(), windows=[45, 7])
    )[1]
    assert row.asDict() == {
        "customer_id": 1,
        "avg_inter_order_days": 10.0,
        "std_inter_order_days": 0.0,
        "orders_last_7d": 0,
        "spend_last_7d": 0.0,
        "orders_last_45d": 4,
        "spend_last_45d": 400.0,
        "ratio_recent_historical": 0.0,
    }


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        (1, (0.0, 0.0, 1.0, 1.0)),
        (2, (-1.0, -100.0, 1.5, 1.5)),
        (4, (-0.8, -80.0, 2.3333, 2.3333)),
    ],
)
def test_trend_features_with_shorter_windows(history, months, expected):
    # The active customer has 3, 4, 2 and 1 orders in the last four months.
    trends = collect_by_key(
        features.trend_features(history.orders, history.cutoff(), months)
    )
    assert trends[1][1:] == expected


def test_category_vocabularies_are_configurable(spark):
    customers = make_customers_df(spark, [(1, day(0), "JP", "trial", "radio")])
    spec = FeatureSpec(segments=["paid", "trial"], channels=["radio"], countries=[])
    assert features.customer_attributes(customers, day(2.9), spec).collect() == [
        (1, 2, 1, 0, -1)
    ]


def test_features_ignore_orders_at_or_after_cutoff(spark, odd_dir):
    history, customers = shop.load_feature_inputs(spark, odd_dir)
    pre_cutoff_orders = history.orders.filter(
        F.col("order_date") < timestamp(CUTOFF)
    ).repartition(5)
    assert_same_rows(
        features.feature_matrix(history.orders, customers, CUTOFF),
        features.feature_matrix(pre_cutoff_orders, customers, CUTOFF),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "spec", [FeatureSpec([7, 45], 2), FeatureSpec([30, 90, 365], 8)]
)
def test_request_features_match_point_in_time_snapshots(spark, odd_dir, spec):
    history, customers = shop.load_feature_inputs(spark, odd_dir)
    cutoffs = [CUTOFF, CUTOFF - timedelta(hours=3), datetime(1970, 1, 1)]
    snapshots = features.feature_snapshots(
        history.orders, customers, cutoffs, spec
    ).select(
        F.xxhash64("customer_id", "cutoff").alias("request_id"),
        "customer_id",
        F.col("cutoff").alias("reference_date"),
        *spec.names,
    )
    requests = snapshots.select("request_id", "customer_id", "reference_date")
    actual = features.request_features(requests, history.orders, customers, spec)
    assert_same_rows(actual, snapshots)


@pytest.mark.usefixtures("as_if_large")
def test_large_account_monetary_features_are_exact_in_both_plans(spark):
    cents = random.Random(0).sample(range(10**11, 10**12), 3000)
    order_records = [
        (day(n % 181), Decimal(value) / 100) for n, value in enumerate(cents)
    ]
    orders = make_orders_df(
        spark, [(1, ts, float(value)) for ts, value in order_records]
    ).repartition(3)
    total = sum(value for _, value in order_records)
    slope = sum((2 * ts.month - 7) * value for ts, value in order_records) / 35
    expected = tuple(map(float, (total, round(total / 3000, 2), round(slope, 6))))
    assert total > 10**13

    customers = make_customers_df(spark, [])
    requests = make_df(spark, FEATURE_REQUESTS.schema, [(1, 1, day(181))])
    for features_df in (
        features.feature_matrix(orders, customers, day(181)),
        features.request_features(requests, orders, customers),
    ):
        assert (
            features_df.select("monetary", "avg_order_value", "spend_slope").first()
            == expected
        )


def test_totals_match_between_shared_and_per_lookup_plans(spark, odd_dir, monkeypatch):
    orders = shop.load_clean_history(spark, odd_dir).orders
    scores = shop.scores(spark, odd_dir)
    shared_df = totals.with_totals(scores, orders, label_days=45)
    monkeypatch.setattr(totals, "MAX_SHARED_CUTOFFS", 2)
    per_lookup_df = totals.with_totals(scores, orders, label_days=45).select(
        *shared_df.columns
    )
    assert_same_rows(per_lookup_df.fillna(0), shared_df.fillna(0))


@pytest.mark.parametrize("period", [1, 30, 200])
def test_labelling_methods_agree_for_any_period(spark, odd_dir, period):
    orders = shop.load_valid_orders(spark, odd_dir)
    cutoffs = [CUTOFF, datetime(1969, 12, 31)]
    join_keys = ["customer_id", "cutoff"]
    totals_df = totals.totals_at_cutoffs(orders, cutoffs, label_days=period)
    expected = totals_df.select(*join_keys, "is_churned")
    window_labels_df = labels.window_labels(orders, cutoffs, period).join(
        expected, join_keys, "left_semi"
    )
    assert_same_rows(window_labels_df, expected)
    assert_same_rows(
        labels.with_outcomes(expected.select(*join_keys), orders, period), expected
    )
