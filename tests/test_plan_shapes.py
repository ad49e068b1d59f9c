"""Tests for the physical plan properties that let queries scale to large data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ebbtide.functions.timestamps import latest_month_starts, timestamp
from ebbtide.operators import activity
from ebbtide.operators.activity import activity_timeline
from ebbtide.operators.features import feature_snapshots
from ebbtide.operators.skew import hot_keys
from ebbtide.plans import churn, features, reporting, shop
from tests.support import day


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("count", [1, 12])
@pytest.mark.parametrize("with_hot_account", [False, True])
def test_feature_snapshots_shuffle_orders_once_for_any_cutoff_count(
    spark, shop_dir, capsys, count, with_hot_account
):
    history, customers = shop.load_feature_inputs(spark, shop_dir)
    (hot_account,) = hot_keys(history.orders, "customer_id")
    orders = history.orders.filter(
        (F.col("customer_id") != hot_account) | with_hot_account
    )
    cutoffs = latest_month_starts(history.latest, count)
    plan = get_physical_plan(
        feature_snapshots(orders, customers, cutoffs, label_days=90), capsys
    )
    # A hot account adds one scan for its rows and one shuffle for their daily aggregates.
    assert (
        count_shuffles(plan)
        == plan.count("shop_orders.parquet")
        == 1 + with_hot_account
    )
    assert "LessThanOrEqual(order_date" in plan
    assert (
        "struct<customer_id:bigint,order_date:timestamp_ntz,total_value:double>" in plan
    )
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        churn.churn_labels,
        features.rfm_features,
        features.trend_features,
        features.monthly_activity,
    ],
    ids=lambda query: query.__name__,
)
def test_simple_aggregations_shuffle_once(spark, shop_dir, capsys, query):
    assert count_shuffles(get_physical_plan(query(spark, shop_dir), capsys)) == 1


def test_feature_matrix_does_not_rescan_for_hot_accounts(spark, shop_dir, monkeypatch):
    history = shop.load_clean_history(spark, shop_dir)
    assert history.hot_accounts == list(hot_keys(history.orders, "customer_id"))
    monkeypatch.setattr(activity, "hot_keys", pytest.fail)
    assert not features.feature_matrix(spark, shop_dir).isEmpty()


def test_retention_targets_are_limited_before_shuffle(spark, shop_dir, capsys):
    plan = get_physical_plan(reporting.retention_targets(spark, shop_dir), capsys)
    assert "row_number(), 100, Partial" in plan


def test_hot_account_is_aggregated_by_day_before_window(spark):
    orders = spark.range(500_000).select(
        F.lit(1).alias("customer_id"),
        (timestamp(day(0)) + F.make_dt_interval(secs=F.col("id"))).alias("order_date"),
        F.lit(1.0).alias("total_value"),
    )
    assert activity_timeline(orders).count() == 6
