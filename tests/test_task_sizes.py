"""Partition counts scale with customers and cutoffs so that task size stays bounded."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ebbtide.functions.timestamps import latest_month_starts, timestamp
from ebbtide.operators import activity
from ebbtide.operators.as_known import known_orders
from ebbtide.operators.features import feature_snapshots
from ebbtide.plans.catalog import named_queries
from tests.support import assert_same_rows, make_customers_df, day

CUTOFFS = latest_month_starts(day(500), 12)
MAX_TOTALS_PER_TASK = 500_000

FEATURE_QUERIES = [
    "feature_backfill",
    "augmented_training_set",
    "boosting_curve",
    "feature_importance",
    "forecast_scores",
    "full_refit_job",
    "model_trees",
    "predict_job",
    "score_explanations",
    "train_classifier",
    "stream_request_scoring",
    "train_job",
    "out_of_time_backtest",
    "approx_feature_drift",
]


class PartitionCountCaptured(Exception):
    """Raised to abort a query once its orders are partitioned and report the partition count."""


def make_one_order_per_customer(spark, n_customers):
    return spark.range(n_customers).select(
        F.col("id").alias("customer_id"),
        *[timestamp(day(0)).alias(name) for name in ("order_date", "loaded_at")],
        *[F.lit(1.0).alias(name) for name in ("quantity", "price", "total_value")],
    )


def get_planned_partition_count(df, capsys):
    """Return the partition count of the customer_id shuffle, or 1 if Spark may coalesce it."""
    df.explain()
    plan = capsys.readouterr().out
    match = re.search(
        r"hashpartitioning\(customer_id\S+ (\d+)\), REPARTITION_BY_NUM", plan
    )
    return int(match[1]) if match else 1


@pytest.mark.parametrize("n_customers", [500_000, 3_000_000])
def test_totals_per_task_are_bounded(spark, capsys, n_customers):
    orders = make_one_order_per_customer(spark, n_customers)
    customers = make_customers_df(spark, [])
    n_partitions = get_planned_partition_count(
        feature_snapshots(orders, customers, CUTOFFS, hot=()), capsys
    )
    assert n_customers * len(CUTOFFS) / n_partitions < MAX_TOTALS_PER_TASK


@pytest.mark.parametrize("name", FEATURE_QUERIES)
def test_query_scales_feature_partition_count(
    spark, odd_dir, capsys, monkeypatch, name
):
    original_by_customer = activity.by_customer

    def capture_partition_count(*args):
        raise PartitionCountCaptured(
            get_planned_partition_count(original_by_customer(*args), capsys)
        )

    monkeypatch.setattr(activity, "by_customer", capture_partition_count)
    monkeypatch.setattr(activity, "_TASK_BYTES", 1000, raising=False)
    with pytest.raises(PartitionCountCaptured) as exc_info:
        named_queries()[name](spark, odd_dir)
    assert exc_info.value.args[0] > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("name", ["feature_backfill", "known_features"])
def test_results_are_independent_of_task_size(spark, odd_dir, monkeypatch, name):
    query = named_queries()[name]
    expected = query(spark, odd_dir).toArrow()
    monkeypatch.setattr(activity, "_TASK_BYTES", 200_000)
    assert_same_rows(query(spark, odd_dir), expected)


@pytest.mark.parametrize("n_customers", [500_000, 3_000_000])
def test_point_in_time_totals_per_task_are_bounded(spark, capsys, n_customers):
    point_in_time_orders = known_orders(
        make_one_order_per_customer(spark, n_customers), CUTOFFS
    )
    n_partitions = get_planned_partition_count(
        point_in_time_orders.features(make_customers_df(spark, []), hot=()), capsys
    )
    assert n_customers * len(CUTOFFS) / n_partitions < MAX_TOTALS_PER_TASK


def test_partition_sizing_counts_long_histories_once_per_applicable_cutoff(
    spark, capsys
):
    orders = make_one_order_per_customer(spark, 6_000_000).withColumn(
        "customer_id", F.col("customer_id") % 5000
    )
    features_df = known_orders(orders, CUTOFFS).features(
        make_customers_df(spark, []), hot=()
    )
    assert (
        6_000_000 * len(CUTOFFS) / get_planned_partition_count(features_df, capsys)
        < 5_500_000
    )


def test_point_in_time_orders_are_sorted_before_explode(spark, capsys):
    point_in_time_orders = known_orders(
        make_one_order_per_customer(spark, 100), CUTOFFS
    )
    point_in_time_orders.features(make_customers_df(spark, []), hot=()).explain()
    _, window_subplan = capsys.readouterr().out.split("+- Window")
    assert "Sort" in window_subplan and "Generate" not in window_subplan
