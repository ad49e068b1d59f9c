"""Snapshots are built in small partitions that stay small when passed to model fitting."""

from __future__ import annotations

import pytest

from ebbtide.operators import activity, datasets
from ebbtide.plans.catalog import named_queries
from tests.test_task_sizes import PartitionCountCaptured, get_planned_partition_count

SNAPSHOT_QUERIES = [
    "augmented_training_set",
    "full_refit_job",
    "out_of_time_backtest",
    "approx_feature_drift",
]

TRAINING_QUERIES = [
    "augmented_training_set",
    "boosting_curve",
    "feature_importance",
    "model_trees",
    "train_classifier",
    "stream_request_scoring",
    "forecast_scores",
    "predict_job",
    "score_explanations",
    "train_job",
]


@pytest.mark.parametrize("name", SNAPSHOT_QUERIES)
def test_orders_use_at_most_half_of_task_capacity(
    spark, odd_dir, capsys, monkeypatch, name
):
    original_by_customer = activity.by_customer
    max_orders_per_task = 10

    def capture_partition_count(orders, n_partitions):
        raise PartitionCountCaptured(
            get_planned_partition_count(
                original_by_customer(orders, n_partitions), capsys
            ),
            orders.count(),
        )

    order_bytes = activity._SEGMENT_COPIES * activity._ORDER_BYTES
    monkeypatch.setattr(activity, "by_customer", capture_partition_count)
    monkeypatch.setattr(activity, "_TOTALS_BYTES", 0)
    monkeypatch.setattr(activity, "_TASK_BYTES", max_orders_per_task * order_bytes)
    with pytest.raises(PartitionCountCaptured) as exc_info:
        named_queries()[name](spark, odd_dir)
    n_partitions, n_orders = exc_info.value.args
    assert n_orders / n_partitions <= max_orders_per_task / 2


@pytest.mark.parametrize("name", TRAINING_QUERIES)
def test_training_data_is_not_coalesced_or_sorted(
    spark, as_if_large, odd_dir, capsys, monkeypatch, name
):
    original_materialize = datasets.materialize
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions")) + 3

    def capture_training_partition_count(df):
        if "snapshot" not in df.columns:
            return original_materialize(df)
        df.explain()
        raise PartitionCountCaptured(original_materialize(df).rdd.getNumPartitions())

    monkeypatch.setattr(activity, "customer_tasks", lambda *_: n_partitions)
    monkeypatch.setattr(datasets, "materialize", capture_training_partition_count)
    with pytest.raises(PartitionCountCaptured) as exc_info:
        named_queries()[name](spark, odd_dir)
    assert exc_info.value.args[0] == n_partitions
    assert "SortMergeJoin" not in capsys.readouterr().out
