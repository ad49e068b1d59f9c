"""Partition counts scale with feature store size, for both builds and large reads."""

from __future__ import annotations

import re

from ebbtide.operators import activity, feature_store
from ebbtide.plans import features, shop
from ebbtide.sources.schemas import FEATURE_REQUESTS
from ebbtide.sources.tables import read_table
from tests.support import assert_same_rows, run_sql
from tests.test_task_sizes import get_planned_partition_count


def test_sort_partitions_scale_with_store_row_count(
    spark, as_if_large, odd_dir, capsys, monkeypatch
):
    inputs = shop.load_feature_inputs(spark, odd_dir)
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    original_read_totals = feature_store.read_running_totals
    build_partition_counts = []

    def record_partition_count(*args):
        totals = original_read_totals(*args)
        build_partition_counts.append(get_planned_partition_count(totals, capsys))
        return totals

    monkeypatch.setattr(feature_store, "read_running_totals", record_partition_count)
    monkeypatch.setattr(activity, "_TASK_BYTES", 40 * inputs.history.orders.count())
    store = feature_store.FeatureStore(*inputs)
    assert build_partition_counts[0] > int(default_partitions)

    features_df = store.request_features(read_table(spark, odd_dir, FEATURE_REQUESTS))
    features_df.explain()
    read_partition_counts = re.findall(
        r"hashpartitioning\(file\S+ (\d+)\)", capsys.readouterr().out
    )
    assert min(map(int, read_partition_counts)) > int(default_partitions)
    assert_same_rows(features_df, run_sql(features.REQUEST_FEATURES_SQL, odd_dir))
