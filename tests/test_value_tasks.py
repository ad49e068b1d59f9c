"""Sort partitions scale with distinct scores or feature values so that task size stays bounded."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.models.boosting import bin_edges
from ebbtide.operators import activity
from ebbtide.operators.metrics import LABEL, SCORE, cumulative_score_counts

SMALL_TASK_BYTES = 300_000


@pytest.mark.parametrize("n_scores", [8_000, 40_000])
def test_scores_per_sort_task_are_bounded(spark, monkeypatch, n_scores):
    monkeypatch.setattr(activity, "_TASK_BYTES", SMALL_TASK_BYTES)
    scored_df = spark.range(n_scores).select(
        (F.col("id") / n_scores).alias(SCORE), (F.col("id") % 2).alias(LABEL)
    )
    counts = (
        cumulative_score_counts(scored_df, [])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert counts["task"].value_counts().max() < 4_000

    counts = counts.sort_values(SCORE, ascending=False)
    ranks = np.arange(1, n_scores + 1)
    assert np.array_equal(counts["tp"], (ranks + 1) // 2)
    assert np.array_equal(counts["fp"], ranks // 2)


def test_bin_edges_are_independent_of_task_size(spark, monkeypatch):
    feature_values = F.array(F.sqrt("id"), F.col("id") % 7, -F.col("id") % 900)
    df = spark.range(10_000).select(feature_values.alias("values"))
    expected = bin_edges(df, 3, 10_000)
    monkeypatch.setattr(activity, "_TASK_BYTES", SMALL_TASK_BYTES)
    assert np.array_equal(bin_edges(df, 3, 10_000), expected)
