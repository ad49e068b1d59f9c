"""Tests for distributed boosting against the single-task learner and directly computed sums."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pytest

from ebbtide import tasks
from ebbtide.models import boosting
from ebbtide.models.boosting import DistributedTraining
from ebbtide.models.classifier import fit_classifier
from ebbtide.models.explaining import node_table
from ebbtide.models.fitting import to_json
from ebbtide.models.trees import BoostingParams
from ebbtide.operators.features import DEFAULT_FEATURES
from ebbtide.storage import materialize
from tests.node_checks import assert_tree_nodes_consistent

FEATURE_NAMES = DEFAULT_FEATURES.names
SMALL_MODEL_PARAMS = BoostingParams(n_trees=9, learning_rate=0.3)


@pytest.fixture(scope="module")
def table():
    """Build low-cardinality, high-cardinality and constant features; a third of rows are duplicates."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3000, len(FEATURE_NAMES)))
    features[:, :4], features[:, 4] = rng.integers([2, 63, 64, 65], size=(3000, 4)), 7
    signal = features[:, 5] * features[:, 0] + features[:, 2] / 40 - 1
    train_pdf = pd.DataFrame(features, columns=FEATURE_NAMES)
    train_pdf["is_churned"] = (signal + rng.logistic(size=3000) / 2 > 0).astype("int32")
    train_pdf["customer_id"] = np.arange(3000)
    return train_pdf.iloc[np.minimum(np.arange(3000), 2000)]


@pytest.fixture(scope="module")
def rows(spark, table):
    return materialize(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def unbroken(rows):
    return to_json(fit_classifier(rows, SMALL_MODEL_PARAMS).trees)


@pytest.fixture
def passes(monkeypatch):
    """Record each histogram pass. A callback in ``before[i]`` runs just before pass ``i``."""

    class PassLog(list):
        before = {}

    pass_log = PassLog()
    original_histograms = boosting._CachedBlocks.histograms

    def histograms_spy(blocks, completed_trees, *args):
        pass_log.before.pop(len(pass_log), lambda: None)()
        pass_log.append(len(completed_trees))
        return original_histograms(blocks, completed_trees, *args)

    monkeypatch.setattr(boosting._CachedBlocks, "histograms", histograms_spy)
    return pass_log


def test_fit_without_overlap_matches_single_task_fit(rows, table, passes):
    params = replace(SMALL_MODEL_PARAMS, n_trees=4, row_share=1.0, feature_share=1.0)
    actual = fit_classifier(
        rows, params, method=DistributedTraining(overlap=False)
    ).trees
    expected = params.fit(
        table[FEATURE_NAMES].to_numpy(), table.is_churned.to_numpy(), seed=0
    )
    for actual_field, expected_field in zip(actual, expected):
        assert actual_field == pytest.approx(expected_field, rel=1e-4, abs=1e-3)
    assert (actual.threshold == expected.threshold).all() and len(passes) == 4 * 3


@pytest.mark.parametrize(
    "params",
    [
        SMALL_MODEL_PARAMS,
        BoostingParams(6, 4, 1.0, min_child_weight=30, min_split_gain=4),
        BoostingParams(2, 1),
    ],
    ids=["usual", "splits go stale", "stumps"],
)
def test_overlapping_trees_add_one_pass_each_and_satisfy_node_invariants(
    spark, rows, table, passes, params
):
    params = replace(params, row_share=1.0, max_rows=100)
    nodes_df = node_table(spark, fit_classifier(rows, params), rows)
    assert_tree_nodes_consistent(nodes_df, table, params)
    assert len(passes) == params.n_trees + params.max_depth - 1


def test_many_partitions_and_tree_aggregation_produce_identical_model(
    rows, unbroken, as_if_large, monkeypatch
):
    partition_sizes = []
    original_blocks = boosting._blocks

    def blocks_spy(*args):
        blocks = original_blocks(*args)
        partition_sizes.extend(
            blocks.mapPartitions(
                lambda partition: [sum(len(b.keys) for b in partition)]
            ).collect()
        )
        return blocks

    monkeypatch.setattr(boosting, "_blocks", blocks_spy)
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", (100, 250))
    monkeypatch.setattr(tasks, "_SUMS_PER_MERGE", 4)
    assert (
        to_json(
            fit_classifier(rows.repartition(5, "monetary"), SMALL_MODEL_PARAMS).trees
        )
        == unbroken
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 300


def test_each_tree_subsamples_rows_independently():
    keys = np.arange(100_000, dtype=np.uint64)
    first, second = (
        boosting._subsample_rows(keys, 0.8, 42, tree_no) for tree_no in (0, 1)
    )
    assert len(first) == pytest.approx(80_000, rel=0.01)
    assert len(np.intersect1d(first, second)) == pytest.approx(64_000, rel=0.01)
    assert len(boosting._subsample_rows(keys, 1.0, 42, 0)) == len(keys)


def test_interrupted_fit_resumes_and_produces_identical_model(
    rows, unbroken, passes, tmp_path
):
    def interrupt():
        raise RuntimeError("stopped")

    method, passes.before = DistributedTraining(
        progress_dir=str(tmp_path), save_every=3
    ), {9: interrupt}
    with pytest.raises(RuntimeError, match="stopped"):
        fit_classifier(rows, SMALL_MODEL_PARAMS, method=method)
    assert (
        to_json(fit_classifier(rows, SMALL_MODEL_PARAMS, method=method).trees)
        == unbroken
    )
    assert passes[9:] == [6, 7, 8]

    fit_classifier(rows.where("customer_id > 0"), SMALL_MODEL_PARAMS, method=method)
    assert passes[12] == 0


def test_fit_recovers_from_cache_loss_and_cleans_up(spark, rows, unbroken, passes):
    def drop_cache_and_shuffle_outputs():
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
            checkpoints.append(cached_rdd.getCheckpointFile().get())
            spark_env.blockManager().master().removeRdd(cached_rdd.id(), True)
        spark_env.mapOutputTracker().removeOutputsOnHost(
            spark.conf.get("spark.driver.host")
        )

    checkpoints, passes.before = [], dict.fromkeys(
        [1, 8], drop_cache_and_shuffle_outputs
    )
    assert (
        to_json(
            fit_classifier(
                rows, SMALL_MODEL_PARAMS, method=DistributedTraining(save_every=4)
            ).trees
        )
        == unbroken
    )
    assert len(checkpoints) == 2 and not spark._jsc.getPersistentRDDs()
    assert not any(Path(urlsplit(uri).path).exists() for uri in checkpoints)


def test_fit_on_large_input_limits_replayed_trees(rows, unbroken, monkeypatch):
    replay_counts = []
    original_sum_over_tasks = boosting.sum_over_tasks

    def sum_over_tasks_spy(blocks, histogram_fn):
        replay_counts.append(len(histogram_fn.args[0]))
        return original_sum_over_tasks(blocks, histogram_fn)

    monkeypatch.setattr(boosting, "sum_over_tasks", sum_over_tasks_spy)
    monkeypatch.setattr(boosting, "_MANY_ROWS", 3000)
    monkeypatch.setattr(boosting, "_MOST_REPLAYED", 3)
    assert to_json(fit_classifier(rows, SMALL_MODEL_PARAMS).trees) == unbroken
    assert max(replay_counts) == 2
