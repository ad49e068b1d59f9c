"""Tests for the tree learner against hand-computed stumps and an exhaustive split search."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from ebbtide.models.trees import BoostingParams, ForestParams

STUMP_PARAMS = BoostingParams(
    1, 1, 1.0, 1.0, 1.0, min_child_weight=0, min_split_gain=0, l1_penalty=0
)


@pytest.mark.parametrize(
    ("changes", "gain", "step"),
    [
        ({}, 4, 1),
        ({"l1_penalty": 0.5}, 2.25, 0.75),
        ({"l1_penalty": 2}, 0, 0),
        ({"min_split_gain": 3.9}, 4, 1),
        ({"min_split_gain": 4.1}, 0, 0),
        ({"min_child_weight": 1}, 4, 1),
        ({"min_child_weight": 2}, 0, 0),
        ({"learning_rate": 0.1}, 4, 0.1),
    ],
)
def test_regularization_shrinks_or_prevents_split(changes, gain, step):
    # Each child has an absolute gradient sum of 2 and a hessian sum of 1, so it scores 2^2 / (1 + 1).
    features = np.arange(8.0)[:, None]
    labels = np.repeat([0, 1], 4)
    trees = replace(STUMP_PARAMS, **changes).fit(features, labels, seed=0)
    assert trees.gain.tolist() == [[gain]]
    assert trees.sums(features, [1]).tolist() == [[-step] * 4 + [step] * 4]


def test_deep_trees_match_exhaustive_split_search():
    rng = np.random.default_rng(0)
    features = rng.integers(20, size=(600, 4)).astype(float)
    labels = rng.random(600) < features[:, 0] * features[:, 1] / 300
    params = replace(
        STUMP_PARAMS, n_trees=3, max_depth=3, learning_rate=0.5, min_child_weight=3
    )

    def grow_tree(node_mask, depth):
        def score_node(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        splits = [
            (node_mask & (x <= threshold), node_mask & (x > threshold))
            for x in features.T
            for threshold in range(20)
        ]
        splits = [
            split for split in splits if min(hessian[mask].sum() for mask in split) >= 3
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if depth and sum(map(score_node, best_split)) > score_node(node_mask):
            return grow_tree(best_split[0], depth - 1) + grow_tree(
                best_split[1], depth - 1
            )
        return (
            node_mask
            * -0.5
            * gradient[node_mask].sum()
            / (hessian[node_mask].sum() + 1)
        )

    log_odds = np.full(600, np.log(labels.mean() / (1 - labels.mean())))
    for staged_log_odds in params.fit(features, labels, seed=0).sums(
        features, [1, 2, 3]
    ):
        probability = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = probability - labels, probability * (1 - probability)
        log_odds += grow_tree(np.ones(600, bool), 3)
        assert staged_log_odds == pytest.approx(log_odds)


def test_forest_averages_leaf_positive_rates():
    features = np.repeat([0.0, 1.0], 1000)[:, None]
    labels = np.arange(2000) % 10 < np.repeat([2, 9], 1000)
    trees = ForestParams().fit(features, labels, seed=0)
    assert trees.sums(features[[0, -1]], [100])[0] == pytest.approx(
        [0.2, 0.9], abs=0.01
    )


@pytest.mark.parametrize("depth", [3, 8, 9])
def test_columnar_scoring_matches_tree_traversal(monkeypatch, depth):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 4))
    labels = rng.random(2000) < 0.5
    trees = replace(STUMP_PARAMS, max_depth=depth).fit(features, labels, seed=0)
    leaf_indices = trees.leaf_of(0, features)
    positive_rate = labels.mean()
    assert trees.slope[0] == pytest.approx(
        np.bincount(leaf_indices, positive_rate - labels, 1 << depth)
    )
    monkeypatch.setattr(type(trees), "leaf_of", None)
    assert (
        trees.sums(features, [1])[0].tolist()
        == (trees.base + trees.leaf[0][leaf_indices]).tolist()
    )
