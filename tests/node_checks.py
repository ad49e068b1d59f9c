"""Consistency checks for a tree node table, using only the table and its training data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from ebbtide.models.trees import BoostingParams


def assert_tree_nodes_consistent(
    nodes_df: DataFrame, train_pdf: pd.DataFrame, params: BoostingParams
) -> np.ndarray:
    """Route all rows through every tree, check each node, and return the final log-odds."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes_df.collect()}
    labels = train_pdf.is_churned.to_numpy()
    log_odds = np.full(len(train_pdf), nodes_by_id[1, 1].base_log_odds)

    def soft_threshold_gradient(node):
        return np.sign(node.gradient_sum) * max(
            abs(node.gradient_sum) - params.l1_penalty, 0
        )

    def score_node(node):
        return soft_threshold_gradient(node) ** 2 / (
            node.hessian_sum + params.l2_penalty
        )

    def check_subtree(tree_no, node_no, row_mask, probs):
        node = nodes_by_id.pop((tree_no, node_no))
        assert (node.n_rows, node.n_churned) == (row_mask.sum(), labels[row_mask].sum())
        expected_sums = [
            (probs - labels)[row_mask].sum(),
            (probs * (1 - probs))[row_mask].sum(),
        ]
        assert [node.gradient_sum, node.hessian_sum] == pytest.approx(
            expected_sums, abs=2e-7 * node.n_rows
        )
        if node.feature is None:
            expected_value = (
                -params.learning_rate
                * soft_threshold_gradient(node)
                / (node.hessian_sum + params.l2_penalty)
            )
            assert node.leaf_value == pytest.approx(expected_value)
            log_odds[row_mask] += node.leaf_value
            return node
        is_below = train_pdf[node.feature].to_numpy() < node.threshold
        child_masks = enumerate(
            [row_mask & is_below, row_mask & ~is_below], 2 * node_no
        )
        children = [
            check_subtree(tree_no, child_no, mask, probs)
            for child_no, mask in child_masks
        ]
        assert node.gain == pytest.approx(
            sum(map(score_node, children)) - score_node(node)
        )
        assert node.gain >= params.min_split_gain
        assert min(child.hessian_sum for child in children) >= params.min_child_weight
        return node

    for tree_no in range(1, params.n_trees + 1):
        check_subtree(
            tree_no, 1, np.ones(len(train_pdf), bool), 1 / (1 + np.exp(-log_odds))
        )
    assert not nodes_by_id
    return log_odds
