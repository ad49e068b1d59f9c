"""Explainability for boosted trees: a table of tree nodes and per-feature SHAP values."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.literals import create_literal_df
from ebbtide.models.classifier import ChurnModel
from ebbtide.models.fitting import as_matrix, feature_array
from ebbtide.models.trees import BoostingParams, Trees
from ebbtide.operators.metrics import LABEL, SCORE
from ebbtide.tasks import map_batches

_NODE_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, gain double, n_rows bigint, "
    "n_churned bigint, gradient_sum double, hessian_sum double, leaf_value double, "
    "base_log_odds double"
)
_REASON_SCHEMA = (
    "customer_id bigint, feature string, feature_value double, contribution double, "
    f"reason_rank int, expected_log_odds double, {SCORE} double"
)


class _FeatureRange(NamedTuple):
    """A feature's value range on the path to a node, and the fraction of cover its splits keep."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


class _Node(NamedTuple):
    """A tree node, numbered from 1. ``leaves`` spans its descendant leaves in the complete tree."""

    tree: int
    number: int
    leaves: slice
    path: dict[int, _FeatureRange]
    splits: bool


def node_table(
    spark: SparkSession, model: ChurnModel, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per node. Node n routes values below its threshold to 2n, others to 2n + 1.

    Log-odds are ``base_log_odds`` plus one ``leaf_value`` from each tree. If ``labelled_df`` is
    given, ``n_rows`` and ``n_churned`` count its rows that reach each node.
    """
    trees, rows = model.trees, []
    leaf_counts = None if labelled_df is None else _leaf_counts(model, labelled_df)
    for node in _iter_nodes(trees):
        row = {
            "tree_no": node.tree + 1,
            "node_no": node.number,
            "gradient_sum": trees.slope[node.tree, node.leaves].sum(),
            "hessian_sum": trees.curvature[node.tree, node.leaves].sum(),
            "base_log_odds": float(trees.base),
        }
        if leaf_counts is not None:
            n_retained, n_churned = (
                leaf_counts[node.tree, node.leaves].sum(axis=0).tolist()
            )
            row |= {"n_rows": n_retained + n_churned, "n_churned": n_churned}
        if node.splits:
            idx = node.tree, node.number - 1
            row["feature"], row["gain"] = (
                model.features.names[trees.feature[idx]],
                trees.gain[idx],
            )
            row["threshold"] = math.nextafter(trees.threshold[idx], math.inf)
        else:
            row["leaf_value"] = trees.leaf[node.tree, node.leaves.start]
        rows.append(row)
    nodes_df = create_literal_df(spark, rows, _NODE_SCHEMA)
    return nodes_df.drop("n_rows", "n_churned") if labelled_df is None else nodes_df


def explain_scores(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Compute exact SHAP values in log-odds per customer and feature, ranked in descending order.

    Splits on an excluded feature average their branches by cover (Lundberg et al., 2018). A leaf's
    contribution depends only on which of its few ranges contain the row, so it is precomputed.
    """
    trees, names = model.trees, model.features.names
    leaves = [
        (n.path, trees.leaf[n.tree, n.leaves.start])
        for n in _iter_nodes(trees)
        if not n.splits
    ]
    covers = [[bounds.share for bounds in path.values()] for path, _ in leaves]
    expected = trees.base + sum(
        value * math.prod(cover) for (_, value), cover in zip(leaves, covers)
    )
    tables = [
        (path, value * _shapley_table(cover))
        for (path, value), cover in zip(leaves, covers)
    ]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            values = as_matrix(batch["values"])
            columns, shap_values = values.T.copy(), np.zeros(values.shape[::-1])
            for path, table in tables:
                in_range_mask = sum(
                    ((columns[feature] > lower) & (columns[feature] <= upper))
                    * (1 << path_idx)
                    for path_idx, (feature, (lower, upper, _)) in enumerate(
                        path.items()
                    )
                )
                for path_idx, feature in enumerate(path):
                    shap_values[feature] += table[path_idx][in_range_mask]
            (scores,) = BoostingParams.probability(
                trees.sums(values, [len(trees.leaf)])
            )
            yield {
                "customer_id": np.repeat(batch["customer_id"].to_numpy(), len(names)),
                "feature": names * len(values),
                "feature_value": values.ravel(),
                "contribution": shap_values.T.ravel(),
                "reason_rank": np.argsort(-shap_values.T, kind="stable")
                .argsort()
                .ravel()
                + 1,
                "expected_log_odds": np.full(values.size, expected),
                SCORE: np.repeat(scores, len(names)),
            }

    return map_batches(
        df.select("customer_id", feature_array(names)), explain, _REASON_SCHEMA
    )


def _leaf_counts(model: ChurnModel, labelled_df: DataFrame) -> np.ndarray:
    """Count rows by tree, leaf and label."""
    trees = model.trees

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros((len(trees.leaf), 2 * trees.leaf.shape[1]), np.int64)
        for batch in batches:
            values = as_matrix(batch["values"])
            labels = batch[LABEL].to_numpy()
            for tree, hist in enumerate(counts):
                hist += np.bincount(
                    2 * trees.leaf_of(tree, values) + labels, minlength=len(hist)
                )
        yield {"cell": np.flatnonzero(counts), "rows": counts[counts > 0]}

    input_df = labelled_df.select(LABEL, feature_array(model.features.names))
    counts_df = (
        map_batches(input_df, count_rows, "cell long, rows long")
        .groupBy("cell")
        .sum("rows")
    )
    totals = np.zeros((*trees.leaf.shape, 2), np.int64)
    for flat_idx, total in counts_df.collect():
        totals.flat[flat_idx] = total
    return totals


def _iter_nodes(trees: Trees) -> Iterator[_Node]:
    def walk(
        tree: int, node_no: int, leaves: slice, path: dict[int, _FeatureRange]
    ) -> Iterator[_Node]:
        idx = tree, node_no - 1
        is_split = leaves.stop - leaves.start > 1 and trees.gain[idx] > 0
        yield _Node(tree, node_no, leaves, path, is_split)
        if is_split:
            feature = int(trees.feature[idx])
            threshold = trees.threshold[idx]
            lo, hi, cover = path.get(feature, _FeatureRange())
            middle = (leaves.start + leaves.stop) // 2
            weights = trees.curvature[tree]
            children = slice(leaves.start, middle), slice(middle, leaves.stop)
            for i, limits in enumerate(
                [(lo, min(hi, threshold)), (max(lo, threshold), hi)]
            ):
                bounds = _FeatureRange(
                    *limits, cover * weights[children[i]].sum() / weights[leaves].sum()
                )
                yield from walk(
                    tree, 2 * node_no + i, children[i], path | {feature: bounds}
                )

    for tree, leaf_values in enumerate(trees.leaf):
        yield from walk(tree, 1, slice(0, len(leaf_values)), {})


def _shapley_table(cover_fractions: list[float]) -> np.ndarray:
    """Precompute Shapley values for a leaf of value 1, indexed by feature and in-range bitmask."""
    n_features = len(cover_fractions)
    in_range = np.arange(1 << n_features) >> np.arange(n_features)[:, None] & 1
    table = np.zeros(in_range.shape)
    for i in range(n_features):
        other_features = [j for j in range(n_features) if j != i]
        for k in range(n_features):
            weight = (in_range[i] - cover_fractions[i]) / (
                n_features * math.comb(n_features - 1, k)
            )
            for subset in combinations(other_features, k):
                factors = (
                    in_range[j] if j in subset else cover_fractions[j]
                    for j in other_features
                )
                table[i] += weight * math.prod(factors)
    return table
