"""Histogram-based decision trees that are fitted in a single task and can be applied in any task.

Boosting follows Chen and Guestrin (2016): leaf values and splits are computed from the gradient and
hessian of the logistic loss. The same code builds a random forest by using squared loss instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ebbtide.config import MAX_FIT_ROWS

BINS = 64

# No row falls above the last bin, so using it as the split bin leaves the node unsplit.
NO_SPLIT = BINS - 1

# Gains below this threshold are floating-point noise.
_MIN_SPLIT_GAIN = 1e-6

# Rows per batch, sized to stay in the CPU cache while all feature histograms are updated.
_CACHED_ROWS = 1 << 15


class Trees(NamedTuple):
    """Complete binary trees, one per row of each array, whose leaf values are added to ``base``.

    Node ``n`` routes a row to node ``2n + 2`` if its ``feature`` value is above ``threshold``,
    and to ``2n + 1`` otherwise. An unsplit node has a ``gain`` of 0. ``slope`` and ``curvature``
    are the gradient and hessian of the loss, summed over the sampled rows in each leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray
    base: np.ndarray

    def leaf_of(self, tree: int, values: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in the given tree."""
        n_rows, n_features = values.shape
        flat_values = values.ravel()
        offsets = np.arange(n_rows) * n_features
        n_internal_nodes = self.feature.shape[1]
        node = np.zeros(n_rows, np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            is_above = (
                flat_values[offsets + self.feature[tree][node]]
                > self.threshold[tree][node]
            )
            node = 2 * node + 1 + is_above
        return node - n_internal_nodes

    def sums(self, values: np.ndarray, tree_counts: Sequence[int]) -> np.ndarray:
        """Return raw predictions of the first n trees for each n in ``tree_counts``, ascending."""
        total = np.full(len(values), self.base)
        stages = []
        columns = values.T.copy()
        for tree in range(max(tree_counts)):
            leaves = route(columns, self.feature[tree].tolist(), self.threshold[tree])
            total = total + self.leaf[tree].take(leaves)
            if tree + 1 in tree_counts:
                stages.append(total)
        return np.array(stages)


def route(
    columns: np.ndarray, features: Sequence[int], thresholds: Sequence[float]
) -> np.ndarray:
    """Return each row's leaf index. Vectorized column comparisons are faster than node lookups."""
    position = np.zeros(columns.shape[1], np.min_scalar_type(len(thresholds)))
    for depth in range(len(thresholds).bit_length()):
        offset = (1 << depth) - 1
        is_above = np.zeros(len(position), bool)
        for node in range(offset, 2 * offset + 1):
            is_above |= (columns[features[node]] > thresholds[node]) & (
                position == node - offset
            )
        position = position + position + is_above
    return position


def pack_grad_hess(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Pack each row's gradient and hessian into a complex number, so one addition sums both."""
    packed = np.empty(len(grad), complex)
    packed.real, packed.imag = grad, hess
    return packed


class BinnedFeature(NamedTuple):
    """A feature's upper bin edges and each row's bin index, stored as one byte."""

    edges: np.ndarray
    bins: np.ndarray


def bin_feature(column: np.ndarray) -> BinnedFeature:
    """Bin a feature by distinct value if it has low cardinality, otherwise by exact quantiles."""
    edges = np.unique(column)
    if len(edges) >= BINS:
        edges = np.unique(
            np.quantile(column, np.arange(1, BINS) / BINS, method="lower")
        )
    padded = np.full(BINS, np.finfo(float).max)
    padded[: len(edges)] = edges
    return BinnedFeature(padded, np.searchsorted(edges, column).astype(np.uint8))


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosted trees with logistic loss.

    Attributes:
        row_share, feature_share: the fractions of rows and features sampled for each tree.
        min_child_weight: the minimum hessian sum required in each child of a split.
        min_split_gain: the minimum loss reduction required to split a node.
        l1_penalty, l2_penalty: the L1 and L2 regularization on leaf values.
        max_rows: the maximum labelled rows for a single-task fit, such as a tuning trial. Larger
            inputs are sampled uniformly to about this size. A fit on all rows ignores it.
    """

    n_trees: int = 200
    max_depth: int = 3
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    min_child_weight: int = 5
    min_split_gain: float = 0.1
    l1_penalty: float = 0.1
    l2_penalty: float = 1.0
    max_rows: int = MAX_FIT_ROWS

    def fit(self, values: np.ndarray, labels: np.ndarray, seed: int) -> Trees:
        """Fit trees whose outputs sum to log-odds. The first n trees match a fit with n trees."""
        return self.fit_binned(list(map(bin_feature, values.T)), labels, seed)

    def fit_binned(
        self, features: Sequence[BinnedFeature], labels: np.ndarray, seed: int
    ) -> Trees:
        """Like :meth:`fit`, but for features that are already binned."""
        grower = _TreeGrower(features, self)
        rng = np.random.default_rng(seed)
        n_rows, n_features = len(labels), len(features)
        base = self.base(labels.mean())
        log_odds, trees = np.full(n_rows, base), []
        for _ in range(self.n_trees):
            prob = self.probability(log_odds)
            is_sampled = rng.random(n_rows) < self.row_share
            grad = is_sampled * (prob - labels)
            hess = is_sampled * prob * (1 - prob)
            tree, updates = grower.grow(grad, hess, self.draw_features(rng, n_features))
            trees.append(tree)
            log_odds += updates
        return Trees(*map(np.array, zip(*trees)), base)

    @staticmethod
    def probability(log_odds: np.ndarray) -> np.ndarray:
        """Convert the summed tree outputs to the positive-class probability."""
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    @staticmethod
    def base(positive_rate: float) -> np.float64:
        """Return the initial log-odds, before any tree is added."""
        rate = np.clip(positive_rate, 1e-6, 1 - 1e-6)
        return np.log(rate / (1 - rate))

    def draw_features(self, rng: np.random.Generator, n_features: int) -> np.ndarray:
        """Sample the indices of the features that one tree may split on."""
        return np.sort(
            rng.permutation(n_features)[: max(int(self.feature_share * n_features), 1)]
        )

    def gains(self, left: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Compute split gains from left-child and total gradient/hessian sums; 0 if not allowed."""
        right = total - left
        gains = self._worth(left) + self._worth(right) - self._worth(total)
        weight_ok = np.minimum(left[1], right[1]) >= self.min_child_weight
        return np.where(
            weight_ok & (gains > max(self.min_split_gain, _MIN_SPLIT_GAIN)), gains, 0
        )

    def best_splits(self, hist: np.ndarray, allowed: np.ndarray | bool = True) -> tuple:
        """Return each node's best feature position, split bin and gain from its histograms."""
        left = hist.cumsum(axis=-1)
        gains = (self.gains(left, left[..., -1:]) * allowed).reshape(hist.shape[1], -1)
        best_gain = gains.max(axis=1)
        return (
            *np.divmod(np.where(best_gain > 0, gains.argmax(axis=1), NO_SPLIT), BINS),
            best_gain,
        )

    def leaves(self, sums: Sequence[np.ndarray]) -> np.ndarray:
        """Compute leaf values from their gradient and hessian sums."""
        return (
            -self.learning_rate * np.sign(sums[0]) * np.divide(*self._penalized(sums))
        )

    def _penalized(self, sums: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        penalized_grad = np.maximum(np.abs(sums[0]) - self.l1_penalty, 0)
        return penalized_grad, sums[1] + max(self.l2_penalty, 1e-9)

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        penalized_grad, penalized_hess = self._penalized(sums)
        return penalized_grad * penalized_grad / penalized_hess


@dataclass(frozen=True)
class ForestParams:
    """A random forest with bootstrapped rows and sqrt(n_features) candidate features per node."""

    n_trees: int = 100
    max_depth: int = 4
    max_rows: int = MAX_FIT_ROWS

    def fit(self, values: np.ndarray, labels: np.ndarray, seed: int) -> Trees:
        """Fit trees whose outputs sum to a probability."""
        return self.fit_binned(list(map(bin_feature, values.T)), labels, seed)

    def fit_binned(
        self, features: Sequence[BinnedFeature], labels: np.ndarray, seed: int
    ) -> Trees:
        """Like :meth:`fit`, but for features that are already binned."""
        penalties = ("min_child_weight", "min_split_gain", "l1_penalty", "l2_penalty")
        params = BoostingParams(
            1, self.max_depth, 1 / self.n_trees, **dict.fromkeys(penalties, 0)
        )
        grower = _TreeGrower(features, params)
        rng = np.random.default_rng(seed)
        n_rows, n_features = len(labels), len(features)
        trees = []
        for _ in range(self.n_trees):
            weights = np.bincount(
                rng.integers(n_rows, size=n_rows), minlength=n_rows
            ).astype(float)
            allowed = rng.random(
                (2**self.max_depth, n_features)
            ).argsort() < math.isqrt(n_features)
            trees.append(
                grower.grow(-weights * labels, weights, np.arange(n_features), allowed)[
                    0
                ]
            )
        return Trees(*map(np.array, zip(*trees)), np.float64(0))

    @staticmethod
    def probability(total: np.ndarray) -> np.ndarray:
        """Convert the summed tree outputs to the positive-class probability."""
        return total.clip(0, 1)


class _TreeGrower:
    """Grows trees level by level on features that are binned once, at their exact quantiles."""

    def __init__(self, features: Sequence[BinnedFeature], params: BoostingParams):
        self._rules = params
        self._edges, self._bins = map(np.array, zip(*features))

    def grow(
        self,
        grad: np.ndarray,
        hess: np.ndarray,
        features: np.ndarray,
        allowed: np.ndarray | None = None,
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Return a new tree's arrays and per-row outputs. ``allowed`` masks features per node."""
        params = self._rules
        grad_hess = pack_grad_hess(grad, hess)
        sampled = hess > 0
        node, levels = (
            np.zeros(len(grad), np.min_scalar_type((1 << params.max_depth) - 1)),
            [],
        )
        hist = self._histograms(node, 1, sampled, features, grad_hess)
        for depth in range(params.max_depth):
            nodes = np.arange(1 << depth)
            level_mask = (
                True if allowed is None else allowed[len(nodes) + nodes, :, None]
            )
            feature_pos, split_bins, gain = params.best_splits(hist, level_mask)
            feature = features[feature_pos]
            levels.append((feature, self._edges[feature, split_bins], gain))
            is_above = np.zeros(len(node), bool)
            for node_idx, split_bin in enumerate(split_bins.tolist()):
                if split_bin != NO_SPLIT:
                    is_above |= (self._bins[feature[node_idx]] > split_bin) & (
                        node == node_idx
                    )
            if depth + 1 < params.max_depth:
                # Build only the right children's histograms; derive the left ones by subtraction.
                right = self._histograms(
                    node, len(nodes), is_above & sampled, features, grad_hess
                )
                hist = np.stack([hist - right, right], axis=2).reshape(
                    2, -1, *hist.shape[2:]
                )
            node = 2 * node + is_above

        totals = [
            np.bincount(node, weights, 1 << params.max_depth)
            for weights in (grad, hess)
        ]
        leaf_values = params.leaves(totals)
        return (
            *map(np.concatenate, zip(*levels)),
            leaf_values,
            *totals,
        ), leaf_values.take(node)

    def _histograms(
        self,
        node: np.ndarray,
        n_nodes: int,
        row_mask: np.ndarray,
        features: np.ndarray,
        grad_hess: np.ndarray,
    ) -> np.ndarray:
        """Sum the gradients and hessians of the rows in ``row_mask`` by node, feature and bin."""
        hist = np.zeros((len(features), n_nodes * BINS), complex)
        for start in range(0, len(node), _CACHED_ROWS):
            rows = start + np.flatnonzero(row_mask[start : start + _CACHED_ROWS])
            offsets = node.take(rows) * np.intp(BINS)
            batch_grad_hess = grad_hess.take(rows)
            for feature_hist, feature in zip(hist, features):
                np.add.at(
                    feature_hist,
                    offsets + self._bins[feature].take(rows),
                    batch_grad_hess,
                )
        return (
            np.array([hist.real, hist.imag])
            .reshape(2, -1, n_nodes, BINS)
            .swapaxes(1, 2)
        )
