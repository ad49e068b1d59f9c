"""Distributed histogram-based gradient boosting on the full training set.

The rows stay on the executors, as cached blocks with one byte per feature. In each pass, every task
aggregates the gradients of its blocks by node, feature and bin, Spark merges these histograms, and
the best splits are selected from the result. Histogram size is independent of the row count.

Passes dominate training time, and a tree needs one per level. Trees are therefore pipelined
(``overlap``): the pass that builds one tree's last level also builds the next trees' upper levels.

    pass      1     2     3     4     5
    tree 1    root  2nd   3rd
    tree 2          root  2nd   3rd
    tree 3                root  2nd   3rd

Upper splits then use gradients that are stale by a tree or two, which matters little at a small
learning rate. All sums, gains and leaf values come from a tree's last pass and are exact, and any
split that no longer satisfies the split constraints at that point is pruned.

Training is deterministic for a given dataset and seed: bin edges are exact quantiles, rows are
sampled by content hash, and gradients are summed in fixed point, which is order-independent.
"""

from __future__ import annotations

import json
import logging
import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.models.fitting import as_matrix, feature_array
from ebbtide.models.trees import (
    BINS,
    NO_SPLIT,
    BoostingParams,
    Trees,
    pack_grad_hess,
    route,
)
from ebbtide.operators.metrics import LABEL
from ebbtide.operators.ordering import running_sum, scan_values
from ebbtide.sources.versions import CONTENT, VersionedFolder, replacing
from ebbtide.storage import join_path, read_text, remove, get_shared_folder, write_text
from ebbtide.tasks import map_batches, sum_over_tasks

log = logging.getLogger(__name__)

# Scale for fixed-point gradients. At this precision, 64 bits hold the sum of 2 trillion rows.
_FIXED_POINT_SCALE = 1 << 22

# (min, max): fewer rows do not justify the task overhead, and more make a partition hard to cache.
_ROWS_PER_TASK = (1 << 14, 1 << 22)

# On large datasets, checkpointing the log-odds is cheaper than reapplying more trees in every pass.
_MANY_ROWS, _MOST_REPLAYED = 1 << 21, 10

_CHECKPOINT_FILE = "progress.json"

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class DistributedTraining:
    """Options for distributed training on the full dataset.

    Attributes:
        overlap: whether to pipeline trees, taking one pass per tree. Otherwise training takes one
            pass per level, and every split is chosen from up-to-date gradients.
        progress_dir: the training checkpoint directory. A run with the same rows and parameters
            resumes from it and produces the same model as an uninterrupted run.
        save_every: the number of trees between training checkpoints, and the maximum between RDD
            checkpoints of the rows' log-odds.
    """

    overlap: bool = True
    progress_dir: str | None = None
    save_every: int = 50


class RowSummary(NamedTuple):
    """The row count, positive label count and checksum of a labelled dataset."""

    n_rows: int
    n_positive: int
    checksum: str


class _Block(NamedTuple):
    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray
    log_odds: np.ndarray


@dataclass
class _Tree:
    """A tree under construction, laid out as in :class:`Trees` with bin indices as thresholds."""

    number: int
    candidates: list[int]
    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    leaf: list[float] = field(default_factory=list)
    sums: list[list[float]] = field(default_factory=list)

    @property
    def depth(self) -> int:
        return len(self.cut).bit_length()

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's node index within the deepest level."""
        return route(bins, self.feature, self.cut)


def summarize_rows(labelled_df: DataFrame, features: Sequence[str]) -> RowSummary:
    """Compute an order-independent fingerprint of the labelled rows."""
    hashed_df = _with_row_hash(labelled_df, features)
    checksum = F.zeroifnull(F.sum(F.col("key").cast("decimal(38, 0)"))).cast("string")
    return RowSummary(
        *hashed_df.agg(F.count("*"), F.zeroifnull(F.sum(LABEL)), checksum).first()
    )


def fit_boosted_trees(
    labelled_df: DataFrame,
    features: Sequence[str],
    summary: RowSummary,
    params: BoostingParams,
    seed: int,
    config: DistributedTraining = DistributedTraining(),
) -> Trees:
    """Train on ``labelled_df``, which must be materialized, non-empty and match ``summary``."""
    spark = labelled_df.sparkSession
    hashed_df = _with_row_hash(labelled_df, features)
    fingerprint = json.dumps(
        [summary, list(features), asdict(params), seed, config.overlap]
    )
    edges, done, growing = _load_checkpoint(spark, config.progress_dir, fingerprint)
    if edges is None:
        edges = bin_edges(hashed_df, len(features), summary.n_rows)
    base_log_odds = params.base(summary.n_positive / summary.n_rows)

    blocks = _CachedBlocks(
        spark, _blocks(hashed_df, edges, base_log_odds, summary.n_rows), done
    )
    try:
        while len(done) < params.n_trees:
            tree_idx = len(done) + len(growing)
            if tree_idx < params.n_trees and (config.overlap or not growing):
                rng = np.random.default_rng([seed, tree_idx])
                growing.append(
                    _Tree(tree_idx, params.draw_features(rng, len(features)).tolist())
                )
            histograms = blocks.histograms(done, growing, params.row_share, seed)
            for tree, histogram in zip(growing, histograms):
                _add_level(tree, histogram, params)
            if growing[0].leaf:
                done.append(growing.pop(0))
                if len(done) % config.save_every == 0 or len(done) == params.n_trees:
                    _save_checkpoint(
                        spark, config.progress_dir, fingerprint, edges, done, growing
                    )
                    blocks.advance(done)
                elif summary.n_rows >= _MANY_ROWS and len(done) % _MOST_REPLAYED == 0:
                    blocks.advance(done)
    finally:
        blocks.release()

    feature, bins, gain, leaf, sums = (
        np.array([getattr(tree, name) for tree in done])
        for name in ("feature", "cut", "gain", "leaf", "sums")
    )
    return Trees(
        feature, edges[feature, bins], gain, leaf, sums[:, 0], sums[:, 1], base_log_odds
    )


def bin_edges(rows: DataFrame, width: int, n_rows: int) -> np.ndarray:
    """Compute bin edges per feature: distinct values at low cardinality, else exact quantiles."""
    values_df = rows.select(F.posexplode("values").alias("feature", "value"))
    counts_df = values_df.groupBy("feature", "value").count()
    running_totals = {
        "through": running_sum(F.col("count")),
        "number": running_sum(F.lit(1)),
    }
    # Quantile k has zero-based rank k * max_rank // BINS. Find the first k at or after each value.
    max_rank = max(n_rows - 1, 1)
    k = F.expr(
        f"greatest(((through - count) * {BINS} + {max_rank - 1}) div {max_rank}, 1)"
    )
    is_quantile = (k < BINS) & (k * max_rank < F.col("through") * BINS)
    edge_rows = (
        scan_values(counts_df, ["feature"], "value", **running_totals)
        .withColumn("is_quantile", is_quantile)
        .filter(F.col("is_quantile") | (F.col("number") <= BINS))
        .collect()
    )
    edges = np.full((width, BINS), np.finfo(float).max)
    for feature in range(width):
        candidates = [row for row in edge_rows if row.feature == feature]
        selected = sorted(
            r.value for r in candidates if r.is_quantile or len(candidates) < BINS
        )
        edges[feature, : len(selected)] = selected
    return edges


class _CachedBlocks:
    """Cached blocks with log-odds as of the last checkpoint. Each pass reapplies any later trees.

    An RDD suits hundreds of short passes over cached arrays: it has no query planning overhead, and
    tree reduction avoids merging the histograms of thousands of tasks on a single node.
    """

    def __init__(self, spark: SparkSession, blocks: RDD, done: Sequence[_Tree]):
        get_shared_folder(spark)
        self._spark = spark
        self._current = blocks
        self._added = 0
        self._held = []
        self.advance(done)

    def advance(self, done: Sequence[_Tree]) -> None:
        """Lazily add new trees to the log-odds; the next pass caches and checkpoints the result."""
        self._current = self._current.map(
            partial(_update_log_odds, done[self._added :])
        )
        self._current.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        self._added = len(done)
        self._held.append(self._current)

    def histograms(
        self,
        done: Sequence[_Tree],
        growing: Sequence[_Tree],
        row_share: float,
        seed: int,
    ) -> list[np.ndarray]:
        """Sum each growing tree's gradients and Hessians by leaf, candidate feature and bin."""
        partition_fn = partial(
            _build_histograms, done[self._added :], growing, row_share, seed
        )
        total = sum_over_tasks(self._current, partition_fn)
        self.release(keep=1)
        end_offsets = np.cumsum([1 << tree.depth for tree in growing])
        return np.split(total / _FIXED_POINT_SCALE, end_offsets[:-1], axis=1)

    def release(self, keep: int = 0) -> None:
        """Unpersist all but the latest ``keep`` RDDs and delete their checkpoints."""
        while len(self._held) > keep:
            stale_rdd = self._held.pop(0).unpersist()
            if checkpoint_path := stale_rdd.getCheckpointFile():
                remove(self._spark, checkpoint_path)


def _with_row_hash(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    df = labelled_df.select("customer_id", LABEL, feature_array(features))
    return df.select(F.xxhash64(*df.columns).alias("key"), LABEL, "values")


def _blocks(rows: DataFrame, edges: np.ndarray, base: float, n_rows: int) -> RDD:
    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            columns = as_matrix(batch["values"]).T
            bins = [
                bounds[:NO_SPLIT].searchsorted(col)
                for bounds, col in zip(edges, columns)
            ]
            labels = batch[LABEL].to_numpy() == 1
            keys = batch["key"].to_numpy().astype(np.uint64)
            block = _Block(
                np.array(bins, np.uint8), labels, keys, np.full(len(keys), base)
            )
            yield {"block": [pickle.dumps(block)]}

    max_tasks, min_tasks = (math.ceil(n_rows / size) for size in _ROWS_PER_TASK)
    n_partitions = max(
        min(max_tasks, rows.sparkSession.sparkContext.defaultParallelism), min_tasks
    )
    serialized_df = map_batches(
        rows.repartition(n_partitions), bin_batches, "block binary"
    )
    return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


def _update_log_odds(trees: Sequence[_Tree], block: _Block) -> _Block:
    log_odds = block.log_odds.copy()
    for tree in trees:
        log_odds += np.take(tree.leaf, tree.route(block.bins))
    return block._replace(log_odds=log_odds)


def _subsample_rows(
    row_hashes: np.ndarray, share: float, seed: int, number: int
) -> np.ndarray:
    """Return the indices of the rows sampled for tree ``number``."""
    hashes = row_hashes + np.uint64((seed << 32 | number) * _STEP % (1 << 64))
    for multiplier in _MIXERS:
        hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(multiplier)
    return np.flatnonzero(hashes >> np.uint64(32) < round(share * (1 << 32)))


def _build_histograms(
    added: Sequence[_Tree],
    growing: Sequence[_Tree],
    share: float,
    seed: int,
    blocks: Iterable,
) -> np.ndarray:
    """Build one partition's histograms for all growing trees, concatenated along the node axis."""
    n_nodes = sum(1 << tree.depth for tree in growing)
    histograms = np.zeros((2, len(growing[0].candidates), n_nodes * BINS), np.int64)
    for block in blocks:
        probs = BoostingParams.probability(_update_log_odds(added, block).log_odds)
        offset = 0
        derivatives = np.array([probs - block.labels, probs * (1 - probs)])
        grad_hess = pack_grad_hess(*np.rint(derivatives * _FIXED_POINT_SCALE))
        block_histograms = np.zeros(histograms.shape[1:], complex)
        for tree in growing:
            row_idx = _subsample_rows(block.keys, share, seed, tree.number)
            node_offsets = offset + tree.route(block.bins).take(row_idx) * np.intp(BINS)
            sampled_grad_hess = grad_hess.take(row_idx)
            for hist, feature in zip(block_histograms, tree.candidates):
                np.add.at(
                    hist,
                    node_offsets + block.bins[feature].take(row_idx),
                    sampled_grad_hess,
                )
            offset += BINS << tree.depth
        histograms += np.array([block_histograms.real, block_histograms.imag]).astype(
            np.int64
        )
    return histograms.reshape(2, -1, n_nodes, BINS).swapaxes(1, 2)


def _add_level(tree: _Tree, histogram: np.ndarray, params: BoostingParams) -> None:
    """Split the deepest nodes, and finalize the tree once it reaches ``max_depth``."""
    candidate_idx, split_bins, _ = params.best_splits(histogram)
    tree.feature += np.take(tree.candidates, candidate_idx).tolist()
    tree.cut += split_bins.tolist()
    if tree.depth == params.max_depth:
        nodes = np.arange(len(split_bins))
        cum_sums = histogram[:, nodes, candidate_idx].cumsum(axis=-1)
        left = cum_sums[:, nodes, split_bins]
        _finalize_tree(
            tree,
            np.stack([left, cum_sums[..., -1] - left], axis=-1).reshape(2, -1),
            params,
        )


def _finalize_tree(tree: _Tree, leaf_sums: np.ndarray, params: BoostingParams) -> None:
    """Compute final gains and leaf values, collapsing invalid splits into their leftmost leaf."""
    for node in range(len(tree.cut)):
        depth = (node + 1).bit_length() - 1
        n_leaves = 1 << (params.max_depth - depth)
        first_leaf = (node + 1 - (1 << depth)) * n_leaves
        subtree_sums = leaf_sums[:, first_leaf : first_leaf + n_leaves]
        total = subtree_sums.sum(axis=1)
        gain = float(params.gains(subtree_sums[:, : n_leaves // 2].sum(axis=1), total))
        tree.gain.append(gain if not node or tree.gain[(node - 1) // 2] else 0.0)
        if not tree.gain[node]:
            tree.cut[node], subtree_sums[:, 1:], subtree_sums[:, 0] = NO_SPLIT, 0, total
    tree.leaf, tree.sums = params.leaves(leaf_sums).tolist(), leaf_sums.tolist()


def _load_checkpoint(
    spark: SparkSession, folder: str | None, identity: str
) -> tuple[np.ndarray | None, list[_Tree], list[_Tree]]:
    """Load the bin edges, finished trees and growing trees if a checkpoint matches ``identity``."""
    if folder and (version_dir := VersionedFolder(spark, folder).paths().get(CONTENT)):
        state = json.loads(read_text(spark, join_path(version_dir, _CHECKPOINT_FILE)))
        if state["identity"] == identity:
            done, growing = (
                [_Tree(**tree) for tree in state[key]] for key in ("done", "growing")
            )
            log.info("resuming after %d trees", len(done))
            return np.array(state["edges"]), done, growing
    return None, [], []


def _save_checkpoint(
    spark: SparkSession,
    folder: str | None,
    identity: str,
    edges: np.ndarray,
    done: list[_Tree],
    growing: list[_Tree],
) -> None:
    log.info("%d trees fitted", len(done))
    if folder:
        state = {
            "identity": identity,
            "edges": edges.tolist(),
            "done": done,
            "growing": growing,
        }
        with replacing(spark, folder) as location:
            write_text(
                spark,
                join_path(location, _CHECKPOINT_FILE),
                json.dumps(state, default=vars),
            )
