"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are shuffled and read over repeated epochs up to the source's target;
:mod:`ebbtide.llm.swaps` corrects the rounding error from sampling whole documents. The resulting
stream is split into blocks, and the block count is the source's exact quota. A binary tree over the
output shards splits the quotas: each node samples its left child's blocks without replacement.
This gives the same distribution as a global shuffle of all blocks, but each shard can compute its
quota independently from the samples on its path. A shard then takes that many blocks from a
disjoint range of each source's permutation and shuffles their documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import SEED
from ebbtide.functions.literals import create_literal_df
from ebbtide.llm.frames import fetch_documents, get_shuffle_partitions
from ebbtide.llm.swaps import choose_swaps
from ebbtide.llm.text import (
    iter_chunks,
    lengths_to_offsets,
    text_or_empty,
    to_utf8_bytes,
)
from ebbtide.operators.joins import broadcast_if_small
from ebbtide.operators.ordering import row_number, running_sum, sort_into_slices
from ebbtide.storage import materialize
from ebbtide.tasks import map_batches

Source = str | None

# Weights by source, or a function that maps the sources (code point order, null last) to weights.
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

# Limit the number of sources, since the plan has one row per source and is broadcast.
MAX_SOURCES = 20_000


@dataclass(frozen=True)
class Mixture:
    """The sampled documents and their shard assignments. Created by :func:`mix_sources`.

    Attributes:
        documents: one row per input row, with ``doc_id``, ``source``, ``size`` in words,
            ``source_size`` and ``target``. Uniquely keyed by ``stream`` and ``rank``.
        placements: one row per sampled copy, with the document's ``stream``, ``rank``, ``doc_id``
            and ``content`` hash, and the copy's ``epoch``, ``shard`` and ``position`` in the shard.
    """

    documents: DataFrame
    placements: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one full ``docs`` row per sampled copy, partitioned by shard and sorted by position.

        Adds ``epoch``, ``shard`` and ``position``, overwriting input columns with those names.
        """
        sampled_df = fetch_documents(
            docs, self.placements.drop("stream", "rank"), _content_hash()
        )
        return sampled_df.repartition("shard").sortWithinPartitions("shard", "position")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    block_docs: int = 8,
    shard_blocks: int = 128,
    seed: int = SEED,
    tolerance: float = 0.01,
) -> Mixture:
    """Plan a mixture in which each ``source`` contributes words in proportion to its weight.

    Each source gets as close to its target as possible without splitting documents. Sample counts
    within a source differ by at most one, unless that would miss the target by more than
    ``tolerance``. Ties are broken by the shuffle order, so the result depends only on the input
    rows and the seed.

    Null is a valid source, and sources without a weight are excluded. Null text counts as zero
    words, sources with no words contribute nothing, and text is never truncated. Each row is a
    separate document, even if its id is null or duplicated. Empty input produces an empty mixture.
    Columns other than ``doc_id``, ``source`` and ``text`` are ignored.

    Args:
        budget: output word count as a multiple of the word count of ``docs``.
        max_epochs: cap on each target, as a multiple of the source's size. Any excess is
            redistributed by weight. No document is sampled more than ``ceil(max_epochs)`` times.
        block_docs: number of documents from one source assigned to a shard as a block.
        shard_blocks: number of blocks per shard.
        tolerance: relative deviation from a source's target allowed to keep sample counts even.
    """
    spark = docs.sparkSession
    ranked_df = _rank_within_source(docs, seed)
    plan = _build_plan(ranked_df, weights, budget, max_epochs)
    plan = _add_partial_epoch(ranked_df, plan)
    planned_df = _join_plan(ranked_df, plan)
    swaps_df = broadcast_if_small(
        choose_swaps(planned_df, math.ceil(max_epochs), tolerance)
    )

    stream_lengths = np.array([source["end"] for source in plan], np.int64)
    for stream, n_added in (
        swaps_df.groupBy("stream").agg(F.count("new_place")).collect()
    ):
        stream_lengths[stream] += n_added
    quotas = -(-stream_lengths // block_docs)
    shards = math.ceil(quotas.sum() / shard_blocks)
    blocks_df = map_batches(
        spark.range(
            0,
            shards,
            numPartitions=max(1, min(shards // 16, get_shuffle_partitions(docs))),
        ),
        partial(_sample_blocks, quotas, shards, seed),
        "stream int, block long, shard long",
    )

    id_cols = ["stream", "rank", "doc_id", "content"]
    retained_df = planned_df.select(*id_cols, _explode_copies()).join(
        swaps_df, ["stream", "place"], "left_anti"
    )
    added_df = swaps_df.select(*id_cols, "epoch", F.col("new_place").alias("place"))
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "stream", "place"), "stream", "place"
    )
    placements_df = (
        retained_df.unionByName(added_df.dropna(subset="place"))
        .withColumn("block", F.expr(f"place div {block_docs}"))
        .join(blocks_df.hint("merge"), ["stream", "block"])
        .withColumn("position", F.row_number().over(shuffle_window) - 1)
        .drop("block", "place")
    )
    document_cols = (
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "stream",
        "rank",
    )
    return Mixture(planned_df.select(*document_cols), placements_df)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[Fraction]:
    """Allocate the budget by weight, redistributing any excess over a source's cap."""
    if min([budget, max_epochs, *weights]) < 0:
        raise ValueError(
            "Weights, the budget and the number of epochs cannot be negative"
        )
    caps = [Fraction(max_epochs) * size for size in sizes]
    shares = list(map(Fraction, weights))
    remaining_words = Fraction(budget) * sum(sizes)
    remaining_weight = sum(shares)
    targets = [Fraction(0)] * len(sizes)
    weighted_sources = [source for source, share in enumerate(shares) if share]
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / shares[source]
    ):
        targets[source] = min(
            caps[source], remaining_words * shares[source] / remaining_weight
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def compute_shard_quota(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splitting tree and return a shard's block offset and block count per source."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total_blocks * middle // shards - total_blocks * low // shards
        left_counts = _sample_hypergeometric(
            np.random.default_rng([seed, low, high]), counts, left_size
        )
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def _sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Sample ``size`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. Bernoulli sampling gives an unbiased sample of
    roughly the right size, which is then corrected by adding or removing random items.
    """
    sampled = rng.binomial(counts, size / max(counts.sum(), 1))
    shortfall = size - sampled.sum()
    cum_counts = np.cumsum(counts - sampled if shortfall > 0 else sampled)
    categories = cum_counts.searchsorted(
        rng.choice(cum_counts[-1], abs(shortfall), replace=False), side="right"
    )
    return sampled + np.sign(shortfall) * np.bincount(categories, minlength=len(counts))


_PLAN_TYPES = {
    "stream": "int",
    "name": "string",
    "n_docs": "long",
    "source_size": "long",
    "target": "double",
    "epochs": "int",
    "remainder": "long",
    "end": "long",
}


def _content_hash() -> Column:
    return F.xxhash64(
        F.isnull("source"), F.col("source").cast("string"), text_or_empty()
    )


def _rank_within_source(docs: DataFrame, seed: int) -> DataFrame:
    """Compute each row's word count, random ``rank`` in its source and running total (``through``)."""
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        _content_hash().alias("content"),
        text_or_empty().alias("text"),
    )
    sizes_df = map_batches(
        texts_df, _count_words, "doc_id long, source string, content long, size long"
    )
    sizes_df = materialize(
        sizes_df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "content"))
    )
    sorted_slices = sort_into_slices(sizes_df, ["source"], ["draw", "doc_id"])
    return materialize(
        sorted_slices.scan(rank=row_number(), through=running_sum(F.col("size"))).rows
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield chunk.append_column(
            "size", [len(text.split()) for text in to_utf8_bytes(chunk["text"])]
        )


def _build_plan(
    ranked_df: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> list[dict]:
    """Compute each source's target as full ``epochs`` plus a ``remainder`` in words."""
    source_stats = (
        ranked_df.groupBy("source")
        .agg(F.count("*"), F.sum("size"))
        .limit(MAX_SOURCES + 1)
    )
    source_stats = sorted(
        source_stats.collect(), key=lambda row: (row.source is None, row.source)
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing")
    names = [row[0] for row in source_stats]
    sizes = [row[2] for row in source_stats]
    shares = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(sizes, shares, budget, max_epochs)

    plan = []
    for stream, ((name, n_docs, size), target) in enumerate(zip(source_stats, targets)):
        epochs, remainder = divmod(round(target), max(size, 1))
        values = (
            stream,
            name,
            n_docs,
            size,
            float(target),
            epochs,
            remainder,
            epochs * n_docs,
        )
        plan.append(dict(zip(_PLAN_TYPES, values)))
    return plan


def _add_partial_epoch(ranked_df: DataFrame, plan: list[dict]) -> list[dict]:
    """Extend each stream's ``end`` to include the documents that fit in its remainder."""
    partial_epoch_df = _join_plan(ranked_df, plan).filter(
        "through <= remainder AND remainder > 0"
    )
    cutoffs = dict(partial_epoch_df.groupBy("stream").agg(F.max("rank")).collect())
    return [
        source | {"end": source["end"] + cutoffs.get(source["stream"], 0)}
        for source in plan
    ]


def _join_plan(ranked_df: DataFrame, plan: list[dict]) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _PLAN_TYPES.items())
    plan_df = F.broadcast(create_literal_df(ranked_df.sparkSession, plan, schema))
    return ranked_df.join(plan_df, F.col("source").eqNullSafe(F.col("name")))


def _explode_copies() -> Column:
    """Explode a document into one (``epoch``, ``place``) row per copy before the stream's end."""
    epochs = F.sequence(F.lit(0), "epochs")
    offsets = F.transform(
        epochs, lambda epoch: epoch * F.col("n_docs") + F.col("rank") - 1
    )
    valid_offsets = F.filter(offsets, lambda offset: offset < F.col("end"))
    return F.posexplode(valid_offsets).alias("epoch", "place")


def _sample_blocks(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield each shard's blocks, using an affine permutation of each source's block indices."""
    sizes = np.maximum(quotas, 1)
    strides, shifts = np.random.default_rng(seed).integers(sizes, size=(2, len(sizes)))
    while (not_coprime := np.gcd(strides, sizes) != 1).any():
        strides[not_coprime] += 1
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, counts = compute_shard_quota(quotas, shard, shards, seed)
            stream = np.repeat(np.arange(len(counts)), counts)
            indices = (
                np.arange(len(stream))
                + (offsets - lengths_to_offsets(counts)[:-1])[stream]
            )
            blocks = (
                indices.astype(object) * strides[stream] + shifts[stream]
            ) % sizes[stream]
            yield {
                "stream": stream,
                "block": blocks,
                "shard": np.full(len(stream), shard),
            }
