"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms some toxic documents but provides no reliable negatives. Given the class prior,
the negative-class risk can still be estimated: it is the loss of labelling all text as clean, minus
the prior times the loss of labelling the positives as clean. Constraining this estimate to be
non-negative prevents overfitting to the positives (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Training minimizes a single risk over all unlabelled text, cached on the executors as sparse blocks.
Each step sums their gradients in fixed point, so the model is independent of partitioning.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import SEED
from ebbtide.llm.text import (
    iter_chunks,
    select_id_and_text,
    lengths_to_offsets,
    text_or_empty,
)
from ebbtide.llm.word_features import TokenizedTexts
from ebbtide.storage import materialize, read_text, require_path, write_text
from ebbtide.tasks import map_batches, ship_library, sum_over_tasks

_CHUNK_BYTES = 1 << 20
_BLOCK_BYTES_PER_TASK = 8 << 20

# Features broadcast and counted per corpus scan. Larger candidate sets need additional scans.
_FEATURES_PER_SCAN = 1 << 22

# Added to each passage's word count to smooth the feature rates of very short passages.
_SMOOTHING_WORDS = 64

# Fixed-point scale for risk terms; an int64 can hold the sum over 500 billion documents.
_PARTS = 1 << 24


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_positives: maximum number of positive examples; larger sets are downsampled. This is
            the only size cap: every feature that meets the next two thresholds is used.
        min_evidence: minimum log-likelihood ratio by which a feature must favour the positives.
        min_precision: minimum estimated fraction of toxic documents among those with a feature.
        passage_words: maximum number of words in a passage, the unit of scoring.
        l1, l2: regularization strengths, in units of the loss of one positive example.
        steps, rate: number of Adam steps and the initial learning rate.
    """

    max_positives: int = 20_000
    min_evidence: float = 3.0
    min_precision: float = 0.3
    passage_words: int = 256
    l1: float = 0.03
    l2: float = 0.1
    steps: int = 60
    rate: float = 0.3
    seed: int = SEED


class PassageFeatures(NamedTuple):
    """A sparse feature matrix with a row per passage. Documents without features are only counted.

    Attributes:
        n_docs, docs: total document count, and the indices of documents with at least one feature.
        offsets: first passage index for each of ``docs``, followed by the total passage count.
        passage, place, value: row indices, feature indices and values, in COO format.
    """

    n_docs: int
    docs: np.ndarray
    offsets: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    value: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, vocabulary: pd.Index, passage_words: int
    ) -> PassageFeatures:
        """Vectorize texts as ``log1p`` feature counts, scaled to a full-length passage."""
        tokenized = TokenizedTexts(texts, passage_words)
        counts = tokenized.counts(vocabulary)
        rows, passage_idx = np.unique(counts.row, return_inverse=True)
        docs, n_passages = np.unique(tokenized.text_of[rows], return_counts=True)
        scale = (passage_words + _SMOOTHING_WORDS) / (
            tokenized.sizes[counts.row] + _SMOOTHING_WORDS
        )
        coords = passage_idx.astype(np.int32), counts.feature.astype(np.int32)
        values = (np.log1p(counts.count) * scale).astype(np.float32)
        return cls(len(texts), docs, lengths_to_offsets(n_passages), *coords, values)

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max and first argmax of the passages' weighted sums for each of ``docs``."""
        sums = np.bincount(
            self.passage, self.value * weights[self.place], self.offsets[-1]
        )
        max_sums = np.maximum.reduceat(sums, self.offsets[:-1])
        max_idx = np.flatnonzero(sums == np.repeat(max_sums, np.diff(self.offsets)))
        return max_sums, max_idx[max_idx.searchsorted(self.offsets[:-1])]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed scores followed by the sum itself, in fixed point.

        The last element of ``weights`` is the bias.
        """
        max_sums, top_passages = self.worst(weights)
        scores = _sigmoid(np.append(max_sums, 0) + weights[-1])
        score_grads = scores * (1 - scores)
        passage_grads = np.zeros(self.offsets[-1])
        passage_grads[top_passages] = score_grads[:-1]
        totals = np.zeros(len(weights) + 1, np.int64)
        np.add.at(
            totals,
            self.place,
            _to_fixed_point(self.value * passage_grads[self.passage]),
        )
        doc_counts = np.append(np.ones_like(self.docs), self.n_docs - len(self.docs))
        totals[-2:] = _to_fixed_point(np.array([score_grads, scores])) @ doc_counts
        return totals


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over passage features. A text's score is the maximum over its passages.

    Length alone therefore never raises a score, and benign text cannot dilute a toxic passage.
    """

    features: tuple[int, ...]
    weights: tuple[float, ...]
    bias: float
    passage_words: int = TrainingConfig.passage_words

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1, replacing any existing column of that name.

        The score depends only on the full ``text``, so other columns may contain nulls and
        duplicate rows get the same score. Texts with no model features, including null and empty
        ones, get the minimum score. Empty input produces an empty result.
        """
        ship_library(docs.sparkSession)
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = model_broadcast.value
            vocabulary = _build_feature_index(model.features)
            weights = np.array(model.weights)
            for texts in text_batches:
                margins = [np.empty(0)]
                for chunk in iter_chunks(
                    [pa.record_batch({"text": texts})], size=_CHUNK_BYTES
                ):
                    passages = PassageFeatures.of(
                        chunk["text"], vocabulary, model.passage_words
                    )
                    margins.append(
                        np.bincount(
                            passages.docs, passages.worst(weights)[0], len(chunk)
                        )
                    )
                yield pa.array(_sigmoid(np.concatenate(margins) + model.bias))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        score_udf = F.arrow_udf(score_batches, "double").asNondeterministic()
        return docs.withColumn("score", score_udf(text_or_empty()))

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model to a single JSON file."""
        write_text(spark, location, json.dumps(vars(self)))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ToxicityModel:
        """Read a model written by :meth:`save`."""
        payload = json.loads(
            read_text(spark, require_path(spark, location, "toxicity model"))
        )
        features = tuple(payload["features"])
        weights = tuple(payload["weights"])
        return cls(features, weights, payload["bias"], payload["passage_words"])


def fit_from_reviews(
    docs: DataFrame, reviews: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to a corpus and ``reviews`` (``doc_id``, ``toxic``) of a random sample of it.

    Documents labelled 1 are the positives, and their fraction of reviewed documents is the class
    prior. A label of 0 only affects the prior. A document with multiple reviews is toxic if any
    review flags it. Reviews with a null id or label are ignored.
    """
    labels = reviews.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = materialize(
        labels.agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
    )
    prior = labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    positive_ids_df = _sample_by_hash(labels.where("toxic").select("doc_id"), config)
    positives_df = select_id_and_text(docs).join(
        F.broadcast(positive_ids_df), "doc_id", "left_semi"
    )
    return fit_toxicity(positives_df, docs, prior, config)


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to confirmed toxic documents and a corpus whose toxic fraction is ``prior``.

    The corpus should include the positives. Only the text is used for training; null text is
    treated as empty, and corpus rows are not deduplicated. If there are no positives or no
    discriminative features, the model scores every text as clean.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior must be a share, not {prior}")
    corpus_df = select_id_and_text(unlabelled)
    positives_df = _sample_positives(positives, config)
    doc_counts, features = (corpus_df.count(), positives_df.count()), np.empty(
        0, np.int64
    )
    if all(doc_counts):
        features = _select_enriched_features(
            positives_df, corpus_df, doc_counts[1] / doc_counts[0], prior, config
        )
    if not len(features):
        return ToxicityModel((), (), -10.0)

    blocks = _blocks([corpus_df, positives_df], features, config).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def compute_totals(weights: np.ndarray) -> np.ndarray:
        return sum_over_tasks(blocks, partial(_sum_block_totals, weights)) / _PARTS

    try:
        *weights, bias = minimize_pu_risk(
            compute_totals, len(features), doc_counts, prior, config
        ).tolist()
    finally:
        blocks.unpersist()
    nonzero_weights = {
        feature: weight
        for feature, weight in zip(features.tolist(), weights)
        if weight > 0
    }
    return ToxicityModel(
        tuple(nonzero_weights),
        tuple(nonzero_weights.values()),
        bias,
        config.passage_words,
    )


def minimize_pu_risk(
    compute_totals: Callable[[np.ndarray], np.ndarray],
    n_features: int,
    doc_counts: tuple[int, int],
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimize the non-negative PU risk with sigmoid loss, using Adam.

    ``compute_totals`` returns :meth:`PassageFeatures.totals` for the unlabelled and positive
    documents, and ``doc_counts`` holds the size of each set. Returns the non-negative feature
    weights followed by the bias.
    """
    weights = np.append(
        np.zeros(n_features), math.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    )
    positive_weight = prior / doc_counts[1]
    moment1 = 0
    moment2 = 0
    for step in range(1, config.steps + 1):
        unlabelled_totals, positive_totals = compute_totals(weights)
        positive_term = positive_totals * positive_weight
        negative_term = unlabelled_totals / doc_counts[0] - positive_term
        # If the estimated negative-class risk drops below zero, do gradient ascent on it alone.
        gradient = (
            negative_term - positive_term if negative_term[-1] >= 0 else -negative_term
        )[:-1]
        gradient[:-1] += positive_weight * (config.l1 + config.l2 * weights[:-1])

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12)
        )
        weights -= config.rate * (1 - step / (config.steps + 1)) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _PARTS).astype(np.int64)


def _build_feature_index(features) -> pd.Index:
    return pd.Index(np.asarray(features, np.int64).view(np.uint64))


def _sample_by_hash(keys_df: DataFrame, config: TrainingConfig) -> DataFrame:
    sample_hash = F.xxhash64(F.lit(config.seed), *keys_df.columns)
    return keys_df.orderBy(sample_hash, *keys_df.columns).limit(config.max_positives)


def _sample_positives(positives: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample up to ``max_positives`` distinct rows, using hash keys to avoid collecting text."""
    keyed_df = select_id_and_text(positives).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    keyed_df = materialize(keyed_df.distinct())
    sampled_keys_df = _sample_by_hash(keyed_df.select("key"), config)
    return materialize(
        keyed_df.join(F.broadcast(sampled_keys_df), "key", "left_semi").drop("key")
    )


def _select_enriched_features(
    positives_df: DataFrame,
    corpus_df: DataFrame,
    positive_fraction: float,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Select features that are significantly overrepresented in the positive examples.

    Every feature found in at least two positives is counted over the corpus and filtered in Spark.
    """
    candidates_df = materialize(
        _document_frequencies(positives_df, None).where(F.col("docs") > 1)
    )
    n_scans = 1 + candidates_df.count() // _FEATURES_PER_SCAN
    selected = []
    doc_freq = F.greatest("docs", "examples")
    base_rate = min(positive_fraction, 1 - 1e-9)
    rate = F.least(F.col("examples") / doc_freq, F.lit(1 - 1e-9))
    kl_divergence = rate * F.log(rate / base_rate) + (1 - rate) * F.log(
        (1 - rate) / (1 - base_rate)
    )
    is_enriched = (rate > base_rate) & (
        prior * rate / base_rate >= config.min_precision
    )
    is_enriched &= doc_freq * kl_divergence >= config.min_evidence
    for scan in range(n_scans):
        bucket_df = candidates_df.where(
            F.pmod(F.hash("feature"), n_scans) == scan
        ).toDF("feature", "examples")
        counts_df = _document_frequencies(
            corpus_df,
            corpus_df.sparkSession.sparkContext.broadcast(_collect_features(bucket_df)),
        )
        selected.append(
            _collect_features(
                bucket_df.join(counts_df, "feature", "left").where(is_enriched)
            )
        )
    return np.sort(np.concatenate(selected))


def _collect_features(features: DataFrame) -> np.ndarray:
    return features.select("feature").toArrow()["feature"].to_numpy()


def _document_frequencies(
    texts_df: DataFrame, feature_subset: Broadcast | None
) -> DataFrame:
    """Count the ``docs`` containing each ``feature``, restricted to ``feature_subset`` if given."""

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            tokenized = TokenizedTexts(chunk["text"])
            vocabulary = tokenized.vocabulary()
            doc_freqs = np.bincount(tokenized.counts(vocabulary).feature)
            yield {"feature": vocabulary.to_numpy().view(np.int64), "docs": doc_freqs}

    def count_subset(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        vocabulary = _build_feature_index(feature_subset.value)
        doc_freqs = np.zeros(len(feature_subset.value), np.int64)
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            np.add.at(
                doc_freqs, TokenizedTexts(chunk["text"]).counts(vocabulary).feature, 1
            )
        yield {
            "feature": feature_subset.value[doc_freqs > 0],
            "docs": doc_freqs[doc_freqs > 0],
        }

    count_partition = count_all if feature_subset is None else count_subset
    partial_counts_df = map_batches(
        texts_df.select("text"), count_partition, "feature long, docs long"
    )
    return partial_counts_df.groupBy("feature").agg(F.sum("docs").alias("docs"))


def _blocks(
    datasets: list[DataFrame], features: np.ndarray, config: TrainingConfig
) -> RDD:
    """Vectorize all texts into an RDD of (dataset index, :class:`PassageFeatures`) blocks.

    An RDD avoids query planning overhead on the dozens of short passes over the cached arrays.
    """
    features_broadcast = datasets[0].sparkSession.sparkContext.broadcast(features)

    def vectorize(
        dataset_idx: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        vocabulary = _build_feature_index(features_broadcast.value)
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            passages = PassageFeatures.of(
                chunk["text"], vocabulary, config.passage_words
            )
            yield {"block": [pickle.dumps((dataset_idx, passages))]}

    unlabelled_df, positives_df = (
        map_batches(
            texts_df.select("text"), partial(vectorize, dataset_idx), "block binary"
        )
        for dataset_idx, texts_df in enumerate(datasets)
    )
    blocks_df = materialize(unlabelled_df.union(positives_df))
    n_partitions = (
        1 + blocks_df.agg(F.sum(F.length("block"))).first()[0] // _BLOCK_BYTES_PER_TASK
    )
    return blocks_df.repartition(n_partitions).rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _sum_block_totals(
    weights: np.ndarray, blocks: Iterable[tuple[int, PassageFeatures]]
) -> np.ndarray:
    totals = np.zeros((2, len(weights) + 1), np.int64)
    for dataset_idx, passages in blocks:
        totals[dataset_idx] += passages.totals(weights)
    return totals
