"""PCA whitening of embeddings, to keep a few high-variance directions from dominating distances.

Each task reduces its centred vectors, block by block, to a triangular factor with the same singular
values and right singular vectors, and Spark merges the factors by tree reduction (Demmel et al.,
"Communication-optimal parallel and sequential QR and LU factorizations", 2012). Only the final
``width x width`` factor is decomposed by :mod:`ebbtide.llm.bidiagonal`. The covariance matrix is
never formed, so low-variance components stay accurate, and the vectors are never shuffled.

Each block is centred on its own mean, and a merge adds a correction row for the difference between
the two means (Chan, Golub and LeVeque, 1983). Fitting therefore takes a single scan and can be
updated incrementally without rereading earlier vectors.

A vector is *valid* unless it is null or contains a null or non-finite element. Shorter vectors are
zero-padded to the width of the longest.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.bidiagonal import (
    EPSILON,
    bidiagonalize,
    right_singular_vectors,
    squared_singular_values,
)
from ebbtide.llm.text import lengths_to_offsets
from ebbtide.storage import read_text, require_path, write_text
from ebbtide.tasks import map_batches, map_groups, ship_library

# Each factor and the broadcast projection is a width x width matrix: 128 MB at this limit.
MAX_WIDTH = 4096

_FACTORS_PER_MERGE = 32


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted PCA whitening transform, as returned by :func:`fit_whitening`.

    Attributes:
        n_vectors, mean: count and mean of the training vectors.
        directions: one unit row vector per component, with its largest-magnitude element positive.
        variances: variance of each component, with divisor ``n_vectors``, in descending order.
        total_variance: variance summed over all components, including discarded ones.
    """

    n_vectors: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, rows: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` vector column, replacing any existing column of that name.

        All rows are preserved, including duplicates. Vectors that are invalid or wider than the
        training vectors map to null. Empty input produces an empty result.
        """
        ship_library(rows.sparkSession)
        sc = rows.sparkSession.sparkContext
        mean = self.mean
        projection = sc.broadcast(self.directions.T / np.sqrt(self.variances))

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid = _valid_vector_mask(vectors)
            values = (
                as_matrix(vectors.filter(is_valid), len(mean)) - mean
            ) @ projection.value
            offsets = lengths_to_offsets(is_valid * values.shape[1]).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=pa.array(~is_valid)
            )

        vector_or_null = F.when(F.size(column) <= len(mean), F.col(column))
        return rows.withColumn("whitened", whiten(vector_or_null))

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the transform to a single JSON file."""
        write_text(spark, location, json.dumps(vars(self), default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Whitening:
        """Read a transform written by :meth:`save`."""
        payload = json.loads(
            read_text(spark, require_path(spark, location, "whitening"))
        )
        mean = np.array(payload["mean"])
        variances = np.array(payload["variances"])
        directions = np.reshape(payload["directions"], (len(variances), len(mean)))
        return cls(
            payload["n_vectors"], mean, directions, variances, payload["total_variance"]
        )


@dataclass(frozen=True, eq=False)
class WhiteningStats:
    """Sufficient statistics for whitening. Use ``+`` to merge the statistics of two datasets.

    Attributes:
        factor: a matrix with the singular values and right singular vectors of the centred data.
    """

    n_vectors: int
    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str = "embedding") -> WhiteningStats:
        """Compute statistics over all valid vectors in a single scan."""
        vectors_df = rows.select(F.col(column).alias("vector"))
        schema = "part int, spread binary"
        stats_df = map_batches(
            vectors_df.withColumn("part", F.spark_partition_id()),
            _reduce_partition,
            schema,
        )
        n_partitions = vectors_df.rdd.getNumPartitions()
        while n_partitions > 1:
            n_partitions = math.ceil(n_partitions / _FACTORS_PER_MERGE)
            repartitioned_df = stats_df.withColumn(
                "part", F.col("part") % n_partitions
            ).repartition(n_partitions, "part")
            stats_df = map_groups(repartitioned_df, ["part"], _reduce_partition, schema)
        if (stats := _merge_batch_stats(stats_df.toArrow().to_batches())) is None:
            raise ValueError(
                f"Vectors of more than {MAX_WIDTH} entries cannot be whitened"
            )
        return stats

    def __add__(self, other: WhiteningStats) -> WhiteningStats:
        if not other.n_vectors:
            return self
        n_vectors = self.n_vectors + other.n_vectors
        width = max(len(self.mean), len(other.mean))
        left = self._widened(width)
        right = other._widened(width)
        mean_delta = right.mean - left.mean
        right_weight = other.n_vectors / n_vectors
        stacked = np.vstack(
            [
                left.factor,
                right.factor,
                math.sqrt(self.n_vectors * right_weight) * mean_delta,
            ]
        )
        return WhiteningStats(
            n_vectors,
            left.mean + right_weight * mean_delta,
            np.linalg.qr(stacked, mode="r"),
        )

    def whitening(self, n_components: int | None = None) -> Whitening:
        """Build a transform from the top ``n_components`` (default all); see :func:`fit_whitening`."""
        n_vectors, mean = self.n_vectors, self.mean
        if not (scale := np.abs(self.factor).max(initial=0)):
            return Whitening(
                n_vectors, mean, np.empty((0, len(mean))), np.empty(0), 0.0
            )

        bidiagonal, rotation = bidiagonalize(self.factor / scale)
        eigenvalues = squared_singular_values(bidiagonal)
        uncentred_norm = math.sqrt(eigenvalues[0]) + math.sqrt(
            n_vectors
        ) * np.linalg.norm(mean / scale)
        top_eigenvalues = eigenvalues[
            np.sqrt(eigenvalues) > max(len(mean), 64) * EPSILON * uncentred_norm
        ][:n_components]
        directions = right_singular_vectors(bidiagonal, top_eigenvalues) @ rotation.T
        largest_loadings = directions[
            np.arange(len(top_eigenvalues)), np.abs(directions).argmax(1)
        ]
        directions *= np.sign(largest_loadings)[:, None]
        variance_scale = float(scale**2 / n_vectors)
        return Whitening(
            n_vectors,
            mean,
            directions,
            top_eigenvalues * variance_scale,
            float(eigenvalues.sum()) * variance_scale,
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the statistics to a single JSON file."""
        write_text(spark, location, json.dumps(vars(self), default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> WhiteningStats:
        """Read statistics written by :meth:`save`."""
        payload = json.loads(read_text(spark, require_path(spark, location, "spread")))
        mean = np.array(payload["mean"])
        return cls(
            payload["n_vectors"],
            mean,
            np.reshape(payload["factor"], (len(mean), len(mean))),
        )

    def _widened(self, width: int) -> WhiteningStats:
        if not (padding := width - len(self.mean)):
            return self
        return WhiteningStats(
            self.n_vectors,
            np.pad(self.mean, (0, padding)),
            np.pad(self.factor, (0, padding)),
        )


def fit_whitening(
    rows: DataFrame, column: str = "embedding", n_components: int | None = None
) -> Whitening:
    """Fit the top ``n_components`` (default all) to the valid vectors in a single scan.

    Components whose variance is within rounding error cannot be scaled to unit variance and are
    dropped, so empty input, a single vector or identical vectors yield no components. Tied
    variances get an arbitrary orthonormal basis of their subspace. Rows are not deduplicated, and
    other columns are ignored. Vectors wider than ``MAX_WIDTH`` raise ``ValueError``.
    """
    return WhiteningStats.of(rows, column).whitening(n_components)


def identity_error(rows: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix.

    Use this to validate a transform on its training data or to measure drift on new data.
    Only valid vectors are included; the result is 0 if there are none.
    """
    stats = WhiteningStats.of(rows, column)
    covariance = stats.factor.T @ stats.factor / stats.n_vectors
    return float(np.abs(covariance - np.eye(len(stats.mean))).max(initial=0))


def as_matrix(vectors: pa.Array, width: int, kind: type = float) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix. They must not contain nulls."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), kind)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix


def _valid_vector_mask(vectors: pa.Array) -> np.ndarray:
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = (
        vectors.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    )
    is_valid[
        lengths_to_offsets(lengths).searchsorted(
            np.flatnonzero(~np.isfinite(values)), "right"
        )
        - 1
    ] = 0
    return is_valid


def _reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    if (first_batch := next(batches, None)) is not None:
        yield {
            "part": first_batch["part"][:1],
            "spread": [pickle.dumps(_merge_batch_stats(chain([first_batch], batches)))],
        }


def _merge_batch_stats(batches: Iterable[pa.RecordBatch]) -> WhiteningStats | None:
    """Aggregate batches of vectors or partial statistics; return ``None`` if any is too wide."""
    merged = WhiteningStats(0, np.empty(0), np.empty((0, 0)))
    for stats in chain.from_iterable(map(_iter_batch_stats, batches)):
        merged = None if merged is None or stats is None else merged + stats
    return merged


def _iter_batch_stats(batch: pa.RecordBatch) -> Iterator[WhiteningStats | None]:
    if "spread" in batch.column_names:
        yield from (pickle.loads(serialized.as_py()) for serialized in batch["spread"])
    elif len(
        valid_vectors := batch["vector"].filter(_valid_vector_mask(batch["vector"]))
    ):
        width = pc.max(pc.list_value_length(valid_vectors)).as_py()
        yield (
            _compute_block_stats(as_matrix(valid_vectors, width))
            if width <= MAX_WIDTH
            else None
        )


def _compute_block_stats(block: np.ndarray) -> WhiteningStats:
    # Shift by the first vector to keep the mean numerically stable for data far from the origin.
    shifted = block - block[0]
    shifted_mean = shifted.mean(axis=0)
    return WhiteningStats(len(block), block[0] + shifted_mean, shifted - shifted_mean)
