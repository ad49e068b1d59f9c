"""Parallel training of many tree models in one Spark job, with distributed scoring.

A hyperparameter search consists of dozens of independent fits. Each runs as one task here, so the
search takes one job, whereas :mod:`ebbtide.models.boosting` would take one per tree. Rows are
sorted first, so each model depends only on the data and seed, not on core count or partitioning.
"""

from __future__ import annotations

import json
import logging
import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.literals import nested_literal, explode_records
from ebbtide.models.trees import BoostingParams, ForestParams, Trees, bin_feature
from ebbtide.operators.metrics import LABEL, SCORE, ranking_metrics
from ebbtide.tasks import map_batches

log = logging.getLogger(__name__)

_SAMPLING_RANGE = 1 << 53


class FitSpec(NamedTuple):
    """A learner with its training folds and optional test fold."""

    learner: BoostingParams | ForestParams
    train_parts: tuple[int, ...] = (0,)
    test_part: int | None = None


class _TrainingRows(NamedTuple):
    parts: tuple[int, ...]
    max_rows: int


def fit_all(
    df: DataFrame,
    part: Column,
    specs: Sequence[FitSpec],
    features: Sequence[str],
    seed: int,
) -> dict[int, Trees]:
    """Train a model for each spec that has training rows, keyed by its index in ``specs``.

    Specs with the same training rows share one binned dataset, sent to each task as one byte per
    row and feature. Datasets larger than a learner's ``max_rows`` are downsampled by content hash
    before the shuffle.
    """
    fits_by_dataset: dict[_TrainingRows, list[int]] = {}
    for i, spec in enumerate(specs):
        fits_by_dataset.setdefault(
            _TrainingRows(spec.train_parts, spec.learner.max_rows), []
        ).append(i)
    if not fits_by_dataset:
        return {}

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        columns = {}
        for batch in batches:
            fit_id = batch["fit"][0].as_py()
            for col_idx, payload in zip(batch["place"].to_pylist(), batch["content"]):
                columns[col_idx] = pickle.loads(payload.as_buffer())
        if columns:
            labels, *binned_features = (columns[col_idx] for col_idx in sorted(columns))
            trees = specs[fit_id].learner.fit_binned(binned_features, labels, seed)
            yield {"fit": [fit_id], "trees": [to_json(trees)]}

    fit_ids = nested_literal(list(fits_by_dataset.values()), "array<array<int>>")[
        F.col("table")
    ]
    partitioned_df = (
        _binned_tables(df, part, list(fits_by_dataset), features, seed)
        .select(F.explode(fit_ids).alias("fit"), "place", "content")
        .repartitionById(len(specs), "fit")
    )
    model_rows = map_batches(
        partitioned_df, fit_partition, "fit int, trees string"
    ).collect()
    return {fit_id: from_json(trees_json) for fit_id, trees_json in model_rows}


def cross_validate(
    df: DataFrame,
    part: Column,
    specs: Sequence[FitSpec],
    features: Sequence[str],
    seed: int,
) -> dict[int, float | None]:
    """Return each model's ROC-AUC on its full test fold, or ``None`` for a single-class fold."""
    models = fit_all(df, part, specs, features, seed)
    broadcast_models = df.sparkSession.sparkContext.broadcast(models)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            folds = batch["part"].to_numpy()
            labels = batch[LABEL].to_numpy()
            values = as_matrix(batch["values"])
            for fit_id, trees in broadcast_models.value.items():
                if len(idx := np.flatnonzero(folds == specs[fit_id].test_part)):
                    (raw_scores,) = trees.sums(values[idx], [len(trees.leaf)])
                    scores = specs[fit_id].learner.probability(raw_scores)
                    yield {
                        "fit": np.full(len(idx), fit_id),
                        LABEL: labels[idx],
                        SCORE: scores,
                    }

    test_df = df.filter(part.isin([spec.test_part for spec in specs]))
    input_df = test_df.select(part.alias("part"), LABEL, feature_array(features))
    scored_df = map_batches(
        input_df, score_partition, f"fit int, {LABEL} int, {SCORE} double"
    )
    return dict(ranking_metrics(scored_df, ["fit"]).select("fit", "roc_auc").collect())


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns, which must be non-null, into a ``values`` array of doubles."""
    return F.array(*features).cast("array<double>").alias("values")


def as_matrix(values: pa.Array) -> np.ndarray:
    """Convert a batch of :func:`feature_array` values to an ``(n_rows, n_features)`` matrix."""
    return values.flatten().to_numpy().reshape(len(values), -1)


def to_json(trees: Trees) -> str:
    """Serialize the trees to JSON losslessly."""
    return json.dumps({name: array.tolist() for name, array in trees._asdict().items()})


def from_json(text: str) -> Trees:
    """Deserialize trees written by :func:`to_json`."""
    return Trees(
        **{name: np.array(values) for name, values in json.loads(text).items()}
    )


def _binned_tables(
    df: DataFrame,
    part: Column,
    datasets: Sequence[_TrainingRows],
    features: Sequence[str],
    seed: int,
) -> DataFrame:
    """Return one pickled column per ``table`` and ``place``: labels, then each binned feature."""
    fold_sizes = dict(df.groupBy(part).count().collect())
    sample_specs = []
    for dataset_id, (folds, max_rows) in enumerate(datasets):
        n_rows = sum(fold_sizes.get(fold, 0) for fold in folds)
        fraction = max_rows / max(n_rows, 1)
        if fraction < 1:
            log.info(
                "fits on parts %s sample about %d of %d rows", folds, max_rows, n_rows
            )
        sample_specs += [
            {"table": dataset_id, "reads": fold, "share": fraction} for fold in folds
        ]

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if all_batches := list(batches):
            dataset_id = all_batches[0]["table"][0].as_py()
            columns = [
                np.concatenate([batch[LABEL].to_numpy() for batch in all_batches])
            ]
            for feature in range(len(features)):
                chunks = [
                    as_matrix(batch["values"])[:, feature] for batch in all_batches
                ]
                columns.append(bin_feature(np.concatenate(chunks)))
            for col_idx, column in enumerate(columns):
                yield {
                    "table": [dataset_id],
                    "place": [col_idx],
                    "content": [pickle.dumps(column)],
                }

    rand = (
        F.pmod(F.xxhash64(F.lit(seed), "customer_id", "values"), F.lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
    )
    partitioned_df = (
        df.select("customer_id", LABEL, part.alias("part"), feature_array(features))
        .select(
            "*",
            rand.alias("draw"),
            explode_records(sample_specs, "table int, reads int, share double"),
        )
        .filter((F.col("part") == F.col("reads")) & (F.col("draw") < F.col("share")))
        .select("table", "draw", LABEL, "values")
        .repartitionById(len(datasets), "table")
        .sortWithinPartitions("draw", LABEL, "values")
    )
    return map_batches(
        partitioned_df, bin_partition, "table int, place int, content binary"
    )
