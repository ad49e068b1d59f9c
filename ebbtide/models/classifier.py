"""The boosted-tree churn classifier: fitting, scoring, saving and loading."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import CHURN_PERIOD_DAYS, SEED
from ebbtide.functions.literals import create_literal_df
from ebbtide.models.boosting import (
    DistributedTraining,
    fit_boosted_trees,
    summarize_rows,
)
from ebbtide.models.fitting import (
    FitSpec,
    as_matrix,
    feature_array,
    fit_all,
    from_json,
    to_json,
)
from ebbtide.models.trees import BoostingParams, Trees
from ebbtide.operators.blocks import FeatureBlock, require_features
from ebbtide.operators.datasets import DEFAULT_DATASET, DatasetSpec, NotEnoughHistory
from ebbtide.operators.features import DEFAULT_FEATURES, FeatureSpec
from ebbtide.operators.metrics import SCORE
from ebbtide.sources.versions import replacing, require_content
from ebbtide.storage import join_path, read_text, require_path, write_text
from ebbtide.tasks import ship_library

DEFAULT_PARAMS = BoostingParams()

_DESCRIPTION_FILE = "model.json"
_TREES_FILE = "trees.json"


@dataclass(frozen=True)
class SingleTaskTraining:
    """Train in a single Spark task on up to ``max_rows`` rows. Faster for small datasets."""


@dataclass(frozen=True, eq=False)
class ChurnModel:
    """A fitted tree ensemble, with the feature definitions and churn period used to train it.

    ``n_train`` and ``cutoff`` record the number of training rows and their latest cutoff, if known.
    """

    trees: Trees
    features: FeatureSpec = DEFAULT_FEATURES
    period_days: int = CHURN_PERIOD_DAYS
    n_train: int | None = None
    cutoff: datetime | None = None

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.trees.leaf)

    def score(self, df: DataFrame) -> DataFrame:
        """Add an unrounded ``churn_probability`` column. Feature columns may be in any order."""
        return df.withColumn(SCORE, self._probabilities(df, [self.n_trees])[0])

    def score_stages(self, df: DataFrame, tree_counts: Sequence[int]) -> DataFrame:
        """Return staged predictions, replacing the features with ``n_trees`` and the probability.

        The output has one row per input row and tree count. Scoring with the first n trees is
        equivalent to training only n trees, and each tree is evaluated once across all counts.
        """
        stages = sorted(set(tree_counts))
        scores_by_stage = F.map_from_arrays(
            F.lit(stages), self._probabilities(df, stages)
        )
        staged_df = df.select("*", F.explode(scores_by_stage).alias("n_trees", SCORE))
        return staged_df.drop(*self.features.names)

    def _probabilities(self, df: DataFrame, tree_counts: list[int]) -> Column:
        require_features(self.features.added, df.columns)
        ship_library(df.sparkSession)
        trees = self.trees

        @F.arrow_udf("array<double>")
        def probabilities(values: pa.Array) -> pa.Array:
            staged_probs = BoostingParams.probability(
                trees.sums(as_matrix(values), tree_counts)
            )
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(tree_counts)
            return pa.ListArray.from_arrays(offsets, staged_probs.T.ravel())

        return probabilities(feature_array(self.features.names))

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank features by their fraction of total split gain, breaking ties by feature order."""
        names = self.features.names
        gains = np.bincount(
            self.trees.feature.ravel(), self.trees.gain.ravel(), len(names)
        )
        importances = zip(names, (gains / (gains.sum() or 1)).tolist())
        ranked = [
            {"feature": name, "importance": importance, "importance_rank": rank}
            for rank, (name, importance) in enumerate(
                sorted(importances, key=lambda kv: -kv[1]), 1
            )
        ]
        return create_literal_df(
            spark, ranked, "feature string, importance double, importance_rank int"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model, replacing any previous version only once the write has completed."""
        with replacing(spark, model_dir) as version_dir:
            self.write(spark, version_dir)

    def write(self, spark: SparkSession, output_dir: str) -> None:
        """Write the model's trees and metadata to a new directory."""
        metadata = {
            "feature_order": self.features.names,
            "features": self.features.describe(),
            "period_days": self.period_days,
            "n_train": self.n_train,
            "cutoff": self.cutoff and self.cutoff.isoformat(),
        }
        write_text(spark, join_path(output_dir, _TREES_FILE), to_json(self.trees))
        write_text(
            spark, join_path(output_dir, _DESCRIPTION_FILE), json.dumps(metadata)
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        blocks: Sequence[FeatureBlock] | None = None,
    ) -> ChurnModel:
        """Load a saved model, or raise ``FileNotFoundError`` if no complete model exists.

        A model references its added feature blocks by name and never imports code. Callers that
        compute features must pass ``blocks``; ``MissingFeatures`` lists any features those lack.
        """
        model_dir = require_content(spark, model_dir, "trained model")
        path = require_path(
            spark, join_path(model_dir, _DESCRIPTION_FILE), "trained model"
        )
        metadata = json.loads(read_text(spark, path))
        features = FeatureSpec.from_description(metadata["features"])
        if features.names != metadata["feature_order"]:
            raise ValueError(
                f"The model in {model_dir} was fitted on other features; train it again"
            )
        if blocks is not None:
            features = features.built_by(spark, blocks)
        trees = from_json(read_text(spark, join_path(model_dir, _TREES_FILE)))
        cutoff = metadata.get("cutoff") and datetime.fromisoformat(metadata["cutoff"])
        return cls(
            trees, features, metadata["period_days"], metadata.get("n_train"), cutoff
        )


def fit_classifier(
    labelled: DataFrame,
    params: BoostingParams = DEFAULT_PARAMS,
    spec: DatasetSpec = DEFAULT_DATASET,
    seed: int = SEED,
    method: DistributedTraining | SingleTaskTraining = DistributedTraining(),
) -> ChurnModel:
    """Fit boosted trees to predict ``is_churned``. ``labelled`` is scanned multiple times."""
    feature_names = spec.features.names
    summary = summarize_rows(labelled, feature_names)
    if not summary.n_rows:
        raise NotEnoughHistory("There are no labelled rows to fit a model on")
    if isinstance(method, SingleTaskTraining):
        trees = fit_all(
            labelled, F.lit(0).cast("long"), [FitSpec(params)], feature_names, seed
        )[0]
    else:
        trees = fit_boosted_trees(
            labelled, feature_names, summary, params, seed, method
        )
    return ChurnModel(trees, spec.features, spec.period_days, summary.n_rows)
