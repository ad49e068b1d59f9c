"""Random search of boosting parameters over walk-forward folds."""

from __future__ import annotations

import logging
import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import SEED, TRIAL_COUNT
from ebbtide.functions.literals import create_literal_df
from ebbtide.models.fitting import FitSpec, cross_validate
from ebbtide.models.trees import BoostingParams
from ebbtide.operators.features import DEFAULT_FEATURES, FeatureSpec
from ebbtide.operators.labels import label_summary
from ebbtide.operators.runs import rank_candidates
from ebbtide.storage import materialize

log = logging.getLogger(__name__)

# Candidate values for each hyperparameter.
SEARCH_SPACE = {
    "n_trees": (100, 200, 300),
    "max_depth": (3, 4, 5),
    "learning_rate": (0.01, 0.03, 0.05, 0.10),
    "row_share": (0.7, 0.8, 0.9),
    "feature_share": (0.7, 0.8, 0.9),
    "min_child_weight": (3, 5, 10),
    "min_split_gain": (0.0, 0.1, 0.3),
    "l1_penalty": (0.0, 0.1, 0.5),
}

_TRIAL_SCHEMA = (
    "trial int, n_trees int, max_depth int, learning_rate double, row_share double, "
    "feature_share double, min_child_weight int, min_split_gain double, l1_penalty double"
)


def sample_trials(
    n_trials: int = TRIAL_COUNT,
    seed: int = SEED,
    space: Mapping[str, Sequence] = SEARCH_SPACE,
) -> list[BoostingParams]:
    """Sample each trial's hyperparameters uniformly and independently."""
    pick = random.Random(seed).choice
    return [
        BoostingParams(**{name: pick(space[name]) for name in space})
        for _ in range(n_trials)
    ]


def score_trials(
    folds: DataFrame,
    trials: Sequence[BoostingParams],
    features: FeatureSpec = DEFAULT_FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per trial with its mean validation ROC-AUC and an ``is_best`` flag.

    All trials are fitted on all folds in one job. Folds whose validation set contains only one
    class cannot be scored and are skipped.
    """
    spark = folds.sparkSession
    folds = materialize(folds)
    is_validation = F.col("fold_role") == "validation"
    summary = label_summary(folds.filter(is_validation), "fold").collect()
    scorable_folds = sorted(row.fold for row in summary if 0 < row.churned < row.n_rows)

    trial_folds = list(product(range(1, len(trials) + 1), scorable_folds))
    split_id = F.when(is_validation, -F.col("fold")).otherwise(F.col("fold"))
    fits = [FitSpec(trials[trial - 1], (fold,), -fold) for trial, fold in trial_folds]
    results = []
    for idx, roc_auc in sorted(
        cross_validate(folds, split_id, fits, features.names, seed).items()
    ):
        log.info("trial %d, fold %d: ROC-AUC %.4f", *trial_folds[idx], roc_auc)
        results.append({"trial": trial_folds[idx][0], "roc_auc": roc_auc})
    scores = create_literal_df(spark, results, "trial int, roc_auc double")

    trial_rows = [
        {"trial": trial, **asdict(params)} for trial, params in enumerate(trials, 1)
    ]
    trials_df = create_literal_df(spark, trial_rows, _TRIAL_SCHEMA)
    return trials_df.join(rank_candidates(scores, "trial"), "trial", "left").select(
        *trials_df.columns,
        F.zeroifnull("times_scored").cast("int").alias("folds_scored"),
        "mean_roc_auc",
        F.col("rank").eqNullSafe(1).alias("is_best"),
    )
