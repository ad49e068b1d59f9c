"""Refit for production without a holdout set, once a configuration has passed its quality gates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs import layout
from ebbtide.jobs.inputs import load_inputs
from ebbtide.jobs.tune import tuned_params
from ebbtide.models.boosting import DistributedTraining
from ebbtide.models.classifier import DEFAULT_PARAMS, fit_classifier
from ebbtide.models.explaining import node_table
from ebbtide.models.trees import BoostingParams
from ebbtide.operators.blocks import FeatureBlock
from ebbtide.operators.datasets import (
    DEFAULT_DATASET,
    DatasetSpec,
    labelled_snapshots,
    snapshot_cutoffs,
)
from ebbtide.storage import materialize

log = logging.getLogger(__name__)

NODES_REPORT = "nodes"


def refit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    spec: DatasetSpec = DEFAULT_DATASET,
    params: BoostingParams | None = None,
    blocks: Sequence[FeatureBlock] = (),
) -> DataFrame:
    """Fit every tree on all snapshots of all customers and save the model for scoring.

    Returns the saved node table, whose counts and sums confirm that every tree used every row.
    Parameters are resolved as in training, but with row subsampling disabled. An interrupted run
    resumes from its checkpointed trees. Raises if there are no labelled rows.
    """
    history, customers = load_inputs(spark, input_dir, output_dir)
    spec = spec.with_blocks(spark, blocks)
    params = replace(
        params or tuned_params(spark, output_dir) or DEFAULT_PARAMS, row_share=1.0
    )
    cutoffs = snapshot_cutoffs(history, spec)
    train_df = materialize(
        labelled_snapshots(history, customers, cutoffs.values(), spec)
    )

    method = DistributedTraining(progress_dir=layout.get_checkpoint_dir(output_dir))
    model = replace(
        fit_classifier(train_df, params, spec, method=method), cutoff=cutoffs[0]
    )
    log.info("refitted on %d rows with %s", model.n_train, params)
    layout.save_model_with_reports(
        spark, output_dir, model, {NODES_REPORT: node_table(spark, model, train_df)}
    )
    return layout.reports(spark, output_dir).load(NODES_REPORT)
