"""End-to-end pipeline from raw CSV files to published predictions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs import layout
from ebbtide.jobs.inputs import load_inputs
from ebbtide.jobs.predict import predict_with
from ebbtide.jobs.train import train_on
from ebbtide.models.classifier import ChurnModel
from ebbtide.models.trees import BoostingParams
from ebbtide.operators.blocks import FeatureBlock
from ebbtide.operators.datasets import DEFAULT_DATASET, DatasetSpec, training_data
from ebbtide.storage import exists, join_path, read_text, write_text

log = logging.getLogger(__name__)

_PROGRESS_FILE = "_progress"


def train_and_predict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    spec: DatasetSpec = DEFAULT_DATASET,
    params: BoostingParams | None = None,
    blocks: Sequence[FeatureBlock] = (),
) -> DataFrame:
    """Train and save a model, score with the saved model and return the published predictions.

    A run interrupted after training resumes at scoring. After a completed run, the next one
    retrains from scratch.
    """
    inputs = load_inputs(spark, input_dir, output_dir, raw_csv=True)
    spec = spec.with_blocks(spark, blocks)
    progress_path = join_path(output_dir, _PROGRESS_FILE)
    if exists(spark, progress_path) and read_text(spark, progress_path) == "trained":
        log.info("training had finished; resuming at scoring")
    else:
        train_on(
            training_data(*inputs, spec), inputs.customers, output_dir, spec, params
        )
        write_text(spark, progress_path, "trained")
    model = ChurnModel.load(
        spark, layout.get_model_dir(output_dir), spec.features.blocks
    )
    predictions = predict_with(model, inputs, output_dir)
    write_text(spark, progress_path, "published")
    return predictions
