"""Batch scoring: apply the saved model to every customer with order history and publish the result.

Each run writes two outputs. ``predictions`` is used by the retention team and is overwritten on
every run. The score log retains all runs, so the dashboard can evaluate each one after its churn
period has elapsed. Both are committed atomically, so every published prediction is also in the log.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import MODEL_NAME
from ebbtide.functions.categories import RISK_BUCKETS
from ebbtide.jobs import layout
from ebbtide.jobs.inputs import Inputs, load_inputs
from ebbtide.models.classifier import ChurnModel
from ebbtide.operators.blocks import FeatureBlock
from ebbtide.operators.metrics import SCORE
from ebbtide.operators.risk import as_predictions
from ebbtide.sources.csv_folders import read_csv, write_csv
from ebbtide.sources.schemas import PREDICTIONS
from ebbtide.sources.score_log import log_scores
from ebbtide.sources.versions import together
from ebbtide.storage import materialize

log = logging.getLogger(__name__)


def predict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff: datetime | None = None,
    model_name: str = MODEL_NAME,
    blocks: Sequence[FeatureBlock] = (),
) -> DataFrame:
    """Score the tables in ``input_dir`` with the trained model saved in ``output_dir``.

    Raises if the model is missing or requires a feature that ``blocks`` does not provide. See
    :func:`predict_with` for the other arguments.
    """
    model = ChurnModel.load(spark, layout.get_model_dir(output_dir), blocks)
    inputs = load_inputs(spark, input_dir, output_dir)
    return predict_with(model, inputs, output_dir, cutoff, model_name)


def predict_with(
    model: ChurnModel,
    inputs: Inputs,
    output_dir: str,
    cutoff: datetime | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Overwrite the predictions in ``output_dir``, log them under ``model_name``, and return them.

    ``cutoff`` defaults to the training cutoff, for which outcomes are already known. To forecast,
    pass a cutoff after the latest order.
    """
    scores = score_customers(model, inputs, cutoff).select(
        "customer_id", "cutoff", SCORE
    )
    scores = materialize(scores)
    predictions_dir = layout.get_predictions_dir(output_dir)
    with together():
        write_csv(as_predictions(scores), predictions_dir, PREDICTIONS)
        log_scores(scores.withColumn("model_name", F.lit(model_name)), output_dir)

    predictions = read_csv(scores.sparkSession, predictions_dir, PREDICTIONS)
    log_risk_buckets(predictions)
    return predictions


def score_customers(
    model: ChurnModel, inputs: Inputs, cutoff: datetime | None = None
) -> DataFrame:
    """Return features and unrounded probabilities for customers with an order before ``cutoff``."""
    cutoffs = [cutoff or inputs.history.cutoff(model.period_days)]
    return model.score(inputs.features_at(cutoffs, model.features))


def log_risk_buckets(predictions: DataFrame) -> None:
    """Log the number of predictions in each risk bucket."""
    counts = dict(predictions.groupBy("risk_bucket").count().collect())
    log.info(
        "customers per risk bucket: %s",
        {name: counts.get(name, 0) for name in RISK_BUCKETS},
    )
