"""Output directory layout that jobs use to write and locate each other's artifacts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ebbtide.models.classifier import ChurnModel
from ebbtide.sources.reports import ReportStore
from ebbtide.sources.versions import replacing, together
from ebbtide.storage import join_path

BEST_PARAMS_REPORT = "best_params"


def get_model_dir(output_dir: str) -> str:
    """Return the directory of the saved model."""
    return join_path(output_dir, "model")


def get_checkpoint_dir(output_dir: str) -> str:
    """Return the directory of checkpointed trees used to resume interrupted training."""
    return join_path(output_dir, "_fit_progress")


def get_predictions_dir(output_dir: str) -> str:
    """Return the directory of the latest CSV predictions."""
    return join_path(output_dir, "predictions")


def reports(spark: SparkSession, output_dir: str) -> ReportStore:
    """Return the store for tuning and training reports."""
    return ReportStore(spark, join_path(output_dir, "reports"))


def save_model_with_reports(
    spark: SparkSession,
    output_dir: str,
    model: ChurnModel,
    model_reports: Mapping[str, DataFrame],
) -> None:
    """Replace the model and the given reports in one atomic commit so they stay consistent."""
    with together(), replacing(spark, get_model_dir(output_dir)) as model_path:
        model.write(spark, model_path)
        reports(spark, output_dir).save_all(model_reports)
