"""Training: fit a model on raw orders and customers and save it with reports and quality gates.

The job writes the model to ``model`` and nine reports to ``reports``:

* ``metrics``: test set metrics for the model and the rule-based baseline;
* ``calibration``, ``roc_curve`` and ``category_summary``: model evaluation on the test set;
* ``feature_importance`` and ``feature_order``: gain per feature and the model's input features;
* ``drift``: distribution shift between the training and test customers;
* ``category_counts``: customer counts by category;
* ``gates``: the thirteen quality checks that determine whether the model is fit for use.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import DECISION_THRESHOLD
from ebbtide.functions.literals import create_literal_df
from ebbtide.jobs import layout
from ebbtide.jobs.inputs import load_inputs
from ebbtide.jobs.tune import tuned_params
from ebbtide.models.adversarial import adversarial_auc
from ebbtide.models.boosting import DistributedTraining
from ebbtide.models.classifier import (
    DEFAULT_PARAMS,
    ChurnModel,
    SingleTaskTraining,
    fit_classifier,
)
from ebbtide.models.trees import BoostingParams
from ebbtide.operators import gates
from ebbtide.operators.baseline import baseline_metrics
from ebbtide.operators.blocks import FeatureBlock
from ebbtide.operators.calibration import calibration_curve, calibration_error
from ebbtide.operators.datasets import (
    DEFAULT_DATASET,
    DatasetSpec,
    TrainingData,
    training_data,
)
from ebbtide.operators.drift import feature_shift
from ebbtide.operators.metrics import (
    compare_metrics,
    evaluate,
    ranking_metrics,
    roc_curve,
)
from ebbtide.operators.segments import category_counts, category_summary
from ebbtide.session import run_concurrently
from ebbtide.sources.reports import ReportStore
from ebbtide.storage import materialize

log = logging.getLogger(__name__)

_MAX_LOGGED_DRIFT_FEATURES = 5


class Drift(NamedTuple):
    """Drift between test and other customers: per-feature shift and adversarial validation AUC."""

    shift: DataFrame
    adversarial_auc: float | None


def train(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    spec: DatasetSpec = DEFAULT_DATASET,
    params: BoostingParams | None = None,
    thresholds: Mapping[str, float] | None = None,
    blocks: Sequence[FeatureBlock] = (),
    method: DistributedTraining | SingleTaskTraining | None = None,
) -> dict[str, DataFrame]:
    """Train on the tables in ``input_dir``, with any feature ``blocks``; see :func:`train_on`."""
    inputs = load_inputs(spark, input_dir, output_dir)
    spec = spec.with_blocks(spark, blocks)
    data = training_data(*inputs, spec)
    return train_on(
        data, inputs.customers, output_dir, spec, params, thresholds, method
    )


def train_on(
    data: TrainingData,
    customers: DataFrame,
    output_dir: str,
    spec: DatasetSpec = DEFAULT_DATASET,
    params: BoostingParams | None = None,
    thresholds: Mapping[str, float] | None = None,
    method: DistributedTraining | SingleTaskTraining | None = None,
) -> dict[str, DataFrame]:
    """Fit a model, save it with its nine reports, and return the reports keyed by name.

    ``params`` falls back to the tuned parameters in ``output_dir``, then the defaults. ``method``
    defaults to resumable distributed training on all rows. The model is saved even if quality
    gates fail. A failed run leaves the previous model and reports intact.
    """
    spark = customers.sparkSession
    params = params or tuned_params(spark, output_dir) or DEFAULT_PARAMS
    method = method or DistributedTraining(
        progress_dir=layout.get_checkpoint_dir(output_dir)
    )
    log.info("training with %s", params)
    fit = partial(fit_classifier, data.augmented, params, spec, method=method)
    model, drift = run_concurrently(spark, [fit, partial(measure_drift, data, spec)])

    reports = build_training_reports(model, data, customers, drift, thresholds)
    layout.save_model_with_reports(
        spark, output_dir, replace(model, cutoff=data.cutoff), reports
    )
    log_results(layout.reports(spark, output_dir))
    return reports


def measure_drift(data: TrainingData, spec: DatasetSpec) -> Drift:
    """Measure drift on the unaugmented rows, since earlier snapshots differ by design."""
    is_test = F.col("split_name") == "test"
    feature_names = spec.features.names
    tasks = [
        lambda: feature_shift(data.labelled, feature_names),
        lambda: adversarial_auc(data.labelled, is_test, feature_names)
        .first()
        .adversarial_auc,
    ]
    return Drift(*run_concurrently(data.labelled.sparkSession, tasks))


def build_training_reports(
    model: ChurnModel,
    data: TrainingData,
    customers: DataFrame,
    drift: Drift,
    thresholds: Mapping[str, float] | None = None,
) -> dict[str, DataFrame]:
    """Build the nine reports for a fitted model, keyed by name."""
    spark, (shift, drift_auc) = customers.sparkSession, drift
    feature_order = [
        {"position": i, "feature": name} for i, name in enumerate(model.features.names)
    ]
    return {
        **_build_evaluation_reports(model, data, customers, drift_auc, thresholds),
        "drift": shift.withColumn("adversarial_auc", F.lit(drift_auc).cast("double")),
        "feature_importance": model.feature_importance(spark),
        "feature_order": create_literal_df(
            spark, feature_order, "position int, feature string"
        ),
        "category_counts": category_counts(customers),
    }


def _build_evaluation_reports(
    model: ChurnModel,
    data: TrainingData,
    customers: DataFrame,
    drift_auc: float | None,
    thresholds: Mapping[str, float] | None,
) -> dict[str, DataFrame]:
    """Evaluate the model and the rule-based baseline on the test set and apply quality gates."""
    spark = customers.sparkSession
    scored = materialize(model.score(data.test))
    model_metrics, rule_metrics, train_metrics, calibration, coverage = (
        run_concurrently(
            spark,
            [
                lambda: materialize(evaluate(scored)),
                lambda: materialize(
                    baseline_metrics(scored, period_days=model.period_days)
                ),
                lambda: ranking_metrics(model.score(data.augmented)).first(),
                lambda: calibration_error(scored).first(),
                lambda: gates.prediction_coverage(data.labelled, customers, []).first(),
            ],
        )
    )
    ece_columns = {
        name: F.lit(calibration[name]).cast("double")
        for name in ("ece", "ece_positional")
    }
    measurements = model_metrics.drop("n_samples").withColumns(
        {
            **ece_columns,
            "coverage": F.lit(coverage.coverage),
            "adversarial_auc": F.lit(drift_auc).cast("double"),
        }
    )
    roc_gap_args = (
        F.lit("train_test_roc_gap"),
        F.lit(train_metrics.roc_auc).cast("double"),
        F.col("roc_auc"),
    )
    gate_results = gates.apply_gates(
        gates.unpivot_measurements(measurements, [], *measurements.columns),
        gates.difference_measurement(model_metrics, [], *roc_gap_args),
        *gates.comparison_measurements(
            compare_metrics(model_metrics, rule_metrics), []
        ),
        thresholds=thresholds,
    )
    metrics = model_metrics.select(
        F.lit("model").alias("predictor"),
        "*",
        F.lit(DECISION_THRESHOLD).alias("threshold"),
    ).unionByName(
        rule_metrics.withColumn("predictor", F.lit("baseline")),
        allowMissingColumns=True,
    )
    return {
        "metrics": metrics,
        "calibration": calibration_curve(scored).withColumns(ece_columns),
        "roc_curve": roc_curve(scored),
        "category_summary": category_summary(scored, customers),
        "gates": materialize(gate_results),
    }


def log_results(store: ReportStore) -> None:
    """Log the saved metrics, the features with the most drift and each quality gate result."""
    for metrics_row in store.load("metrics").collect():
        log.info("on the test customers: %s", metrics_row.asDict())
    top_shifts = (
        store.load("drift").orderBy("shift_rank").take(_MAX_LOGGED_DRIFT_FEATURES)
    )
    log.info(
        "most shifted features: %s",
        {row.feature: round(row.ks, 4) for row in top_shifts},
    )
    for gate in sorted(store.load("gates").collect()):
        log.log(logging.INFO if gate.passed else logging.WARNING, "%s", gate.message)
