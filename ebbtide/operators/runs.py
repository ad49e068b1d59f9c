"""Monitoring for logged scoring runs. A run is the set of scores from one model at one cutoff."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import CHURN_PERIOD_DAYS
from ebbtide.functions.categories import risk_bucket
from ebbtide.functions.timestamps import timestamp
from ebbtide.operators import gates
from ebbtide.operators.baseline import baseline_metrics, with_rule_inputs
from ebbtide.operators.calibration import calibration_error
from ebbtide.operators.cleaning import OrderHistory
from ebbtide.operators.drift import ks_statistics
from ebbtide.operators.joins import broadcast_if_small
from ebbtide.operators.labels import with_outcomes
from ebbtide.operators.metrics import SCORE, compare_metrics, evaluate
from ebbtide.storage import materialize

RUN_KEYS = ["model_name", "cutoff"]
_RUN_PAIR_KEYS = [*RUN_KEYS, "previous_cutoff"]


def is_valid_score() -> Column:
    """Check that a score is in [0, 1]; null, NaN and out-of-range values are scoring failures."""
    return F.col(SCORE).between(0, 1)


def valid_scores(score_log: DataFrame) -> DataFrame:
    """Filter the log to valid scores and deduplicate them."""
    return (
        score_log.filter(is_valid_score())
        .select(*RUN_KEYS, "customer_id", SCORE)
        .distinct()
    )


def score_outcomes(
    scores: DataFrame, history: OrderHistory, period_days: int = CHURN_PERIOD_DAYS
) -> DataFrame:
    """Return scores labelled with ``is_churned`` for runs whose churn period has fully elapsed."""
    return with_outcomes(
        _filter_matured_scores(scores, history, period_days),
        history.orders,
        period_days,
    )


def outcomes_with_rule_inputs(
    scores: DataFrame, history: OrderHistory, period_days: int = CHURN_PERIOD_DAYS
) -> DataFrame:
    """Return :func:`score_outcomes` with the baseline rule's features, materialized for reuse.

    Outcomes and features are computed in the same pass over the orders.
    """
    matured = _filter_matured_scores(scores, history, period_days)
    return materialize(with_rule_inputs(matured, history.orders, period_days))


def run_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute all evaluation metrics and the calibration error for each run."""
    return evaluate(outcomes, RUN_KEYS).join(
        calibration_error(outcomes, RUN_KEYS), RUN_KEYS
    )


def compare_with_rule(
    judged: DataFrame, period_days: int = CHURN_PERIOD_DAYS
) -> DataFrame:
    """Compare each run with the baseline rule on the customers that both can score.

    ``judged`` is the output of :func:`outcomes_with_rule_inputs`.
    """
    comparable = judged.filter(F.isnotnull("recency"))
    return compare_metrics(
        evaluate(comparable, RUN_KEYS),
        baseline_metrics(comparable, RUN_KEYS, period_days),
        RUN_KEYS,
    )


def run_gates(
    outcomes: DataFrame,
    metrics: DataFrame,
    comparison: DataFrame,
    customers: DataFrame,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Evaluate the quality gates that need no training data.

    ``metrics`` comes from :func:`run_metrics` and ``comparison`` from :func:`compare_with_rule`.
    """
    coverage = gates.prediction_coverage(outcomes, customers, RUN_KEYS)
    return gates.apply_gates(
        gates.unpivot_measurements(metrics, RUN_KEYS, "roc_auc", "brier_score", "ece"),
        gates.unpivot_measurements(coverage, RUN_KEYS, "coverage"),
        *gates.comparison_measurements(comparison, RUN_KEYS),
        thresholds=thresholds,
    ).drop("gate_no")


def rank_candidates(metrics: DataFrame, candidate_col: str) -> DataFrame:
    """Rank models or trials by mean ``roc_auc``, breaking ties by ascending ``candidate_col``.

    Rows with a null ROC-AUC are ignored. The mean uses decimal arithmetic so that ties do not
    depend on summation order. The ranking runs in a single task, over one row per candidate.
    """
    means = (
        metrics.filter(F.col("roc_auc").isNotNull())
        .groupBy(candidate_col)
        .agg(
            F.count("*").alias("times_scored"),
            F.avg(F.col("roc_auc").cast("decimal(21, 20)"))
            .cast("double")
            .alias("mean_roc_auc"),
        )
    )
    rank_window = Window.partitionBy(F.lit(True)).orderBy(
        F.desc("mean_roc_auc"), candidate_col
    )
    return means.withColumn("rank", F.row_number().over(rank_window))


def score_drift(scores: DataFrame) -> DataFrame:
    """Measure score drift between each model's consecutive runs using the KS statistic."""
    observations = _pair_with_previous_run(scores).select(
        *_RUN_PAIR_KEYS,
        F.col("is_previous").cast("int").alias("sample"),
        F.col(SCORE).alias("value"),
    )
    return ks_statistics(observations, _RUN_PAIR_KEYS).select(
        *_RUN_PAIR_KEYS,
        F.col("n_base").alias("n_scores"),
        F.col("n_sample").alias("n_previous"),
        F.col("mean_base").alias("mean_probability"),
        F.col("mean_sample").alias("previous_mean"),
        "ks",
    )


def risk_migration(scores: DataFrame) -> DataFrame:
    """Count customers per risk bucket transition between each model's consecutive runs."""
    is_previous = F.col("is_previous")
    run_filters = {"from_bucket": is_previous, "to_bucket": ~is_previous}
    buckets = [
        F.coalesce(
            risk_bucket(F.max(F.when(in_run, F.col(SCORE)))), F.lit("unscored")
        ).alias(name)
        for name, in_run in run_filters.items()
    ]
    return (
        _pair_with_previous_run(scores)
        .groupBy(*_RUN_PAIR_KEYS, "customer_id")
        .agg(*buckets)
        .groupBy(*RUN_KEYS, *run_filters, "previous_cutoff")
        .agg(F.count("*").alias("customers"))
    )


def _filter_matured_scores(
    scores: DataFrame, history: OrderHistory, period_days: int
) -> DataFrame:
    return scores.filter(F.col("cutoff") <= timestamp(history.cutoff(period_days)))


def _pair_with_previous_run(scores: DataFrame) -> DataFrame:
    """Join each score to the pairs of consecutive runs it belongs to (at most two)."""
    model_window = Window.partitionBy("model_name").orderBy("cutoff")
    scored_at = F.explode(F.array("cutoff", "previous_cutoff"))
    run_pairs = (
        scores.select(*RUN_KEYS)
        .distinct()
        .withColumn("previous_cutoff", F.lag("cutoff").over(model_window))
        .dropna(subset="previous_cutoff")
        .withColumn("scored_at", scored_at)
    )
    is_previous = (F.col("scored_at") < F.col("cutoff")).alias("is_previous")
    return (
        scores.withColumnRenamed("cutoff", "scored_at")
        .join(broadcast_if_small(run_pairs), ["model_name", "scored_at"])
        .select(*_RUN_PAIR_KEYS, is_previous, "customer_id", SCORE)
    )
