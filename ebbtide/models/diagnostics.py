"""Model diagnostics: univariate feature signal, boosting curves and out-of-time backtests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.literals import create_literal_df
from ebbtide.functions.timestamps import timestamp
from ebbtide.models.boosting import DistributedTraining
from ebbtide.models.classifier import (
    DEFAULT_PARAMS,
    ChurnModel,
    SingleTaskTraining,
    fit_classifier,
)
from ebbtide.models.trees import BoostingParams
from ebbtide.operators.baseline import baseline_metrics
from ebbtide.operators.cleaning import OrderHistory
from ebbtide.operators.datasets import DEFAULT_DATASET, DatasetSpec, labelled_snapshots
from ebbtide.operators.features import feature_name, unpivot_features
from ebbtide.operators.metrics import (
    LABEL,
    SCORE,
    cumulative_score_counts,
    log_loss,
    ranking_aggregates,
    ranking_metrics,
)
from ebbtide.session import run_concurrently
from ebbtide.storage import materialize

_BACKTEST_SCHEMA = (
    "period_no int, cutoff timestamp_ntz, n_train bigint, n_test bigint, churn_rate double, "
    "rule_roc_auc double, model_roc_auc double"
)


def feature_signal(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact univariate ROC-AUC, using its raw value as the churn score.

    An AUC below 0.5 means high values are associated with retention. ``strength`` ignores direction
    and ranges from 0 to 1; a value close to 1 suggests target leakage.
    """
    scores_df = unpivot_features(labelled_df, features, LABEL).withColumnRenamed(
        "value", SCORE
    )
    strength = F.abs(2 * F.col("roc_auc") - 1).alias("strength")
    metrics_df = ranking_metrics(scores_df, ["feature_no"])
    return metrics_df.select(feature_name(features), "roc_auc", strength)


def boosting_curve(
    model: ChurnModel, train_df: DataFrame, test_df: DataFrame, step: int = 10
) -> DataFrame:
    """Compute train and test log loss and ROC-AUC every ``step`` trees and for the full model.

    Overfitting shows as a gap between the two sets that widens as trees are added.
    """
    splits = {"train": train_df, "test": test_df}
    tagged_dfs = [
        df.select(F.lit(split).alias("side"), LABEL, *model.features.names)
        for split, df in splits.items()
    ]
    tree_counts = [*range(step, model.n_trees, step), model.n_trees]
    staged_df = model.score_stages(
        reduce(DataFrame.unionByName, tagged_dfs), tree_counts
    )
    metrics_df = (
        cumulative_score_counts(staged_df, ["n_trees", "side"])
        .groupBy("n_trees", "side")
        .agg(*ranking_aggregates(), log_loss())
    )
    metric_columns = {
        "n_{}": F.col("positives") + F.col("negatives"),
        "{}_log_loss": F.col("log_loss"),
        "{}_roc_auc": F.col("roc_auc"),
    }
    pivot_exprs = [
        F.max(F.when(F.col("side") == split, metric)).alias(name_template.format(split))
        for name_template, metric in metric_columns.items()
        for split in splits
    ]
    return (
        metrics_df.groupBy("n_trees").agg(*pivot_exprs).fillna(0, ["n_train", "n_test"])
    )


def out_of_time_backtest(
    history: OrderHistory,
    customers_df: DataFrame,
    n_periods: int = 3,
    params: BoostingParams = DEFAULT_PARAMS,
    spec: DatasetSpec = DEFAULT_DATASET,
    method: DistributedTraining | SingleTaskTraining = DistributedTraining(),
) -> DataFrame:
    """For each recent period, train on the preceding one and compare against the baseline rule.

    Each model uses only labels that were complete at its test cutoff. Period 1 is the latest;
    periods whose training data contains a single class are skipped.
    """
    spark = customers_df.sparkSession
    cutoffs = {n: history.cutoff(n * spec.period_days) for n in range(1, n_periods + 2)}
    snapshots_df = materialize(
        labelled_snapshots(history, customers_df, cutoffs.values(), spec)
    )
    baseline_df = baseline_metrics(snapshots_df, ["cutoff"], spec.period_days)
    baselines = {row.cutoff: row for row in baseline_df.collect()}

    def get_snapshot(period_no: int) -> DataFrame:
        return snapshots_df.filter(F.col("cutoff") == timestamp(cutoffs[period_no]))

    def evaluate_period(period_no: int) -> dict[str, object]:
        model = fit_classifier(get_snapshot(period_no + 1), params, spec, method=method)
        test_stats = baselines[cutoffs[period_no]]
        train_stats = baselines[cutoffs[period_no + 1]]
        return {
            "period_no": period_no,
            "cutoff": test_stats.cutoff,
            "n_train": train_stats.n_samples,
            "n_test": test_stats.n_samples,
            "churn_rate": test_stats.churn_rate,
            "rule_roc_auc": test_stats.roc_auc,
            "model_roc_auc": ranking_metrics(model.score(get_snapshot(period_no)))
            .first()
            .roc_auc,
        }

    trainable = [cutoff for cutoff, row in baselines.items() if 0 < row.churn_rate < 1]
    jobs = [
        partial(evaluate_period, n)
        for n in range(1, n_periods + 1)
        if cutoffs[n + 1] in trainable
    ]
    return create_literal_df(spark, run_concurrently(spark, jobs), _BACKTEST_SCHEMA)
