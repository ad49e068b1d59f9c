"""Exact evaluation metrics for churn scores.

Every operator takes rows with ``churn_probability`` and ``is_churned``, and evaluates each ``by``
group separately, so one query plan covers any number of runs, folds or trials.

Most start from score counts: one row per distinct score, with the number of churned (``pos``)
and retained (``neg``) customers at that score. ``tp`` and ``fp`` are their cumulative sums in
descending score order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import DECISION_THRESHOLD
from ebbtide.functions.literals import explode_records
from ebbtide.functions.numbers import count_true, null_to_zero
from ebbtide.operators.ordering import (
    group_sum,
    next_value,
    row_number,
    running_sum,
    scan_values,
    sort_into_slices,
)
from ebbtide.storage import materialize

SCORE = "churn_probability"
LABEL = "is_churned"

METRICS = (
    "roc_auc",
    "pr_auc",
    "brier_score",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
)
SWEEP_PERCENTS = tuple(range(5, 100, 5))


def score_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count positive (``pos``) and negative (``neg``) labels per group and distinct score."""
    return scored.groupBy(*by, SCORE).agg(*class_counts())


def class_counts() -> list[Column]:
    """Return aggregates that count positive (``pos``) and negative (``neg``) labels."""
    return [
        F.count_if(F.col(LABEL) == 1).alias("pos"),
        F.count_if(F.col(LABEL) == 0).alias("neg"),
    ]


def cumulative_score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return score counts with cumulative ``tp`` and ``fp``, for groups of any size."""
    scans = {"tp": running_sum(F.col("pos")), "fp": running_sum(F.col("neg"))}
    return scan_values(score_counts(scored, by), by, SCORE, descending=True, **scans)


def accumulate_small_groups(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add cumulative ``tp`` and ``fp`` to score counts whose groups are known to be small."""
    window = (
        Window.partitionBy(*by)
        .orderBy(F.desc(SCORE))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.withColumns(
        {"tp": F.sum("pos").over(window), "fp": F.sum("neg").over(window)}
    )


def ranking_aggregates() -> list[Column]:
    """Return class size, ROC-AUC and average precision aggregates over cumulative score counts.

    Tied pairs count as 0.5. ROC-AUC is null if only one class is present, and average precision
    is null if there are no positives.
    """
    pos, neg, tp, fp = (
        F.col(name).cast("double") for name in ("pos", "neg", "tp", "fp")
    )
    return [
        null_to_zero(F.sum("pos")).alias("positives"),
        null_to_zero(F.sum("neg")).alias("negatives"),
        F.try_divide(F.sum(neg * (tp - pos / 2)), F.sum(pos) * F.sum(neg)).alias(
            "roc_auc"
        ),
        F.try_divide(F.sum(pos * (tp / (tp + fp))), F.sum(pos)).alias("pr_auc"),
    ]


def log_loss() -> Column:
    """Return the ``log_loss`` aggregate over score counts, clipping probabilities below 1e-15."""

    def negative_log_likelihood(probability: Column) -> Column:
        return -F.log(F.greatest(probability, F.lit(1e-15)))

    score = F.col(SCORE)
    pos = F.col("pos")
    neg = F.col("neg")
    total_loss = F.sum(
        pos * negative_log_likelihood(score) + neg * negative_log_likelihood(1 - score)
    )
    return (total_loss / F.sum(pos + neg)).alias("log_loss")


def classification_aggregates(
    true_positives: Column, false_positives: Column
) -> list[Column]:
    """Return aggregates for sample count, churn rate, Brier score and class-weighted metrics.

    They apply to score counts. The arguments give how many of each row's ``pos`` and ``neg``
    customers are predicted to churn.
    """
    score = F.col(SCORE)
    pos = F.col("pos")
    neg = F.col("neg")
    n_samples = F.sum(pos + neg)
    squared_error = pos * (1 - score) * (1 - score) + neg * score * score
    tp = null_to_zero(F.sum(true_positives))
    fp = null_to_zero(F.sum(false_positives))
    return [
        null_to_zero(n_samples).alias("n_samples"),
        (F.sum(pos) / n_samples).alias("churn_rate"),
        (F.sum(squared_error) / n_samples).alias("brier_score"),
        *weighted_metrics(tp, fp, F.sum(pos) - tp, F.sum(neg) - fp),
    ]


def weighted_metrics(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    """Return precision, recall and F1, averaged over both classes and weighted by support.

    A per-class ratio with a zero denominator counts as 0.
    """
    churned = tp + fn
    retained = tn + fp
    errors = fp + fn

    def weighted_avg(churned_metric: Column, retained_metric: Column) -> Column:
        total = churned * null_to_zero(churned_metric) + retained * null_to_zero(
            retained_metric
        )
        return total / (churned + retained)

    precision = weighted_avg(F.try_divide(tp, tp + fp), F.try_divide(tn, tn + fn))
    f1 = weighted_avg(
        F.try_divide(2 * tp, 2 * tp + errors), F.try_divide(2 * tn, 2 * tn + errors)
    )
    return [
        precision.alias("weighted_precision"),
        ((tp + tn) / (churned + retained)).alias("weighted_recall"),
        f1.alias("weighted_f1"),
    ]


def ranking_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class sizes, ``roc_auc`` and ``pr_auc`` for each group."""
    return cumulative_score_counts(scored, by).groupBy(*by).agg(*ranking_aggregates())


def classification_metrics(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the metrics that need no sort, predicting churn at or above ``threshold``."""
    counts = scored.withColumns({"pos": F.col(LABEL), "neg": 1 - F.col(LABEL)})
    return counts.groupBy(*by).agg(*_aggregates_at_threshold(threshold))


def evaluate(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ``n_samples``, ``churn_rate`` and all ``METRICS`` in one pass over the scores."""
    return (
        cumulative_score_counts(scored, by)
        .groupBy(*by)
        .agg(*ranking_aggregates(), *_aggregates_at_threshold(threshold))
        .select(*by, "n_samples", "churn_rate", *METRICS)
    )


def binned_ranking_metrics(
    scored: DataFrame,
    by: Sequence[str],
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.01,
    bins: int = 16_384,
) -> DataFrame:
    """Approximate :func:`ranking_metrics` within absolute tolerances using a fixed-size histogram.

    Ordering is lost only within bins that hold several distinct scores, which bounds each group's
    error. Groups whose error bound exceeds a tolerance fall back to the exact computation.
    """
    histogram = (
        scored.groupBy(*by, F.floor(F.col(SCORE) * bins).alias("bin"))
        .agg(*class_counts(), (F.min(SCORE) < F.max(SCORE)).alias("mixed"))
        .withColumnRenamed("bin", SCORE)
    )
    pos, neg, tp, fp = (
        F.col(name).cast("double") for name in ("pos", "neg", "tp", "fp")
    )
    mixed_pos = F.when(F.col("mixed") & (pos > 0), pos)
    precision_range = F.try_divide(tp, tp + fp - neg) - (tp - pos + 1) / (
        tp - pos + 1 + fp
    )
    roc_is_close = null_to_zero(F.sum(mixed_pos * neg / 2)) <= roc_tolerance * F.sum(
        pos
    ) * F.sum(neg)
    pr_is_close = null_to_zero(
        F.sum(mixed_pos * precision_range)
    ) <= pr_tolerance * F.sum(pos)
    estimates = materialize(
        accumulate_small_groups(histogram, by)
        .groupBy(*by)
        .agg(*ranking_aggregates(), (roc_is_close & pr_is_close).alias("is_close"))
    )

    within_tolerance = estimates.filter("is_close").drop("is_close")
    fallback_groups = estimates.filter(~F.col("is_close")).select(
        F.struct(*by).alias("group")
    )
    if fallback_groups.isEmpty():
        return within_tolerance
    fallback_scores = scored.join(
        fallback_groups, F.struct(*by) == F.col("group"), "left_semi"
    )
    return within_tolerance.unionByName(ranking_metrics(fallback_scores, by))


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve for each group that has both classes, with point 0 at the origin.

    Intermediate points with equal incoming and outgoing steps are dropped, preserving the shape.
    """
    pos, neg = F.col("pos"), F.col("neg")
    steps = sort_into_slices(score_counts(scored, by), by, [F.desc(SCORE)]).scan(
        tp=running_sum(pos),
        fp=running_sum(neg),
        positives=group_sum(pos),
        negatives=group_sum(neg),
        next_pos=next_value(pos),
        next_neg=next_value(neg),
    )
    is_first = F.col("tp") + F.col("fp") == pos + neg
    keep_point = is_first | ~(
        pos.eqNullSafe(F.col("next_pos")) & neg.eqNullSafe(F.col("next_neg"))
    )
    points = steps.scan(point_no=running_sum(keep_point.cast("int"))).rows.filter(
        keep_point & (F.col("positives") > 0) & (F.col("negatives") > 0)
    )

    is_origin = F.col("is_origin")
    origin_flags = F.when(is_first, F.lit([True, False])).otherwise(F.lit([False]))
    return points.withColumn("is_origin", F.explode(origin_flags)).select(
        *by,
        F.when(is_origin, 0).otherwise(F.col("point_no")).alias("point_no"),
        F.when(~is_origin, F.col(SCORE)).alias("threshold"),
        F.when(is_origin, 0.0).otherwise(F.col("fp") / F.col("negatives")).alias("fpr"),
        F.when(is_origin, 0.0).otherwise(F.col("tp") / F.col("positives")).alias("tpr"),
    )


def threshold_sweep(
    scored: DataFrame, by: Sequence[str] = (), percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute the confusion matrix and class-weighted metrics at each threshold (in percent)."""
    thresholds = [
        {"level": i, "threshold_pct": pct} for i, pct in enumerate(sorted(percents), 1)
    ]
    n_thresholds_met = count_true(F.col(SCORE) >= pct / 100 for pct in percents)
    predicted_churn = F.col("reached") >= F.col("level")
    pos, neg = F.col("pos"), F.col("neg")
    confusion_counts = {
        "tp": F.when(predicted_churn, pos),
        "fp": F.when(predicted_churn, neg),
        "fn": F.when(~predicted_churn, pos),
        "tn": F.when(~predicted_churn, neg),
    }
    return (
        scored.groupBy(*by, n_thresholds_met.alias("reached"))
        .agg(*class_counts())
        .select("*", explode_records(thresholds, "level int, threshold_pct int"))
        .groupBy(*by, "threshold_pct")
        .agg(
            *[
                null_to_zero(F.sum(count)).alias(name)
                for name, count in confusion_counts.items()
            ]
        )
        .select("*", *weighted_metrics(*map(F.col, confusion_counts)))
    )


def decile_lift(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute lift and cumulative gains per score decile, breaking ties by ``customer_id``."""
    ranked = sort_into_slices(scored, by, [F.desc(SCORE), "customer_id"]).scan(
        place=row_number(), size=group_sum(F.lit(1))
    )
    deciles = ranked.rows.groupBy(
        *by, F.expr("int(10 * (place - 1) div size) + 1").alias("decile")
    ).agg(F.count("*").alias("customers"), F.sum(LABEL).alias("churned"))

    group_window = Window.partitionBy(*by)
    total_churned = F.sum("churned").over(group_window)
    overall_rate = total_churned / F.sum("customers").over(group_window)
    cumulative_churned = F.sum("churned").over(group_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": F.try_divide(F.col("churned") / F.col("customers"), overall_rate),
            "captured_share": F.try_divide(cumulative_churned, total_churned),
        }
    )


def compare_metrics(
    model: DataFrame, baseline: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare model and baseline results from :func:`evaluate`, one row per group and metric.

    The query raises an error if the two were evaluated on different numbers of customers.
    """

    def unpivot_metrics(metrics: DataFrame, prefix: str) -> DataFrame:
        n_samples = F.col("n_samples").alias(f"{prefix}_samples")
        return metrics.unpivot(
            [*by, n_samples], list(METRICS), "metric", f"{prefix}_value"
        )

    joined = unpivot_metrics(model, "model").join(
        unpivot_metrics(baseline, "baseline"), [*by, "metric"], "full"
    )
    error_message = F.format_string(
        "The model was evaluated on %s customers but the baseline on %s",
        "model_samples",
        "baseline_samples",
    )
    same_size = F.col("model_samples") == F.col("baseline_samples")
    return joined.filter(
        F.when(same_size, True).otherwise(F.raise_error(error_message))
    ).select(
        *by,
        "metric",
        F.col("model_samples").alias("n_samples"),
        "model_value",
        "baseline_value",
        (F.col("model_value") - F.col("baseline_value")).alias("delta"),
        (F.col("metric") != "brier_score").alias("higher_is_better"),
    )


def _aggregates_at_threshold(threshold: float) -> list[Column]:
    predicted_churn = F.col(SCORE) >= threshold
    return classification_aggregates(
        F.when(predicted_churn, F.col("pos")), F.when(predicted_churn, F.col("neg"))
    )
