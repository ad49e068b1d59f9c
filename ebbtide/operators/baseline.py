"""A rule-based churn baseline that needs no training and that a model must at least match.

It predicts churn for a customer who has been inactive for longer than the churn period or has not
ordered in the last 60 days. Its score is recency divided by the maximum recency among the scored
customers, with a floor of 0.70 for those without an order in the last 60 days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import CHURN_PERIOD_DAYS
from ebbtide.operators.features import orders_in_window, recency
from ebbtide.operators.metrics import (
    METRICS,
    SCORE,
    accumulate_small_groups,
    class_counts,
    classification_aggregates,
    ranking_aggregates,
)
from ebbtide.operators.totals import totals_at_cutoffs, with_totals
from ebbtide.storage import materialize

INACTIVE_DAYS = 60
INACTIVE_SCORE = 0.70
RECENT_ORDERS = f"orders_last_{INACTIVE_DAYS}d"


def rule_inputs(
    orders: DataFrame, cutoffs: Sequence[datetime | None], label_days: int | None = None
) -> DataFrame:
    """Compute only the rule's two input features, per cutoff and customer with order history."""
    totals = totals_at_cutoffs(
        orders,
        cutoffs,
        [INACTIVE_DAYS],
        trend_months=0,
        gaps=False,
        label_days=label_days,
    )
    label_cols = [] if label_days is None else ["is_churned"]
    return _select_inputs(totals, ["cutoff", "customer_id", *label_cols])


def with_rule_inputs(df: DataFrame, orders: DataFrame, label_days: int) -> DataFrame:
    """Add ``is_churned`` and the rule's features as of each row's ``cutoff``.

    ``recency`` is null for customers with no order history, so the rule cannot score them.
    """
    totals = with_totals(df, orders, [INACTIVE_DAYS], label_days)
    return _select_inputs(totals, [*df.columns, "is_churned"])


def rule_scores(features: DataFrame, period_days: int = CHURN_PERIOD_DAYS) -> DataFrame:
    """Add ``rule_prediction`` and ``rule_score`` to the features of one cutoff."""
    features, inactive = materialize(features), _is_inactive(features)
    max_recency = features.agg(F.max("recency")).scalar()
    return features.withColumns(
        {
            "rule_prediction": _predicts_churn(inactive, period_days).cast("int"),
            "rule_score": _score(inactive, max_recency),
        }
    )


def baseline_metrics(
    labelled: DataFrame,
    group_cols: Sequence[str] = (),
    period_days: int = CHURN_PERIOD_DAYS,
) -> DataFrame:
    """Compute the rule's metrics per group of labelled features, in the format of ``evaluate``.

    Customers are first counted by recency. This leaves each group with at most two rows per day of
    history, which is small enough for ordinary window functions.
    """
    inactive = F.col("quiet")
    flagged = _predicts_churn(F.col("quiet"), period_days)
    counts = (
        labelled.groupBy(*group_cols, "recency", _is_inactive(labelled).alias("quiet"))
        .agg(*class_counts())
        .withColumn(
            SCORE,
            _score(inactive, F.max("recency").over(Window.partitionBy(*group_cols))),
        )
        .groupBy(*group_cols, SCORE)
        .agg(
            *[F.sum(n).alias(n) for n in ("pos", "neg")],
            *[
                F.sum(F.when(flagged, F.col(n))).alias(f"flagged_{n}")
                for n in ("pos", "neg")
            ],
        )
    )
    classification_aggs = classification_aggregates(
        F.col("flagged_pos"), F.col("flagged_neg")
    )
    return (
        accumulate_small_groups(counts, group_cols)
        .groupBy(*group_cols)
        .agg(*ranking_aggregates(), *classification_aggs)
        .select(*group_cols, "n_samples", "churn_rate", *METRICS)
    )


def _select_inputs(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.select(
        *keys,
        recency().alias("recency"),
        orders_in_window(INACTIVE_DAYS).alias(RECENT_ORDERS),
    )


def _is_inactive(features: DataFrame) -> Column:
    """Return whether there was no order in the last 60 days; false if that column is missing."""
    return (
        F.col(RECENT_ORDERS) == 0 if RECENT_ORDERS in features.columns else F.lit(False)
    )


def _predicts_churn(inactive: Column, period_days: int) -> Column:
    return (F.col("recency") > period_days) | inactive


def _score(inactive: Column, max_recency: Column) -> Column:
    relative_recency = F.col("recency") / F.greatest(max_recency, F.lit(1))
    return F.greatest(relative_recency, F.when(inactive, INACTIVE_SCORE))
