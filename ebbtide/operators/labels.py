"""Churn labels.

A customer is eligible if they ordered at or before the cutoff, and has churned if they place no
order in the following period. An order exactly at the cutoff makes a customer eligible but does
not count as activity in the period; an order exactly at the end of the period does.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import CHURN_PERIOD_DAYS
from ebbtide.functions.literals import explode_records
from ebbtide.functions.numbers import null_to_zero
from ebbtide.functions.timestamps import (
    days,
    month_number,
    month_start,
    period_number,
    timestamp,
)
from ebbtide.operators.activity import (
    activity_timeline,
    order_span_aggregates,
    period_activity,
    merge_into_spells,
)
from ebbtide.operators.cleaning import OrderHistory

CANDIDATE_PERIODS = (30, 60, 90, 120, 180)


def churn_labels(
    history: OrderHistory, period_days: int = CHURN_PERIOD_DAYS
) -> DataFrame:
    """Label every eligible customer over the last period of the history."""
    cutoff = timestamp(history.cutoff(period_days))
    return (
        history.orders.groupBy("customer_id")
        .agg(*order_span_aggregates())
        .filter(F.col("first_order") <= cutoff)
        .select(
            "customer_id",
            cutoff.alias("cutoff"),
            timestamp(history.latest).alias("t_max"),
            (F.col("last_order") <= cutoff).cast("int").alias("is_churned"),
        )
    )


def window_labels(
    orders: DataFrame, cutoffs: Sequence[datetime], period_days: int = CHURN_PERIOD_DAYS
) -> DataFrame:
    """Label every eligible customer at each of several cutoffs.

    The label depends only on the customer's latest activity spell as of the cutoff, so spells
    rather than orders are exploded per cutoff, and only after the last shuffle.
    """
    windows = [
        {"cutoff": c, "label_end": c + timedelta(days=period_days)} for c in cutoffs
    ]
    cutoff = F.col("cutoff")
    returned_at = F.col("returned_at")
    never_returned = returned_at.isNull()
    is_churned = (F.col("last_order") <= cutoff) & (
        never_returned | (returned_at > F.col("label_end"))
    )
    return (
        merge_into_spells(period_activity(orders, period_days), period_days)
        .select(
            "*",
            explode_records(windows, "cutoff timestamp_ntz, label_end timestamp_ntz"),
        )
        .filter(
            (F.col("first_order") <= cutoff) & (never_returned | (returned_at > cutoff))
        )
        .select("customer_id", "cutoff", is_churned.cast("int").alias("is_churned"))
    )


def with_outcomes(
    df: DataFrame, orders: DataFrame, period_days: int = CHURN_PERIOD_DAYS
) -> DataFrame:
    """Add ``is_churned`` based on each row's ``customer_id`` and ``cutoff``.

    The label window spans the end of the cutoff's calendar period and the start of the next, so
    the label depends only on the last order of that period and the first order of the next. This
    allows an equi-join with at most one match per row, regardless of the number of cutoffs.
    """
    order_date = F.col("order_date")
    periods_back = F.col("periods_back")
    boundary_orders = (
        orders.filter(order_date > df.agg(F.min("cutoff")).scalar())
        .withColumn("periods_back", F.explode(F.lit([0, 1])))
        .groupBy(
            "customer_id",
            (period_number(order_date, period_days) - periods_back).alias("period"),
        )
        .agg(
            F.max(F.when(periods_back == 0, order_date)).alias("last_of_period"),
            F.min(F.when(periods_back == 1, order_date)).alias("first_of_next"),
        )
    )
    cutoff = F.col("cutoff")
    is_active = (F.col("last_of_period") > cutoff) | (
        F.col("first_of_next") <= cutoff + days(period_days)
    )
    return (
        df.withColumn("period", period_number(cutoff, period_days))
        .join(boundary_orders, ["customer_id", "period"], "left")
        .select(*df.columns, F.when(is_active, 0).otherwise(1).alias("is_churned"))
    )


def monthly_churn_rate(
    history: OrderHistory, period_days: int = CHURN_PERIOD_DAYS
) -> DataFrame:
    """Count eligible and churned customers at each month start with a complete label window.

    Each activity spell makes its customer eligible over a range of month starts and churned over
    part of that range. Spells with identical ranges are aggregated before the ranges are exploded.
    """
    last_month = month_number(timestamp(history.cutoff(period_days)))
    returned_at = F.col("returned_at")
    churned_until = returned_at - days(period_days)
    ranges = (
        merge_into_spells(period_activity(history.orders, period_days), period_days)
        .groupBy(
            _ceil_month_number(F.col("first_order")).alias("eligible_from"),
            F.least(_ceil_month_number(returned_at) - 1, last_month).alias(
                "eligible_to"
            ),
            _ceil_month_number(F.col("last_order")).alias("churned_from"),
            F.least(_ceil_month_number(churned_until) - 1, last_month).alias(
                "churned_to"
            ),
        )
        .count()
        .filter(F.col("eligible_from") <= F.col("eligible_to"))
    )
    is_churned = F.col("month").between(F.col("churned_from"), F.col("churned_to"))
    return (
        ranges.withColumn(
            "month", F.explode(F.sequence("eligible_from", "eligible_to"))
        )
        .groupBy(month_start(F.col("month")).cast("timestamp_ntz").alias("cutoff"))
        .agg(
            F.sum("count").alias("eligible"),
            null_to_zero(F.sum(F.when(is_churned, F.col("count")))).alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("eligible"))
    )


def churn_period_sweep(
    history: OrderHistory, periods: Sequence[int] = CANDIDATE_PERIODS
) -> DataFrame:
    """Compute the churn rate for each candidate period and the share of gaps that exceed it.

    A gap longer than the period means a returning customer would have been labelled as churned.
    """
    customer_stats = (
        activity_timeline(history.orders)
        .groupBy("customer_id")
        .agg(
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
            (F.sum("n_orders") - 1).alias("n_gaps"),
            F.array(*[F.count_if(F.col("gap_days") > p) for p in periods]).alias(
                "longer_gaps"
            ),
        )
    )
    candidates = [
        {"slot": index, "period_days": period, "cutoff": history.cutoff(period)}
        for index, period in enumerate(periods)
    ]
    eligible = F.count_if(F.col("first_order") <= F.col("cutoff"))
    churned = F.count_if(F.col("last_order") <= F.col("cutoff"))
    longer_gaps = F.sum(F.col("longer_gaps")[F.col("slot")])
    return (
        customer_stats.select(
            "*",
            explode_records(
                candidates, "slot int, period_days int, cutoff timestamp_ntz"
            ),
        )
        .groupBy("period_days", "cutoff")
        .agg(
            eligible.alias("eligible"),
            churned.alias("churned"),
            F.try_divide(churned, eligible).alias("churn_rate"),
            F.try_divide(longer_gaps, F.sum("n_gaps")).alias("longer_gap_share"),
        )
    )


def label_summary(labelled: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute the row count, churned count and churn rate for each group of labelled rows."""
    return labelled.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.sum("is_churned").alias("churned"),
        F.avg("is_churned").alias("churn_rate"),
    )


def _ceil_month_number(ts: Column) -> Column:
    """Return the number of the first month that starts at or after ``ts``."""
    return month_number(ts - F.expr("INTERVAL '0.000001' SECOND")) + 1
