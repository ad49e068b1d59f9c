"""Inter-order gap statistics, used to choose the churn period."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import CHURN_PERIOD_DAYS, SEGMENTS
from ebbtide.functions.numbers import null_to_zero
from ebbtide.functions.timestamps import timestamp, whole_days
from ebbtide.operators.activity import activity_timeline
from ebbtide.operators.cleaning import OrderHistory
from ebbtide.operators.ordering import preceding_max, row_number, sort_groups

GAP_PERCENTS = (50, 75, 80, 85, 90)


def order_gaps(orders: DataFrame, hot: Collection[int] | None = None) -> DataFrame:
    """Number each customer's orders and compute the whole days since the previous order."""
    order_date = F.col("order_date")
    order_keys = orders.select("customer_id", "order_id", "order_date")
    numbered = sort_groups(
        order_keys, "customer_id", ["order_date", "order_id"], hot
    ).scan(order_no=row_number(), previous_order=preceding_max(order_date))
    gap = whole_days(F.col("previous_order"), order_date).alias("gap_days")
    return numbered.rows.select(
        "customer_id", "order_no", "order_id", "order_date", gap
    )


def gap_percentiles(
    history: OrderHistory,
    percentiles: Sequence[int] = GAP_PERCENTS,
    period_days: int = CHURN_PERIOD_DAYS,
) -> DataFrame:
    """Return one row with exact gap percentiles and the median recency at the cutoff.

    Both are measured in whole days, so they are pre-aggregated into a histogram. This bounds the
    percentile input size by the number of days in the history.
    """
    cutoff = history.cutoff(period_days)
    cutoff_ts = timestamp(cutoff)
    last_order = F.col("last_order")
    next_order = F.col("next_order")
    is_last_before_cutoff = (last_order < cutoff_ts) & (
        next_order.isNull() | (next_order >= cutoff_ts)
    )
    timeline = activity_timeline(
        history.orders, [cutoff] if cutoff else [], history.hot_accounts
    )
    counts = _count_gap_lengths(
        timeline,
        silence=F.when(is_last_before_cutoff, whole_days(last_order, cutoff_ts)),
    )
    return counts.agg(
        null_to_zero(F.sum("gaps")).alias("n_gaps"),
        *[
            F.percentile("days", pct / 100, F.col("gaps")).alias(f"p{pct}")
            for pct in percentiles
        ],
        F.percentile("days", 0.5, F.col("silences")).alias("median_recency"),
    )


def gap_percentiles_by_segment(
    orders: DataFrame,
    customers: DataFrame,
    percentiles: Sequence[int] = GAP_PERCENTS,
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Compute gap percentiles for ``all`` customers, each known segment and an ``other`` group.

    A histogram of gap lengths is smaller and cheaper to merge than a quantile sketch, and has no
    rank error.
    """
    segment = F.col("segment")
    segment_lookup = customers.filter(segment.isin(*segments)).select(
        "customer_id", "segment"
    )
    counts = _count_gap_lengths(
        activity_timeline(orders).join(segment_lookup, "customer_id", "left"), "segment"
    )
    groups = F.array(F.lit("all"), F.coalesce(segment, F.lit("other")))
    values = F.percentile("days", [pct / 100 for pct in percentiles], F.col("gaps"))
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), values)
    return (
        counts.withColumn("segment_group", F.explode(groups))
        .groupBy("segment_group")
        .agg(F.sum("gaps").alias("total"), percentile_map.alias("by_percent"))
        .select(
            "segment_group", F.explode("by_percent").alias("pct", "gap_days"), "total"
        )
        .select("segment_group", "pct", F.col("total").alias("n_gaps"), "gap_days")
    )


def repurchase_curve(history: OrderHistory) -> DataFrame:
    """Estimate the probability of a repurchase within ``silent_days`` whole days of an order.

    Gap percentiles only cover customers who ordered again. This Kaplan-Meier estimate also
    includes the time since each customer's last order as a right-censored observation. There is
    one row per distinct duration, so the window size is bounded by the days in the history.
    """
    censored_days = whole_days(F.col("last_order"), timestamp(history.latest))
    counts = _count_gap_lengths(
        activity_timeline(history.orders),
        silence=F.when(F.isnull("next_order"), censored_days),
    ).withColumnsRenamed(
        {"days": "silent_days", "gaps": "ended", "silences": "ongoing"}
    )
    n_at_risk = F.sum(F.col("ended") + F.col("ongoing")).over(
        Window.orderBy(F.desc("silent_days"))
    )
    survival = F.product(1 - F.col("ended") / F.col("reached")).over(
        Window.orderBy("silent_days")
    )
    return counts.withColumn("reached", n_at_risk).select(
        "silent_days",
        "reached",
        "ended",
        "ongoing",
        (1 - survival).alias("repurchase_chance"),
    )


def _count_gap_lengths(
    timeline: DataFrame, *group_cols: str, silence: Column | None = None
) -> DataFrame:
    """Count inter-order ``gaps`` and inactivity periods (``silence``) by length in ``days``.

    A timeline row's gap belongs to its first order. Any other orders in the row are from the same
    day and have a gap of 0.
    """

    def make_entry(days: Column, gaps: Column | int = 0, censored: int = 0) -> Column:
        counts = F.lit(gaps).alias("gaps"), F.lit(censored).alias("silences")
        return F.struct(days.alias("days"), *counts)

    entries = [
        make_entry(F.col("gap_days"), gaps=1),
        make_entry(F.lit(0), gaps=F.col("n_orders") - 1),
    ]
    if silence is not None:
        entries.append(make_entry(silence, censored=1))
    return (
        timeline.select(*group_cols, F.inline(F.array(*entries)))
        .filter(F.isnotnull("days") & (F.col("gaps") + F.col("silences") > 0))
        .groupBy(*group_cols, "days")
        .agg(F.sum("gaps").alias("gaps"), F.sum("silences").alias("silences"))
    )
