"""Time-ordered customer histories, with skewed accounts pre-aggregated to fit in one task.

One account can hold a third of all orders, so window functions never run over its raw orders. They
are first aggregated per day or per churn period, which allows a map-side combine and leaves the
account with no more rows than the history has days. No required detail is lost: same-day orders are
zero whole days apart, and a gap longer than a period cannot fall within one period.

An *activity* row summarizes one or more consecutive orders of a customer. It has their
``first_order``, ``last_order`` and ``n_orders`` and, where amounts are needed, also ``n_amounts``,
``max_amount`` and their ``spend`` in exact units.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ebbtide.config import CHURN_PERIOD_DAYS
from ebbtide.functions.numbers import to_units
from ebbtide.functions.timestamps import (
    days,
    period_number,
    segment_number,
    timestamp,
    whole_days,
)
from ebbtide.operators.cleaning import OrderHistory
from ebbtide.operators.skew import MAX_ACCOUNT_ORDERS, hot_keys
from ebbtide.sources.buckets import by_customer, is_bucketed

# The memory budget per task, and the approximate sizes of one copy of an order and of one
# customer's totals at one cutoff.
_TASK_BYTES = 512 << 20
_ORDER_BYTES = 100
_TOTALS_BYTES = 1100

# Each sort and aggregation in a task reserves whole pages and doubles its index as it grows, so row
# data may use only this fraction of the task's memory.
_ROW_SHARE = 0.5

# During segment aggregation, an order can be held in a sort, a partial and a final aggregate.
_SEGMENT_COPIES = 3


def order_span_aggregates() -> list[Column]:
    """Return the ``first_order`` and ``last_order`` aggregate expressions."""
    return [
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    ]


def hot_accounts(
    orders: DataFrame, known_ids: Collection[int] | None
) -> Collection[int]:
    """Return ``known_ids`` if given, or scan for customers with too many orders for one task."""
    return (
        hot_keys(orders, "customer_id", MAX_ACCOUNT_ORDERS)
        if known_ids is None
        else known_ids
    )


def estimate_partition_count(spark: SparkSession, n_bytes: int) -> int | None:
    """Estimate partitions for ``n_bytes`` as a multiple of the cores; ``None`` if one is enough."""
    min_partitions = math.ceil(n_bytes / (_TASK_BYTES * _ROW_SHARE))
    if min_partitions <= 1:
        return None
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_partitions / cores) * cores


def customer_tasks(orders: DataFrame, n_cutoffs: int, copies: int) -> int | None:
    """Estimate the tasks needed for ``copies`` of each order and each customer's totals per cutoff.

    Spark sizes tasks by shuffle bytes, but narrow order rows grow about sixtyfold once they are
    replicated per cutoff, so the size is estimated from a scan of the customer ids instead.
    Returns ``None`` if the orders fit in one task or need no shuffle.
    """
    if is_bucketed(orders):
        return None
    n_orders, n_customers = orders.agg(
        F.count("*"), F.approx_count_distinct("customer_id")
    ).first()
    n_bytes = n_orders * copies * _ORDER_BYTES + n_customers * n_cutoffs * _TOTALS_BYTES
    return estimate_partition_count(orders.sparkSession, n_bytes)


def activity_timeline(
    orders: DataFrame,
    edges: Sequence[datetime] = (),
    hot: Collection[int] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return activity partitioned by customer: one row per order, or per day for hot accounts.

    Days are split further at ``edges``. ``gap_days`` runs from the previous order to the row's
    first order, and ``next_order`` follows its last. Non-hot orders are shuffled at most once,
    with only the required columns. If ``hot`` is not given, a scan finds the hot accounts first.
    """
    is_hot = F.col("customer_id").isin(list(hot_accounts(orders, hot)))
    day_keys = [
        F.col("order_date").cast("date"),
        segment_number("order_date", edges).alias("segment"),
    ]
    hot_days = (
        orders.filter(is_hot)
        .groupBy("customer_id", *day_keys)
        .agg(F.struct(*activity_aggregates()).alias("day"))
        .select("customer_id", F.col("day.first_order").alias("order_date"), "day")
    )
    activity = {
        name: F.coalesce(f"day.{name}", col)
        for name, col in single_order_columns().items()
    }
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    previous_order = F.lag("last_order").over(customer_window)
    return (
        orders.filter(~is_hot)
        .select("customer_id", "order_date", "total_value")
        .unionByName(hot_days, allowMissingColumns=True)
        .transform(by_customer, tasks)
        .withColumns(activity)
        .select(
            "customer_id",
            *activity,
            whole_days(previous_order, F.col("order_date")).alias("gap_days"),
            F.lead("order_date").over(customer_window).alias("next_order"),
        )
    )


def segment_activity(
    orders: DataFrame,
    edges: Sequence[datetime],
    hot: Collection[int] | None = None,
    n_cutoffs: int = 1,
) -> DataFrame:
    """Aggregate activity per customer and time segment between consecutive ``edges``.

    ``gap_sum`` and ``gap_squares`` cover the gaps that end in the segment. If they are unused,
    Spark also prunes the sort they require. The result is partitioned by customer, and each
    partition is sized to leave memory for its customers' totals at ``n_cutoffs`` cutoffs.
    """
    gap = F.col("gap_days")
    return (
        activity_timeline(
            orders, edges, hot, customer_tasks(orders, n_cutoffs, _SEGMENT_COPIES)
        )
        .groupBy("customer_id", segment_number("first_order", edges).alias("segment"))
        .agg(
            F.min("first_order").alias("first_order"),
            *[F.max(name).alias(name) for name in ("last_order", "max_amount")],
            *[F.sum(name).alias(name) for name in ("n_orders", "n_amounts", "spend")],
            F.sum(gap).alias("gap_sum"),
            F.sum(gap * gap).alias("gap_squares"),
        )
    )


def single_order_activity(orders: DataFrame) -> DataFrame:
    """Project orders to the :func:`segment_activity` format without a shuffle; gaps are null."""
    null_gaps = dict.fromkeys(["gap_sum", "gap_squares"], F.lit(None).cast("long"))
    columns = single_order_columns() | null_gaps
    return orders.withColumns(columns).select("customer_id", *columns)


def period_activity(
    orders: DataFrame, period_days: int = CHURN_PERIOD_DAYS
) -> DataFrame:
    """Return the first order, last order and order count per customer and calendar period."""
    period = period_number(F.col("order_date"), period_days).alias("period")
    return orders.groupBy("customer_id", period).agg(
        *order_span_aggregates(), F.count("*").alias("n_orders")
    )


def merge_activity(periods: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate :func:`period_activity` rows by ``group_cols``."""
    return periods.groupBy(*group_cols).agg(
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.sum("n_orders").alias("n_orders"),
    )


def merge_into_spells(
    periods: DataFrame, period_days: int = CHURN_PERIOD_DAYS
) -> DataFrame:
    """Sessionize :func:`period_activity` into spells, split at gaps longer than ``period_days``.

    ``returned_at`` is the first order of the customer's next spell, if there is one.
    """
    previous_order = F.lag("last_order").over(_customer_time_window())
    is_new_spell = F.col("first_order") > previous_order + days(period_days)
    running_window = _customer_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spell_no = (F.count_if("breaks").over(running_window) + 1).cast("int")
    numbered = periods.withColumn("breaks", is_new_spell).withColumn(
        "spell_no", spell_no
    )
    spells = merge_activity(numbered, "customer_id", "spell_no")
    return spells.withColumn(
        "returned_at", F.lead("first_order").over(_customer_time_window())
    )


def activity_spells(
    history: OrderHistory, period_days: int = CHURN_PERIOD_DAYS
) -> DataFrame:
    """Return each customer's spells with an outcome of ``returned``, ``churned`` or ``active``."""
    outcome = (
        F.when(F.col("returned_at").isNotNull(), "returned")
        .when(F.col("last_order") <= timestamp(history.cutoff(period_days)), "churned")
        .otherwise("active")
    )
    spells = merge_into_spells(
        period_activity(history.orders, period_days), period_days
    )
    return spells.withColumn("outcome", outcome).drop("returned_at")


def activity_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize orders as an activity row."""
    return [
        *order_span_aggregates(),
        F.count("*").alias("n_orders"),
        F.count("total_value").alias("n_amounts"),
        F.sum(to_units(F.col("total_value"))).alias("spend"),
        F.max("total_value").alias("max_amount"),
    ]


def single_order_columns() -> dict[str, Column]:
    """Return the equivalent of :func:`activity_aggregates` for a single order."""
    order_date = F.col("order_date")
    amount = F.col("total_value")
    return {
        "first_order": order_date,
        "last_order": order_date,
        "n_orders": F.lit(1),
        "n_amounts": amount.isNotNull().cast("int"),
        "spend": to_units(amount),
        "max_amount": amount,
    }


def _customer_time_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("first_order")
