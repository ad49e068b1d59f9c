"""Deduplication and aggregation rules that produce one row per key.

Each rule is associative and commutative, so stored tables can be updated incrementally. All use
partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHLY_KEY = ("customer_id", "month_start")


def newest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order`` values.

    Null sorts lowest and NaN highest. Ties are broken by the greatest values in the remaining
    columns, in schema order, so the result does not depend on arrival order.
    """
    other_cols = [name for name in rows.columns if name not in (*key, *order)]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *other_cols)).alias("winner")
    )
    return latest.select(*key, "winner.*").select(*rows.columns)


def latest_profiles(customers: DataFrame) -> DataFrame:
    """Return the latest profile for each customer."""
    return newest(customers, ["customer_id"], ["last_profile_update"])


def as_monthly_totals(orders: DataFrame) -> DataFrame:
    """Convert each order to a partial aggregate keyed by customer and month."""
    return orders.select(
        "customer_id",
        F.trunc(F.col("order_date").cast("date"), "month").alias("month_start"),
        F.lit(1).cast("long").alias("n_orders"),
        F.col("order_date").alias("last_order"),
        F.zeroifnull("total_value").alias("spend"),
    )


def add_up_months(totals: DataFrame) -> DataFrame:
    """Merge per-order or previously aggregated totals by customer and month."""
    return totals.groupBy(*MONTHLY_KEY).agg(
        F.sum("n_orders").alias("n_orders"),
        F.max("last_order").alias("last_order"),
        F.sum("spend").alias("spend"),
    )
