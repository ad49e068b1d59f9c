"""Customer and churn aggregations by category, product, cohort and day."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import SEGMENTS, TRAILING_WINDOWS
from ebbtide.functions.literals import explode_records
from ebbtide.functions.timestamps import month_number, timestamp
from ebbtide.operators.joins import join_dimension
from ebbtide.operators.metrics import LABEL, SCORE, ranking_metrics
from ebbtide.operators.ordering import row_number, sort_into_slices

# Maps each report dimension to its column in the customers table.
DIMENSIONS = {
    "segment": "segment",
    "channel": "marketing_channel",
    "country": "country",
}

# Categories that reports show first, in this order.
DISPLAY_ORDER = {
    "segment": SEGMENTS,
    "channel": ("organic", "email", "social", "paid_search"),
}

PRODUCT_DIMENSIONS = ("product_type", "margin_group")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def category_counts(
    customers: DataFrame, display_order: Mapping[str, Sequence[str]] = DISPLAY_ORDER
) -> DataFrame:
    """Count customers per category, ranking categories by ``display_order``, then code point."""
    sort_key = F.lit(None).cast("long")
    for dimension, categories in display_order.items():
        position = F.nullifzero(
            F.array_position(F.lit(list(categories)), F.col("category"))
        )
        sort_key = F.when(F.col("dimension") == dimension, position).otherwise(sort_key)
    counts = (
        _unpivot_categories(customers, [])
        .groupBy("dimension", "category")
        .agg(F.count("*").alias("customers"))
    )
    sorted_counts = sort_into_slices(
        counts, ["dimension"], [sort_key.asc_nulls_last(), "category"]
    )
    ranked = sorted_counts.scan(display_rank=row_number()).rows
    return ranked.withColumn("display_rank", F.col("display_rank").cast("int"))


def category_summary(
    scored: DataFrame, customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute actual and predicted churn rates per category for scored customers with a profile."""
    return (
        _scores_by_category(scored, customers, by)
        .groupBy(*by, "dimension", "category")
        .agg(
            F.count("*").alias("customers"),
            F.avg(LABEL).alias("actual_churn_rate"),
            F.avg(SCORE).alias("predicted_churn_rate"),
        )
    )


def category_ranking_metrics(
    scored: DataFrame, customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC-AUC and average precision per category for scored customers with a profile."""
    category_scores = _scores_by_category(scored, customers, by)
    return ranking_metrics(category_scores, [*by, "dimension", "category"])


def churn_by_product_group(
    orders: DataFrame, products: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Compute post-cutoff churn among pre-cutoff buyers of each product type and margin group."""
    cutoff_ts = timestamp(cutoff)
    order_date = F.col("order_date")
    purchases = (
        orders.filter(order_date < cutoff_ts)
        .select("customer_id", "product_id")
        .dropna()
    )
    buyers = (
        join_dimension(
            purchases, products.select("product_id", *PRODUCT_DIMENSIONS), "product_id"
        )
        .unpivot("customer_id", list(PRODUCT_DIMENSIONS), "dimension", "category")
        .dropna()
        .distinct()
    )
    retained = orders.filter(order_date > cutoff_ts).select(
        "customer_id", F.lit(True).alias("returned")
    )
    return (
        buyers.join(retained.distinct(), "customer_id", "left")
        .groupBy("dimension", "category")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(F.col("returned").isNull()).alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("buyers"))
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each monthly registration cohort ordering in month 0, 1, 2 and so on."""
    cohort_month = F.trunc(F.col("registration_date").cast("date"), "month").alias(
        "cohort_month"
    )
    cohorts = customers.select("customer_id", cohort_month)
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_counts = (
        orders.select("customer_id", month_number(F.col("order_date")).alias("month"))
        .distinct()
        .join(cohorts, "customer_id")
        .withColumn(
            "months_since", F.col("month") - month_number(F.col("cohort_month"))
        )
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"))
    )
    active_share = (F.col("active_customers") / F.col("cohort_size")).alias(
        "active_share"
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers", active_share
    )


def active_customers(
    orders: DataFrame, windows: Sequence[int] = TRAILING_WINDOWS
) -> DataFrame:
    """Compute rolling order counts and approximate distinct customers for each day with orders.

    Only one HyperLogLog sketch per day and task is shuffled. Daily sketches are merged into
    trailing blocks sized to the GCD of the window lengths, so each window unions only a few blocks.
    """
    block_days = math.gcd(*windows)
    merge_aggregates = [
        F.sum("n_orders").alias("n_orders"),
        F.hll_union_agg("sketch").alias("sketch"),
        F.bool_or(F.col("has_orders") & (F.col("days_later") == 0)).alias("has_orders"),
    ]
    shifted_day = F.date_add("order_day", "days_later").alias("order_day")
    daily = orders.groupBy(F.col("order_date").cast("date").alias("order_day")).agg(
        F.count("*").alias("n_orders"),
        F.hll_sketch_agg("customer_id", _SKETCH_LOG_SIZE).alias("sketch"),
        F.lit(True).alias("has_orders"),
    )
    blocks = (
        daily.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(block_days - 1)))
        )
        .groupBy(shifted_day)
        .agg(*merge_aggregates)
    )
    offsets = [
        {"window_days": n, "days_later": d}
        for n in windows
        for d in range(0, n, block_days)
    ]
    estimate = F.hll_sketch_estimate("sketch").alias("active_customers")
    return (
        blocks.select("*", explode_records(offsets, "window_days int, days_later int"))
        .groupBy(shifted_day, "window_days")
        .agg(*merge_aggregates)
        .filter("has_orders")
        .select("order_day", "window_days", "n_orders", estimate)
    )


def _scores_by_category(
    scored: DataFrame, customers: DataFrame, by: Sequence[str]
) -> DataFrame:
    enriched = scored.join(
        customers.select("customer_id", *DIMENSIONS.values()), "customer_id"
    )
    return _unpivot_categories(enriched, [*by, LABEL, SCORE])


def _unpivot_categories(df: DataFrame, id_columns: list[str]) -> DataFrame:
    value_columns = [
        F.col(column).alias(dimension) for dimension, column in DIMENSIONS.items()
    ]
    return df.unpivot(id_columns, value_columns, "dimension", "category").dropna(
        subset="category"
    )
