"""Validation of the raw star schema. Failures are counted, never raised."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import CHANNELS, COUNTRIES, SEGMENTS
from ebbtide.functions.numbers import null_to_zero
from ebbtide.functions.timestamps import timestamp
from ebbtide.operators.joins import join_dimension


def integrity_checks(
    orders: DataFrame, customers: DataFrame, products: DataFrame, data_end: datetime
) -> DataFrame:
    """Return checked and failed row counts per check. Orders after ``data_end`` are invalid."""
    reports = [
        _order_id_checks(orders),
        _order_product_checks(orders, products),
        _order_row_checks(orders, customers, data_end),
        _count_failures(
            customers,
            {
                "unknown_segment": _is_null_or_not_in("segment", SEGMENTS),
                "unknown_channel": _is_null_or_not_in("marketing_channel", CHANNELS),
                "unknown_country": _is_null_or_not_in("country", COUNTRIES),
            },
        ),
        _count_failures(products, {"bad_base_price": F.col("base_price") <= 0}),
    ]
    return reduce(DataFrame.unionByName, reports)


def _order_id_checks(orders: DataFrame) -> DataFrame:
    n_duplicates = F.count("*") - F.count_distinct("order_id")
    return _build_check_report(
        orders, F.count("*"), {"repeated_order_id": n_duplicates}
    )


def _order_product_checks(orders: DataFrame, products: DataFrame) -> DataFrame:
    known_products = products.select("product_id", F.lit(True).alias("known"))
    product_counts = (
        orders.groupBy("product_id").count().join(known_products, "product_id", "left")
    )
    is_missing = F.col("product_id").isNull()
    n_rows = F.col("count")
    failure_counts = {
        "unknown_product": F.sum(F.when(~is_missing & F.col("known").isNull(), n_rows)),
        "missing_product": F.sum(F.when(is_missing, n_rows)),
    }
    return _build_check_report(product_counts, F.sum(n_rows), failure_counts)


def _order_row_checks(
    orders: DataFrame, customers: DataFrame, data_end: datetime
) -> DataFrame:
    violations = {
        "future_order": F.col("order_date") > timestamp(data_end),
        "bad_quantity": F.col("quantity") <= 0,
        "bad_price": F.col("price") <= 0,
        "bad_total_value": F.col("total_value") <= 0,
        "bad_flag": _is_null_or_not_in("holiday_flag", (0, 1))
        | _is_null_or_not_in("seasonal_flag", (0, 1)),
    }
    flagged = orders.withColumns(violations).select(
        "customer_id", "order_date", *violations
    )
    known_customers = customers.select(
        "customer_id", "registration_date", F.lit(True).alias("known")
    )
    return _count_failures(
        join_dimension(flagged, known_customers, "customer_id"),
        {
            "unknown_customer": F.col("customer_id").isNotNull()
            & F.col("known").isNull(),
            "before_registration": F.col("order_date") < F.col("registration_date"),
            **{name: F.col(name) for name in violations},
        },
    )


def _is_null_or_not_in(column: str, allowed: Sequence[object]) -> Column:
    return F.col(column).isNull() | ~F.col(column).isin(*allowed)


def _count_failures(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    failure_counts = {
        name: F.count_if(condition) for name, condition in violations.items()
    }
    return _build_check_report(df, F.count("*"), failure_counts)


def _build_check_report(
    df: DataFrame, n_checked: Column, failure_counts: Mapping[str, Column]
) -> DataFrame:
    counts = [null_to_zero(count).alias(name) for name, count in failure_counts.items()]
    return (
        df.agg(null_to_zero(n_checked).alias("rows_checked"), *counts)
        .unpivot("rows_checked", list(failure_counts), "check_name", "rows_failed")
        .select("check_name", "rows_checked", "rows_failed")
    )
