"""Cleaning of raw orders and customers, with audit metrics for the changes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ebbtide.config import (
    CAP_MULTIPLE,
    CAP_PERCENTILE,
    CHURN_PERIOD_DAYS,
    MIN_PRICE,
    MIN_QUANTITY,
)
from ebbtide.functions.numbers import clip_lower, clip_upper, nan_to_null, null_to_zero
from ebbtide.operators.quantiles import (
    MAX_COARSE_BINS,
    bin_summary,
    coarse_bin,
    exact_percentile,
)
from ebbtide.operators.skew import (
    MAX_ACCOUNT_ORDERS,
    MAX_OVERSIZED_KEYS,
    MIN_SAMPLED_ROWS,
    hot_keys_from_sample,
    is_sampled,
    piece_count,
)
from ebbtide.storage import materialize

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "table_name string, rows_in bigint, missing_customer_id bigint, missing_date bigint, "
    "rows_dropped bigint, rows_kept bigint"
)


@dataclass(frozen=True)
class OrderHistory:
    """Valid orders and their date range; both bounds are ``None`` if there are no orders.

    Knowing the range lets cutoffs be planned as literals and pushed down to the file scans.
    ``hot_accounts`` are the customers with too many orders for one task, if skew detection ran.
    ``cap`` is the upper bound applied to order values. Orders with multiple storage layouts are
    also exposed as ``parts``, which have disjoint customers.
    """

    orders: DataFrame
    earliest: datetime | None
    latest: datetime | None
    hot_accounts: Collection[int] | None = None
    cap: float | None = None
    parts: Sequence[OrderHistory] = ()

    def cutoff(self, days_back: int = CHURN_PERIOD_DAYS) -> datetime | None:
        """Return the timestamp ``days_back`` days before the latest order."""
        return self.latest and self.latest - timedelta(days=days_back)

    def per_customer(self, transform: Callable[[OrderHistory], DataFrame]) -> DataFrame:
        """Apply a per-customer transform to each part in its own layout and union the results."""
        return reduce(DataFrame.unionByName, map(transform, self.parts or [self]))


def is_valid_order() -> Column:
    """Return a predicate for orders with a non-null customer ID and order date."""
    return F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()


def filter_valid_orders(raw_df: DataFrame) -> DataFrame:
    """Apply the stateless, row-level cleaning rules, which also work on streams.

    Drops invalid rows, converts NaN to null, and clips quantity and price to their minimums.
    Does not deduplicate.
    """
    return raw_df.filter(is_valid_order()).withColumns(
        {
            "quantity": clip_lower(F.col("quantity"), MIN_QUANTITY),
            "price": clip_lower(nan_to_null(F.col("price")), MIN_PRICE),
            "total_value": nan_to_null(F.col("total_value")),
        }
    )


def uncapped_history(raw_df: DataFrame) -> OrderHistory:
    """Return the valid orders without capping values, for computations that only use dates."""
    orders = filter_valid_orders(raw_df)
    return OrderHistory(
        orders, *orders.agg(F.min("order_date"), F.max("order_date")).first()
    )


def clean_history(raw_df: DataFrame) -> OrderHistory:
    """Return the valid orders with ``total_value`` capped at twice its exact 99th percentile.

    A single scan counts the dropped rows, finds the date range and hot accounts, and starts the
    percentile search.
    """
    is_valid = is_valid_order()
    value = nan_to_null(F.col("total_value"))
    n_splits = piece_count(raw_df)
    # Count every row in its value bin, and duplicate sampled rows to also count them per account.
    for_account = F.explode(F.sequence(F.lit(0), F.col("sampled").cast("int")))
    account = F.when(F.col("for_account") == 1, F.col("customer_id"))
    value_bin = F.when(is_valid & account.isNull(), coarse_bin(value))
    profile = (
        raw_df.withColumn("sampled", is_valid & is_sampled())
        .withColumn("for_account", for_account)
        .groupBy(is_valid.alias("usable"), account.alias("account"), value_bin)
        .agg(
            *bin_summary(value),
            F.count("*").alias("rows"),
            F.count_if("sampled").alias("sampled"),
            F.min("order_date").alias("earliest"),
            F.max("order_date").alias("latest"),
        )
        .filter(F.isnull("account") | (F.col("rows") >= MIN_SAMPLED_ROWS))
        .orderBy(F.isnotnull("account"), F.desc("rows"))
        .take(MAX_COARSE_BINS + n_splits + MAX_OVERSIZED_KEYS)
    )
    valid_bins = [group for group in profile if group.usable and group.account is None]
    account_counts = {
        group.account: group.rows for group in profile if group.account is not None
    }
    n_sampled = sum(group.sampled for group in valid_bins)
    n_dropped = sum(group.rows for group in profile if not group.usable)
    log.info(
        "orders: %d rows kept, %d dropped",
        sum(group.rows for group in valid_bins),
        n_dropped,
    )

    percentile = exact_percentile(
        raw_df.filter(is_valid), F.col("total_value"), CAP_PERCENTILE, valid_bins
    )
    cap = percentile and CAP_MULTIPLE * percentile
    return OrderHistory(
        cap_order_values(filter_valid_orders(raw_df), cap),
        min((group.earliest for group in valid_bins), default=None),
        max((group.latest for group in valid_bins), default=None),
        sorted(
            hot_keys_from_sample(
                account_counts, n_sampled, n_splits, MAX_ACCOUNT_ORDERS
            )
        ),
        cap,
    )


def cap_order_values(orders: DataFrame, cap: float | None) -> DataFrame:
    """Clip ``total_value`` to ``cap``, or return the orders unchanged if ``cap`` is ``None``."""
    if cap is None:
        return orders
    return orders.withColumn("total_value", clip_upper(F.col("total_value"), cap))


def value_cap_report(raw_df: DataFrame, rank_error: float | None = None) -> DataFrame:
    """Return one row with the order value cap, the number of capped orders and the total excess.

    If ``rank_error`` is set, the percentile is approximated with a single-pass sketch whose rank
    error is at most that fraction of the rows.
    """
    value = F.col("total_value")
    valid_df = raw_df.filter(is_valid_order() & value.isNotNull() & ~F.isnan(value))
    if rank_error is None:
        percentile = exact_percentile(valid_df, value, CAP_PERCENTILE)
    else:
        estimate = F.percentile_approx(value, CAP_PERCENTILE, round(2 / rank_error))
        percentile = valid_df.agg(estimate).first()[0]
    p99 = F.lit(percentile).cast("double")
    cap = p99 * CAP_MULTIPLE
    return valid_df.agg(
        F.count("*").alias("n_values"),
        p99.alias("p99"),
        cap.alias("cap"),
        F.count_if(value > cap).alias("n_capped"),
        null_to_zero(F.sum(F.when(value > cap, value - cap))).alias("excess"),
    )


def registered_customers(raw_df: DataFrame) -> DataFrame:
    """Filter to customers with a non-null registration date."""
    return raw_df.filter(F.col("registration_date").isNotNull())


def clean_customers(
    raw_df: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Write :func:`registered_customers` with ``store`` in a single scan and return the result.

    Dropped rows are counted during the write and logged. A null ID raises ``ValueError``.
    """
    audit = WriteAudit(raw_df, "customers", "registration_date")
    stored_df = store(registered_customers(audit.rows))
    counts = audit.counts()
    require_customer_ids(counts)
    log.info("customers: %(rows_kept)d rows kept, %(rows_dropped)d dropped", counts)
    return stored_df


def require_customer_ids(counts: dict) -> None:
    """Raise ``ValueError`` if the audit of a customer table found null IDs."""
    if n_missing := counts["missing_customer_id"]:
        raise ValueError(f"{n_missing} customer rows have no customer_id")


def cleaning_audit(raw_df: DataFrame, table_name: str, date_column: str) -> DataFrame:
    """Return one row with a table's kept and dropped row counts, and a count per drop reason."""
    return raw_df.agg(*_audit_columns(table_name, date_column))


class WriteAudit:
    """Observes the :func:`cleaning_audit` metrics while ``rows`` are cleaned and written."""

    def __init__(self, raw_df: DataFrame, table_name: str, date_column: str):
        self._by_scan = cleaning_audit(raw_df, table_name, date_column)
        self._seen = Observation()
        self.rows = raw_df.observe(self._seen, *_audit_columns(table_name, date_column))

    def counts(self, rows_stored: int | None = None) -> dict:
        """Return the audit counts by name. Call only after an action has read all of ``rows``.

        A shuffle map task is double-counted if it reruns after executor loss. Falls back to a
        rescan if the kept count differs from ``rows_stored`` or Spark optimized the metrics away.
        """
        observed = self._seen.get if self._seen._jo.getRow().size() else None
        if observed is None or rows_stored not in (None, observed["rows_kept"]):
            return self._by_scan.first().asDict()
        return observed


def _audit_columns(table_name: str, date_column: str) -> list[Column]:
    missing_id = F.col("customer_id").isNull()
    missing_date = F.col(date_column).isNull()
    return [
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("rows_in"),
        F.count_if(missing_id).alias("missing_customer_id"),
        F.count_if(missing_date).alias("missing_date"),
        F.count_if(missing_id | missing_date).alias("rows_dropped"),
        F.count_if(~(missing_id | missing_date)).alias("rows_kept"),
    ]
