"""Tables maintained by upserts and streaming jobs, built here by replaying historical data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.timestamps import timestamp
from ebbtide.jobs import upserts
from ebbtide.operators.profiles import profile_periods
from ebbtide.plans import shop_sql as sql
from ebbtide.sources.incremental import MergedTable
from ebbtide.sources.schemas import (
    CUSTOMERS,
    DELIVERED_ORDERS,
    PROFILE_UPDATES,
    SCORE_LOG,
)
from ebbtide.sources.tables import read_table
from ebbtide.storage import scratch_folder
from ebbtide.streaming.aggregates import CustomerState, TrailingWindows
from ebbtide.streaming.alerts import InactivityAlerts
from ebbtide.streaming.files import replay_table
from ebbtide.streaming.ingest import OrderIngest

DELIVERY_COUNT = 3


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders in batches, keeping only the latest version of each order.

    Corrections overwrite earlier versions, and duplicate or stale rows have no effect.
    """
    table = upserts.current_orders(spark, scratch_folder(spark, "orders"))
    for batch in _split_into_batches(
        read_table(spark, data_dir, DELIVERED_ORDERS), "loaded_at"
    ):
        table.merge(batch)
    return table.read()


CURRENT_ORDERS_SQL = f"""
    FROM shop_orders QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_at DESC, {", ".join(f"{name} DESC" for name in DELIVERED_ORDERS.columns)}
    ) = 1
"""


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profile updates in batches into the clean customer dimension.

    The latest update is kept regardless of arrival order. Updates with a null customer ID or
    registration date are rejected and logged.
    """
    table = upserts.current_customers(spark, scratch_folder(spark, "customers"))
    return _merge_profiles(table, data_dir)


CURRENT_CUSTOMERS_SQL = """
    FROM (FROM shop_customers UNION ALL BY NAME FROM profile_updates)
    WHERE customer_id IS NOT NULL AND registration_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY last_profile_update DESC, update_id DESC
    ) = 1
"""


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge profile updates in batches, and return the SCD Type 2 history of each profile.

    Late-arriving updates are ordered by update time, and no-op updates create no new version.
    """
    table = upserts.profile_versions(spark, scratch_folder(spark, "profiles"))
    return profile_periods(_merge_profiles(table, data_dir))


PROFILE_PERIODS_SQL = """
    WITH versions AS (
        SELECT *, row(registration_date, country, segment, marketing_channel) AS profile
        FROM (FROM shop_customers UNION ALL BY NAME FROM profile_updates)
        WHERE customer_id IS NOT NULL AND registration_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, last_profile_update ORDER BY update_id DESC
        ) = 1
    ), starts AS (
        FROM versions QUALIFY profile IS DISTINCT FROM lag(profile) OVER (
            PARTITION BY customer_id ORDER BY last_profile_update NULLS FIRST
        )
    )
    SELECT customer_id, (row_number() OVER in_order)::INT AS version_no,
        last_profile_update AS valid_from, lead(last_profile_update) OVER in_order AS valid_to,
        registration_date, country, segment, marketing_channel
    FROM starts
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY last_profile_update NULLS FIRST)
"""


def current_risk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score log in batches, keeping the latest risk score per customer and model.

    If a newer run omits or fails to score a customer, the previous score is retained.
    """
    table = upserts.current_risk(spark, scratch_folder(spark, "risk"))
    for batch in _split_into_batches(read_table(spark, data_dir, SCORE_LOG), "cutoff"):
        upserts.merge_scores(table, batch)
    return table.read()


CURRENT_RISK_SQL = f"""
    SELECT model_name, customer_id, cutoff, churn_probability, {sql.RISK_BUCKET} AS risk_bucket
    FROM ({sql.SCORES}) QUALIFY cutoff = max(cutoff) OVER (PARTITION BY model_name, customer_id)
"""


def incremental_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate orders into monthly totals per customer.

    Each batch reads only the rows loaded since the previous one. Late-arriving orders count
    towards the month in which they were placed.
    """
    table = upserts.monthly_totals(spark, scratch_folder(spark, "totals"))
    orders = read_table(spark, data_dir, DELIVERED_ORDERS)
    for upper_bound in _get_batch_upper_bounds(orders, "loaded_at"):
        upserts.update_monthly_totals(table, orders, upper_bound)
    return table.read()


MONTHLY_TOTALS_SQL = f"""
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS n_orders,
        max(order_date) AS last_order, coalesce(sum(total_value), 0) AS spend
    FROM ({sql.ORDERS}) GROUP BY ALL
"""


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order stream: deduplicate, quarantine invalid rows and flag late rows.

    Late rows are kept because the batch features also include them.
    """
    return _run_order_stream(spark, data_dir, OrderIngest)


LANDED_ORDERS_SQL = """
    SELECT * REPLACE (
            if(quantity < 1, 1, quantity) AS quantity,
            if(price < 0.01, 0.01, if(isnan(price), NULL, price)) AS price,
            if(isnan(total_value), NULL, total_value) AS total_value
        ),
        loaded_at > order_date + INTERVAL 7 DAY AS is_late
    FROM (SELECT DISTINCT * FROM shop_orders)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's running recency, frequency and spend from the order stream.

    Services can then look up a customer's current state without waiting for a batch job.
    """
    return _run_order_stream(spark, data_dir, CustomerState)


CUSTOMER_STATE_SQL = f"""
    SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
        {sql.whole_days_between("max(order_date)", sql.LATEST_ORDER_DATE)} AS recency, count(*) AS frequency,
        coalesce(sum(total_value), 0) AS monetary, max(total_value) AS max_order_value
    FROM ({sql.ORDERS}) GROUP BY customer_id
"""


def stream_trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream per customer over 90-day windows that slide by 30 days.

    Late-arriving orders update their windows regardless of how long ago those windows ended.
    """
    return _run_order_stream(spark, data_dir, TrailingWindows)


TRAILING_WINDOWS_SQL = f"""
    SELECT customer_id,
        time_bucket(INTERVAL 30 DAY, order_date, TIMESTAMP '1970-01-01') - n * INTERVAL 30 DAY
            AS window_start,
        window_start + INTERVAL 90 DAY AS window_end, count(*) AS n_orders,
        coalesce(sum(total_value), 0) AS spend
    FROM ({sql.ORDERS}), range(3) t(n) GROUP BY customer_id, window_start
"""


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each 90-day gap in a customer's orders, with the next order date if any.

    Event time advances with the latest order in the stream. A late-arriving order within a gap
    retracts or reschedules its alert.
    """
    return _run_order_stream(spark, data_dir, InactivityAlerts)


INACTIVITY_ALERTS_SQL = f"""
    SELECT customer_id, order_date AS last_order, order_date + INTERVAL 90 DAY AS alert_at,
        lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_at
    FROM (SELECT DISTINCT customer_id, order_date FROM ({sql.ORDERS}))
    QUALIFY alert_at <= {sql.LATEST_ORDER_DATE} AND coalesce(returned_at > alert_at, true)
"""


def _merge_profiles(table: MergedTable, data_dir: str) -> DataFrame:
    upserts.initialize_customers(table, read_table(table.spark, data_dir, CUSTOMERS))
    for batch in _split_into_batches(
        read_table(table.spark, data_dir, PROFILE_UPDATES), "update_id"
    ):
        upserts.merge_profile_updates(table, batch)
    return table.read()


def _run_order_stream(spark: SparkSession, data_dir: str, job_class: type) -> DataFrame:
    job = job_class(spark, scratch_folder(spark, "stream"))
    job.start(replay_table(spark, data_dir, DELIVERED_ORDERS)).awaitTermination()
    return job.read()


def _get_batch_upper_bounds(rows: DataFrame, column: str) -> list[datetime] | list[int]:
    """Return the inclusive upper bounds of equal-width ranges that cover ``column``."""
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    return [
        min_value + (max_value - min_value) * n // DELIVERY_COUNT
        for n in range(1, DELIVERY_COUNT + 1)
    ]


def _split_into_batches(rows: DataFrame, column: str) -> list[DataFrame]:
    batches = []
    for upper_bound in _get_batch_upper_bounds(rows, column):
        in_batch = F.col(column) <= (
            timestamp(upper_bound) if isinstance(upper_bound, datetime) else upper_bound
        )
        batches.append(rows.filter(in_batch))
        rows = rows.filter(~in_batch)
    return batches
