"""Queries that clean, validate and enrich the raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.seasons import calendar_columns
from ebbtide.operators import cleaning, integrity
from ebbtide.operators.ordering import number_rows
from ebbtide.plans import shop
from ebbtide.plans import shop_sql as sql
from ebbtide.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from ebbtide.sources.tables import read_table

# End of the date range that the shop tables are expected to cover.
DATA_END = datetime(2023, 12, 31)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop orders missing a customer ID or date, cap values and apply quantity and price minimums.

    The cap is twice the 99th percentile, which keeps mistyped amounts from dominating a customer's
    spend. Duplicate rows are retained, and the number of dropped rows is logged.
    """
    return shop.load_clean_history(spark, data_dir).orders


CLEAN_ORDERS_SQL = f"""
    SELECT order_id, customer_id, product_id, order_date, contract_date,
        if(quantity < 1, 1, quantity) AS quantity, if(price < 0.01, 0.01, price) AS price,
        amount AS total_value, holiday_flag, seasonal_flag
    FROM ({sql.CLEAN_ORDERS})
"""


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a registration date. A missing customer ID raises an error.

    Tenure and both splits depend on the registration date. All other values are unchanged.
    """
    return cleaning.clean_customers(read_table(spark, data_dir, CUSTOMERS))


CLEAN_CUSTOMERS_SQL = sql.PROFILES


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order and customer rows that cleaning keeps and drops, by drop reason.

    A row can be missing both its customer ID and its date, so the per-reason counts may sum to
    more than the number of dropped rows.
    """
    orders_audit, customers_audit = (
        cleaning.cleaning_audit(
            read_table(spark, data_dir, table), table.name, date_column
        )
        for table, date_column in [
            (ORDERS, "order_date"),
            (CUSTOMERS, "registration_date"),
        ]
    )
    return orders_audit.unionByName(customers_audit)


def prepared_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned tables bucketed by customer and return the audit collected on write."""
    return shop.build_prepared_tables(spark, data_dir).audit


CLEANING_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS rows_in,
        count(*) - count(customer_id) AS missing_customer_id,
        count(*) - count({date_column}) AS missing_date,
        count(*) FILTER (customer_id IS NULL OR {date_column} IS NULL) AS rows_dropped,
        rows_in - rows_dropped AS rows_kept
    FROM {table}
    """
    for table, date_column in [
        ("shop_orders", "order_date"),
        ("shop_customers", "registration_date"),
    ]
)


def order_value_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact order value cap, the number of capped orders and the total amount removed.

    ``excess`` is the revenue excluded from the spend features.
    """
    return cleaning.value_cap_report(read_table(spark, data_dir, ORDERS))


ORDER_VALUE_CAP_SQL = f"""
    WITH usable AS ({sql.ORDERS})
    SELECT count(total_value) AS n_values, max(p) AS p99, 2 * max(p) AS cap,
        count(*) FILTER (total_value > 2 * p) AS n_capped,
        coalesce(sum(greatest(total_value - 2 * p, 0)), 0) AS excess
    FROM usable, (SELECT quantile_cont(total_value, 0.99) AS p FROM usable)
"""


def approx_value_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cap using a single-pass quantile sketch with at most 0.1% rank error.

    The count of orders above the estimated cap is still exact.
    """
    report = cleaning.value_cap_report(
        read_table(spark, data_dir, ORDERS), rank_error=0.001
    )
    return report.drop("excess")


def integrity_checks(
    spark: SparkSession, data_dir: str, *, data_end: datetime = DATA_END
) -> DataFrame:
    """Return failure counts for 14 checks on keys, dates, amounts, flags and categorical values.

    The checks run on the raw tables and never raise, so incoming data can be assessed before use.
    Orders after ``data_end`` count as future-dated.
    """
    tables = (
        read_table(spark, data_dir, table) for table in (ORDERS, CUSTOMERS, PRODUCTS)
    )
    return integrity.integrity_checks(*tables, data_end)


INTEGRITY_CHECKS_SQL = f"""
    WITH of_orders AS (
        SELECT count(*) AS rows_checked,
            count(*) - count(DISTINCT order_id) AS repeated_order_id,
            count(o.customer_id) - count(c.customer_id) AS unknown_customer,
            count(o.product_id) - count(p.product_id) AS unknown_product,
            count(*) - count(o.product_id) AS missing_product,
            count(*) FILTER (order_date < registration_date) AS before_registration,
            count(*) FILTER (order_date > TIMESTAMP '2023-12-31') AS future_order,
            count(*) FILTER (quantity <= 0) AS bad_quantity,
            count(*) FILTER (price <= 0) AS bad_price,
            count(*) FILTER (total_value <= 0) AS bad_total_value,
            count(*) FILTER ((holiday_flag IN (0, 1) AND seasonal_flag IN (0, 1)) IS NOT TRUE)
                AS bad_flag
        FROM shop_orders o
        LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
        LEFT JOIN shop_products p ON p.product_id = o.product_id
    ), of_customers AS (
        SELECT count(*) AS rows_checked,
            count(*) FILTER (segment_encoded < 0) AS unknown_segment,
            count(*) FILTER (channel_encoded < 0) AS unknown_channel,
            count(*) FILTER (country_encoded < 0) AS unknown_country
        FROM (SELECT {sql.CATEGORY_CODES} FROM shop_customers)
    ), of_products AS (
        SELECT count(*) AS rows_checked, count(*) FILTER (base_price <= 0) AS bad_base_price
        FROM shop_products
    )
    SELECT check_name, rows_checked, rows_failed FROM (
        UNPIVOT (
            FROM of_orders UNION ALL BY NAME FROM of_customers UNION ALL BY NAME FROM of_products
        )
        ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE rows_failed
    )
"""


def calendar_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each dated order with the season and holiday multipliers for its date.

    The multipliers help separate a customer's purchase pattern from retail seasonality.
    """
    dated_orders = read_table(spark, data_dir, ORDERS).dropna(subset="order_date")
    return dated_orders.select("order_id", "order_date").withColumns(
        calendar_columns(F.col("order_date"))
    )


CALENDAR_ENRICHMENT_SQL = """
    SELECT order_id, order_date,
        [0.8, 0.9, 1.0, 1.1, 1.1, 1.0, 0.9, 0.9, 1.0, 1.2, 1.4, 1.5][month(order_date)]::DOUBLE
            AS season_multiplier,
        month(order_date) >= 10 AS is_high_season,
        if(holiday, 1.5, 1.0)::DOUBLE AS holiday_multiplier, holiday AS is_holiday
    FROM (
        SELECT *, strftime(order_date, '%m-%d') AS day,
            day IN ('02-13', '02-14', '10-30', '10-31') OR day BETWEEN '11-24' AND '11-30'
                OR day >= '12-20' AS holiday
        FROM shop_orders WHERE order_date IS NOT NULL
    )
"""


def sequential_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all raw order rows from 1, sorted by date, order ID and customer ID with nulls last.

    This produces a chronological surrogate key in a single shuffle, for systems that need
    consecutive IDs.
    """
    keys_df = read_table(spark, data_dir, ORDERS).select(
        "order_id", "customer_id", "order_date"
    )
    sort_columns = [
        F.asc_nulls_last(name) for name in ("order_date", "order_id", "customer_id")
    ]
    return number_rows(keys_df, sort_columns, "order_seq").select(
        "order_seq", *keys_df.columns
    )


SEQUENTIAL_ORDER_IDS_SQL = """
    SELECT row_number() OVER (ORDER BY order_date, order_id, customer_id) AS order_seq,
        order_id, customer_id, order_date
    FROM shop_orders
"""
