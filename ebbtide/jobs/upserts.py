"""Tables maintained incrementally by merging incoming batches.

The four upsert tables are idempotent and need no replay tracking: merging duplicate or stale rows
is a no-op. The monthly totals are additive, so each increment uses its load time watermark as a
batch number.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.categories import risk_bucket
from ebbtide.functions.timestamps import timestamp
from ebbtide.operators.cleaning import WriteAudit, clean_customers, filter_valid_orders
from ebbtide.operators.merging import (
    MONTHLY_KEY,
    add_up_months,
    as_monthly_totals,
    newest,
)
from ebbtide.operators.metrics import SCORE
from ebbtide.operators.runs import is_valid_score
from ebbtide.sources.incremental import MergedTable
from ebbtide.sources.schemas import CUSTOMERS, DELIVERED_ORDERS
from ebbtide.storage import join_path

log = logging.getLogger(__name__)

_MICROSECOND = timedelta(microseconds=1)


def open_upsert_table(
    spark: SparkSession,
    table_dir: str,
    schema: str,
    key: list[str],
    order: list[str],
    **layout_options,
) -> MergedTable:
    """Open a table that keeps the latest row per ``key``, ranked by the ``order`` columns."""
    return MergedTable(
        spark,
        table_dir,
        schema,
        key,
        partial(newest, key=key, order=order),
        **layout_options,
    )


def current_orders(spark: SparkSession, output_dir: str) -> MergedTable:
    """Open the table of each order's last loaded version. Batches are merged without cleaning."""
    table_dir = join_path(output_dir, "current_orders")
    return open_upsert_table(
        spark, table_dir, DELIVERED_ORDERS.schema, ["order_id"], ["loaded_at"]
    )


def current_customers(spark: SparkSession, output_dir: str) -> MergedTable:
    """Open the table of each customer's latest profile, breaking ties by highest ``update_id``."""
    table_dir = join_path(output_dir, "current_customers")
    schema = f"{CUSTOMERS.schema}, update_id bigint"
    order = ["last_profile_update", "update_id"]
    return open_upsert_table(spark, table_dir, schema, ["customer_id"], order)


def profile_versions(spark: SparkSession, output_dir: str) -> MergedTable:
    """Open the profile history table, which keeps the latest update per customer and edit time.

    No-op edits are retained because a late-arriving edit may precede them. Validity periods are
    therefore derived at read time by :func:`~ebbtide.operators.profiles.profile_periods`.
    """
    key = ["customer_id", "edit"]

    def deduplicate_versions(versions: DataFrame) -> DataFrame:
        # Unlike the raw timestamp, this key column is never null.
        edit_key = F.concat_ws("", F.col("last_profile_update").cast("string"))
        return newest(versions.withColumn("edit", edit_key), key, ["update_id"])

    schema = f"{CUSTOMERS.schema}, update_id bigint, edit string"
    return MergedTable(
        spark,
        join_path(output_dir, "profile_versions"),
        schema,
        key,
        deduplicate_versions,
    )


def initialize_customers(table: MergedTable, raw_customers: DataFrame) -> None:
    """Seed an empty :func:`current_customers` or :func:`profile_versions` from the dimension."""
    if not table.holds(0):
        null_update_id = F.lit(None).cast("long")
        table.merge(
            clean_customers(raw_customers).withColumn("update_id", null_update_id),
            number=0,
        )


def merge_profile_updates(table: MergedTable, updates: DataFrame) -> None:
    """Upsert updates that have a customer ID and registration date, and log rejection counts."""
    audit = WriteAudit(updates, "profile_updates", "registration_date")
    valid_updates = audit.rows.dropna(subset=["customer_id", "registration_date"])
    table.merge(valid_updates.select(*CUSTOMERS.columns, "update_id"))
    log.info(
        "profile updates: %(rows_kept)d accepted, %(rows_dropped)d rejected "
        "(%(missing_customer_id)d without customer, %(missing_date)d without registration)",
        audit.counts(),
    )


def current_risk(spark: SparkSession, output_dir: str) -> MergedTable:
    """Open the table of the latest valid score, by cutoff, for each model and customer."""
    schema = (
        "model_name string, customer_id bigint, cutoff timestamp_ntz, churn_probability double, "
        "risk_bucket string"
    )
    table_dir = join_path(output_dir, "current_risk")
    return open_upsert_table(
        spark, table_dir, schema, ["model_name", "customer_id"], ["cutoff"]
    )


def merge_scores(table: MergedTable, score_log: DataFrame) -> None:
    """Upsert a batch's valid scores into :func:`current_risk`, ignoring invalid scores."""
    bucket = risk_bucket(F.col(SCORE)).alias("risk_bucket")
    table.merge(
        score_log.filter(is_valid_score()).select(*table.key, "cutoff", SCORE, bucket)
    )


def monthly_totals(spark: SparkSession, output_dir: str) -> MergedTable:
    """Open the table of order count, last order time and uncapped spend per customer and month."""
    schema = (
        "customer_id bigint, month_start date, n_orders bigint, last_order timestamp_ntz, "
        "spend double"
    )
    table_dir = join_path(output_dir, "monthly_totals")
    return MergedTable(spark, table_dir, schema, MONTHLY_KEY, add_up_months)


def get_load_watermark(table: MergedTable) -> datetime | None:
    """Return the load time up to which :func:`monthly_totals` is complete."""
    batch_number = table.last_number()
    return None if batch_number is None else datetime.min + batch_number * _MICROSECOND


def update_monthly_totals(
    table: MergedTable, raw_orders: DataFrame, new_watermark: datetime
) -> None:
    """Add orders loaded after the current watermark, up to and including ``new_watermark``.

    Late-arriving orders update the month they were placed in. The rows and the new watermark are
    committed atomically, so no load is double-counted.
    """
    is_new = F.col("loaded_at") <= timestamp(new_watermark)
    if (watermark := get_load_watermark(table)) is not None:
        is_new &= F.col("loaded_at") > timestamp(watermark)
    batch_totals = as_monthly_totals(filter_valid_orders(raw_orders.filter(is_new)))
    table.merge(batch_totals, (new_watermark - datetime.min) // _MICROSECOND)
