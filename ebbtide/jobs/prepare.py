"""Clean the inputs once and store them bucketed by customer for downstream jobs.

Tuning, training, scoring and backfills each start by computing the order value cap and shuffling
orders by customer. Reading from a prepared directory skips both steps. Hot accounts would skew a
bucket beyond what one task can read, so they are stored separately, unbucketed, and aggregated as
usual.
"""

from __future__ import annotations

import json
import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.literals import create_literal_df
from ebbtide.operators import cleaning
from ebbtide.operators.cleaning import AUDIT_SCHEMA, OrderHistory, WriteAudit
from ebbtide.operators.merging import latest_profiles
from ebbtide.session import run_concurrently
from ebbtide.sources.buckets import BucketedTable
from ebbtide.sources.schemas import CUSTOMERS, ORDERS
from ebbtide.sources.tables import read_table
from ebbtide.sources.versions import VersionedFolder
from ebbtide.storage import read_text, write_text

log = logging.getLogger(__name__)

_PREPARED_PARTS = ("orders", "hot_orders", "customers", "description")


class PreparedInputs(NamedTuple):
    """Cleaned orders and customers from a prepared directory, with an audit of dropped rows."""

    history: OrderHistory
    customers: DataFrame
    audit: DataFrame


def prepare(
    spark: SparkSession, input_dir: str, output_dir: str, buckets: int | None = None
) -> PreparedInputs:
    """Clean the tables in ``input_dir`` and atomically replace the prepared ones in ``output_dir``.

    Each bucket is read by one task, so ``buckets`` defaults to the number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw_orders, raw_customers = (
        read_table(spark, input_dir, table) for table in (ORDERS, CUSTOMERS)
    )
    history = cleaning.clean_history(raw_orders)
    is_hot = F.col("customer_id").isin(history.hot_accounts)
    order_audit = WriteAudit(raw_orders, ORDERS.name, "order_date")
    regular_orders = cleaning.cap_order_values(
        cleaning.filter_valid_orders(order_audit.rows), history.cap
    ).filter(~is_hot)
    customer_audit = WriteAudit(raw_customers, CUSTOMERS.name, "registration_date")
    profiles = latest_profiles(cleaning.registered_customers(customer_audit.rows))

    order_buckets, customer_buckets = _get_bucket_specs(buckets)
    with VersionedFolder(spark, output_dir).update() as draft:
        paths = {name: draft.new_part(name) for name in _PREPARED_PARTS}
        writes = [
            lambda: order_buckets.write(regular_orders, paths["orders"]),
            lambda: history.orders.filter(is_hot).write.parquet(paths["hot_orders"]),
            lambda: customer_buckets.write(profiles, paths["customers"]),
        ]
        run_concurrently(spark, writes)

        def count_written(*names: str) -> int:
            return (
                spark.read.schema("customer_id long")
                .parquet(*map(paths.get, names))
                .count()
            )

        audits = [
            order_audit.counts(count_written("orders", "hot_orders")),
            customer_audit.counts(count_written("customers")),
        ]
        cleaning.require_customer_ids(audits[1])
        metadata = {
            "buckets": buckets,
            "span": [history.earliest, history.latest],
            "hot_accounts": history.hot_accounts,
            "cap": history.cap,
            "audits": audits,
        }
        write_text(
            spark,
            paths["description"],
            json.dumps(metadata, default=datetime.isoformat),
        )
    log.info("prepared %d buckets: %s", buckets, audits)
    return read_prepared(spark, output_dir)


def read_prepared(spark: SparkSession, prepared_dir: str) -> PreparedInputs | None:
    """Load the output of :func:`prepare` without a scan; return ``None`` for other directories."""
    paths = VersionedFolder(spark, prepared_dir).paths()
    if not paths.keys() >= set(_PREPARED_PARTS):
        return None
    metadata = json.loads(read_text(spark, paths["description"]))
    time_range = [ts and datetime.fromisoformat(ts) for ts in metadata["span"]]
    (order_buckets, customer_buckets), hot_accounts = (
        _get_bucket_specs(metadata["buckets"]),
        metadata["hot_accounts"],
    )

    regular_orders = order_buckets.read(spark, paths["orders"])
    # The filter removes no rows, but lets Spark restrict joins to these few customer IDs.
    hot_orders = spark.read.schema(ORDERS.schema).parquet(paths["hot_orders"])
    hot_orders = hot_orders.filter(F.col("customer_id").isin(hot_accounts))
    parts = (
        OrderHistory(hot_orders, *time_range, hot_accounts),
        OrderHistory(regular_orders, *time_range, ()),
    )
    return PreparedInputs(
        OrderHistory(
            hot_orders.union(regular_orders),
            *time_range,
            hot_accounts,
            metadata["cap"],
            parts,
        ),
        customer_buckets.read(spark, paths["customers"]),
        create_literal_df(spark, metadata["audits"], AUDIT_SCHEMA),
    )


def _get_bucket_specs(buckets: int) -> tuple[BucketedTable, BucketedTable]:
    return BucketedTable(ORDERS, buckets, ["order_date", "order_id"]), BucketedTable(
        CUSTOMERS, buckets
    )
