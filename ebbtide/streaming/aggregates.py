"""Running aggregates per customer, kept in Spark's state store and upserted into tables.

Orders can arrive months late and must still be included, so there is no watermark. State is a few
numbers per customer or window regardless of order volume, and each batch writes only the rows
that it changed. Counts only increase, so a key's latest row is the one with the largest count.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.config import CHURN_PERIOD_DAYS, SNAPSHOT_STEP_DAYS
from ebbtide.functions.numbers import null_to_zero
from ebbtide.functions.timestamps import whole_days
from ebbtide.jobs.upserts import open_upsert_table
from ebbtide.operators.activity import order_span_aggregates
from ebbtide.operators.cleaning import filter_valid_orders
from ebbtide.sources.incremental import MergedTable
from ebbtide.storage import join_path
from ebbtide.streaming.files import FileStream, start


class CustomerState:
    """Running recency, frequency and spend per customer, under ``output_dir/customer_state``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = join_path(output_dir, "customer_state")
        schema = (
            "customer_id bigint, first_order timestamp_ntz, last_order timestamp_ntz, "
            "frequency bigint, monetary double, max_order_value double"
        )
        table_folder = join_path(self.folder, "table")
        self.table = open_upsert_table(
            spark, table_folder, schema, ["customer_id"], ["frequency"]
        )

    def start(self, raw_orders: FileStream, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over raw orders."""
        state_df = (
            filter_valid_orders(raw_orders.rows)
            .groupBy("customer_id")
            .agg(
                *order_span_aggregates(),
                F.count("*").alias("frequency"),
                null_to_zero(F.sum("total_value")).alias("monetary"),
                F.max("total_value").alias("max_order_value"),
            )
        )
        updates = FileStream(state_df, raw_orders.check)
        return start(updates, partial(_upsert_batch, self.table), self.folder, every)

    def read(self) -> DataFrame:
        """Return the current state. Recency is computed on read, as any new order can change it."""
        max_event_time = self.table.versions().agg(F.max("last_order")).scalar()
        return self.table.read().select(
            "customer_id",
            "first_order",
            "last_order",
            whole_days(F.col("last_order"), max_event_time).alias("recency"),
            "frequency",
            "monetary",
            "max_order_value",
        )


class TrailingWindows:
    """Orders and spend per customer in sliding windows, under ``output_dir/trailing_windows``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        length_days: int = CHURN_PERIOD_DAYS,
        slide_days: int = SNAPSHOT_STEP_DAYS,
    ):
        self.folder = join_path(output_dir, "trailing_windows")
        self.window = F.window(
            "order_date", f"{length_days} days", f"{slide_days} days"
        )
        schema = (
            "customer_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
            "n_orders bigint, spend double"
        )
        key = ["customer_id", "window_start"]
        self.table = open_upsert_table(
            spark, join_path(self.folder, "table"), schema, key, ["n_orders"]
        )

    def start(self, raw_orders: FileStream, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over raw orders."""
        bounds = [
            F.col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        windows_df = (
            filter_valid_orders(raw_orders.rows)
            .groupBy("customer_id", self.window)
            .agg(
                F.count("*").alias("n_orders"),
                null_to_zero(F.sum("total_value")).alias("spend"),
            )
            .select("customer_id", *bounds, "n_orders", "spend")
        )
        updates = FileStream(windows_df, raw_orders.check)
        return start(updates, partial(_upsert_batch, self.table), self.folder, every)

    def read(self) -> DataFrame:
        """Return all windows that contain an order, including those still open."""
        return self.table.read()


def _upsert_batch(table: MergedTable, changed: DataFrame, number: int) -> None:
    if table.holds(number):
        # Already written before a restart, but Spark only saves state if the batch is computed.
        changed.write.format("noop").mode("append").save()
    else:
        table.add(changed, number)
