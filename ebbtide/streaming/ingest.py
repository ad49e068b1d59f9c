"""Order stream ingestion: rows are deduplicated, then either cleaned or quarantined.

A row may be redelivered at any time, so no watermark could ever evict deduplication state, and
none is kept. A duplicate has the same ``loaded_at`` as its original, so each batch is compared only
against stored rows with the same load times. The tables are bucketed by that column.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.functions.timestamps import days, timestamp
from ebbtide.operators.cleaning import is_valid_order, filter_valid_orders
from ebbtide.operators.joins import broadcast_if_small
from ebbtide.sources.incremental import AppendedTable
from ebbtide.sources.schemas import DELIVERED_ORDERS
from ebbtide.storage import join_path, materialize
from ebbtide.streaming.files import FileStream, start

LATE_AFTER_DAYS = 7

# Cleaning can change these columns, so their raw values are stored for deduplication.
_CLEANED_COLUMNS = ("quantity", "price", "total_value")


class OrderIngest:
    """Landed and quarantined orders, stored under ``output_dir/order_ingest``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        late_after_days: int = LATE_AFTER_DAYS,
    ):
        self.folder = join_path(output_dir, "order_ingest")
        self.late_after_days = late_after_days
        raw_ddl = ", ".join(
            f"{name} {DELIVERED_ORDERS.types[name]}" for name in _CLEANED_COLUMNS
        )
        landed_schema = (
            f"{DELIVERED_ORDERS.schema}, is_late boolean, delivered struct<{raw_ddl}>"
        )
        quarantine_schema = f"{DELIVERED_ORDERS.schema}, reason string"
        open_table = partial(AppendedTable, spark, lookup_key=["loaded_at"])
        self.landed = open_table(join_path(self.folder, "landed"), landed_schema)
        self.quarantine = open_table(
            join_path(self.folder, "quarantine"), quarantine_schema
        )

    def start(self, raw_orders: FileStream, every: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream of raw orders."""
        return start(raw_orders, self.handle_batch, self.folder, every)

    def read(self) -> DataFrame:
        """Return the cleaned rows ingested so far; ``is_late`` flags late-arriving orders."""
        return self.landed.read().drop("delivered")

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate ``batch_df`` and append each new row to the landed or quarantine table."""
        new_df = materialize(self._unseen(batch_df))
        is_late = F.col("loaded_at") > F.col("order_date") + days(self.late_after_days)
        flagged_df = new_df.withColumns(
            {"is_late": is_late, "delivered": F.struct(*_CLEANED_COLUMNS)}
        )
        self.landed.add(filter_valid_orders(flagged_df), batch_id)

        required_columns = ("customer_id", "order_date")
        reasons = [
            F.when(F.isnull(name), f"missing {name}") for name in required_columns
        ]
        invalid_df = new_df.filter(~is_valid_order())
        self.quarantine.add(
            invalid_df.withColumn("reason", F.concat_ws(", ", *reasons)), batch_id
        )

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        load_times_df = broadcast_if_small(batch_df.select("loaded_at").distinct())
        earliest, latest = load_times_df.agg(
            F.min("loaded_at"), F.max("loaded_at")
        ).first()
        columns = DELIVERED_ORDERS.columns
        raw_values = {name: F.col(f"delivered.{name}") for name in _CLEANED_COLUMNS}
        existing_df = (
            self.landed.candidates(load_times_df)
            .withColumns(raw_values)
            .unionByName(
                self.quarantine.candidates(load_times_df), allowMissingColumns=True
            )
            .filter(F.col("loaded_at").between(timestamp(earliest), timestamp(latest)))
            .join(load_times_df, "loaded_at", "left_semi")
            .select(*columns, F.lit(True).alias("seen"))
        )
        return (
            batch_df.select(*columns, F.lit(False).alias("seen"))
            .unionByName(existing_df)
            .groupBy(*columns)
            .agg(F.bool_or("seen").alias("seen"))
            .filter(~F.col("seen"))
            .drop("seen")
        )
