"""Inactivity alerts from the order stream, evaluated as of the latest order time seen.

Event-time timers need a watermark, and a watermark would drop the late orders that must withdraw
an alert. State is therefore kept in a table, with each customer's first and last order per churn
period. Each batch recomputes alerts only for customers who have new orders or have just reached
the inactivity threshold, and writes only the changes. The tables are bucketed by customer, and
open inactivity periods by start date, so a batch reads only the buckets it needs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.config import CHURN_PERIOD_DAYS
from ebbtide.functions.timestamps import days, timestamp
from ebbtide.jobs.upserts import open_upsert_table
from ebbtide.operators.activity import (
    merge_activity,
    period_activity,
    merge_into_spells,
)
from ebbtide.operators.cleaning import filter_valid_orders
from ebbtide.operators.joins import broadcast_if_small
from ebbtide.sources.incremental import AppendedTable, MergedTable
from ebbtide.storage import join_path, materialize
from ebbtide.streaming.files import FileStream, start

_ACTIVITY_KEY = ["customer_id", "period"]
_ALERT_KEY = ["customer_id", "last_order"]


class InactivityAlerts:
    """Customer inactivity alerts, stored under ``output_dir/inactivity_alerts``.

    Each increment of ``alerts`` is a change feed for consumers: its ``change`` column records
    whether an alert was ``raised``, ``corrected`` or ``withdrawn`` by that batch.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, period_days: int = CHURN_PERIOD_DAYS
    ):
        self.folder = join_path(output_dir, "inactivity_alerts")
        self.period_days = period_days
        self.activity = MergedTable(
            spark,
            join_path(self.folder, "activity"),
            "customer_id bigint, period bigint, first_order timestamp_ntz, "
            "last_order timestamp_ntz, n_orders bigint",
            _ACTIVITY_KEY,
            lambda df: merge_activity(df, *_ACTIVITY_KEY),
            lookup_key=["customer_id"],
        )
        self.silences = AppendedTable(
            spark,
            join_path(self.folder, "silences"),
            "customer_id bigint, last_order timestamp_ntz, day date",
            lookup_key=["day"],
        )
        self.alerts = open_upsert_table(
            spark,
            join_path(self.folder, "alerts"),
            "customer_id bigint, last_order timestamp_ntz, alert_at timestamp_ntz, "
            "returned_at timestamp_ntz, change string, batch bigint",
            _ALERT_KEY,
            ["batch"],
            lookup_key=["customer_id"],
        )

    def start(self, raw_orders: FileStream, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over raw orders."""
        return start(raw_orders, self.handle_batch, self.folder, every)

    def read(self) -> DataFrame:
        """Return all non-withdrawn alerts, each with the customer's return time, if any."""
        return _filter_active_alerts(self.alerts.read())

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the alert changes, then the new state.

        This order ensures that a batch replayed after a restart still sees the previous state.
        """
        activity_df = materialize(
            period_activity(filter_valid_orders(batch_df), self.period_days)
        )
        saved_as_of = self.activity.manifest().note
        prev_as_of = saved_as_of and datetime.fromisoformat(saved_as_of)
        as_of = activity_df.agg(
            F.greatest(F.max("last_order"), timestamp(prev_as_of))
        ).first()[0]
        if not self.alerts.holds(batch_id):
            changes_df = self._changes(activity_df, prev_as_of, as_of)
            self.alerts.add(
                changes_df.withColumn("batch", F.lit(batch_id).cast("long")), batch_id
            )
        last_order = F.col("last_order")
        pending_df = activity_df.filter(
            last_order + days(self.period_days) > timestamp(as_of)
        )
        start_date = last_order.cast("date").alias("day")
        self.silences.add(
            pending_df.select("customer_id", last_order, start_date), batch_id
        )
        self.activity.add(activity_df, batch_id, note=as_of and as_of.isoformat())

    def _falling_due(
        self, prev_as_of: datetime | None, as_of: datetime | None
    ) -> DataFrame:
        """Return customers with an inactivity deadline in ``(prev_as_of, as_of]``."""
        lower, upper = (
            timestamp(ts) - days(self.period_days) for ts in (prev_as_of, as_of)
        )
        dates = F.explode(F.sequence(lower.cast("date"), upper.cast("date"))).alias(
            "day"
        )
        pending_df = self.silences.candidates(
            self.silences.spark.range(1).select(dates)
        )
        last_order = F.col("last_order")
        return pending_df.filter((last_order > lower) & (last_order <= upper)).select(
            "customer_id"
        )

    def _changes(
        self,
        activity_df: DataFrame,
        prev_as_of: datetime | None,
        as_of: datetime | None,
    ) -> DataFrame:
        alert_at = F.col("last_order") + days(self.period_days)
        affected_df = activity_df.select("customer_id").union(
            self._falling_due(prev_as_of, as_of)
        )
        affected_df = broadcast_if_small(affected_df.distinct())
        history_df = self.activity.candidates(affected_df).join(
            affected_df, "customer_id", "left_semi"
        )
        current_df = self._alerts_at(as_of, history_df.unionByName(activity_df))
        stored_df = self.alerts.candidates(affected_df).join(
            affected_df, "customer_id", "left_semi"
        )
        previous_df = _filter_active_alerts(self.alerts.combine(stored_df)).select(
            *_ALERT_KEY,
            F.col("returned_at").alias("stored_return"),
            F.lit(True).alias("stored"),
        )
        change = (
            F.when(F.isnull("stored"), "raised")
            .when(F.isnull("stands"), "withdrawn")
            .when(~F.col("returned_at").eqNullSafe(F.col("stored_return")), "corrected")
        )
        return (
            current_df.join(previous_df, _ALERT_KEY, "full")
            .select(
                *_ALERT_KEY,
                alert_at.alias("alert_at"),
                "returned_at",
                change.alias("change"),
            )
            .dropna(subset="change")
        )

    def _alerts_at(self, as_of: datetime | None, activity_df: DataFrame) -> DataFrame:
        """Return an alert per activity spell that ended at least one period before ``as_of``."""
        periods_df = self.activity.combine(activity_df.repartition("customer_id"))
        return (
            merge_into_spells(periods_df, self.period_days)
            .filter(F.col("last_order") + days(self.period_days) <= timestamp(as_of))
            .select(*_ALERT_KEY, "returned_at", F.lit(True).alias("stands"))
        )


def _filter_active_alerts(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.filter(F.col("change") != "withdrawn").drop("change", "batch")
