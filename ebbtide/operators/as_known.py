"""Point-in-time order histories for many cutoffs, computed with shared scans and shuffles.

An order is *known* at a cutoff if it was both placed and loaded strictly before it. Late-arriving
orders make the cutoffs' histories differ throughout, not only at the end, and each cutoff has its
own cap on order values. A known order stays known, so it only needs the index of its first cutoff.
The caps come from cumulative histograms over that index. Orders are shuffled and sorted once, and
are replicated per cutoff only just before they are aggregated into totals.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import CAP_MULTIPLE, CAP_PERCENTILE
from ebbtide.functions.literals import nested_literal
from ebbtide.functions.numbers import clip_upper
from ebbtide.functions.timestamps import (
    month_number,
    segment_number,
    timestamp,
    whole_days,
)
from ebbtide.operators.activity import (
    customer_tasks,
    hot_accounts,
    activity_aggregates,
    single_order_columns,
)
from ebbtide.operators.blocks import with_block_features
from ebbtide.operators.cleaning import cap_order_values, filter_valid_orders
from ebbtide.operators.features import (
    DEFAULT_FEATURES,
    FeatureSpec,
    features_from_totals,
)
from ebbtide.operators.quantiles import cumulative_percentiles
from ebbtide.operators.totals import cutoff_bounds, sums_before_cutoff
from ebbtide.sources.buckets import by_customer


@dataclass(frozen=True)
class KnownOrders:
    """Point-in-time orders and value caps, created by :func:`known_orders`.

    Attributes:
        orders: the valid orders, uncapped, each with its first cutoff's index in ``first_run``.
        caps: the order value cap by ascending cutoff; ``None`` if no values are known at it.
    """

    orders: DataFrame
    caps: Mapping[datetime, float | None]

    def at(self, cutoff: datetime) -> DataFrame:
        """Return the orders known at one of the cutoffs, cleaned using only those orders."""
        return cap_order_values(
            self.orders.filter(is_known(cutoff)), self.caps[cutoff]
        ).drop("first_run")

    def cap_report(self) -> DataFrame:
        """Return the cap, value count and capped count for each cutoff with known values."""
        runs = [{"cutoff": cutoff, "cap": cap} for cutoff, cap in self.caps.items()]
        runs_array = nested_literal(
            runs, "array<struct<cutoff timestamp_ntz, cap double>>"
        )
        order_runs = F.inline(F.slice(runs_array, F.col("first_run") + 1, len(runs)))
        value = F.col("total_value")
        return (
            self.orders.filter(value.isNotNull())
            .select(order_runs, value)
            .groupBy("cutoff", "cap")
            .agg(
                F.count("*").alias("n_values"),
                F.count_if(value > F.col("cap")).alias("n_capped"),
            )
        )

    def features(
        self,
        customers: DataFrame,
        spec: FeatureSpec = DEFAULT_FEATURES,
        hot: Collection[int] | None = None,
    ) -> DataFrame:
        """Compute point-in-time features for each ``cutoff`` and customer with a known order."""
        bounds = cutoff_bounds(list(self.caps), spec.windows, spec.trend_months)
        run_bounds = nested_literal(bounds.records, f"array<struct<{bounds.schema}>>")[
            F.col("run")
        ]
        aggregates = sums_before_cutoff(spec.windows, spec.trend_months)
        totals = (
            self._timeline(bounds.edges, hot_accounts(self.orders, hot))
            .select("*", F.inline(F.array(run_bounds)))
            .groupBy("customer_id", "cutoff")
            .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        )
        features_df = features_from_totals(totals, customers, spec)
        orders_by_cutoff = {
            cutoff: self.at(cutoff) for cutoff in self.caps if spec.added
        }
        return with_block_features(
            features_df, orders_by_cutoff, spec.blocks, spec.added
        )

    def _timeline(self, edges: list[datetime], hot: Collection[int]) -> DataFrame:
        """Return activity per customer and ``run``: one row per order, or per day if hot."""
        caps = nested_literal(list(self.caps.values()), "array<double>")

        def explode_runs(orders: DataFrame) -> DataFrame:
            runs = orders.withColumn(
                "run", F.explode(F.sequence("first_run", "last_run"))
            )
            return runs.withColumn(
                "total_value", clip_upper(F.col("total_value"), caps[F.col("run")])
            )

        required_cols = ["customer_id", "order_date", "total_value", "first_run"]
        projected = self.orders.select(
            *required_cols, F.lit(len(self.caps) - 1).alias("last_run")
        )
        is_hot = F.col("customer_id").isin(list(hot))
        order_date = F.col("order_date")
        single_run = [F.col("run").alias(name) for name in ("first_run", "last_run")]
        day_keys = [
            order_date.cast("date"),
            segment_number("order_date", edges).alias("segment"),
        ]
        hot_days = (
            explode_runs(projected.filter(is_hot))
            .groupBy("customer_id", "run", *day_keys)
            .agg(F.struct(*activity_aggregates()).alias("day"))
            .select(
                "customer_id",
                F.col("day.first_order").alias("order_date"),
                "day",
                *single_run,
            )
        )
        # An order's copies are never in memory at once, but a task still has to process them all.
        tasks = customer_tasks(self.orders, len(self.caps), copies=len(self.caps))
        partitioned = by_customer(
            projected.filter(~is_hot).unionByName(hot_days, True), tasks
        )

        activity = {
            name: F.coalesce(f"day.{name}", col)
            for name, col in single_order_columns().items()
        }
        previous_orders = _previous_order_per_run(
            activity["last_order"], len(self.caps)
        )
        gap = F.col("gap_sum")
        return (
            explode_runs(partitioned.withColumn("previous_orders", previous_orders))
            .withColumn(
                "gap_sum",
                whole_days(F.col("previous_orders")[F.col("run")], order_date),
            )
            .withColumns(
                {
                    **activity,
                    "gap_squares": gap * gap,
                    "month": month_number(order_date),
                }
            )
        )


def is_known(cutoff: datetime | None) -> Column:
    """Return whether an order was both placed and loaded before ``cutoff``."""
    return (F.col("order_date") < timestamp(cutoff)) & (
        F.col("loaded_at") < timestamp(cutoff)
    )


def known_orders(raw_orders: DataFrame, cutoffs: Iterable[datetime]) -> KnownOrders:
    """Compute the exact cap for every cutoff, using no more scans than a single cap needs."""
    sorted_cutoffs = sorted(set(cutoffs))
    first_run = segment_number("greatest(order_date, loaded_at)", sorted_cutoffs)
    known_at_last_cutoff = raw_orders.filter(
        is_known(max(sorted_cutoffs, default=None))
    )
    orders = filter_valid_orders(known_at_last_cutoff).withColumn(
        "first_run", first_run
    )
    percentiles = cumulative_percentiles(
        orders,
        F.col("total_value"),
        F.col("first_run"),
        len(sorted_cutoffs),
        CAP_PERCENTILE,
    )
    caps = (percentile and CAP_MULTIPLE * percentile for percentile in percentiles)
    return KnownOrders(orders, dict(zip(sorted_cutoffs, caps)))


def _previous_order_per_run(last_order: Column, n_runs: int) -> Column:
    """Return, for each run, the customer's latest known order time among the preceding rows."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    in_runs = [
        F.lit(run).between(F.col("first_run"), F.col("last_run"))
        for run in range(n_runs)
    ]
    latest = [
        F.max(F.when(in_run, last_order)).over(preceding_window) for in_run in in_runs
    ]
    return F.array(*latest).cast("array<timestamp_ntz>")
