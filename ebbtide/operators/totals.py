"""Point-in-time totals of a customer's orders strictly before a cutoff, used by all order features.

Totals have the following columns, with monetary values in exact units:

* ``frequency``, ``n_amounts``, ``spend``, ``max_amount`` and ``last_order`` over all history;
* ``gap_sum`` and ``gap_squares`` over the gaps between those orders;
* ``orders_<N>d`` and ``spend_<N>d`` for each trailing window;
* ``orders_trend`` and ``spend_trend``: monthly values weighted by :func:`trend_weight`;
* ``orders_recent`` and ``orders_earlier``: the last three trend months and the three before.

The last trend month is the one containing the cutoff minus one day. Sums over no rows may be
null. There are two plans: one for a few cutoffs shared by all customers, and one for per-row
cutoffs.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import TRAILING_WINDOWS, TREND_MONTHS
from ebbtide.functions.literals import explode_records
from ebbtide.functions.numbers import to_units
from ebbtide.functions.timestamps import (
    days,
    latest_month_starts,
    month_number,
    timestamp,
    whole_days,
)
from ebbtide.operators.activity import segment_activity, single_order_activity
from ebbtide.operators.bloom import bloom_semi_join
from ebbtide.operators.labels import with_outcomes
from ebbtide.operators.ordering import preceding_max, running_sum, sort_groups
from ebbtide.storage import materialize

RECENT_MONTHS = 3

# Up to this many distinct cutoffs, aggregating all customers at each is faster than sorting orders.
MAX_SHARED_CUTOFFS = 32

_LIFETIME_SUMS = ("n_amounts", "spend", "gap_sum", "gap_squares")
LIFETIME_TOTALS = ("frequency", *_LIFETIME_SUMS, "max_amount", "last_order")


class CutoffBounds(NamedTuple):
    """Per-cutoff records, their schema, and the time boundaries that no activity row may span."""

    records: list[dict]
    schema: str
    edges: list[datetime]


def trend_weight(month: int | Column, trend_months: int) -> int | Column:
    """Return the month's offset from the trend midpoint, doubled so that it is an integer."""
    return 2 * month - (trend_months - 1)


def first_trend_month(cutoff: datetime, trend_months: int) -> int:
    """Return the ``month_number`` of the earliest trend month."""
    day_before = cutoff - timedelta(days=1)
    return day_before.year * 12 + day_before.month - trend_months


def totals_at_cutoffs(
    orders: DataFrame,
    cutoffs: Sequence[datetime | None],
    windows: Sequence[int] = TRAILING_WINDOWS,
    trend_months: int = TREND_MONTHS,
    *,
    gaps: bool = True,
    label_days: int | None = None,
    hot: Collection[int] | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Compute totals at each ``cutoff`` for every customer with order history.

    Order histories are first pre-aggregated into segments, split at every window, month and label
    period boundary. Only these few rows are replicated per cutoff, and only after the shuffle.

    Setting ``label_days`` adds ``is_churned``. Disable ``gaps`` if no gap column is needed; a
    single cutoff then becomes a plain aggregation. Passing known ``hot`` accounts saves a scan.
    ``cohort`` restricts the customers, and drops nearly all other orders before the shuffle.
    """
    totals = _sum_per_cutoff(
        orders, cutoffs, windows, trend_months, gaps, label_days, hot, cohort
    )
    return totals.filter(F.col("frequency") > 0)


def _sum_per_cutoff(
    orders: DataFrame,
    cutoffs: Sequence[datetime | None],
    windows: Sequence[int],
    trend_months: int,
    gaps: bool,
    label_days: int | None,
    hot: Collection[int] | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`totals_at_cutoffs`, keeping customers who first order in the label period."""
    bounds, schema, edges = cutoff_bounds(cutoffs, windows, trend_months, label_days)
    max_label_end = max((bound["label_end"] for bound in bounds), default=None)
    orders = orders.filter(F.col("order_date") <= timestamp(max_label_end))
    if cohort is not None:
        orders = bloom_semi_join(orders, cohort, "customer_id")
    if gaps or len(bounds) > 1:
        activity = segment_activity(orders, edges, hot, len(bounds))
    else:
        activity = single_order_activity(orders)
    if cohort is not None:
        # Spark would push a semi join below the pre-aggregation, where hot accounts cause skew.
        activity = activity.join(cohort.select("customer_id"), "customer_id")

    aggregates = sums_before_cutoff(windows, trend_months)
    if label_days is not None:
        # No row spans a whole label window, so any overlapping row has an order inside the window.
        is_active = F.bool_or(F.col("last_order") > F.col("cutoff"))
        aggregates["is_churned"] = (~is_active).cast("int")
    return (
        activity.withColumn("month", month_number(F.col("first_order")))
        .select("*", explode_records(bounds, schema))
        .filter(F.col("first_order") <= F.col("label_end"))
        .groupBy("customer_id", "cutoff")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )


def cutoff_bounds(
    cutoffs: Sequence[datetime | None],
    windows: Sequence[int],
    trend_months: int,
    label_days: int | None = None,
) -> CutoffBounds:
    """Return window, trend and label period bounds for each distinct cutoff, in ascending order."""
    bounds = [
        {
            "cutoff": cutoff,
            "label_end": cutoff + timedelta(days=label_days or 0),
            **{f"start_{n}d": cutoff - timedelta(days=n) for n in windows},
            "first_month": first_trend_month(cutoff, trend_months),
        }
        for cutoff in sorted(set(cutoffs) - {None})
    ]
    timestamp_fields = ["cutoff", "label_end", *[f"start_{n}d" for n in windows]]
    schema = ", ".join(f"{name} timestamp_ntz" for name in timestamp_fields)
    edges = [bound[name] for bound in bounds for name in timestamp_fields]
    if trend_months:
        for bound in bounds:
            edges += latest_month_starts(bound["cutoff"], trend_months + 1)
    return CutoffBounds(bounds, f"{schema}, first_month int", edges)


def sums_before_cutoff(windows: Sequence[int], trend_months: int) -> dict[str, Column]:
    """Build the aggregate expressions for activity rows that have ``month`` and cutoff bounds."""
    first_order = F.col("first_order")
    n_orders = F.col("n_orders")
    spend = F.col("spend")
    before_cutoff = first_order < F.col("cutoff")
    month = F.col("month") - F.col("first_month")
    in_trend = before_cutoff & month.between(0, trend_months - 1)
    weight = trend_weight(month, trend_months)
    recent_start = trend_months - RECENT_MONTHS
    is_earlier = month.between(recent_start - RECENT_MONTHS, recent_start - 1)

    sums = {
        "frequency": (before_cutoff, n_orders),
        **{name: (before_cutoff, F.col(name)) for name in _LIFETIME_SUMS},
        "orders_trend": (in_trend, weight * n_orders),
        "spend_trend": (in_trend, weight * spend),
        "orders_recent": (in_trend & (month >= recent_start), n_orders),
        "orders_earlier": (in_trend & is_earlier, n_orders),
    }
    for n in windows:
        in_window = before_cutoff & (first_order >= F.col(f"start_{n}d"))
        sums |= {
            f"orders_{n}d": (in_window, n_orders),
            f"spend_{n}d": (in_window, spend),
        }
    return {
        **{
            name: F.sum(F.when(condition, value))
            for name, (condition, value) in sums.items()
        },
        "max_amount": F.max(F.when(before_cutoff, F.col("max_amount"))),
        "last_order": F.max(F.when(before_cutoff, F.col("last_order"))),
    }


def totals_per_lookup(
    orders: DataFrame,
    lookups: DataFrame,
    windows: Sequence[int] = TRAILING_WINDOWS,
    trend_months: int = TREND_MONTHS,
    hot: Collection[int] | None = None,
) -> DataFrame:
    """Add totals to each distinct row of ``lookups``, as of that row's ``cutoff``.

    Avoids a range join between lookups and orders. Each lookup adds a probe row to its customer's
    timeline at every window and month boundary. Probes capture the running totals at their
    timestamps, so the sum over an interval is the difference between two probes.
    """
    read_totals = partial(read_running_totals, orders, hot=hot)
    return totals_from_probes(read_totals, lookups, windows, trend_months)


def totals_from_probes(
    read_totals: Callable[[DataFrame], DataFrame],
    lookups: DataFrame,
    windows: Sequence[int],
    trend_months: int,
) -> DataFrame:
    """Compute :func:`totals_per_lookup`; ``read_totals`` adds ``LIFETIME_TOTALS`` to the probes."""
    cutoff = F.col("cutoff")
    last_month = F.trunc((cutoff - days(1)).cast("date"), "month")
    edges = {"cutoff": cutoff, **{f"{n}d": cutoff - days(n) for n in windows}}
    for month in range(trend_months + 1):
        month_start = F.add_months("last_month", month + 1 - trend_months)
        edges[month] = F.least(month_start.cast("timestamp_ntz"), cutoff)
    probes = (
        lookups.distinct()
        .withColumn("last_month", last_month)
        .select(
            *lookups.columns,
            F.posexplode(F.array(*edges.values())).alias("probe", "moment"),
        )
    )
    is_probe = {name: F.col("probe") == index for index, name in enumerate(edges)}

    def total_at(probe: str | int, column: str) -> Column:
        return F.max(F.when(is_probe[probe], F.col(column)))

    def sum_months(start: int, end: int, column: str) -> Column:
        return total_at(max(end, 0), column) - total_at(max(start, 0), column)

    def sum_trend(column: str) -> Column:
        weights = {
            month: trend_weight(month, trend_months) for month in range(trend_months)
        }
        return sum(
            (w * sum_months(m, m + 1, column) for m, w in weights.items()), F.lit(0)
        )

    recent_start = trend_months - RECENT_MONTHS
    aggregates = {
        **{column: total_at("cutoff", column) for column in LIFETIME_TOTALS},
        "orders_trend": sum_trend("frequency"),
        "spend_trend": sum_trend("spend"),
        "orders_recent": sum_months(recent_start, trend_months, "frequency"),
        "orders_earlier": sum_months(
            recent_start - RECENT_MONTHS, recent_start, "frequency"
        ),
    }
    for n in windows:
        aggregates[f"orders_{n}d"] = total_at("cutoff", "frequency") - total_at(
            f"{n}d", "frequency"
        )
        aggregates[f"spend_{n}d"] = total_at("cutoff", "spend") - total_at(
            f"{n}d", "spend"
        )
    return (
        read_totals(probes)
        .groupBy(*lookups.columns)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )


def read_running_totals(
    orders: DataFrame,
    probes: DataFrame,
    hot: Collection[int] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return each probe with its customer's lifetime totals strictly before its ``moment``."""
    events = orders.select(
        "customer_id", F.col("order_date").alias("moment"), "total_value"
    )
    amount = F.col("total_value")
    is_order = F.col("probe").isNull()
    ordered_at = F.when(is_order, F.col("moment"))
    gap = whole_days(F.col("last_order"), ordered_at)
    timeline = sort_groups(
        events.unionByName(probes, allowMissingColumns=True),
        "customer_id",
        ["moment", F.col("probe").asc_nulls_last()],
        hot,
        tasks,
    )
    return (
        timeline.scan(
            frequency=running_sum(is_order.cast("int")),
            n_amounts=running_sum(amount.isNotNull().cast("int")),
            spend=running_sum(to_units(amount)),
            max_amount=preceding_max(amount),
            last_order=preceding_max(ordered_at),
        )
        .scan(gap_sum=running_sum(gap), gap_squares=running_sum(gap * gap))
        .rows.filter(~is_order)
    )


def with_totals(
    lookups: DataFrame,
    orders: DataFrame,
    windows: Sequence[int] = TRAILING_WINDOWS,
    label_days: int | None = None,
) -> DataFrame:
    """Add totals to distinct (``customer_id``, ``cutoff``) rows, choosing a plan by cutoff count.

    Gap and trend columns are omitted. Customers with no history are kept, with a ``frequency``
    of null or 0. Setting ``label_days`` adds ``is_churned`` to every row.
    """
    cutoff_rows = (
        lookups.select("cutoff").distinct().limit(MAX_SHARED_CUTOFFS + 1).collect()
    )
    if len(cutoff_rows) <= MAX_SHARED_CUTOFFS:
        cutoffs = [row.cutoff for row in cutoff_rows]
        cutoff_totals = _sum_per_cutoff(
            orders, cutoffs, windows, trend_months=0, gaps=False, label_days=label_days
        )
        totals = lookups.join(cutoff_totals, ["customer_id", "cutoff"], "left")
    else:
        totals = totals_per_lookup(orders, lookups, windows, trend_months=0)
        if label_days is not None:
            totals = with_outcomes(materialize(totals), orders, label_days)

    lifetime_columns = ["frequency", "n_amounts", "spend", "max_amount", "last_order"]
    window_columns = [
        f"{metric}_{n}d" for n in windows for metric in ("orders", "spend")
    ]
    label = (
        []
        if label_days is None
        else [F.coalesce("is_churned", F.lit(1)).alias("is_churned")]
    )
    return totals.select(*lookups.columns, *lifetime_columns, *window_columns, *label)
