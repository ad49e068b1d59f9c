"""Skew-tolerant row numbers and running totals over groups of any size.

A window function processes each group in one task, which fails when a scoring run or a guest
account holds a third of the data. This module range-partitions such rows into evenly sized slices,
so a large group spans many. Windows run within each slice, and the carry from the group's other
slices comes from a summary with at most two rows per slice. For a running sum over groups A and B:

    slice            0       1       2
    group            A A A   A A A   A B B
    value            1 2 3   4 5 6   7 8 9
    local sum        1 3 6   4 9 15  7 8 17
    carry            - - -   6 6 6   21 - -

There are four entry points:

* :func:`scan_values` for counts per group and distinct numeric value, such as scores;
* :func:`sort_into_slices` for a few groups that may all be large, such as scoring runs;
* :func:`sort_groups` for many groups of which only a few are large, such as customers;
* :func:`number_rows` for global row numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbtide.functions.literals import nested_literal
from ebbtide.functions.numbers import null_to_zero
from ebbtide.operators.activity import estimate_partition_count
from ebbtide.operators.skew import hot_keys
from ebbtide.storage import materialize

SLICE = "_slice"
_POSITION = "_position"
_SOURCE = "_source"
_WHOLE = "_whole"
_PIECE = "_piece"

# Ranges are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_RANGES_PER_PARTITION = 4

# Approximate sort memory per row (partition key and sort index entry) and per field.
_ROW_BYTES, _FIELD_BYTES = 100, 8


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed so that it can be computed per slice and then merged.

    Attributes:
        inside: computes the local result, given a window over a group's rows in one slice.
        summary: the partial aggregate of a group's rows in one slice.
        across: computes a slice's carry, given the summary and a window over the group's slices.
        merge: combines the local result with the carry, which may be null.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the sum of ``value`` through the current row, treating nulls as 0."""
    return WindowScan(
        lambda window: null_to_zero(F.sum(value).over(_cumulative_frame(window, 0))),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_frame(window, -1)),
        lambda local, carry: local + null_to_zero(carry),
    )


def row_number() -> WindowScan:
    """Build a scan for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def preceding_max(value: Column) -> WindowScan:
    """Build a scan for the maximum ``value`` in preceding rows; for the sort key, this is its lag."""
    return WindowScan(
        lambda window: F.max(value).over(_cumulative_frame(window, -1)),
        F.max(value),
        lambda summary, window: F.max(summary).over(_cumulative_frame(window, -1)),
        F.greatest,
    )


def next_value(value: Column) -> WindowScan:
    """Build a scan for the lead of ``value``, which is null on the last row of a group.

    ``value`` itself must not be null.
    """
    return WindowScan(
        lambda window: F.lead(value).over(window),
        F.min_by(value, _POSITION),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


def group_sum(value: Column) -> WindowScan:
    """Build a scan for the sum of ``value`` over the whole group."""
    return WindowScan(
        lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        lambda local, carry: F.coalesce(carry, local),
    )


@dataclass(frozen=True)
class SortedSlices:
    """Rows sorted by group and sort key and split into slices by :func:`sort_into_slices`.

    Attributes:
        sliced: the rows, with their ``SLICE`` and position columns.
        by: the grouping columns.
        slice_count: the number of slices, at most the session's shuffle partition count.
        clustered: whether Spark already knows that the rows are partitioned by slice.
    """

    sliced: DataFrame
    by: tuple[str, ...]
    slice_count: int
    clustered: bool = False

    @property
    def rows(self) -> DataFrame:
        """The rows without the internal helper columns."""
        return self.sliced.drop(SLICE, _POSITION, _WHOLE)

    def scan(self, **scans: WindowScan) -> SortedSlices:
        """Add one column per named scan. Chained calls can reference columns added earlier."""
        window = Window.partitionBy(SLICE, *self.by).orderBy(_POSITION)
        local_columns = {name: scan.inside(window) for name, scan in scans.items()}
        if self.slice_count == 1:
            return replace(self, sliced=self.sliced.withColumns(local_columns))
        df = self.sliced
        if not self.clustered:
            df = df.repartitionById(self.slice_count, SLICE)

        # Small enough to broadcast: only a slice's first and last groups can span other slices.
        carries = _cross_slice_carries(self.sliced, self.by, scans)
        join_condition = F.struct(SLICE, *self.by) == F.col(_PIECE)
        merged = (
            df.withColumns(local_columns)
            .join(F.broadcast(carries), join_condition, "left")
            .withColumns(_merged(scans))
            .drop(*carries.columns)
        )
        return replace(self, sliced=merged, clustered=True)


@dataclass(frozen=True)
class SortedGroups:
    """The result of :func:`sort_groups`: hot keys are sliced, and the rest use a plain window."""

    ordinary: DataFrame
    window: WindowSpec
    hot: SortedSlices | None

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.rows)
        )

    def scan(self, **scans: WindowScan) -> SortedGroups:
        """Add one column per named scan. Chained calls can reference columns added earlier."""
        columns = {name: scan.inside(self.window) for name, scan in scans.items()}
        hot_slices = None if self.hot is None else self.hot.scan(**scans)
        return SortedGroups(self.ordinary.withColumns(columns), self.window, hot_slices)


def scan_values(
    counts: DataFrame,
    by: Sequence[str],
    value_col: str,
    descending: bool = False,
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per named scan, ordering by a numeric ``value_col`` that is unique per group.

    With no ties within a group, global quantiles split every group into ranges of bounded size.
    Each row's range is derived from its value, so this takes one shuffle where sampled range
    partitioning takes two. The quantiles affect only the partitioning, not the result. As in any
    Spark sort, null is less than all numbers and NaN is greater.

    Range and task counts scale with the row count, so more distinct values produce more tasks
    rather than larger ones.
    """
    materialized = materialize(counts)
    group_cols = [_WHOLE, *by]
    row_bytes = _ROW_BYTES + _FIELD_BYTES * (len(counts.columns) + len(group_cols))
    tasks = estimate_partition_count(
        materialized.sparkSession, materialized.count() * row_bytes
    )
    boundaries = _range_boundaries(materialized, value_col, tasks)
    sign, order = (-1, F.desc(value_col)) if descending else (1, F.asc(value_col))
    bucketed = materialized.withColumns(
        {
            _WHOLE: F.lit(True),
            SLICE: sign * _bucket_index(F.col(value_col), boundaries),
            _POSITION: sign * F.col(value_col),
        }
    )
    window = Window.partitionBy(_PIECE).orderBy(order)
    df = repartition_by_keys(
        bucketed.withColumn(_PIECE, F.struct(SLICE, *group_cols)), tasks, _PIECE
    )
    df = df.withColumns({name: scan.inside(window) for name, scan in scans.items()})
    if boundaries:
        df = df.join(_cross_slice_carries(bucketed, group_cols, scans), _PIECE, "left")
        df = df.withColumns(_merged(scans))
    return df.select(*counts.columns, *scans)


def repartition_by_keys(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions; a no-op if ``tasks`` is None or 0."""
    return df.repartition(tasks, *keys) if tasks else df


def sort_groups(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    hot: Collection | None = None,
    tasks: int | None = None,
) -> SortedGroups:
    """Sort rows by ``order`` within each ``key``, which must not be null.

    Non-skewed groups are shuffled once, as for any window, into ``tasks`` partitions or Spark's
    default. Only hot keys incur the checkpoint and second shuffle that slicing requires. If ``hot``
    is not given, they are detected by scanning the data.
    """
    window = Window.partitionBy(key).orderBy(*order)
    hot = hot_keys(df, key) if hot is None else hot
    if not hot:
        return SortedGroups(repartition_by_keys(df, tasks, key), window, None)
    is_hot = F.col(key).isin(list(hot))
    hot_slices = sort_into_slices(df.filter(is_hot), [key], order)
    return SortedGroups(
        repartition_by_keys(df.filter(~is_hot), tasks, key), window, hot_slices
    )


def sort_into_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> SortedSlices:
    """Range-partition and sort ``df`` by group and ``order`` into slices of roughly equal size.

    Range boundaries are sampled, so the slices are checkpointed to keep them stable across later
    passes, including retries after executor loss. Rows that tie on every sort column are
    distributed by their source partition ID.
    """
    sliced = (
        df.withColumn(_SOURCE, F.spark_partition_id())
        .repartitionByRange(*by, *order, _SOURCE)
        .sortWithinPartitions(*by, *order)
        .drop(_SOURCE)
        .withColumns(
            {SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )
    if not by:
        sliced = sliced.withColumn(_WHOLE, F.lit(True))
        by = [_WHOLE]
    sliced = materialize(sliced)
    return SortedSlices(sliced, tuple(by), max(sliced.rdd.getNumPartitions(), 1))


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive, 1-based global row numbers in ``order`` using a single shuffle.

    Positions are consecutive within a slice, so each slice only needs an offset.
    """
    sliced = sort_into_slices(df, [], order).sliced
    running_count = F.sum("size").over(
        _cumulative_frame(Window.partitionBy(_WHOLE).orderBy(SLICE), 0)
    )
    slice_offsets = (
        sliced.groupBy(_WHOLE, SLICE)
        .agg(F.count("*").alias("size"), F.max(_POSITION).alias("last"))
        .select(SLICE, (running_count - F.col("last")).alias("_shift"))
    )
    row_no = (F.col(_POSITION) + F.col("_shift")).alias(output_col)
    return sliced.join(F.broadcast(slice_offsets), SLICE).select(*df.columns, row_no)


def _range_boundaries(df: DataFrame, value_col: str, tasks: int | None) -> list[float]:
    """Return sorted boundaries for a few ranges per partition or task; empty if one suffices."""
    n_ranges = _RANGES_PER_PARTITION * max(df.rdd.getNumPartitions(), tasks or 1)
    if n_ranges <= _RANGES_PER_PARTITION:
        return []
    boundaries = df.approxQuantile(
        value_col, [i / n_ranges for i in range(1, n_ranges)], 0.5 / n_ranges
    )
    return sorted(set(filter(math.isfinite, boundaries)))


def _bucket_index(value: Column, boundaries: Sequence[float]) -> Column:
    """Count the ascending ``boundaries`` that are at most ``value``, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = nested_literal(boundaries, "array<double>")
    steps = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return index + F.when(
            F.try_element_at(boundary_array, index + step) <= value, step
        ).otherwise(0)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _cross_slice_carries(
    sliced: DataFrame, by: Sequence[str], scans: Mapping[str, WindowScan]
) -> DataFrame:
    """Compute each scan's carry per slice and group, for groups that span multiple slices."""
    window = Window.partitionBy(*by).orderBy(SLICE)
    return (
        sliced.groupBy(SLICE, *by)
        .agg(*[scan.summary.alias(name) for name, scan in scans.items()])
        .select(
            F.struct(SLICE, *by).alias(_PIECE),
            F.count("*")
            .over(_cumulative_frame(window, Window.unboundedFollowing))
            .alias("_pieces"),
            *[
                s.across(F.col(n), window).alias(f"_across_{n}")
                for n, s in scans.items()
            ],
        )
        .filter(F.col("_pieces") > 1)
    )


def _merged(scans: Mapping[str, WindowScan]) -> dict[str, Column]:
    return {
        name: scan.merge(F.col(name), F.col(f"_across_{name}"))
        for name, scan in scans.items()
    }


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
