"""Exact percentiles without sorting or shuffling the values.

Spark's ``percentile`` collects every distinct value in one task. This module instead uses a coarse
histogram to locate the bin containing the target rank, then refines only that bin until the rank
resolves to a value. Each pass is a filtered scan with a bounded result size; monetary amounts
typically need two passes.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ebbtide.functions.literals import explode_records

# Logarithmic bins are about 1.6% wide; MAX_COARSE_BINS is enough to cover all doubles.
_COARSE_BINS_PER_E_FOLD = 64
MAX_COARSE_BINS = 100_000
_FINE_BINS = 4096


class _Bin(NamedTuple):
    size: int
    low: float
    high: float


def coarse_bin(value: Column) -> Column:
    """Return a log-scale bin key that is monotonic in ``value`` and needs no known value range."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * _COARSE_BINS_PER_E_FOLD)


def bin_summary(value: Column) -> list[Column]:
    """Return the count, minimum and maximum aggregates for a bin."""
    return [
        F.count(value).alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def exact_percentile(
    df: DataFrame,
    value: Column,
    quantile: float,
    coarse_bins: Iterable[Row] | None = None,
) -> float | None:
    """Compute the linearly interpolated percentile of ``value``, ignoring nulls and NaN.

    Callers that already scan the data can skip the first pass by grouping by :func:`coarse_bin`,
    aggregating :func:`bin_summary` and passing the result as ``coarse_bins``.
    """
    if coarse_bins is None:
        coarse_bins = _histogram(df.filter(~F.isnan(value)), value, coarse_bin(value))
    bins = _in_order(coarse_bins)
    if not bins:
        return None
    rank, weight = _percentile_position(bins, quantile)
    while True:
        low, high, rank = _narrow_rank_bounds(bins, rank)
        if rank is None:
            return _interpolate(low, high, weight)
        candidates = df.filter(value.between(low, high))
        bins = _in_order(_histogram(candidates, value, _fine_bin(value, low, high)))


def cumulative_percentiles(
    df: DataFrame, value: Column, step: Column, n_steps: int, quantile: float
) -> list[float | None]:
    """Compute :func:`exact_percentile` over an expanding window ending at each zero-based step.

    One scan counts by step and coarse bin, and accumulating those counts gives each step's
    histogram. Later scans refine all searches at once, so more steps do not require more scans.
    """
    valid_df = (
        df.select(value.alias("value"), step.alias("step"))
        .filter(~F.isnan("value"))
        .dropna()
    )
    value = F.col("value")
    bins_by_step = defaultdict(list)
    coarse_groups = valid_df.groupBy("step", coarse_bin(value).alias("key"))
    for row in coarse_groups.agg(*bin_summary(value)).collect():
        bins_by_step[row.step].append(row)

    cumulative_bins, searches, weights = {}, {}, {}
    for target in range(n_steps):
        for new_bin in bins_by_step[target]:
            old_bin = cumulative_bins.get(
                new_bin.key, _Bin(0, new_bin.low, new_bin.high)
            )
            bounds = min(old_bin.low, new_bin.low), max(old_bin.high, new_bin.high)
            cumulative_bins[new_bin.key] = _Bin(old_bin.size + new_bin.size, *bounds)
        if bins := _in_order(cumulative_bins.values()):
            rank, weights[target] = _percentile_position(bins, quantile)
            searches[target] = _narrow_rank_bounds(bins, rank)

    while pending := [
        {"target": target, "start": low, "end": high}
        for target, (low, high, rank) in searches.items()
        if rank is not None
    ]:
        start = F.col("start")
        end = F.col("end")
        bins_by_target = defaultdict(list)
        value_range = min(search["start"] for search in pending), max(
            search["end"] for search in pending
        )
        fine_groups = (
            valid_df.filter(value.between(*value_range))
            .select(
                "*", explode_records(pending, "target int, start double, end double")
            )
            .filter((F.col("step") <= F.col("target")) & value.between(start, end))
            .groupBy("target", _fine_bin(value, start, end))
        )
        for row in fine_groups.agg(*bin_summary(value)).collect():
            bins_by_target[row.target].append(row)
        for target in (search["target"] for search in pending):
            searches[target] = _narrow_rank_bounds(
                _in_order(bins_by_target[target]), searches[target][2]
            )
    percentiles = {
        i: _interpolate(low, high, weights[i]) for i, (low, high, _) in searches.items()
    }
    return [percentiles.get(target) for target in range(n_steps)]


def _percentile_position(bins: list[_Bin], quantile: float) -> tuple[int, Fraction]:
    """Return the percentile's zero-based lower rank and the next rank's interpolation weight."""
    return divmod(Fraction(str(quantile)) * (sum(b.size for b in bins) - 1), 1)


def _interpolate(low: float, high: float, weight: Fraction) -> float:
    """Interpolate linearly on decimal representations, so the midpoint of 0.1 and 0.2 is 0.15."""
    if weight == 0:
        return low
    if math.isinf(low) or math.isinf(high):
        return low + high
    return float(Fraction(str(low)) * (1 - weight) + Fraction(str(high)) * weight)


def _narrow_rank_bounds(bins: list[_Bin], rank: int) -> tuple[float, float, int | None]:
    """Locate ``rank`` in the histogram and return ``(low, high, remaining_rank)``.

    If resolved, these are the values at ``rank`` and the next rank, followed by None. Otherwise,
    they are the bounds of the containing bin and the rank within it.
    """
    cumulative_counts = list(accumulate(b.size for b in bins))
    index = bisect_right(cumulative_counts, rank)
    target_bin = bins[index]
    if rank == cumulative_counts[index] - 1:
        return (
            target_bin.high,
            bins[index + 1].low if index + 1 < len(bins) else target_bin.high,
            None,
        )
    if target_bin.low == target_bin.high or target_bin.size == 2:
        return target_bin.low, target_bin.high, None
    return (
        target_bin.low,
        target_bin.high,
        rank - (cumulative_counts[index] - target_bin.size),
    )


def _fine_bin(value: Column, low: float | Column, high: float | Column) -> Column:
    return F.floor((value - low) / (high - low) * _FINE_BINS)


def _histogram(df: DataFrame, value: Column, key: Column) -> list[Row]:
    return df.groupBy(key).agg(*bin_summary(value)).collect()


def _in_order(bins: Iterable[Row | _Bin]) -> list[_Bin]:
    return sorted(
        (_Bin(b.size, b.low, b.high) for b in bins if b.size), key=lambda b: b.low
    )
