"""Distribution shift, measured by the two-sample Kolmogorov-Smirnov (KS) statistic.

The statistic is the maximum absolute difference between two empirical CDFs: 0 for
identical distributions, and 1 for distributions that do not overlap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.literals import nested_literal
from ebbtide.functions.numbers import null_to_zero
from ebbtide.operators.features import feature_name, unpivot_features
from ebbtide.operators.ordering import group_sum, running_sum, scan_values


def ks_statistics(
    observations: DataFrame, by: Sequence[str], sample_count: int = 2
) -> DataFrame:
    """Compute the exact KS statistic between sample 0 and every other sample in each group.

    ``observations`` has a ``value`` and a ``sample`` index below ``sample_count``. The result has
    ``sample``, ``n_base``, ``n_sample``, ``mean_base``, ``mean_sample`` and ``ks``, and omits
    comparisons with an empty sample. All samples share a single sort of the distinct values.
    """
    counts = {i: F.col(f"count_{i}") for i in range(sample_count)}
    cumulative = scan_values(
        _count_values(observations, by, sample_count),
        by,
        "value",
        **{f"up_to_{i}": running_sum(count) for i, count in counts.items()},
        **{f"size_{i}": group_sum(count) for i, count in counts.items()},
    )
    return _max_cdf_differences(cumulative, by, sample_count)


def sketched_ks_statistics(
    df: DataFrame, features: Sequence[str], sample_count: int = 2, error: float = 0.01
) -> DataFrame:
    """Estimate :func:`ks_statistics` per ``feature_no`` within ``error``, shuffling only sketches.

    Each ``sample`` is approximated by evenly spaced quantiles from a KLL sketch. Discretization
    shifts a CDF by at most ``error / 5``, even with tied values. The sketch adds less than
    ``error / 10`` at 99% confidence, and would have to add three times that to exceed the bound.
    """
    n_points = math.ceil(2.5 / error)
    sketch_size = math.ceil(32 / error)
    ranks = nested_literal(
        [(i + 0.5) / n_points for i in range(n_points)], "array<double>"
    )
    values = [F.col(name).cast("double") for name in features]
    quantiles = [
        F.kll_sketch_get_quantile_double(
            F.kll_sketch_agg_double(value, sketch_size), ranks
        )
        for value in values
    ]
    sketches = (
        df.groupBy("sample")
        .agg(F.count("*").alias("size"), F.array(*quantiles).alias("per_feature"))
        .select(
            "sample",
            "size",
            F.posexplode("per_feature").alias("feature_no", "quantiles"),
        )
    )
    by = ["feature_no"]
    window = Window.partitionBy(*by)
    columns = {}
    for i in range(sample_count):
        size = F.when(F.col("sample") == i, F.col("size"))
        columns[f"count_{i}"] = null_to_zero(size) / n_points
        columns[f"size_{i}"] = null_to_zero(F.max(size).over(window))
        columns[f"up_to_{i}"] = (
            null_to_zero(F.sum(size).over(window.orderBy("value"))) / n_points
        )
    quantile_points = sketches.select(
        *by, "sample", "size", F.explode("quantiles").alias("value")
    )
    return _max_cdf_differences(quantile_points.withColumns(columns), by, sample_count)


def feature_shift(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's train-test shift, with ``shift_rank`` 1 for the largest."""
    df = labelled.withColumn("sample", (F.col("split_name") == "test").cast("int"))
    ks_stats = ks_statistics(unpivot_features(df, features, "sample"), ["feature_no"])
    rank_window = Window.partitionBy("sample").orderBy(F.desc("ks"), "feature_no")
    return ks_stats.select(
        feature_name(features),
        F.col("n_base").alias("n_train"),
        F.col("n_sample").alias("n_test"),
        "ks",
        F.row_number().over(rank_window).alias("shift_rank"),
    )


def feature_drift(
    snapshots: DataFrame,
    features: Sequence[str],
    snapshot_count: int,
    error: float | None = None,
) -> DataFrame:
    """Compute feature drift from snapshot 0 to each earlier one; exact unless ``error`` is set."""
    df = snapshots.withColumnRenamed("snapshot", "sample")
    sample_count = snapshot_count + 1
    if error is None:
        ks_stats = ks_statistics(
            unpivot_features(df, features, "sample"), ["feature_no"], sample_count
        )
    else:
        ks_stats = sketched_ks_statistics(df, features, sample_count, error)
    return ks_stats.select(
        F.col("sample").alias("snapshot"),
        feature_name(features),
        F.col("n_base").alias("n_current"),
        F.col("n_sample").alias("n_earlier"),
        "ks",
    )


def _count_values(
    observations: DataFrame, by: Sequence[str], sample_count: int
) -> DataFrame:
    counts = [
        F.count_if(F.col("sample") == i).alias(f"count_{i}")
        for i in range(sample_count)
    ]
    return observations.groupBy(*by, "value").agg(*counts)


def _max_cdf_differences(
    cumulative: DataFrame, by: Sequence[str], sample_count: int
) -> DataFrame:
    """Compute KS statistics over a common denominator, so equal fractions give equal results."""

    def sample_mean(i: int) -> Column:
        return F.try_divide(
            F.sum(F.col("value") * F.col(f"count_{i}")), F.max(f"size_{i}")
        )

    def compare_to_baseline(i: int) -> Column:
        n_base = F.col("size_0").cast("double")
        n_sample = F.col(f"size_{i}").cast("double")
        scaled_diff = F.abs(F.col("up_to_0") * n_sample - F.col(f"up_to_{i}") * n_base)
        return F.struct(
            F.lit(i).alias("sample"),
            F.max("size_0").alias("n_base"),
            F.max(f"size_{i}").alias("n_sample"),
            sample_mean(0).alias("mean_base"),
            sample_mean(i).alias("mean_sample"),
            F.max(F.try_divide(scaled_diff, n_base * n_sample)).alias("ks"),
        )

    return (
        cumulative.groupBy(*by)
        .agg(
            F.array(*map(compare_to_baseline, range(1, sample_count))).alias(
                "comparisons"
            )
        )
        .select(*by, F.inline("comparisons"))
        .filter(F.col("ks").isNotNull())
    )
