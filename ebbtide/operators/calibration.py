"""Probability calibration metrics and isotonic calibration for churn scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import CALIBRATION_BINS
from ebbtide.functions.numbers import array_sum, count_true, null_to_zero
from ebbtide.operators.metrics import LABEL, SCORE, score_counts
from ebbtide.operators.ordering import SLICE, preceding_max, sort_into_slices
from ebbtide.storage import materialize

# Number of adjacent score slices merged in each pooling round.
_POOLING_FAN_IN = 64


def calibration_curve(
    scored: DataFrame, by: Sequence[str] = (), bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Return the mean score and observed churn rate for each non-empty, right-closed bin."""
    return scored.groupBy(*by, _right_closed_bin(bins).alias("bin_no")).agg(
        F.count("*").alias("n_scores"),
        F.avg(SCORE).alias("mean_predicted_value"),
        F.avg(LABEL).alias("fraction_of_positives"),
    )


def calibration_error(
    scored: DataFrame, by: Sequence[str] = (), bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the expected calibration error (ECE) between binned scores and churn rates.

    ``ece`` weights each non-empty bin by its size. ``ece_positional`` is for comparison with legacy
    reports: it weights the j-th non-empty bin by the j-th count of a left-closed histogram, so
    the two differ when a low bin is empty or scores fall on bin edges.
    """
    histogram_bin = count_true(F.col(SCORE) >= edge for edge in _edges(bins))
    bin_stats = scored.groupBy(
        *by, _right_closed_bin(bins).alias("bin"), histogram_bin.alias("bar")
    ).agg(F.count("*").alias("n"), F.sum(F.col(LABEL) - F.col(SCORE)).alias("miss"))

    def sum_per_bin(bin_col: str, value_col: str) -> Column:
        return F.array(
            *[F.sum(F.when(F.col(bin_col) == i, F.col(value_col))) for i in range(bins)]
        )

    sizes = F.array_compact(sum_per_bin("bin", "n"))
    residuals = F.array_compact(sum_per_bin("bin", "miss"))
    errors = F.zip_with(residuals, sizes, lambda residual, size: F.abs(residual) / size)
    per_group = bin_stats.groupBy(*by).agg(
        sizes.alias("sizes"),
        errors.alias("gaps"),
        sum_per_bin("bar", "n").alias("bars"),
    )

    def weighted_mean_error(weights: Column) -> Column:
        weighted_sum = array_sum(
            F.zip_with("gaps", weights, lambda error, weight: error * weight)
        )
        return F.bround(null_to_zero(F.try_divide(weighted_sum, array_sum(weights))), 6)

    return per_group.select(
        *by,
        F.size("sizes").alias("n_bins"),
        weighted_mean_error(F.col("sizes")).alias("ece"),
        weighted_mean_error(F.slice("bars", 1, F.size("sizes"))).alias(
            "ece_positional"
        ),
    )


def isotonic_calibration(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit an isotonic regression and return the calibrated probability per distinct score.

    Pooling adjacent violators gives the same result in any order, so each slice of the sorted
    scores is pooled independently and the few remaining blocks are merged in a tree reduction.
    MLlib's ``IsotonicRegression`` would need one fit per group and ends in a single task.
    """
    slices = sort_into_slices(score_counts(scored, by), by, [SCORE])
    blocks = _pool_adjacent_violators(
        slices.sliced.select(*by, SLICE, SCORE, "pos", "neg"), by
    )
    width = 1
    while width < slices.slice_count:
        regrouped = blocks.withColumn(
            SLICE, (F.col(SLICE) / _POOLING_FAN_IN).cast("int")
        )
        blocks = _pool_adjacent_violators(regrouped, by)
        width = width * _POOLING_FAN_IN

    # Join each block's rate to its lowest score. Rates increase, so a running max forward-fills.
    size = F.col("pos") + F.col("neg")
    block_rate = F.col("level")
    block_rates = materialize(
        blocks.select(*by, SCORE, (F.col("pos") / size).alias("level"))
    )
    with_rates = replace(
        slices, sliced=slices.sliced.join(block_rates, [*by, SCORE], "left")
    )
    return with_rates.scan(level_below=preceding_max(block_rate)).rows.select(
        *by,
        SCORE,
        size.alias("n_scores"),
        F.greatest(block_rate, "level_below").alias("calibrated_probability"),
    )


def _pool_adjacent_violators(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge adjacent blocks in each group and slice until churn rates are strictly increasing."""

    def pool_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by(SCORE)
        first_rows = np.arange(len(table))
        pos = table["pos"].to_numpy()
        neg = table["neg"].to_numpy()
        while not (is_increasing := np.diff(pos / (pos + neg), prepend=-1) > 0).all():
            block_starts = np.flatnonzero(is_increasing)
            first_rows = first_rows[block_starts]
            pos = np.add.reduceat(pos, block_starts)
            neg = np.add.reduceat(neg, block_starts)
        keys = table.take(first_rows).drop_columns(["pos", "neg"])
        return keys.append_column("pos", [pos]).append_column("neg", [neg])

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in blocks.dtypes)
    return blocks.groupBy(*by, SLICE).applyInArrow(pool_slice, schema)


def _edges(bins: int) -> list[float]:
    return [i * (1 / bins) for i in range(1, bins)]


def _right_closed_bin(bins: int) -> Column:
    return count_true(F.col(SCORE) > edge for edge in _edges(bins))
