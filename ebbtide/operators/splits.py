"""Deterministic test and holdout splits, ordered by registration date and customer ID."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import TEST_FRACTION
from ebbtide.operators.ordering import (
    group_sum,
    number_rows,
    row_number,
    sort_into_slices,
)


def interleaved_split(df: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``row_no`` and ``split_name``, assigning every n-th customer to ``test``.

    Both splits cover the same registration dates, whereas a date-based split would test only on
    new customers. n is ``1 / test_fraction`` rounded to the nearest integer, and at least 2.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(f"test_fraction must lie between 0 and 1, not {test_fraction}")
    is_test = F.col("row_no") % max(2, round(1 / test_fraction)) == 0
    numbered = number_rows(df, _registration_order(), "row_no")
    return numbered.withColumn("split_name", F.when(is_test, "test").otherwise("train"))


def ordered_holdout(
    df: DataFrame, by: Sequence[str] = (), holdout_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add a ``held_out`` flag marking the most recently registered customers in each group."""
    train_ratio = 1 - Fraction(str(holdout_fraction))
    numbered = sort_into_slices(df, by, _registration_order()).scan(
        _place=row_number(), _size=group_sum(F.lit(1))
    )
    held_out = (
        F.col("_place") * train_ratio.denominator
        > F.col("_size") * train_ratio.numerator
    )
    return numbered.rows.select(*df.columns, held_out.alias("held_out"))


def _registration_order() -> list[Column]:
    return [F.col("registration_date").asc_nulls_last(), F.col("customer_id")]
