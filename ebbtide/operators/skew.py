"""Skew detection: find hot keys with too many rows for one task, such as a guest account.

The result is only used to choose between equivalent plans, so an estimate is sufficient.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import SEED

_SAMPLE_SHARE = 0.01

# Sample counts below this are too noisy, and represent a few thousand rows at most.
MIN_SAMPLED_ROWS = 10

# A split is a quarter of the average task's rows, so that splits balance evenly across tasks.
_PIECES_PER_TASK = 4

# The relative threshold grows with the table, but task size must stay bounded. An account with
# more orders than this is hot regardless of table size.
MAX_ACCOUNT_ORDERS = 100_000

# Hot keys are inlined into plans as literals, so keep only the largest of the keys that exceed
# just the absolute row limit.
MAX_OVERSIZED_KEYS = 10_000


def piece_count(df: DataFrame) -> int:
    """Return the number of equal-sized splits needed for a balanced shuffle."""
    return (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * _PIECES_PER_TASK
    )


def hot_keys(df: DataFrame, key: str, max_rows: int | None = None) -> dict[object, int]:
    """Map each non-null key larger than one split to the estimated number of splits it needs.

    Reads only the key column and returns at most :func:`piece_count` keys. ``max_rows`` caps the
    split size, which can add up to ``MAX_OVERSIZED_KEYS`` more keys.
    """
    num_splits = piece_count(df)
    max_keys = num_splits + (MAX_OVERSIZED_KEYS if max_rows else 0)
    sample = df.select(key).dropna().sample(_SAMPLE_SHARE, SEED)
    frequent_keys = (
        sample.rollup(key).count().filter(F.col("count") >= MIN_SAMPLED_ROWS)
    )
    key_counts = dict(frequent_keys.orderBy(F.desc("count")).take(max_keys + 1))
    return hot_keys_from_sample(
        key_counts, key_counts.pop(None, 0), num_splits, max_rows
    )


def is_sampled() -> Column:
    """Return a sampling predicate to feed :func:`hot_keys_from_sample` from an existing scan."""
    return F.rand(SEED) < _SAMPLE_SHARE


def hot_keys_from_sample(
    key_counts: Mapping[object, int],
    sample_size: int,
    num_splits: int,
    max_rows: int | None = None,
) -> dict[object, int]:
    """Compute :func:`hot_keys` from the top ``key_counts`` in a sample of ``sample_size`` rows."""
    split_size = min(sample_size / num_splits, (max_rows or math.inf) * _SAMPLE_SHARE)
    return {
        key: math.ceil(n / split_size)
        for key, n in key_counts.items()
        if n > split_size
    }
