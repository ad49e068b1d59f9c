"""Bloom filters that pre-filter a large table to a cohort before it is shuffled.

A cohort can be far too large to broadcast, while its Bloom filter takes only a few bits per key.
This is a split-block Bloom filter (Putze, Sanders and Singler, 2007): a key sets one bit in each of
the eight words of one block. The filter is therefore an ordinary table with one row per block,
built by one aggregation and probed by one broadcast join, all in generated code.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows in the broadcast filter, about 100 MB.
MAX_BLOCKS = 1 << 20

_WORDS = 8

# Target and maximum keys per block, giving false positive rates of about 1% and one third.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 48, 128


def bloom_semi_join(
    df: DataFrame, cohort: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return all rows whose ``key`` is in ``cohort``, with a false positive rate of about 1%.

    ``df`` is not shuffled, and the caller's exact join removes the false positives later. Beyond
    50 million keys the filter stops growing and the false positive rate rises. Once it would be
    too saturated to be worth broadcasting, all rows are returned. The cohort is read twice, so it
    should be materialized.
    """
    return bloom_split(df, cohort, key, max_blocks)[0]


def bloom_split(
    df: DataFrame, cohort: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see :func:`bloom_semi_join`) and definite non-matches."""
    cohort_keys = cohort.select(F.col(key).cast(df.schema[key].dataType)).dropna()
    n_keys = cohort_keys.count()
    if n_keys > max_blocks * _MOST_KEYS_PER_BLOCK:
        return df, df.limit(0)
    block_idx = F.pmod(
        F.xxhash64(key), min(math.ceil((n_keys + 1) / _KEYS_PER_BLOCK), max_blocks)
    )
    block_col = f"_block_{uuid.uuid4().hex[:8]}"
    masks = {f"{block_col}_{word}": _bit_mask(key, word) for word in range(_WORDS)}
    words = [F.bit_or(mask).alias(name) for name, mask in masks.items()]
    blocks = F.broadcast(cohort_keys.groupBy(block_idx.alias(block_col)).agg(*words))
    bit_checks = (F.col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
    might_contain = reduce(and_, bit_checks, block_idx == F.col(block_col))
    return df.join(blocks, might_contain, "left_semi"), df.join(
        blocks, might_contain, "left_anti"
    )


def _bit_mask(key: str, word: int) -> Column:
    """Return the key's single-bit mask for one word, selected by six bits of a second hash."""
    bit_idx = (
        F.shiftright(F.xxhash64(key, F.lit(1)), 6 * word).bitwiseAND(63).cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
