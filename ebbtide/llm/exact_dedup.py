"""Exact deduplication by progressive refinement, using only DataFrame functions.

Documents are grouped by length, and those with equal lengths by a prefix hash. Only the remaining
duplicate candidates are read again and hashed in full. Text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.frames import private, with_group_aggregates
from ebbtide.llm.text import collapse_whitespace, text_or_empty
from ebbtide.storage import materialize


def exact_duplicates(
    docs: DataFrame, prefix_chars: int = 128, filter_words: int = 1 << 20
) -> DataFrame:
    """Group documents whose texts are equal after collapsing whitespace runs to single spaces.

    Returns one row per row of ``docs``, with every column except ``text``, plus:

    * ``keep_id``: the smallest ``doc_id`` in the group;
    * ``group_size``: the number of rows in the group;
    * ``kept``: true for exactly one row per group, which has that smallest id.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids
    sort last. Identical rows are counted separately, and only one is kept. Empty input gives an
    empty result. Result columns overwrite input columns of the same name.

    Args:
        prefix_chars: the number of leading characters included in the prefix hash.
        filter_words: the maximum size, in 64-bit words, of the broadcast bitmap that selects
            candidates for the second scan. Bit collisions cause unnecessary hashing but do not
            affect the result.
    """
    length, prefix, digest, row_id = map(private, ("length", "prefix", "digest", "row"))
    text = collapse_whitespace(text_or_empty())
    summary_cols = {
        length: F.octet_length(text),
        prefix: F.xxhash64(F.substring(text, 1, prefix_chars)),
        row_id: F.monotonically_increasing_id(),
    }
    summary_df = materialize(docs.withColumns(summary_cols).drop("text"))

    same_length_df = _find_duplicate_rows(
        summary_df.select("doc_id", *summary_cols), [length], row_id
    )
    same_prefix_df = _find_duplicate_rows(same_length_df, [length, prefix], row_id)
    bitmap = _build_id_bitmap(same_prefix_df, filter_words)

    unique_df = _filter_by_bitmap(summary_df, bitmap, filter_words, "left_anti").drop(
        *summary_cols
    )
    hashed_df = materialize(
        _filter_by_bitmap(docs, bitmap, filter_words, "left_semi")
        .withColumns(
            {
                digest: F.unhex(F.sha2(text, 256)),
                row_id: F.monotonically_increasing_id(),
            }
        )
        .drop("text")
    )

    size, min_rank = private("size"), private("first")
    rank = F.struct(F.isnull("doc_id").alias("last"), F.col("doc_id"), F.col(row_id))
    aggregates = {size: (F.count("*"), F.sum), min_rank: (F.min(rank), F.min)}
    grouped_df = (
        with_group_aggregates(hashed_df, [digest], row_id, aggregates)
        .withColumns(
            _dedup_result_columns(
                F.col(min_rank)["doc_id"], F.col(size), F.col(min_rank) == rank
            )
        )
        .drop(digest, row_id, size, min_rank)
    )
    singleton_cols = _dedup_result_columns(
        F.col("doc_id"), F.lit(1).cast("long"), F.lit(True)
    )
    return unique_df.withColumns(singleton_cols).union(grouped_df)


def _dedup_result_columns(
    keep_id: Column, group_size: Column, is_kept: Column
) -> dict[str, Column]:
    return {"keep_id": keep_id, "group_size": group_size, "kept": is_kept}


def _find_duplicate_rows(df: DataFrame, keys: list[str], row_id: str) -> DataFrame:
    """Return the rows whose ``keys`` match at least one other row."""
    counted_df = with_group_aggregates(
        df, keys, row_id, {"members": (F.count("*"), F.sum)}
    )
    return counted_df.filter(F.col("members") > 1).drop("members")


def _bitmap_position(n_words: int) -> tuple[Column, Column]:
    id_hash = F.xxhash64("doc_id")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    return F.pmod(F.shiftright(id_hash, 6), n_words), mask


def _build_id_bitmap(df: DataFrame, n_words: int) -> DataFrame:
    word_index, mask = _bitmap_position(n_words)
    return materialize(df.groupBy(word_index.alias("word")).agg(F.bit_or(mask)))


def _filter_by_bitmap(
    df: DataFrame, bitmap: DataFrame, n_words: int, how: str
) -> DataFrame:
    word_index, mask = _bitmap_position(n_words)
    word_col = private("word")
    bits_col = private("bits")
    is_set = (word_index == F.col(word_col)) & (F.col(bits_col).bitwiseAND(mask) != 0)
    return df.join(F.broadcast(bitmap.toDF(word_col, bits_col)), is_set, how)
