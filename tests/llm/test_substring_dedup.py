"""Test substring deduplication against a brute-force lookup of every sliding window."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbtide.llm import substring_dedup
from ebbtide.llm.rlz import ReferenceIndex, merge_spans
from ebbtide.llm.substring_dedup import SegmentLayout, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_random_text,
    split_on_whitespace,
)


def windows(sequence, size):
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def reference_substring_dedup(rows, window_size):
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in windows(split_on_whitespace(text), window_size):
            min_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_on_whitespace(text), set()
        for start, window in enumerate(windows(words, window_size)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + window_size))
        yield doc_id, len(words), len(removed_positions), [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]


def result(spark, rows, layout):
    return [
        (
            row.doc_id,
            row.n_words,
            sum(end - start for start, end in row.spans),
            split_on_whitespace(row.text),
        )
        for row in remove_repeated_passages(documents(spark, rows), layout).collect()
    ]


@pytest.mark.parametrize(
    "layout", [SegmentLayout(), SegmentLayout(13, 3, 2), SegmentLayout(5, 1, 1)]
)
def test_removes_exactly_the_duplicate_windows(spark, as_if_large, layout):
    rng = random.Random(4)
    # A two-word vocabulary produces overlapping matches that a greedy parse could miss.
    rows = [
        (doc_id, generate_random_text(rng, rng.randrange(150), vocabulary=2))
        for doc_id in range(60)
    ]
    long_text = generate_random_text(rng, 30_000)
    passage = generate_random_text(rng, 60)
    rows += [
        (100, long_text),
        (101, f"new {long_text} end"),
        (None, long_text),
        (102, long_text[70_000:70_400]),
    ]
    rows += [
        (doc_id, f"{generate_random_text(rng, 9)}\n{passage}")
        for doc_id in range(200, 300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (905, EDGE_CASE_ROWS[3][1]),
        (906, f"{EDGE_CASE_ROWS[5][1]} {EDGE_CASE_ROWS[6][1]}"),
    ]
    expected = reference_substring_dedup(rows, layout.window)
    assert to_sorted_tuples(result(spark, rows, layout)) == to_sorted_tuples(expected)


def test_removes_every_occurrence_of_passage_in_long_document(spark):
    rng = random.Random(5)
    passage = generate_random_text(rng, 20)
    filler = generate_random_text(rng, 10_000)
    original_doc = documents(spark, [(1, passage)])
    long_doc = documents(spark, [(2, f"{passage} {filler} " * 3)])
    deduped = (
        remove_repeated_passages(original_doc.union(long_doc.coalesce(1)))
        .filter("doc_id = 2")
        .first()
    )
    assert deduped.spans == [(start, start + 20) for start in (0, 10_020, 20_040)]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c d"), (2, " x\ty\n\na  b\nc z\n"), (3, "A b c, b c")]
    deduped = remove_repeated_passages(documents(spark, rows), SegmentLayout(window=3))
    assert to_sorted_tuples(deduped) == [
        (1, 4, [], "a b c d"),
        (2, 6, [(2, 5)], " x\ty\n\nz\n"),
        (3, 5, [], "A b c, b c"),
    ]


def test_detects_match_spanning_two_short_factors():
    reference = ReferenceIndex(["xab", "abcd"])
    assert list(reference.factors("xabcd")) == [(0, 3), (3, 5)]
    assert list(reference.repeated_spans("xabcd", 4)) == [(1, 5)]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(st.text("abc", max_size=15)),
    st.text("abcd", max_size=40),
    st.integers(1, 6),
)
def test_spans_cover_exactly_the_shared_windows(blocks, text, size):
    reference_windows = {window for block in blocks for window in windows(block, size)}
    shared_spans = [
        (start, start + size)
        for start, window in enumerate(windows(text, size))
        if window in reference_windows
    ]
    assert merge_spans(
        ReferenceIndex(blocks).repeated_spans(text, size)
    ) == merge_spans(shared_spans)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a b")]])
def test_tables_without_windows_pass_through(spark, rows):
    assert result(spark, rows, SegmentLayout()) == list(
        reference_substring_dedup(rows, 13)
    )


def test_frequent_passage_does_not_cause_partition_skew(spark, monkeypatch):
    def with_blocks_spy(routes, blocks):
        joined = original_with_blocks(routes, blocks)
        partition_counts = joined.groupBy(F.spark_partition_id()).agg(F.count("words"))
        partition_sizes.extend(size for _, size in partition_counts.collect())
        return joined

    rng = random.Random(21)
    partition_sizes = []
    original_with_blocks = substring_dedup.with_blocks
    frequent_passage = generate_random_text(rng, 20)
    rows = [
        (n, f"{generate_random_text(rng, 5)} {frequent_passage * (n % 3 == 0)}")
        for n in range(12_000)
    ]
    monkeypatch.setattr(substring_dedup, "with_blocks", with_blocks_spy)
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", False)
    no_aqe_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert to_sorted_tuples(
        result(no_aqe_session, rows, SegmentLayout())
    ) == to_sorted_tuples(reference_substring_dedup(rows, 13))
    assert (
        sum(partition_sizes) >= 3999 and max(partition_sizes) < sum(partition_sizes) / 3
    )
