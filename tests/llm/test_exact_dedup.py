"""Test exact deduplication against a reference that groups by full text."""

import random
import re
from collections import defaultdict

import pytest

from ebbtide.llm.exact_dedup import exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_random_text,
)

LONG_TEXT = generate_random_text(random.Random(0), 200_000)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "same  text\r\n here"),
    (2, "same text\x0bhere"),
    (3, "same text here "),
    (4, "Same text here"),
    (None, "same text here"),
    (5, "a\N{NO-BREAK SPACE}b"),
    (6, "a  b"),
    (7, f"{LONG_TEXT} a"),
    (8, f"{LONG_TEXT} b"),
    (9, f"{LONG_TEXT}\n\na"),
    (10, EDGE_CASE_ROWS[6][1]),
    *[(doc_id, "a third of all rows") for doc_id in range(100, 400)],
]


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("settings", [{}, {"prefix_chars": 2, "filter_words": 1}])
def test_duplicate_groups_match_full_text_grouping(spark, as_if_large, settings):
    result_df = exact_duplicates(documents(spark, ROWS), **settings)
    assert "text" not in result_df.columns and result_df.first()["a.b"] == "extra"
    actual = result_df.select("doc_id", "keep_id", "group_size", "kept")
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_exact_duplicates(ROWS)
    )


def test_fully_hashes_only_candidate_groups_and_uses_no_python_udfs(spark, monkeypatch):
    df_class, captured_dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    rows = [(1, "alone in length"), (2, "abcd"), (3, "xbcd"), (4, "abce"), (5, "abcd")]
    captured_dfs.append(exact_duplicates(documents(spark, rows), prefix_chars=2))

    plans = {
        df: df._jdf.queryExecution().optimizedPlan().toJSON() for df in captured_dfs
    }
    (hashed_df,) = [df for df, plan in plans.items() if "Sha2" in plan]
    assert sorted(row.doc_id for row in hashed_df.collect()) == [2, 4, 5]
    assert not any("PythonUDF" in plan for plan in plans.values())


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
