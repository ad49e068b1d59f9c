"""Test periodic run detection against a brute-force search over all periods and offsets."""

import random

import numpy as np
import pytest

from ebbtide.llm import periodic_runs
from ebbtide.llm.periodic_runs import RunRule, collapse_periodic_runs, find_runs
from ebbtide.llm.queries import build_periodic_run_report
from ebbtide.llm.text import lengths_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_random_text,
    split_on_whitespace,
)
from tests.llm.plain import remove_repeated_words, reference_run_report, reference_runs


def generate_repetitive_sequence(rng, depth=3):
    """Generate an integer sequence with nested, overlapping and partial repetitions."""
    if not depth:
        return rng.choices(range(rng.choice([2, 3, 50])), k=rng.randrange(1, 7))
    pattern = [
        word
        for _ in range(rng.randrange(1, 3))
        for word in generate_repetitive_sequence(rng, depth - 1)
    ][:70]
    repeated = (pattern * 7)[: rng.randrange(len(pattern), 6 * len(pattern) + 1)]
    return (
        generate_repetitive_sequence(rng, 0) * rng.randrange(2)
        + repeated
        + generate_repetitive_sequence(rng, 0) * rng.randrange(2)
    )


def collect_detected_runs(texts, rule=RunRule()):
    offsets = lengths_to_offsets([len(text) for text in texts])
    word_ids = np.array(
        [row << 32 | word for row, text in enumerate(texts) for word in text]
    )
    runs_by_text = [[] for _ in texts]
    for start, end, period in find_runs(word_ids, offsets, rule).tolist():
        row = offsets.searchsorted(start, "right") - 1
        runs_by_text[row].append((start - offsets[row], end - start, period))
    return runs_by_text


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(6, 4, 1), RunRule(3, 3, 1), RunRule(40, 5, 2)]
)
def test_detects_nested_and_overlapping_runs(rule):
    rng = random.Random(1)
    texts = [generate_repetitive_sequence(rng) for _ in range(300)]
    expected = [
        reference_runs(text, rule.min_words, rule.min_repeats) for text in texts
    ]
    assert collect_detected_runs(texts, rule) == expected
    assert sum(period > 16 for runs in expected for _, _, period in runs) > 20


def test_minimum_run_length_boundary_for_each_period():
    rng = random.Random(2)
    for period in range(2, 300):
        for pattern in (rng.sample(range(1000), period), [0] * (period - 1) + [1]):
            rotation = rng.randrange(period)
            run = (pattern[rotation:] + pattern[:rotation]) * 4
            full_runs, truncated_runs = collect_detected_runs([run, run[:-1]])
            assert (0, 4 * period, period) in full_runs
            assert all(
                detected_period < period for _, _, detected_period in truncated_runs
            )


def test_long_periods_are_detected_via_minimizers(monkeypatch):
    text = list(range(40)) * 4 + [99] * 6
    assert collect_detected_runs([text]) == [[(0, 160, 40), (160, 6, 1)]]
    monkeypatch.setattr(periodic_runs, "_minimizer_seeds", lambda *_: [])
    assert collect_detected_runs([text]) == [[(160, 6, 1)]]


def test_detects_pattern_that_causes_linear_hash_collisions():
    thue_morse = [i.bit_count() % 2 for i in range(4096)]
    assert collect_detected_runs([thue_morse * 4]) == [[(0, 16384, 4096)]]


def test_edge_cases_and_repetitive_texts_match_reference(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            "".join(
                f"é{w}" + rng.choice(" \n\t") for w in generate_repetitive_sequence(rng)
            ),
        )
        for n in range(120)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "a a a"),
        (201, "a a a"),
        (202, "a a a a a a b b b b b b"),
    ]
    docs = documents(spark, rows)
    actual = collapse_periodic_runs(docs).collect()
    assert to_sorted_tuples(
        (
            row.doc_id,
            row.n_words - row.n_dropped,
            [*map(tuple, row.runs)],
            split_on_whitespace(row.text),
        )
        for row in actual
    ) == to_sorted_tuples(
        (
            doc_id,
            len(remove_repeated_words(words)),
            reference_runs(words),
            remove_repeated_words(words),
        )
        for doc_id, words in [
            (doc_id, split_on_whitespace(text)) for doc_id, text in rows
        ]
    )
    report = to_sorted_tuples(
        row[:8] for row in build_periodic_run_report(docs).collect()
    )
    assert report == to_sorted_tuples(
        (i, *reference_run_report(split_on_whitespace(text))) for i, text in rows
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    docs = documents(
        spark, [(1, " Title\n\nha ha ha ha ha ha\nEnd\t"), (2, "no\n\n run ")]
    )
    collapsed = collapse_periodic_runs(docs).select("doc_id", "text")
    assert to_sorted_tuples(collapsed) == [
        (1, " Title\n\nha\nEnd\t"),
        (2, "no\n\n run "),
    ]


def test_searches_long_texts_without_truncation(spark):
    rng = random.Random(4)
    prefix = generate_random_text(rng, 300_000, 10**6)
    pattern = generate_random_text(rng, 50_000, 10**6)
    docs = documents(
        spark, [(1, " ".join([prefix, *[pattern] * 4])), (2, "a " * 500_000)]
    )
    actual = {row.doc_id: row for row in collapse_periodic_runs(docs).collect()}
    assert (
        actual[1].runs == [(300_000, 200_000, 50_000)]
        and actual[1].text == f"{prefix} {pattern}"
    )
    assert actual[2].runs == [(0, 500_000, 1)] and actual[2].text == "a "


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_has_no_runs(spark, rows):
    actual = collapse_periodic_runs(documents(spark, rows)).collect()
    assert actual == [(1, 0, [], 0, "")] * len(rows)
