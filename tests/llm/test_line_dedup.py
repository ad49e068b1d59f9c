"""Test line deduplication against a dict-based reference, including after inserts and deletes."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm import line_dedup
from ebbtide.llm.cuckoo import CuckooFilter, FilterFullError
from ebbtide.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.corpora import EDGE_CASE_ROWS, documents, to_sorted_tuples, lower_ascii


def reference_line_dedup(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    owners = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for line in (text or "").split("\n"):
            owners.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if doc_id is None
            or len(normalize(x)) < 10
            or owners[normalize(x)] == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def assert_deduplicated(result_df, rows):
    result_df = result_df.select("doc_id", "text", "n_lines", "n_dropped")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(reference_line_dedup(rows))


def generate_rows(ids, seed):
    rng = random.Random(seed)
    return [
        (i, "\n".join(f"line number {rng.randrange(900)}" for _ in range(6)))
        for i in ids
    ]


def test_keeps_shared_lines_only_in_first_document(spark, as_if_large):
    long_text = "\n".join(f"one of very many lines: {i}" for i in range(30_000))
    rows = [
        *EDGE_CASE_ROWS,
        *generate_rows(range(100, 300), 8),
        (
            1,
            "Shared Line Here\nshared line here\n123456789\n1234567890\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ",
        ),
        (2, " \tSHARED line here\r\n123456789\n\n1234567890\nééééééééé\néééééééééé\n"),
        (3, "shared line here"),
        (None, "shared line here"),
        (4, long_text),
        (5, f"{long_text}\nits own last line"),
        (905, f"{EDGE_CASE_ROWS[3][1]}\n{EDGE_CASE_ROWS[5][1]}"),
    ]
    result_df = dedup_lines(documents(spark, rows))
    assert result_df.first()["a.b"] == "extra"
    assert_deduplicated(result_df, rows)


def test_hot_key_line_is_distributed_across_tasks(spark, as_if_large):
    rows = [
        (doc_id, f"all rights reserved\nline number {doc_id // 2}")
        for doc_id in range(5000)
    ]
    index = LineIndex.empty(spark).insert(documents(spark, rows))
    assert max(line_dedup.hot_keys(index.holders, "high").values()) > 8
    assert_deduplicated(index.dedup(documents(spark, rows)), rows)


def test_delete_reverts_insert(spark, tmp_path):
    initial_rows = generate_rows(range(500, 540), 9)
    lower_id_rows = generate_rows(range(300), 10)
    small_batch = generate_rows(range(400, 404), 11)
    initial_index = LineIndex.empty(spark, shards=3).insert(
        documents(spark, initial_rows)
    )
    updated_index = initial_index.insert(
        documents(spark, small_batch + initial_rows[:5])
    ).insert(documents(spark, lower_id_rows))
    all_rows = initial_rows + small_batch + lower_id_rows
    assert_deduplicated(updated_index.dedup(documents(spark, all_rows)), all_rows)

    updated_index.save(str(tmp_path))
    deletes_df = documents(
        spark, [*small_batch, *lower_id_rows, (None, None), (9999, None)]
    )
    reverted_index = LineIndex.load(spark, str(tmp_path)).delete(deletes_df)
    assert_deduplicated(
        reverted_index.dedup(documents(spark, initial_rows)), initial_rows
    )
    assert to_sorted_tuples(reverted_index.counts) == to_sorted_tuples(
        initial_index.counts
    )
    fingerprints = np.frombuffer(
        b"".join(row.content for row in reverted_index.filters.collect()), "<u2"
    )
    assert (
        np.count_nonzero(fingerprints)
        == initial_index.counts.filter("refs > 1").count()
    )


def test_index_reshards_when_shard_capacity_is_exceeded(spark, tmp_path):
    initial_rows = generate_rows(range(20), 12)
    new_rows = generate_rows(range(20, 300), 13)
    initial_index = replace(LineIndex.empty(spark, shards=1), shard_keys=50).insert(
        documents(spark, initial_rows)
    )
    initial_index.save(str(tmp_path))
    updated_index = LineIndex.load(spark, str(tmp_path)).insert(
        documents(spark, new_rows)
    )
    assert initial_index.shards == 1 < updated_index.shards
    key_counts = [
        np.count_nonzero(np.frombuffer(row.content, "<u2"))
        for row in updated_index.filters.collect()
    ]
    assert (
        max(key_counts) <= 50
        and sum(key_counts) == updated_index.counts.filter("refs > 1").count()
    )
    assert_deduplicated(
        updated_index.dedup(documents(spark, initial_rows + new_rows)),
        initial_rows + new_rows,
    )


@pytest.mark.parametrize("batch_rows", [1, 2, 100])
def test_lines_are_probed_against_their_shard_filter(batch_rows):
    key_a, key_b = 5 << 32, 9 << 32
    filter_a, filter_b = (
        CuckooFilter.holding(np.array([key])).to_bytes() for key in (key_a, key_b)
    )
    rows = {
        "run": [0, 0, 1, 1, 1, 3, 4, 5, 5],
        "low": [None, None, key_a, key_b, key_a, key_a, None, key_a, key_b],
        "content": [filter_a, filter_a, None, None, None, None, filter_b, None, None],
    }
    matches = pa.Table.from_batches(
        line_dedup._probe_filters(pa.table(rows).to_batches(batch_rows))
    )
    assert matches.drop("content").to_pydict() == {
        "run": [1, 1, 5],
        "low": [key_a, key_a, key_b],
    }


def test_cuckoo_filter_supports_insert_and_remove_with_few_false_positives():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 230_000)
    members, to_remove, non_members = np.split(hashes, [20_000, 30_000])
    cuckoo_filter = CuckooFilter.holding(members)
    cuckoo_filter.insert(to_remove)
    assert cuckoo_filter.contains(hashes[:30_000]).all()
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    cuckoo_filter.remove(to_remove)
    assert cuckoo_filter.contains(members).all()
    assert (
        cuckoo_filter.contains(to_remove).mean() < 0.001
        and cuckoo_filter.contains(non_members).mean() < 0.0002
    )
    with pytest.raises(FilterFullError):
        cuckoo_filter.insert(non_members)


def test_keys_with_same_fingerprint_are_removed_independently():
    colliding_keys = np.array([5 << 32, (5 << 32) + (1 << 30)])
    cuckoo_filter = CuckooFilter.holding(colliding_keys)
    cuckoo_filter.remove(colliding_keys[:1])
    assert cuckoo_filter.contains(colliding_keys[1:]).all()


def test_empty_input_returns_no_lines(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
