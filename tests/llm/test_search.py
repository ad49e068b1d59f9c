"""Test top-k search against a brute-force reference that scores every pair."""

import math

import numpy as np
import pytest

from ebbtide.llm.block_index import BlockIndex
from ebbtide.llm.search import VectorIndex, quantize, top_k_search
from tests.llm.corpora import to_sorted_tuples, table, with_colliding_columns

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(("largest", "k"), [(1, 20), (64, 3), (10**6, 500), (2**40, 5)])
def test_top_k_is_exact_and_breaks_ties_by_smallest_id(spark, largest, k):
    values = np.random.default_rng(k).integers(-largest, largest + 1, (300, 5)).tolist()
    rows = [*enumerate(values, -20), (400, []), (401, [largest]), (420, [0] * 9)]
    edge_case_rows = [
        (None, [largest] * 5),
        (440, None),
        (460, [1, None]),
        rows[0],
        rows[1],
    ]
    vectors = with_colliding_columns(table(spark, SCHEMA, rows + edge_case_rows))
    actual = top_k_search(
        vectors.filter("vec_id % 20 = 0"), vectors, k, block_rows=4, tile_shape=(6, 70)
    )
    queries = [row for row in rows if row[0] % 20 == 0]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_top_k(queries, rows, k)
    )


def test_prunes_blocks_with_low_upper_bound():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-60, 60, (50, 32)), 64, 0) + rng.integers(
        -3, 3, (3200, 32)
    )
    index = BlockIndex(np.arange(3200), vectors.astype(np.float32), block_rows=16)
    ids = index.search(vectors[[700]].astype(np.float32), 20).ids
    assert (
        ids.tolist() == np.argsort(-vectors @ vectors[700], kind="stable")[:20].tolist()
    )
    assert index.blocks_scored <= 8


def test_batched_search_matches_single_query_results_and_pruning():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-9, 9, (30, 8)), 50, 0) + rng.integers(
        0, 2, (1500, 8)
    )
    vectors[:500], ids = vectors[0], rng.permutation(1500)
    batch_index, single_query_index = (
        BlockIndex(ids, vectors.astype(np.float32), block_rows=16) for _ in range(2)
    )
    actual = batch_index.search(vectors.astype(np.float32), 7, ids)
    for row, scores in enumerate(vectors @ vectors.T):
        expected = [
            ids[candidate]
            for candidate in np.lexsort((ids, -scores))[:8]
            if candidate != row
        ][:7]
        assert actual.ids[actual.query == row].tolist() == expected
        single_query_index.search(vectors[[row]].astype(np.float32), 7, ids[[row]])
    assert (
        batch_index.blocks_scored
        == single_query_index.blocks_scored
        < 0.5 * 1500 * batch_index.n_blocks
    )


def test_prunes_most_shards_and_blocks_for_clusters_with_noncontiguous_ids(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    visit_counts = []
    original_visit = VectorIndex._visit
    matrix = rng.integers(-60, 60, (40, 32))[rng.integers(40, size=4000)]
    rows = list(enumerate((matrix + rng.integers(-2, 3, matrix.shape)).tolist()))

    def visit_spy(index, routed, *args, **kwargs):
        visit_counts.append(routed.count())
        return original_visit(index, routed, *args, **kwargs)

    monkeypatch.setattr(VectorIndex, "_visit", visit_spy)
    index = VectorIndex.build(table(spark, SCHEMA, rows), shard_rows=40)
    actual = index.search(table(spark, SCHEMA, rows[::100]), k=5)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_top_k(rows[::100], rows, 5)
    )
    assert index.n_shards == 100 and sum(visit_counts) < 0.2 * 40 * index.n_shards
    assert index.blocks_scored.value < 0.05 * 40 * index.n_blocks


def test_quantize_floors_components_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001, 0.0156]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, []),
    ]
    embeddings = table(
        spark, "vec_id long, embedding array<float>", [*rows, (6, [-math.inf])]
    )
    assert to_sorted_tuples(quantize(with_colliding_columns(embeddings))) == [
        (1, [32, -1, 0]),
        (5, []),
    ]


def test_search_without_queries_or_candidates_returns_no_rows(spark):
    empty_df = table(spark, SCHEMA, [])
    single_row_df = table(spark, SCHEMA, [(1, [2])])
    for queries, vectors in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k_search(queries, vectors).count() == 0
    assert top_k_search(single_row_df, single_row_df, skip_own_id=False).collect() == [
        (1, 1, 1, 4)
    ]
