"""Test SimHash fingerprints, covering masks and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ebbtide.llm.components import connected_components
from ebbtide.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    simhash_components,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    lower_ascii,
    generate_random_text,
    table,
    split_on_whitespace,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = split_on_whitespace(lower_ascii(text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(fingerprints, radius=3):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(components, 2):
        if (
            (left ^ right) & UINT64_MASK
        ).bit_count() <= radius and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_simhash_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_connected_components([fp for _, fp in fingerprints])
    min_doc_ids = {}
    for doc_id, fp in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[fp], doc_id)
    return [
        (doc_id, fp, min_doc_ids.get(components[fp])) for doc_id, fp in fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    rows = [*EDGE_CASE_ROWS, (1, "Two WORDS"), (2, "two\nwords"), (3, "É")]
    for cluster_id in range(1, 6):
        words = generate_random_text(rng, 600).split()
        for version in range(12):
            words[rng.randrange(len(words))] = "edited"
            rows.append((100 * cluster_id + version, " ".join(words)))
    return [
        *rows,
        (4, "É ".lower()),
        (5, generate_random_text(rng, 70_000)),
        (None, rows[-1][1]),
    ]


def test_components_match_all_pairs_reference(spark, as_if_large, rows):
    component_rows = simhash_components(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id)
        for row in component_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_simhash_clusters(rows)
    )
    assert len({row.component_id for row in component_rows}) < len(
        {row.fingerprint for row in component_rows}
    )


def test_dedup_keeps_one_complete_row_per_component(spark, rows):
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = reference_simhash_clusters(rows)
    components = reference_connected_components([fp for _, fp, _ in expected])
    representatives = [
        (components[reference_fingerprint(row.text)], row.doc_id)
        for row in deduped.collect()
    ]
    assert len(representatives) == len(set(components.values()))
    assert set(representatives) == {
        (components[fp], min_doc_id) for _, fp, min_doc_id in expected
    }


def test_fingerprint_leaves_tied_bits_unset():
    first_hash, second_hash = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c", b"b c d")
    )
    assert fingerprint(b"a b c d") & UINT64_MASK == first_hash & second_hash


@pytest.mark.parametrize(
    ("radius", "bits"), [(0, -1), (1, -1), (3, -1), (3, 0xF0F0F), (3, 15)]
)
def test_masks_cover_all_bit_flips_within_radius(radius, bits):
    masks = np.array(build_covering_masks(radius, bits)).view(np.uint64)
    flips = [
        sum(1 << bit for bit in positions)
        for positions in combinations(range(64), radius)
    ]
    assert ((np.array(flips, np.uint64)[:, None] & masks) == 0).any(axis=1).all()
    assert masks.all()


@pytest.mark.parametrize("bucket_limit", [8, 2048])
def test_oversized_buckets_preserve_connectivity(spark, bucket_limit):
    rng = random.Random(2)
    fingerprints = {(rng.getrandbits(22) << 42) - 2**63 for _ in range(900)}
    fingerprints_df = table(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    roots = dict(
        connected_components(
            find_hamming_edges(fingerprints_df, 3, bucket_limit)
        ).collect()
    )
    components = reference_connected_components(fingerprints)
    assert roots == {
        fp: min(component)
        for fp, component in components.items()
        if fp > min(component)
    }
    assert len(roots) > 50


def test_merges_chain_and_star_graphs_across_batches(spark, as_if_large):
    chain = random.Random(3).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, node) for node in range(1000, 1100)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        roots = connected_components(
            table(spark, "node long, root long", edges)
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = [(node, 0) for node in range(1, 200)]
    assert sorted(roots) == expected + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]


def test_empty_table_has_no_components(spark):
    assert simhash_components(documents(spark, [])).count() == 0
