"""Test source mixing: targets, quotas, recursive shard splitting and the mixed corpus."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from ebbtide.llm.mixing import compute_capped_targets, mix_sources, compute_shard_quota
from ebbtide.llm.queries import rotating_weights
from ebbtide.llm.swaps import find_closest_counts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    generate_random_text,
    table,
    with_colliding_columns,
    split_on_whitespace,
)

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            w for source, w in enumerate(weights) if source not in capped
        )
        shares = [remaining * weight / uncapped_weight for weight in weights]
        targets = [
            3 * sizes[s] if s in capped else share for s, share in enumerate(shares)
        ]
        over_cap = {
            source
            for source, target in enumerate(targets)
            if target > 3 * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    sources = rng.choices(["hot", "B", "a", "é", "😀", "￿"], [30, 9, 1, 9, 5, 3], k=700)
    rows = [
        (i, generate_random_text(rng, rng.randrange(80)), source)
        for i, source in enumerate(sources)
    ]
    rows += [(800, generate_random_text(rng, 9000), "hot"), (801, None, "wordless")]
    return rows + [(*row, None) for row in EDGE_CASE_ROWS]


def test_sources_reach_their_targets_with_whole_documents(spark, as_if_large, rows):
    docs = with_colliding_columns(table(spark, SCHEMA, rows))
    mixture = mix_sources(docs, rotating_weights, block_docs=2, shard_blocks=30)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    names = [*sorted(sizes.keys() - {None}), None]
    targets = dict(
        zip(
            names, reference_targets([sizes[n] for n in names], rotating_weights(names))
        )
    )

    doc_stats = mixture.documents.collect()
    assert to_sorted_tuples(row[:4] for row in doc_stats) == to_sorted_tuples(
        (doc_id, source, len(split_on_whitespace(text)), sizes[source])
        for doc_id, text, source in rows
    )
    assert {row.source: row.target for row in doc_stats} == pytest.approx(targets)

    mixed = mixture.apply(docs).collect()
    copy_counts = Counter(row[:3] for row in mixed)
    input_counts = Counter(rows)
    assert copy_counts.keys() <= input_counts.keys() and mixed[0]["a.b"] == "extra"
    for source, target in targets.items():
        sampled_words = sum(
            len(split_on_whitespace(row.text)) for row in mixed if row.source == source
        )
        assert sampled_words == pytest.approx(target, abs=10)
        epochs = [
            copy_counts[row] / count
            for row, count in input_counts.items()
            if row[2] == source
        ]
        assert max(epochs) <= min(3, min(epochs) + 1)

    shards = defaultdict(list)
    for row in mixed:
        shards[row.shard].append(row.position)
    assert sorted(shards) == list(range(len(shards))) and len(shards) > 8
    assert all(
        positions == list(range(len(positions))) for positions in shards.values()
    )
    assert all(50 <= len(positions) <= 60 for positions in shards.values())


def test_mix_depends_on_seed_but_not_partitioning(spark, rows):
    docs = table(spark, SCHEMA, rows)
    weights = {"hot": 1, None: 0.5}

    def collect_placements(docs, seed):
        placements = mix_sources(docs, weights, budget=0.3, seed=seed).placements
        return to_sorted_tuples(
            placements.select("doc_id", "epoch", "shard", "position")
        )

    baseline = collect_placements(docs, 1)
    assert (
        baseline
        == collect_placements(docs.repartition(7, "text"), 1)
        != collect_placements(docs, 2)
    )
    assert {doc_id for doc_id, *_ in baseline} <= {
        row[0] for row in rows if row[2] in weights
    }


def test_small_source_target_error_matches_exhaustive_search(spark):
    rng = random.Random(20)
    sizes = {
        f"s{n:02d}": rng.sample(range(1, 400), rng.randrange(1, 7)) for n in range(40)
    }
    rows = [
        (None, "a " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs = table(spark, SCHEMA, rows)
    mixture = mix_sources(docs, rotating_weights)
    copy_counts = Counter(
        (row.source, len(row.text) // 2) for row in mixture.apply(docs).collect()
    )
    n_unbalanced = 0
    for source, target in (
        mixture.documents.select("source", "target").distinct().collect()
    ):
        candidates = np.array([*product(range(4), repeat=len(sizes[source]))])
        errors = np.abs(candidates @ sizes[source] - round(target))
        actual_counts = np.array([copy_counts[source, size] for size in sizes[source]])
        balanced_error = errors[np.ptp(candidates, axis=1) <= 1].min()
        is_balanced = balanced_error <= max(round(target) / 100, errors.min())
        expected_error = balanced_error if is_balanced else errors.min()
        assert abs(actual_counts @ sizes[source] - round(target)) == expected_error
        assert actual_counts.max() <= 3 and (np.ptp(actual_counts) <= 1) == is_balanced
        n_unbalanced += not is_balanced
    assert 5 < n_unbalanced < 35


def test_closest_counts_reach_target_when_required_document_is_last():
    sizes = np.append(np.arange(1, 500) * 100, 7)
    counts = np.zeros(500, int)
    assert sizes @ find_closest_counts(sizes, counts, counts, counts + 1, 307) == 307
    sizes, zeros, max_counts = np.array([[6, 10**9], [0, 0], [10**9, 5]])
    assert sizes @ find_closest_counts(
        sizes, zeros, zeros, max_counts, 10**10
    ) == pytest.approx(1e10, rel=1e-4)


def test_shard_quotas_are_exact_for_trillions_of_blocks():
    quotas = np.array([3 * 10**12, 5, 10**12])
    (_, left), (offsets, right) = (
        compute_shard_quota(quotas, shard, 2, seed=0) for shard in (0, 1)
    )
    assert (left == offsets).all() and (left + right == quotas).all()
    assert right.sum() - left.sum() == 1


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    assert compute_capped_targets([1, 10, 89], [1, 1, 1], 1, 3) == [3, 30, 67]
    assert compute_capped_targets([5, 5], [1, 0], 4, 3) == [15, 0]


def test_shards_partition_quotas_without_gaps_or_overlap():
    quotas = np.array([500, 0, 3, 97])
    allocated = np.zeros(4, int)
    for shard in range(13):
        offsets, shard_quota = compute_shard_quota(quotas, shard, 13, seed=0)
        assert offsets.tolist() == allocated.tolist() and shard_quota.sum() in (46, 47)
        allocated += shard_quota
    assert allocated.tolist() == quotas.tolist()


def test_shard_quota_follows_hypergeometric_distribution():
    samples = [
        compute_shard_quota(np.array([30, 70]), 2, 5, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(20 * 0.3, abs=0.1)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.08)


@pytest.mark.parametrize("wordless", [[], [(None, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, wordless):
    docs = table(spark, SCHEMA, wordless)
    mixture = mix_sources(docs, rotating_weights)
    assert (
        mixture.documents.count() == len(wordless) and mixture.apply(docs).count() == 0
    )
