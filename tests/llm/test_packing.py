"""Test tokenization against the tokenizers library, and sequence packing against its constraints."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm import tokenizing
from ebbtide.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from ebbtide.llm.queries import VOCABULARY_FILE, load_word_encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_random_text,
    token_ids,
    vocabulary_path,
)


def reference_pieces(rows, max_tokens):
    for doc_id, text in rows:
        ids = token_ids(text, 0)
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            piece_tokens = np.array(ids[start : start + max_tokens], "<u4")
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def validate_sequences(pieces, capacity):
    """Assert that sequences are contiguous and within capacity, and return their piece lengths."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    for lengths in sequences.values():
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        attention = sum(length**2 for length in lengths) / capacity.tokens**2
        assert attention <= capacity.attention or len(lengths) == 1
    return sequences


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 20_000)
    parts = [
        *"aAZ19'.,<|> \t\n\r\x0b\x1c\x85\xa0éİΣ日😀\u0301\u2003",
        "'s",
        "<|endoftext|>",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += [f"A{char}, {char}b {char}" for char in map(chr, range(0x500))]
    encoder = tokenizing.TextEncoder.from_file(spark, vocabulary_path(name), end_id=7)
    assert encoder.by_word == (name == VOCABULARY_FILE)
    actual = [
        text_tokens.tolist()
        for _, ids, offsets in encoder.encode_chunks(
            pa.table({"text": texts}).to_batches(100)
        )
        for text_tokens in np.split(ids, offsets[1:-1])
    ]
    assert actual == [token_ids(text, 7, name) for text in texts]


@pytest.mark.parametrize(
    ("capacity", "pool_pieces"),
    [
        (SequenceCapacity(), 8192),
        (SequenceCapacity(128, documents=3, attention=0.5), 20),
    ],
)
def test_every_token_is_packed_once_within_all_capacities(spark, capacity, pool_pieces):
    rng = random.Random(6)
    rows = [
        (doc_id, generate_random_text(rng, int(rng.expovariate(1 / 60))))
        for doc_id in range(400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (500, generate_random_text(rng, 30_000)),
        (501, "a " * 2047),
        (502, "a " * 2048),
    ]
    rows += [(None, "one row, many times")] * 300
    packed = pack_documents(
        documents(spark, rows), load_word_encoder(spark, 0), capacity, pool_pieces
    )
    pieces = packed.collect()
    expected = reference_pieces(rows, capacity.tokens)
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(expected)
    sequences = validate_sequences(pieces, capacity)
    if capacity == SequenceCapacity():
        min_sequences = math.ceil(
            sum(piece.length for piece in pieces) / capacity.tokens
        )
        assert len(sequences) <= min_sequences + 2


def test_duplicate_rows_are_distributed_across_pools(spark):
    docs = spark.range(0, 4000, 1, 8).selectExpr(
        "bigint(NULL) AS doc_id", "'a' AS text"
    )
    pieces = pack_documents(
        docs, load_word_encoder(spark, 0), SequenceCapacity(16), pool_pieces=200
    ).collect()
    assert (
        len(pieces) == 4000
        and len(validate_sequences(pieces, SequenceCapacity(16))) == 500
    )
    assert max(Counter(piece.sequence_id % 40 for piece in pieces).values()) < 400


@pytest.mark.parametrize("pool_pieces", [8192, 500])
def test_short_documents_pack_optimally_regardless_of_partitioning(spark, pool_pieces):
    docs = spark.range(4000).selectExpr(
        "least(id, 3000) AS doc_id", "'a b c d' AS text"
    )
    first, second = (
        pack_documents(
            partitioned_df, load_word_encoder(spark, 0), pool_pieces=pool_pieces
        ).collect()
        for partitioned_df in (docs.coalesce(1), docs.repartition(3, "doc_id"))
    )
    assert len(validate_sequences(first, SequenceCapacity())) == 10 and sorted(
        first
    ) == sorted(second)


def reference_best_fit(lengths, capacity):
    limits = (
        capacity.tokens,
        capacity.documents,
        capacity.attention * capacity.tokens**2,
    )

    def compute_residuals(sequence):
        usage = sum(sequence), len(sequence), sum(length**2 for length in sequence)
        return [(limit - used) / limit for used, limit in zip(usage, limits)]

    def compute_norm(sequence):
        return sum(
            weight * residual**2
            for weight, residual in zip(capacity.weights, compute_residuals(sequence))
        )

    sequences = []
    for length in lengths:
        candidates = [
            n
            for n, sequence in enumerate(sequences)
            if min(compute_residuals([*sequence, length])) >= 0
        ]
        best_index = min(
            candidates,
            key=lambda n: compute_norm([*sequences[n], length]),
            default=len(sequences),
        )
        sequences += [[]] * (not candidates)
        yield best_index, sum(sequences[best_index])
        sequences[best_index].append(length)


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(), SequenceCapacity(1024, 4, 0.25, (1, 0.5, 2))]
)
def test_best_fit_matches_brute_force_reference(capacity):
    lengths = (
        np.random.default_rng(3)
        .exponential(300, 600)
        .clip(1, capacity.tokens)
        .astype(int)
    )
    assert [*zip(*pack_best_fit(lengths, capacity))] == [
        *reference_best_fit(lengths.tolist(), capacity)
    ]


def test_best_fit_selects_feasible_sequence_with_lowest_residual_norm():
    lengths = np.array([5, 7, 1, 1, 1])
    by_tokens = pack_best_fit(lengths, SequenceCapacity(10, weights=(1, 0, 0)))
    assert [part.tolist() for part in by_tokens] == [[0, 1, 1, 1, 1], [0, 0, 7, 8, 9]]
    assert pack_best_fit(lengths, SequenceCapacity(10, documents=2))[0].tolist() == [
        0,
        1,
        1,
        0,
        2,
    ]
    assert pack_best_fit(lengths, SequenceCapacity(10, attention=0.5))[0].tolist() == [
        0,
        1,
        1,
        0,
        0,
    ]
    assert (
        pack_best_fit(np.array([4, 4, 7, 1]), SequenceCapacity(10, weights=(1, 0, 0)))[
            0
        ][-1]
        == 0
    )
    assert (
        pack_best_fit(np.array([4, 4, 7, 1]), SequenceCapacity(10, weights=(0, 0, 1)))[
            0
        ][-1]
        == 1
    )


def test_assembled_sequences_order_pieces_by_length_then_doc_id(spark):
    docs = documents(spark, [(3, "a"), (1, "b"), (2, "c d")])
    (sequence,) = assemble_sequences(
        pack_documents(docs, load_word_encoder(spark, 0))
    ).collect()
    assert (sequence.doc_ids, sequence.lengths) == ([2, 1, 3], [3, 2, 2])
    expected = [token for text in ("c d", "b", "a") for token in token_ids(text, 0)]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(documents(spark, []), load_word_encoder(spark, 0)).count() == 0
    )
