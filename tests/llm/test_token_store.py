"""Test Huffman coding against exhaustive search, and the token store with round trips."""

import random
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from ebbtide.llm.huffman import HuffmanCode, code_lengths
from ebbtide.llm.queries import load_word_encoder
from ebbtide.llm.token_store import (
    read_header,
    read_token_store,
    read_tokens,
    write_token_store,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_random_text,
    token_ids,
)


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    valid_lengths = [
        lengths
        for lengths in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-length for length in lengths) <= 1
    ]
    actual = tuple(code_lengths(np.array(counts), max_bits).tolist())
    assert actual in valid_lengths
    assert np.dot(actual, counts) == np.dot(valid_lengths, counts).min()


def test_codes_are_canonical_and_checkpoints_are_bit_offsets():
    bits, checkpoints = HuffmanCode([3, 1, 0, 3, 2]).encode(
        np.array([1, 4, 0, 3, 1]), 2
    )
    assert bits == bytes([0b0_10_110_11, 0b1_0_000000])
    assert checkpoints.tolist() == [0, 3, 9]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 39), min_size=1), st.integers(6, 24), st.integers(1, 9))
def test_blocks_decode_independently(ids, max_bits, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits))
    assert code.width == max_bits
    bits, checkpoints = code.encode(np.array(ids), block_size)
    blocks = [
        ids[start : start + block_size] for start in range(0, len(ids), block_size)
    ][::-1]
    sizes = np.array([len(block) for block in blocks])
    decoded = code.decode(np.frombuffer(bits, np.uint8), checkpoints[::-1], sizes)
    assert decoded.tolist() == [token for block in blocks for token in block]


def test_rejects_vocabulary_too_large_for_max_bits():
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(np.ones(5), 2)


def test_documents_round_trip_in_doc_id_order(spark, as_if_large, tmp_path):
    rng, store_dir = random.Random(7), str(tmp_path)
    rows = [
        (doc_id, generate_random_text(rng, rng.randrange(300))) for doc_id in range(300)
    ]
    rows += [*EDGE_CASE_ROWS, (400, generate_random_text(rng, 60_000))]
    write_token_store(
        documents(spark, rows),
        load_word_encoder(spark, 1),
        store_dir,
        12,
        block_tokens=100,
    )

    stored_rows = sorted(
        read_token_store(spark, store_dir).collect(), key=lambda row: row.start
    )
    tokens_per_doc = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    actual = zip([row.doc_id for row in stored_rows], tokens_per_doc)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (i, token_ids(text, 1)) for i, text in rows
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*sorted_doc_ids, None, None]
    assert [row.n_tokens for row in stored_rows] == [
        len(tokens) for tokens in tokens_per_doc
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(map(len, tokens_per_doc)),
    ][:-1]

    stream = [token for tokens in tokens_per_doc for token in tokens]
    header = read_header(spark, store_dir)
    assert header.code_lengths == code_lengths(np.bincount(stream), 12).tolist()
    assert len(header.shard_starts) > 3 and header.shard_starts[-1] == len(stream)
    for start, count in [
        (0, 1),
        (header.shard_starts[2] - 150, 333),
        (len(stream) - 5, 10),
    ]:
        assert (
            read_tokens(spark, store_dir, start, count).tolist()
            == stream[start : start + count]
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_and_single_token_stores_round_trip_and_reject_overwrite(
    spark, tmp_path, rows
):
    with pytest.raises(FileNotFoundError, match="complete token store"):
        read_token_store(spark, str(tmp_path))
    write_token_store(
        documents(spark, rows), load_word_encoder(spark, 1), str(tmp_path)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, [(2, "other")]), load_word_encoder(spark, 1), str(tmp_path)
        )
    assert read_token_store(spark, str(tmp_path)).collect() == [
        (1, 0, 1, b"\1\0\0\0")
    ] * len(rows)
