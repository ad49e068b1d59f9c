"""Vectorized extraction and counting of 64-bit word and prefix features over batches of texts.

Prefix features let a model generalize from a few forms of a word to its other inflections.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ebbtide.llm.text import unpack_binary_rows, lengths_to_offsets

_PREFIX_BYTES = (4, 5, 6, 7, 8)

# Fibonacci hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class SparseCounts:
    """A sparse COO matrix of counts per ``row`` and ``feature``, sorted by row."""

    row: np.ndarray
    feature: np.ndarray
    count: np.ndarray


class TokenizedTexts:
    """Texts tokenized into lowercase alphanumeric words, with one row per *passage*.

    Each text is a single passage by default. With ``passage_words``, it is split evenly into the
    fewest passages of at most that many words. ``text_of`` and ``sizes`` hold each passage's
    source text index and word count.
    """

    def __init__(self, texts: pa.Array, passage_words: int | None = None):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        space_terminated = pc.binary_join_element_wise(
            normalized.cast(pa.string()), "", " "
        )
        text_bytes, byte_offsets = unpack_binary_rows(space_terminated, np.uint8)
        word_bounds = np.flatnonzero(
            np.diff(_IS_WORD_BYTE.take(text_bytes), prepend=False)
        )
        self._starts = word_bounds[::2]
        self._lengths = word_bounds[1::2] - word_bounds[::2]

        word_offsets = np.searchsorted(self._starts, byte_offsets)
        n_words = np.diff(word_offsets)
        n_passages = np.maximum(-(-n_words // (passage_words or len(text_bytes))), 1)
        self.text_of = text_idx = np.repeat(np.arange(len(texts)), n_passages)
        passage_idx = (
            np.arange(len(text_idx)) - lengths_to_offsets(n_passages)[text_idx]
        )
        self.sizes = np.diff(
            word_offsets[text_idx]
            + passage_idx * n_words[text_idx] // n_passages[text_idx],
            append=word_offsets[-1],
        )
        self._rows = np.repeat(np.arange(len(text_idx)), self.sizes)

        padded = np.concatenate([text_bytes, np.zeros(8, np.uint8)])
        self._next_eight = np.ndarray(len(text_bytes), "<u8", padded, strides=1)
        self._heads = (
            self._next_eight[self._starts]
            & _LOW_BYTE_MASKS[np.minimum(self._lengths, 8)]
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and feature keys for whole words, then for each prefix length."""
        yield self._rows, self._whole_words()
        for prefix_len in _PREFIX_BYTES:
            has_prefix = self._lengths >= prefix_len
            yield self._rows[has_prefix], self._heads[has_prefix] & _LOW_BYTE_MASKS[
                prefix_len
            ]

    def _whole_words(self) -> np.ndarray:
        """Hash each whole word by summing position-dependent hashes of its 8-byte chunks."""
        hashes = _mix_hash(self._heads)
        long_word_idx = np.flatnonzero(self._lengths > 8)
        n_tail_chunks = (self._lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        chunk_offsets = 8 * (
            np.arange(1, len(word_idx) + 1)
            - np.repeat(lengths_to_offsets(n_tail_chunks)[:-1], n_tail_chunks)
        )
        byte_masks = _LOW_BYTE_MASKS[
            np.minimum(self._lengths[word_idx] - chunk_offsets, 8)
        ]
        chunks = self._next_eight[self._starts[word_idx] + chunk_offsets] & byte_masks
        np.add.at(
            hashes,
            word_idx,
            _mix_hash(_mix_hash(chunks) + chunk_offsets.astype(np.uint64)),
        )
        return hashes

    def vocabulary(self) -> pd.Index:
        """Return an index of the distinct features in the texts."""
        return pd.Index(
            np.concatenate([pd.unique(keys) for _, keys in self.features()])
        ).unique()

    def counts(self, vocabulary: pd.Index) -> SparseCounts:
        """Count the ``vocabulary`` features per passage, identifying each by its index position."""
        packed_coords = []
        for rows, keys in self.features():
            feature_idx = vocabulary.get_indexer(keys)
            packed_coords.append(
                rows[feature_idx >= 0] << 32 | feature_idx[feature_idx >= 0]
            )
        packed_coords, counts = np.unique(
            np.concatenate(packed_coords), return_counts=True
        )
        return SparseCounts(packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> np.uint64(31)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(31)
