"""Vectorized, length-limited canonical Huffman coding of token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from ebbtide.llm.text import lengths_to_offsets

# A code plus its bit offset within its first byte must fit in 32 bits.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, limited to ``max_bits``; unused ids get 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"No code of at most {max_bits} bits for {len(used_ids)} different ids"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)

    leaf_masks, weights = [], leaves[:0]
    for _ in range(max_bits):
        candidates = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(candidates, kind="stable")
        leaf_masks.append(order < len(leaves))
        weights = candidates[order]

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for leaf_mask in reversed(leaf_masks):
        n_selected_leaves = np.count_nonzero(leaf_mask[:n_selected])
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with codes assigned by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        self.width = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        self._in_order = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        self._table_rows = 1 << (
            self.width - self.lengths[self._in_order].astype(np.int64)
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = lengths_to_offsets(self._table_rows)[:-1]
        return codes << np.uint64(64 - self.width)

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping the next ``width`` bits to ``id * 32 + code length``."""
        entries = self._in_order * 32 + self.lengths[self._in_order]
        table = np.repeat(entries.astype(np.uint32), self._table_rows)
        return np.pad(table, (0, (1 << self.width) - len(table)))

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` MSB-first and return the bytes and each block's starting bit offset."""
        codes = self._codes.take(ids)
        offsets = lengths_to_offsets(self.lengths.take(ids))
        starts = offsets[:-1]
        total_bits = int(offsets[-1])
        shifts = (starts & 63).view(np.uint64)
        first_in_word = np.searchsorted(starts, np.arange(0, starts[-1] + 1, 64))
        last_in_word = np.append(first_in_word[1:], len(ids)) - 1

        words = np.append(
            np.bitwise_or.reduceat(codes >> shifts, first_in_word), np.uint64(0)
        )
        # Carry the overflow bits of each word's last code into the next word.
        words[1:] |= (
            codes[last_in_word]
            << (np.uint64(63) - shifts[last_in_word])
            << np.uint64(1)
        )
        return (
            words.astype(">u8").tobytes()[: (total_bits + 7) // 8],
            starts[::block_tokens].copy(),
        )

    def decode(
        self, encoded: np.ndarray, bit_offsets: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode token ids from the blocks starting at ``bit_offsets`` in a byte array.

        Blocks are independent, so they are decoded in lockstep with one table lookup per step.
        """
        padded = np.concatenate([encoded, np.zeros(4, np.uint8)])
        next_32_bits = np.ndarray(len(encoded) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        n_steps = int(block_sizes.max(initial=0))
        entries = np.empty((n_steps, len(block_sizes)), np.uint32)
        positions = bit_offsets.astype(np.int64)
        for step in range(n_steps):
            lookahead = next_32_bits.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            entries[step] = self._table.take(lookahead >> (32 - self.width))
            positions += entries[step] & 31
        return entries.T[np.arange(n_steps) < block_sizes[:, None]] >> 5
