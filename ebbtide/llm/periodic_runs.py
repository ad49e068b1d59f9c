"""Detect and collapse periodic repetitions in text.

Generation loops and scraped widgets produce *runs*: spans in which every word equals the word one
period earlier. Checking every period would take quadratic time, so only short periods are scanned
directly. Longer ones are found at increasing scales using minimizers (Roberts et al., 2004): within
a run, the minimum n-gram hash of a window recurs exactly one period later. Consecutive equal
minimizers therefore give a seed (position and period), which is extended by comparing words.

Documents are processed independently, so there is no shuffle. Each costs ``n log n`` hashes for n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ebbtide.llm.text import (
    iter_chunks,
    select_id_and_text,
    lengths_to_offsets,
    to_utf8_bytes,
    find_word_offsets,
)
from ebbtide.tasks import map_batches

# A chunk's arrays are scanned many times, and this size keeps them in the CPU cache.
_CHUNK_BYTES = 256 << 10

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_LEFT = np.uint64(0xBF58476D1CE4E5B9)
_BOTH = np.uint64(0x94D049BB133111EB)

_POSITION_MASK = np.uint64(0xFFFFFFFF)

_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, text string"
)


@dataclass(frozen=True)
class RunRule:
    """Thresholds that determine which repetitions count as runs.

    Attributes:
        min_words: Minimum run length in words.
        min_repeats: Minimum run length in periods.
        scanned_periods: Largest period to scan directly. Only affects performance.
    """

    min_words: int = 6
    min_repeats: int = 4
    scanned_periods: int = 7

    def __post_init__(self):
        if self.min_repeats < 3 or self.scanned_periods < 1:
            raise ValueError(
                f"A run needs three repeats, and period 1 must be scanned: {self}"
            )

    def min_length(self, period: int) -> int:
        """Return the minimum length in words of a run with the given period."""
        return max(self.min_words, self.min_repeats * period)


def collapse_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Find all runs in each document and collapse each run to its first period.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the
    collapsed ``text``. Each run is maximal and has a ``start`` and ``length`` in words and its
    smallest ``period``. Runs may overlap or nest, and are sorted by start, then period. A word is
    removed, along with its preceding whitespace, if it lies in any run past that run's first
    period. All other text is unchanged.

    Null or empty text has no runs and is returned as an empty string. Text of any length is searched
    in full. Null ids and duplicate rows are preserved. Empty input gives an empty result, and other
    columns are ignored. There are no false positives; a run can be missed only if two n-grams within
    one of its periods have a 64-bit hash collision.
    """
    return map_batches(
        select_id_and_text(docs), partial(_collapse_batches, rule), _SCHEMA
    )


def find_runs(word_ids: np.ndarray, offsets: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return the start, end and period of each run, sorted by start and period.

    ``word_ids`` holds the concatenated texts, delimited by ``offsets``. Texts must not share ids.
    """
    candidates = [
        _find_runs_with_period(word_ids, period, rule)
        for period in range(1, rule.scanned_periods + 1)
    ]
    candidates += [
        _extend_seeds(word_ids, *seeds, rule)
        for seeds in _minimizer_seeds(word_ids, offsets, rule)
    ]
    runs = np.concatenate(candidates)
    # Deduplicate: a run is also detected, with the same bounds, at multiples of its period.
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_runs_with_period(
    word_ids: np.ndarray, period: int, rule: RunRule
) -> np.ndarray:
    """Return the runs with the given period that meet the minimum length."""
    is_repeat = np.concatenate(
        [[False], word_ids[period:] == word_ids[:-period], [False]]
    )
    boundaries = np.flatnonzero(is_repeat[1:] != is_repeat[:-1])
    starts = boundaries[::2]
    ends = boundaries[1::2] + period
    is_run = ends - starts >= rule.min_length(period)
    return np.stack(
        [starts[is_run], ends[is_run], np.full(is_run.sum(), period)], axis=1
    )


def _minimizer_seeds(
    word_ids: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per scale, the positions of recurring minimizers and the distances to their next match.

    A scale covers periods from ``min_period`` to ``max_period``. Its n-grams have ``max_period``
    words, so within a run they match only at multiples of the period. The window is the widest for
    which the shortest run contains two windows one period apart, both selecting the same n-gram.
    """
    doc_lengths = np.diff(offsets)
    positions = np.arange(len(word_ids))
    hashes = _combine_hashes(word_ids.view(np.uint64), np.uint64(1))
    ngram_size = 1
    min_period = rule.scanned_periods + 1
    while (doc_mask := doc_lengths >= rule.min_length(min_period)).any():
        if not doc_mask.all():
            word_mask = np.repeat(doc_mask, doc_lengths)
            doc_lengths = doc_lengths[doc_mask]
            positions = positions[word_mask]
            hashes = hashes[word_mask]
        max_period = min(2 * min_period, rule.min_repeats * min_period // 2)
        while ngram_size < max_period:
            step = min(ngram_size, max_period - ngram_size)
            hashes = _combine_hashes(hashes, np.roll(hashes, -step))
            ngram_size = ngram_size + step

        minimizers = _find_minimizers(
            hashes, (rule.min_repeats - 1) * min_period - max_period + 1
        )
        minimizers = minimizers[np.argsort(hashes[minimizers], kind="stable")]
        distances = np.diff(positions[minimizers])
        is_seed = (
            (np.diff(hashes[minimizers]) == 0)
            & (distances >= min_period)
            & (distances <= max_period)
        )
        yield positions[minimizers[:-1][is_seed]], distances[is_seed]
        min_period = max_period + 1


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes. The xorshift breaks linearity, which causes collisions on some texts."""
    mixed = (left * _LEFT + right) * _BOTH
    return mixed ^ (mixed >> np.uint64(29))


def _find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the sorted, distinct positions of the leftmost minimum hash in each sliding window."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    is_new = np.concatenate([[True], minima[1:] != minima[:-1]])
    return (minima[is_new] & _POSITION_MASK).view(np.int64)


def _extend_seeds(
    word_ids: np.ndarray, places: np.ndarray, periods: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Extend seeds into runs that meet the minimum length, skipping redundant seeds of a span."""
    seeds = np.sort(periods << 32 | places)
    runs = []
    seed_idx = 0
    while seed_idx < len(seeds):
        period, pos = divmod(int(seeds[seed_idx]), 1 << 32)
        start = pos - _common_prefix_length(
            word_ids[:pos][::-1], word_ids[: pos + period][::-1]
        )
        end = (
            pos
            + period
            + _common_prefix_length(word_ids[pos + period :], word_ids[pos:])
        )
        if end - start >= rule.min_length(period):
            runs.append((start, end, period))
        seed_idx = seeds.searchsorted(period << 32 | end - period, side="right")
    return np.array(runs, np.int64).reshape(-1, 3)


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    n_matched = 0
    while n_matched < len(shorter):
        stop = min(2 * n_matched + 64, len(shorter))
        if (mismatches := shorter[n_matched:stop] != longer[n_matched:stop]).any():
            return n_matched + int(mismatches.argmax())
        n_matched = stop
    return n_matched


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as word ids and offsets for :func:`find_runs`. Equal ids imply equal words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    doc_lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    codes = pc.dictionary_encode(word_lists.flatten()).indices.to_numpy()
    return np.repeat(
        np.arange(len(doc_lengths)) << 32, doc_lengths
    ) | codes, lengths_to_offsets(doc_lengths)


def _collapse_batches(
    rule: RunRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        word_ids, offsets = _encode_words(chunk["text"])
        starts, ends, periods = find_runs(word_ids, offsets, rule).T
        run_offsets = starts.searchsorted(offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(run_offsets))
        starts = starts - doc_starts
        ends = ends - doc_starts

        texts = to_utf8_bytes(chunk["text"])
        n_dropped = np.zeros(len(chunk), np.int64)
        for row in np.flatnonzero(np.diff(run_offsets)):
            run_slice = slice(run_offsets[row], run_offsets[row + 1])
            texts[row], n_dropped[row] = _remove_spans(
                texts[row], starts[run_slice] + periods[run_slice], ends[run_slice]
            )
        runs = pa.StructArray.from_arrays([starts, ends - starts, periods], _RUN_FIELDS)
        yield {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(offsets),
            "runs": pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
            "n_dropped": n_dropped,
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, int]:
    """Remove word spans and return the text and removed word count. No span may include word 0."""
    word_ends = len(text) - find_word_offsets(text[::-1])[::-1]
    depth_deltas = np.bincount(starts, minlength=len(word_ends)) - np.bincount(
        ends, None, len(word_ends)
    )
    word_mask = depth_deltas.cumsum() == 0
    byte_mask = np.repeat(word_mask, np.diff(word_ends, append=len(text)))
    return (
        np.frombuffer(text, np.uint8)[byte_mask].tobytes(),
        len(word_mask) - word_mask.sum(),
    )
