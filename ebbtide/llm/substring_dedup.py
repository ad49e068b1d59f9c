"""Substring deduplication using relative Lempel-Ziv (RLZ) parsing.

Each document is split into short, overlapping reference blocks, and every word window in a block
is indexed by its hash. The index maps each document to earlier blocks that together contain all
its duplicate windows; no other block could contribute an additional long factor. The document is
then parsed against the words of those blocks, so a hash collision never causes text to be removed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ebbtide.llm.frames import skew_aware_left_join, materialize_and_release
from ebbtide.llm.rlz import ReferenceIndex, Span, merge_spans
from ebbtide.llm.text import (
    pack_binary_rows,
    unpack_binary_rows,
    iter_chunks,
    select_id_and_text,
    lengths_to_offsets,
    to_utf8_bytes,
    find_word_offsets,
)
from ebbtide.operators.skew import piece_count
from ebbtide.tasks import map_batches, map_groups

# Bytes of text covered by one index bucket, which amounts to at most two million windows.
_TEXT_BYTES_PER_BUCKET = 4 << 20
_BUCKETS_PER_TASK = 4

# Hash bytes stored per index entry; the bucket id implies most of the remaining bits.
_HASH_BYTES = 7

# The odd number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ROUTE_COLUMNS = ("doc_id", "segment", "source_id", "block")


@dataclass(frozen=True)
class SegmentLayout:
    """Window, block and segment sizes for splitting documents. Only ``window`` affects the result.

    Attributes:
        window: minimum number of consecutive words that count as a repeated passage.
        block_windows: number of windows that start in each reference block.
        segment_blocks: number of blocks per segment. Each segment of a long document is parsed
            against its own reference, which bounds memory usage.
    """

    window: int = 13
    block_windows: int = 64
    segment_blocks: int = 16

    def block(self, words: list[bytes], number: int, size: int = 1) -> list[bytes]:
        """Return the words of all windows in ``size`` blocks, starting at block ``number``."""
        start = number * self.block_windows
        return words[start : start + size * self.block_windows + self.window - 1]


def remove_repeated_passages(
    docs: DataFrame, layout: SegmentLayout = SegmentLayout()
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words`` (before removal), ``spans`` (the
    removed word ranges, as ``[start, end)``) and ``text`` (the remaining text, with its original
    whitespace). Windows are matched against the input, not the deduplicated output.

    Null texts are treated as empty, and texts are never truncated. Rows that share an id are
    deduplicated against smaller ids but not against each other. Rows with a null id are neither
    modified nor used as references. Empty input gives an empty result; other columns are ignored.
    """
    if min(layout.window, layout.block_windows, layout.segment_blocks) < 1:
        raise ValueError(f"Sizes must be positive: {layout}")
    texts = select_id_and_text(docs)
    texts_with_id = texts.filter(F.isnotnull("doc_id"))
    routes = _build_routes(texts_with_id, layout)

    required_blocks = routes.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block")
    )
    blocks = map_batches(
        texts_with_id.join(required_blocks, "doc_id"),
        partial(_extract_blocks, layout),
        "source_id long, block long, words binary",
    )
    references = (
        with_blocks(routes, blocks)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("segment", "words")).alias("references"))
    )
    texts_with_references = texts_with_id.join(
        references, "doc_id", "left"
    ).unionByName(texts.filter(F.isnull("doc_id")), allowMissingColumns=True)
    return map_batches(
        texts_with_references,
        partial(_parse, layout),
        "doc_id long, n_words long, spans array<struct<start: long, end: long>>, text string",
    )


def with_blocks(routes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each materialized route to its block's ``words``, spreading hot keys across tasks."""
    join_key = F.concat_ws(":", "source_id", "block").alias("key")
    keyed_routes = routes.select("doc_id", "segment", join_key)
    return skew_aware_left_join(keyed_routes, blocks.select(join_key, "words"), "key")


@dataclass(frozen=True)
class _IndexEntryCodec:
    """Encodes index entries in as few bytes as the corpus allows, as they dominate shuffle size."""

    smallest_id: int
    widths: tuple[int, int, int]

    def pack(
        self, hashes: np.ndarray, ids: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Encode each entry as a row of bytes. Each field overwrites the previous one's padding."""
        rows = np.empty((len(hashes), sum(self.widths) + 8), np.uint8)
        for field, values in zip(
            self._fields(rows), (hashes, ids - self.smallest_id, blocks)
        ):
            field[:] = values
        return rows[:, :-8]

    def unpack(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode concatenated rows from :meth:`pack` into hashes, ids and block numbers."""
        rows = np.pad(packed.reshape(-1, sum(self.widths)), [(0, 0), (0, 8)])
        fields = zip(self._fields(rows), self.widths)
        hashes, ids, blocks = (
            (field & 256**width - 1).view(np.int64) for field, width in fields
        )
        return hashes, ids + self.smallest_id, blocks

    def _fields(self, rows: np.ndarray) -> list[np.ndarray]:
        return [
            rows[:, offset : offset + 8].view("<u8")[:, 0]
            for offset in lengths_to_offsets(self.widths)[:-1]
        ]


def _build_routes(texts: DataFrame, layout: SegmentLayout) -> DataFrame:
    """Map each segment to the blocks of earlier documents that it must be parsed against."""
    text_bytes = F.octet_length("text")
    stats = texts.agg(
        F.min("doc_id"), F.max("doc_id"), F.max(text_bytes), F.sum(text_bytes)
    ).first()
    min_id, max_id, max_bytes, total_bytes = (value or 0 for value in stats)
    field_maxima = (max_id - min_id, max_bytes // 2 // layout.block_windows)
    codec = _IndexEntryCodec(
        min_id, (_HASH_BYTES, *[(n.bit_length() + 7) // 8 for n in field_maxima])
    )
    n_buckets = max(piece_count(texts), math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET))

    bucketed = map_batches(
        texts,
        partial(_index_chunks, layout, codec, n_buckets),
        "bucket int, entries binary, routes binary",
    ).repartitionById(math.ceil(n_buckets / _BUCKETS_PER_TASK), "bucket")
    schema = ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
    routes = map_groups(
        bucketed, ["bucket"], partial(_resolve_bucket, layout, codec), schema
    )
    return materialize_and_release(routes.distinct())


def _index_chunks(
    layout: SegmentLayout,
    entries: _IndexEntryCodec,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Deduplicate windows within each chunk and send only first occurrences to their buckets.

    This map-side combine means even a very common passage reaches its bucket once per chunk.
    Routes resolved locally go through the same shuffle, in arbitrary buckets.
    """
    for chunk in iter_chunks(batches):
        hashes, ids, blocks = _hash_windows(chunk, layout)
        first_idx, routes = _find_first_occurrences(hashes, ids, blocks, layout)
        packed = entries.pack(hashes[first_idx], ids[first_idx], blocks[first_idx])
        yield _group_by_bucket(
            (hashes[first_idx] >> 32) * buckets >> 32, packed, "entries", "routes"
        )
        yield _group_by_bucket(
            np.sort(routes.sum(axis=1) % buckets), routes, "routes", "entries"
        )


def _group_by_bucket(
    bucket: np.ndarray, records: np.ndarray, column: str, empty_column: str
) -> dict:
    """Pack each run of consecutive records with the same bucket into one row."""
    starts = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    rows = pack_binary_rows(records, np.append(starts, len(records)))
    return {"bucket": bucket[starts], column: rows, empty_column: [b""] * len(starts)}


def _resolve_bucket(
    layout: SegmentLayout, entries: _IndexEntryCodec, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield a bucket's routes in chunks, retaining only each window's first occurrence so far."""
    retained = entries.unpack(np.empty(0, np.uint8))
    for chunk in iter_chunks(batches, "entries", 16 << 20):
        incoming = entries.unpack(unpack_binary_rows(chunk["entries"], np.uint8)[0])
        retained = [np.concatenate(pair) for pair in zip(retained, incoming)]
        first_idx, routes = _find_first_occurrences(*retained, layout)
        retained = [field[first_idx] for field in retained]
        map_side_routes = unpack_binary_rows(chunk["routes"], np.int64)[0].reshape(
            -1, len(_ROUTE_COLUMNS)
        )
        yield dict(zip(_ROUTE_COLUMNS, np.vstack([routes, map_side_routes]).T))


def _hash_windows(
    chunk: pa.RecordBatch, layout: SegmentLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, document id and block number of every window."""
    word_hashes = [
        np.fromiter(map(xxh3_64_intdigest, t.split()), np.uint64)
        for t in to_utf8_bytes(chunk["text"])
    ]
    lengths = np.array([len(hashes) for hashes in word_hashes])
    flat_hashes = np.concatenate([*word_hashes, np.zeros(layout.window, np.uint64)])
    rolling_hashes = np.zeros(lengths.sum(), np.uint64)
    for offset in range(layout.window):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += flat_hashes[offset : offset + len(rolling_hashes)]

    counts = np.maximum(lengths - layout.window + 1, 0)
    positions = np.arange(counts.sum()) - np.repeat(
        lengths_to_offsets(counts)[:-1], counts
    )
    hashes = rolling_hashes[
        positions + np.repeat(lengths_to_offsets(lengths)[:-1], counts)
    ]
    return (
        hashes,
        np.repeat(chunk["doc_id"].to_numpy(), counts),
        positions // layout.block_windows,
    )


def _find_first_occurrences(
    hashes: np.ndarray, ids: np.ndarray, blocks: np.ndarray, layout: SegmentLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the entries with the smallest id per hash, and routes from larger ids.

    Each route points to one of those entries. The earliest document keeps one entry per segment
    containing the hash, because each needs its own route if an even earlier document is found.
    """
    order = np.argsort(hashes)
    equals_previous = np.concatenate([[False], np.diff(hashes[order]) == 0, [False]])
    duplicate_pos = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
    entry_idx = order[duplicate_pos]
    is_group_start = ~equals_previous[duplicate_pos]
    ids, blocks = ids[entry_idx], blocks[entry_idx]

    starts = np.flatnonzero(is_group_start)
    group = np.cumsum(is_group_start) - 1
    is_later = ids > np.minimum.reduceat(ids, starts)[group]
    group_sources = np.maximum.reduceat(
        np.where(is_later, -1, np.arange(len(ids))), starts
    )
    source_idx = group_sources[group[is_later]]
    segments = blocks // layout.segment_blocks
    fields = (ids[is_later], segments[is_later], ids[source_idx], blocks[source_idx])
    routes = (
        pa.table(fields, _ROUTE_COLUMNS)
        .group_by(_ROUTE_COLUMNS, use_threads=False)
        .aggregate([])
    )

    _, unique_idx = np.unique((group << 32 | segments)[~is_later], return_index=True)
    first_idx = np.delete(
        order, np.delete(duplicate_pos, np.flatnonzero(~is_later)[unique_idx])
    )
    return first_idx, np.column_stack(
        [routes[name].to_numpy() for name in _ROUTE_COLUMNS]
    )


def _extract_blocks(
    layout: SegmentLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for ids, texts, required_blocks in (
        chunk.columns for chunk in iter_chunks(batches)
    ):
        blocks = set()
        for doc_id, text, block_numbers in zip(
            ids.to_pylist(), to_utf8_bytes(texts), required_blocks.to_pylist()
        ):
            words = text.split()
            blocks.update(
                (doc_id, n, b" ".join(layout.block(words, n))) for n in block_numbers
            )
        yield dict(zip(("source_id", "block", "words"), map(list, zip(*blocks))))


def _parse(layout: SegmentLayout, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in iter_chunks(batches):
        references = [defaultdict(set) for _ in range(len(chunk))]
        segments, blocks = chunk["references"].flatten().flatten()
        row_indices = pc.list_parent_indices(chunk["references"]).to_numpy()
        for row, segment, block in zip(
            row_indices, segments.to_numpy().tolist(), to_utf8_bytes(blocks)
        ):
            references[row][segment].add(block)

        word_counts, spans, deduped_texts = [], [], []
        for text, blocks_by_segment in zip(to_utf8_bytes(chunk["text"]), references):
            words = text.split()
            word_counts.append(len(words))
            spans.append(
                merge_spans(_find_repeated_spans(words, blocks_by_segment, layout))
            )
            deduped_texts.append(_remove_spans(text, spans[-1]) if spans[-1] else text)
        yield {
            "doc_id": chunk["doc_id"],
            "n_words": word_counts,
            "spans": spans,
            "text": deduped_texts,
        }


def _find_repeated_spans(
    words: list[bytes], blocks_by_segment: dict[int, set[bytes]], layout: SegmentLayout
) -> Iterator[Span]:
    for segment, blocks in blocks_by_segment.items():
        reference = ReferenceIndex(tuple(block.split()) for block in blocks)
        first_block = segment * layout.segment_blocks
        segment_words = tuple(layout.block(words, first_block, layout.segment_blocks))
        offset = first_block * layout.block_windows
        for start, end in reference.repeated_spans(segment_words, layout.window):
            yield start + offset, end + offset


def _remove_spans(text: bytes, spans: list[Span]) -> bytes:
    boundaries = [0, *find_word_offsets(text)[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
