"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces are placed in descending order of length, each in the sequence that satisfies
all three limits and leaves the smallest weighted residual norm (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).

Pieces are hash-partitioned into pools, and each pool is packed by a single task. The least-filled
sequences of each pool are carried over and repacked in the next round, until one pool remains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.frames import stage_table
from ebbtide.llm.text import (
    pack_binary_rows,
    unpack_binary_rows,
    iter_chunks,
    select_id_and_text,
    lengths_to_offsets,
)
from ebbtide.llm.tokenizing import TextEncoder
from ebbtide.operators.joins import broadcast_if_small
from ebbtide.tasks import map_batches, map_groups

# Estimate used only to size the pools before tokenization.
_BYTES_PER_TOKEN = 3

# Duplicate rows hash to the same pool, so they are salted once they exceed this fraction of a pool.
# This is also the fraction of a pool's pieces that is carried over to the next round.
_POOL_FRACTION = 1 / 16

_PIECES_PER_BATCH = 1024

_PIECE_SCHEMA = "doc_id long, piece int, length long, ids binary"
_PLACED_PIECE_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long"


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a single sequence.

    Attributes:
        tokens: Maximum sequence length.
        documents: Maximum number of pieces, which attention kernels track in a table. The default
            never rejects a piece and only influences which sequence is chosen.
        attention: Maximum sum of squared piece lengths, relative to one full-length piece.
            A piece that exceeds this limit on its own gets a dedicated sequence.
        weights: Weights of the three normalized residual capacities when choosing a sequence.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if (
            min(self.tokens, self.documents, self.attention) <= 0
            or min(self.weights) < 0
        ):
            raise ValueError(
                f"Capacities must be positive and weights not negative: {self}"
            )


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = 8192,
) -> DataFrame:
    """Tokenize the documents, split only those longer than a sequence, and pack the pieces.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (token
    offset in the sequence). Sequences are filled contiguously from offset 0.

    Null or empty text produces one piece containing the end token. Every row is packed, including
    rows with null or duplicate ids, so an upsampled document is packed once per copy. Pieces of
    equal length are placed in id order. Empty input gives an empty result, and other columns are
    ignored. The result is independent of row order and partitioning.
    """
    texts = select_id_and_text(docs)
    n_docs, total_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    expected_pieces = max(
        n_docs, (total_bytes or 0) / _BYTES_PER_TOKEN / capacity.tokens
    )
    n_pools = max(1, math.ceil(expected_pieces / pool_pieces))
    piece_threshold = math.ceil(pool_pieces * _POOL_FRACTION)

    pieces = _build_pieces(texts, encoder, capacity.tokens, piece_threshold)
    # The pool count at least halves each round, so 2 * n_pools gives every pool a unique slot.
    pool_hash = F.xxhash64(*pieces.columns)
    slots = 2 * n_pools
    first_slot = 0
    finalized = []
    while True:
        pooled = pieces.withColumn("pool", first_slot + F.pmod(pool_hash, n_pools))
        pack = partial(_pack_pool, capacity, slots, piece_threshold)
        packed = map_groups(
            pooled, ["pool"], pack, f"{_PLACED_PIECE_SCHEMA}, handed_on boolean"
        )
        if n_pools == 1:
            break
        packed = stage_table(packed, "packed")
        finalized.append(packed.filter(~F.col("handed_on")))
        pieces = packed.filter("handed_on")
        pool_hash = F.xxhash64("sequence_id")
        first_slot += n_pools
        n_pools = max(1, min(math.ceil(pieces.count() / pool_pieces), n_pools // 2))

    upcast = map_batches(
        reduce(DataFrame.union, finalized, packed),
        partial(_upcast_token_ids, encoder.dtype),
        _PLACED_PIECE_SCHEMA,
    )
    start = (F.col("piece").cast("long") * capacity.tokens).alias("start")
    return upcast.select(
        "doc_id", "piece", start, "length", "ids", "sequence_id", "offset"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence index and offset."""
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    scale = np.array(capacity.weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for piece, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2])
        candidates = np.flatnonzero(remaining[0, :n_open] >= length)
        residual = remaining[:, candidates] - demand[:, None]
        feasible = (residual >= 0).all(axis=0)
        if feasible.any():
            target = candidates[
                np.where(feasible, scale @ residual**2, np.inf).argmin()
            ]
        else:
            target, n_open = n_open, n_open + 1
        sequences[piece], offsets[piece] = (
            target,
            capacity.tokens - remaining[0, target],
        )
        remaining[:, target] -= demand
    return sequences, offsets


def _build_pieces(
    texts: DataFrame, encoder: TextEncoder, tokens: int, skew_threshold: int
) -> DataFrame:
    """Split rows into pieces. Rows with over ``skew_threshold`` copies are tokenized once and salted."""

    def to_pieces(df: DataFrame) -> DataFrame:
        counted = df.select("doc_id", "text", "count")
        return map_batches(
            counted,
            partial(_tokenize_and_split, encoder, tokens),
            f"{_PIECE_SCHEMA}, count long",
        )

    keyed = texts.withColumn("key", F.xxhash64("doc_id", F.isnull("doc_id"), "text"))
    hot_keys = broadcast_if_small(
        keyed.groupBy("key").count().filter(f"count > {skew_threshold}").drop("count")
    )
    one = F.lit(1).cast("long")
    if hot_keys.isEmpty():
        return to_pieces(texts.withColumn("count", one))
    salted = (
        to_pieces(
            keyed.join(hot_keys, "key", "left_semi").groupBy("doc_id", "text").count()
        )
        .withColumn(
            "first", F.explode(F.sequence(one, "count", F.lit(_PIECES_PER_BATCH)))
        )
        .repartition("doc_id", "piece", "first")
        .withColumn("last", F.least("count", F.col("first") + _PIECES_PER_BATCH - 1))
        .withColumn("count", F.explode(F.sequence("first", "last")))
    )
    unsalted = to_pieces(
        keyed.join(hot_keys, "key", "left_anti").withColumn("count", one)
    )
    return unsalted.unionByName(salted.drop("first", "last"))


def _tokenize_and_split(
    encoder: TextEncoder, tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for chunk, ids, offsets in encoder.encode_chunks(batches):
        piece_counts = -(-np.diff(offsets) // tokens)
        row_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = np.arange(len(row_idx)) - lengths_to_offsets(piece_counts)[row_idx]
        piece_offsets = np.append(offsets[row_idx] + piece_idx * tokens, len(ids))
        yield {
            **{name: chunk[name].take(row_idx) for name in ("doc_id", "count")},
            "piece": piece_idx,
            "length": np.diff(piece_offsets),
            "ids": pack_binary_rows(ids, piece_offsets),
        }


def _pack_pool(
    capacity: SequenceCapacity, slots: int, few: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a pool and flag its least-filled sequences for repacking until they cover ``few`` pieces."""
    sort_keys = [
        ("length", "descending"),
        *[(key, "ascending") for key in ("doc_id", "piece", "ids")],
    ]
    pool = pa.Table.from_batches(list(batches)).sort_by(sort_keys)
    lengths = pool["length"].to_numpy()
    sequences, offsets = pack_best_fit(lengths, capacity)
    if "sequence_id" in pool.column_names:
        _, prev_sequences = np.unique(
            pool["sequence_id"].to_numpy(), return_inverse=True
        )
        if prev_sequences.max() < sequences.max():
            sequences = prev_sequences
            offsets = pool["offset"].to_numpy()

    token_counts = np.bincount(sequences, lengths)
    fill_order = np.argsort(token_counts, kind="stable")
    should_repack = np.zeros(len(token_counts), bool)
    should_repack[fill_order] = (
        lengths_to_offsets(np.bincount(sequences)[fill_order])[:-1] < few
    )
    columns = {
        **{name: pool[name] for name in ("doc_id", "piece", "length", "ids")},
        "sequence_id": sequences * slots + pool["pool"].to_numpy(),
        "offset": offsets,
        "handed_on": (should_repack & (token_counts < capacity.tokens))[sequences],
    }
    yield from pa.table(columns).to_batches(_PIECES_PER_BATCH)


def _upcast_token_ids(dtype: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in iter_chunks(batches, "ids"):
        ids, offsets = unpack_binary_rows(batch["ids"], dtype)
        uint32_ids = pack_binary_rows(ids.astype("<u4"), offsets)
        yield dict(zip(batch.schema.names, batch.columns)) | {"ids": uint32_ids}
