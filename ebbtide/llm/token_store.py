"""On-disk storage for a tokenized corpus, Huffman-coded using the corpus's token frequencies.

A store is a directory with two entries:

* ``frames``: Parquet files, one per shard, sorted by ``doc_id``. Each row is a *frame* of whole
  documents: their ids and lengths, the encoded ``bits`` of all their tokens, and ``checkpoints``,
  the bit offset of each token block. Blocks can be decoded independently.
* ``header.json``: the code length of each token id, the block size and each shard's token offset.
  It is written last and serves as the commit marker.

Spark writes the files, so a store works on any file system and writes tolerate executor loss.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.frames import stage_table, write_parquet
from ebbtide.llm.huffman import HuffmanCode, code_lengths
from ebbtide.llm.text import (
    pack_binary_rows,
    unpack_binary_rows,
    iter_chunks,
    select_id_and_text,
    lengths_to_offsets,
    split_ranges_by_size,
)
from ebbtide.llm.tokenizing import TextEncoder
from ebbtide.storage import join_path, read_text, require_path, write_text
from ebbtide.tasks import map_batches

_FRAME_SCHEMA = (
    "shard int, first_token long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "checkpoints array<long>, bits binary"
)

_FRAME_TOKENS = 32_768
_DECODE_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Header:
    """Metadata needed to decode a store. ``shard_starts`` ends with the total token count."""

    block_tokens: int
    code_lengths: list[int]
    shard_starts: list[int]


def write_token_store(
    docs: DataFrame,
    encoder: TextEncoder,
    store_dir: str,
    max_bits: int = 20,
    block_tokens: int = 512,
) -> None:
    """Tokenize the documents and write them to a new store in ascending ``doc_id`` order.

    Null or empty text is stored as just the end-of-document token, and text is never truncated.
    Null ids sort last. Rows with duplicate ids are all kept, ordered by content hash. Empty
    input produces a valid empty store. Other columns are ignored.

    Args:
        store_dir: output directory, which must not already contain a store.
        max_bits: maximum code length. The decoding table has up to ``2 ** max_bits`` entries.
        block_tokens: number of tokens between checkpoints.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    tokens_df = map_batches(
        texts_df, partial(_tokenize, encoder), "doc_id long, ids binary"
    )
    tokens_df = stage_table(
        tokens_df.withColumn("row", F.monotonically_increasing_id()), "tokens"
    )
    bit_lengths = code_lengths(_count_tokens(tokens_df, encoder.dtype), max_bits)

    sort_keys = [F.asc_nulls_last("doc_id"), "content", "row"]
    sorted_df = (
        tokens_df.withColumn("content", F.xxhash64("ids"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids", F.spark_partition_id().alias("shard"))
    )
    encode = partial(
        _encode_frames, HuffmanCode(bit_lengths), encoder.dtype, block_tokens
    )
    write_parquet(
        map_batches(sorted_df, encode, _FRAME_SCHEMA),
        join_path(store_dir, "frames"),
        "none",
    )

    shard_sizes = _to_dense_array(
        _read_frames(spark, store_dir).groupBy("shard").sum("n_tokens")
    )
    header = Header(
        block_tokens, bit_lengths.tolist(), lengths_to_offsets(shard_sizes).tolist()
    )
    write_text(spark, join_path(store_dir, "header.json"), json.dumps(asdict(header)))


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Decode a store into one row per document, without a shuffle.

    The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``
    and ``ids`` (little-endian uint32).
    """
    header_broadcast = spark.sparkContext.broadcast(read_header(spark, store_dir))
    return map_batches(
        _read_frames(spark, store_dir),
        partial(_decode_frames, header_broadcast),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_tokens(
    spark: SparkSession,
    store_dir: str,
    start: int,
    count: int,
    max_count: int = 1 << 24,
) -> np.ndarray:
    """Read ``count`` token ids from global offset ``start``, decoding only the blocks needed.

    The result is collected to the driver, so requesting more than ``max_count`` raises an error.
    """
    if count > max_count:
        raise ValueError(f"{count} ids are too many to gather; use read_token_store")
    header = read_header(spark, store_dir)
    code = HuffmanCode(header.code_lengths)
    block_tokens = header.block_tokens
    stop = start + count
    overlaps_range = F.lit(False)
    for shard, (shard_start, shard_end) in enumerate(
        zip(header.shard_starts, header.shard_starts[1:])
    ):
        if shard_start < stop and start < shard_end:
            overlaps_range |= (
                (F.col("shard") == shard)
                & (F.col("first_token") < stop - shard_start)
                & (F.col("first_token") + F.col("n_tokens") > start - shard_start)
            )
    id_chunks = [np.empty(0, np.uint32)]
    for frame in sorted(
        _read_frames(spark, store_dir).filter(overlaps_range).collect()
    ):
        frame_start = header.shard_starts[frame.shard] + frame.first_token
        low = max(start - frame_start, 0)
        high = min(stop - frame_start, frame.n_tokens)
        blocks = np.arange(low // block_tokens, -(-high // block_tokens))
        block_sizes = np.minimum(high - blocks * block_tokens, block_tokens)
        bits = np.frombuffer(frame.bits, np.uint8)
        id_chunks.append(
            code.decode(bits, np.array(frame.checkpoints)[blocks], block_sizes)[
                low % block_tokens :
            ]
        )
    return np.concatenate(id_chunks)


def read_header(spark: SparkSession, store_dir: str) -> Header:
    """Read a store's header, failing if the store is missing or incomplete."""
    header_path = require_path(
        spark, join_path(store_dir, "header.json"), "complete token store"
    )
    return Header(**json.loads(read_text(spark, header_path)))


def _read_frames(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(join_path(store_dir, "frames"))


def _tokenize(
    encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for chunk, ids, offsets in encoder.encode_chunks(batches):
        yield {"doc_id": chunk["doc_id"], "ids": pack_binary_rows(ids, offsets)}


def _count_tokens(tokens_df: DataFrame, dtype: str) -> np.ndarray:
    """Count each token id across the corpus. Tasks pre-aggregate to at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(0, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            chunk_counts = np.bincount(
                unpack_binary_rows(chunk["ids"], dtype)[0], minlength=len(counts)
            )
            counts = chunk_counts + np.pad(counts, (0, len(chunk_counts) - len(counts)))
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts_df = map_batches(
        tokens_df.select("ids"), count_partition, "id long, count long"
    )
    return _to_dense_array(partial_counts_df.groupBy("id").sum("count"))


def _to_dense_array(totals_df: DataFrame) -> np.ndarray:
    """Collect a small DataFrame of unique indices and values into an array, zero-filling gaps."""
    indices, values = (column.to_numpy() for column in totals_df.toArrow().columns)
    dense = np.zeros(indices.max(initial=-1) + 1, np.int64)
    dense[indices] = values
    return dense


def _encode_frames(
    code: HuffmanCode, dtype: str, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    tokens_written = 0
    for chunk in iter_chunks(batches, "ids"):
        ids, offsets = unpack_binary_rows(chunk["ids"], dtype)
        frame_ranges = list(split_ranges_by_size(np.diff(offsets), _FRAME_TOKENS))
        encoded = [
            code.encode(ids[offsets[start] : offsets[stop]], block_tokens)
            for start, stop in frame_ranges
        ]
        frame_bounds = [0, *[stop for _, stop in frame_ranges]]
        yield {
            "shard": chunk["shard"][: len(frame_ranges)],
            "first_token": tokens_written + offsets[frame_bounds[:-1]],
            "n_tokens": np.diff(offsets[frame_bounds]),
            "doc_ids": pa.ListArray.from_arrays(frame_bounds, chunk["doc_id"]),
            "doc_lengths": pa.ListArray.from_arrays(frame_bounds, np.diff(offsets)),
            "checkpoints": [checkpoints for _, checkpoints in encoded],
            "bits": [bits for bits, _ in encoded],
        }
        tokens_written += len(ids)


def _decode_frames(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    header: Header = shared.value
    code = HuffmanCode(header.code_lengths)
    shard_starts = np.array(header.shard_starts)
    for frames in iter_chunks(batches, "bits", _DECODE_CHUNK_BYTES):
        bits, byte_offsets = unpack_binary_rows(frames["bits"], np.uint8)
        n_tokens = frames["n_tokens"].to_numpy()
        n_blocks = frames["checkpoints"].value_lengths().to_numpy()
        checkpoints = frames["checkpoints"].flatten().to_numpy()
        block_sizes = np.full(len(checkpoints), header.block_tokens)
        block_sizes[np.cumsum(n_blocks) - 1] = (n_tokens - 1) % header.block_tokens + 1
        ids = code.decode(
            bits, checkpoints + np.repeat(8 * byte_offsets[:-1], n_blocks), block_sizes
        )

        doc_lengths = frames["doc_lengths"].flatten().to_numpy()
        frame_starts = (
            shard_starts[frames["shard"].to_numpy()] + frames["first_token"].to_numpy()
        )
        n_docs = frames["doc_lengths"].value_lengths().to_numpy()
        offset_shifts = np.repeat(
            frame_starts - lengths_to_offsets(n_tokens)[:-1], n_docs
        )
        yield {
            "doc_id": frames["doc_ids"].flatten(),
            "start": lengths_to_offsets(doc_lengths)[:-1] + offset_shifts,
            "n_tokens": doc_lengths,
            "ids": pack_binary_rows(
                ids.astype("<u4", copy=False), lengths_to_offsets(doc_lengths)
            ),
        }
