"""White space and words, as column expressions and over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What ``bytes.split`` and ``bytes.strip`` take for white space, and Java's ``\s`` too.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Tasks work through their texts in chunks of about this size, which bounds their memory.
CHUNK_BYTES = 4 << 20

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE))


def text_or_empty(name: str = "text") -> Column:
    """The column, with an empty string for null."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` as a long and ``text`` without nulls, so no other name can clash."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def collapse_whitespace(text: Column) -> Column:
    """Each run of white space as one space. Lone spaces are not matched, which saves most work."""
    return F.regexp_replace(text, r"\s{2,}|[\t-\r]", " ")


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The texts, which must not be null, as bytes without decoding them."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def find_word_offsets(text: bytes) -> np.ndarray:
    """The byte offset of each word, followed by the length of the text."""
    inside = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    return np.append(np.flatnonzero(inside[1:] & ~inside[:-1]), len(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_ranges_by_size(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive items whose lengths add up to ``size`` plus one item at most."""
    run = lengths_to_offsets(lengths)[:-1] // size
    return pairwise([*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(lengths)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that ``column`` holds about ``size`` bytes in each."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch.slice(start, stop - start)


def pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two ``offsets``."""
    values = np.ascontiguousarray(values)
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * item_bytes),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_rows(
    rows: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`binary_rows`: all values end to end, and the offset of each row."""
    lengths = pc.binary_length(rows).to_numpy() // np.dtype(dtype).itemsize
    rows = rows.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    whole = pa.LargeListArray.from_arrays([0, len(rows)], rows)
    joined = pc.binary_join(whole, pa.scalar(b"", pa.large_binary()))
    return np.frombuffer(joined[0].as_buffer(), dtype), lengths_to_offsets(lengths)
