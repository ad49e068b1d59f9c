"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

A covering family (Pagh, "Locality-sensitive Hashing without False Negatives", 2016) is a set of
bit masks such that, for any r bit positions, some mask excludes all of them. Two fingerprints
within Hamming distance r are therefore equal under at least one mask, so comparing only within
buckets produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ebbtide.llm.components import (
    connected_components,
    propagate_min_labels,
    build_star_edges,
)
from ebbtide.llm.frames import (
    skew_aware_left_join,
    fetch_documents,
    with_group_aggregates,
)
from ebbtide.llm.text import (
    iter_chunks,
    select_id_and_text,
    text_or_empty,
    to_utf8_bytes,
)
from ebbtide.storage import materialize
from ebbtide.tasks import map_batches

SHINGLE_SEED = 42

_SHINGLES_PER_BATCH = 65_535


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Find connected components of documents, linking fingerprints within ``max_distance`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``content`` (a text hash that distinguishes
    rows with the same id), ``fingerprint`` (a signed long) and ``component_id`` (the smallest
    ``doc_id`` in the component).

    Null and blank texts have fingerprint 0 and are linked like any other. Texts are never
    truncated, and duplicate rows are preserved. A row with a null id can connect other rows but
    never supplies the ``component_id``, which is null if all ids in the component are null. Empty
    input gives an empty result, and other columns are ignored.

    Args:
        bucket_limit: maximum number of fingerprints compared in one bucket. Larger buckets are
            split with new covering masks over their varying bits, so the result is unaffected.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    aggregates = {"component_id": (F.min("doc_id"), F.min)}
    return with_group_aggregates(members, ["root"], "row", aggregates).select(
        "doc_id", "content", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`simhash_components`.

    The row with the smallest id is kept (nulls last). Exact duplicates are reduced to one row.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "content")).alias("first")
    representatives = (
        members.groupBy("root").agg(first_doc).select("first.doc_id", "first.content")
    )
    return fetch_documents(docs, representatives, F.xxhash64(text_or_empty()))


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased first. A text with fewer words than a shingle is a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        hash_bytes = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes, bitorder="little")
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def build_covering_masks(max_distance: int, bits: int = -1) -> list[int]:
    """Build submasks of ``bits`` such that any ``max_distance`` bits are all excluded by some mask.

    Each bit position is assigned a non-zero binary vector of length ``max_distance + 1``. Every
    such vector also defines a mask: the positions whose vector has an odd dot product with it.
    Since ``max_distance`` vectors cannot span the space, some vector has an even dot product with
    all of them. Vectors are assigned round-robin, unit vectors first, so masks are non-empty and
    have similar Hamming weights. Masks are returned as signed longs.
    """
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    positions = [pos for pos in range(64) if bits >> pos & 1]
    assignments = [(pos, vectors[i % len(vectors)]) for i, pos in enumerate(positions)]
    masks = [
        sum((assigned & v).bit_count() % 2 << pos for pos, assigned in assignments)
        for v in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return ``(node, root)`` edges connecting distinct fingerprints within ``max_distance`` bits.

    Each bucket emits a spanning forest of its matching pairs rather than every pair.
    """
    if not 0 <= max_distance <= 8 or bucket_limit < 1 << max_distance:
        raise ValueError(
            "max_distance must be 0 to 8, and bucket_limit at least 2 to that power"
        )
    masks = F.array(
        *[F.lit(mask).cast("long") for mask in build_covering_masks(max_distance)]
    )
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), masks.alias("masks")
    )
    final_entries = []
    while True:
        entries = pending.select("*", F.explode("masks").alias("mask")).select(
            "fingerprint",
            F.xxhash64("bucket", "mask", F.expr("fingerprint & mask")).alias("bucket"),
        )
        oversized_buckets = materialize(
            entries.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)"),
            )
            .filter(F.col("size") > bucket_limit)
        )
        if not oversized_buckets.count():
            final_entries.append(entries)
            break
        refined_masks = map_batches(
            oversized_buckets,
            partial(_refine_masks, max_distance),
            "bucket long, masks array<long>",
        )
        entries = materialize(skew_aware_left_join(entries, refined_masks, "bucket"))
        final_entries.append(entries.filter(F.isnull("masks")).drop("masks"))
        pending = entries.filter(F.isnotnull("masks"))

    buckets = (
        reduce(DataFrame.unionByName, final_entries)
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select(F.sort_array("members"))
    )
    return map_batches(
        buckets, partial(_link_within_buckets, max_distance), "node long, root long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's fingerprint and ``root``, the smallest fingerprint in its component."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprints = map_batches(
        select_id_and_text(docs).withColumn("content", F.xxhash64("text")),
        partial(_compute_fingerprints, shingle_words),
        "doc_id long, content long, fingerprint long",
    )
    fingerprints = materialize(
        fingerprints.withColumn("row", F.monotonically_increasing_id())
    )
    edges = find_hamming_edges(
        fingerprints.select("fingerprint").distinct(), max_distance, bucket_limit
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = skew_aware_left_join(fingerprints, roots, "fingerprint")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for chunk in iter_chunks(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in to_utf8_bytes(chunk["text"])
        ]
        yield {
            "doc_id": chunk["doc_id"],
            "content": chunk["content"],
            "fingerprint": fingerprints,
        }


def _refine_masks(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for bucket, _, varying_bits in (batch.columns for batch in batches):
        masks = [
            build_covering_masks(max_distance, bits)
            for bits in varying_bits.to_pylist()
        ]
        yield {"bucket": bucket, "masks": masks}


def _link_within_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Link matching pairs in each bucket, comparing one offset at a time across the whole batch."""
    for batch in batches:
        fingerprints = batch[0].flatten().to_numpy()
        sizes = batch[0].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        labels = active = np.arange(len(fingerprints))
        for offset in range(1, sizes.max()):
            active = active[active + offset < bucket_end[active]]
            differing_bits = (
                fingerprints[active] ^ fingerprints[active + offset]
            ).view(np.uint64)
            matches = active[np.bitwise_count(differing_bits) <= max_distance]
            if (labels[matches] != labels[matches + offset]).any():
                labels = propagate_min_labels(labels, matches, matches + offset)
        node, root = build_star_edges(fingerprints, fingerprints[labels])
        yield {"node": node, "root": root}
