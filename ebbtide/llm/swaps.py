"""Adjust each source in a data mix to be as close to its target size as whole documents allow.

A source's *stream* lists its documents in random order, once per epoch, and the mix takes the
longest prefix that fits the target. The remaining gap is closed by dropping some document copies
and adding others. Only sizes matter, so Spark counts each source's copies by size, which yields at
most as many rows as its longest document has words. A subset-sum search over these counts decides
how many copies of each size to add or drop, and the copies closest to the cutoff are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.text import lengths_to_offsets
from ebbtide.operators.joins import broadcast_if_small
from ebbtide.operators.ordering import row_number, sort_into_slices
from ebbtide.tasks import map_groups

# Maximum number of distinct sums the search tracks. It is exact for targets up to 87,000 words;
# beyond that, its resolution is about 1/100,000 of the target.
_MAX_SUBSET_SUMS = 1 << 18


def choose_swaps(documents: DataFrame, max_copies: int, tolerance: float) -> DataFrame:
    """Return the document copies to add or drop, with their ``epoch`` and ``place`` in the stream.

    Added copies get a ``new_place`` after the stream's cutoff; for dropped copies it is null.
    """
    # Position of a document's last-epoch copy relative to the stream's cutoff.
    cutoff_offset = F.col("epochs") * F.col("n_docs") + F.col("rank") - 1 - F.col("end")
    counts_by_size = (
        documents.filter(F.col("size") > 0)
        .groupBy("stream", "size", "epochs", "target")
        .agg(F.count("*"), F.count_if(cutoff_offset < 0), F.min(F.abs(cutoff_offset)))
        .toDF("stream", "size", "epochs", "target", "docs", "extra", "distance")
    )
    search = partial(_changes, max_copies, tolerance)
    changes = map_groups(
        counts_by_size,
        ["stream"],
        search,
        "stream int, size long, change long, at long",
    )

    position = F.col("epoch") * F.col("n_docs") + F.col("rank") - 1
    delta = F.col("change")
    candidates = (
        documents.join(broadcast_if_small(changes), ["stream", "size"])
        .withColumn(
            "epoch", F.explode(F.lit(list(range(max_copies))).cast("array<int>"))
        )
        .withColumn("place", position)
        .filter((position >= F.col("end")) == (delta > 0))
        .select(*"stream rank doc_id content size epoch place end change at".split())
    )
    distance = F.abs(F.col("place") - F.col("end"))
    sorted_candidates = sort_into_slices(candidates, ["stream", "size"], [distance])
    new_position = F.when(delta > 0, F.col("end") + F.col("at") + F.col("number") - 1)
    return (
        sorted_candidates.scan(number=row_number())
        .rows.filter(F.col("number") <= F.abs(delta))
        .withColumn("new_place", new_position)
        .drop("size", "end", "change", "at", "number")
    )


def find_closest_counts(
    sizes: np.ndarray,
    counts: np.ndarray,
    min_counts: np.ndarray,
    max_counts: np.ndarray,
    target: int,
) -> np.ndarray:
    """Return the counts within the given bounds whose total size is closest to ``target``.

    The total size of the initial ``counts`` must not exceed the target. Smaller adjustments are
    tried first, in the order of ``sizes``, and the search stops once the target is met.
    """
    bin_width = 3 * target // _MAX_SUBSET_SUMS + 1
    initial_total = int(sizes @ counts)
    backpointers = np.full(3 * target // bin_width + 1, -2)
    backpointers[initial_total // bin_width], totals, moves = (
        -1,
        np.array([initial_total]),
        [],
    )
    for size_idx, delta in _iter_count_deltas(max_counts - counts, counts - min_counts):
        if np.abs(totals - target).min() < bin_width:
            break
        new_totals = totals + delta * sizes[size_idx]
        new_totals = new_totals[new_totals <= 3 * target]
        bins, first_idx = np.unique(new_totals // bin_width, return_index=True)
        is_new = backpointers[bins] == -2
        backpointers[bins[is_new]] = len(moves)
        totals = np.append(totals, new_totals[first_idx[is_new]])
        moves.append((size_idx, delta))

    best_counts = counts.copy()
    total = totals[np.abs(totals - target).argmin()]
    while total != initial_total:
        size_idx, delta = moves[backpointers[total // bin_width]]
        best_counts[size_idx] += delta
        total -= delta * sizes[size_idx]
    return best_counts


def _iter_count_deltas(
    max_increase: np.ndarray, max_decrease: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield ``(index, delta)`` in steps of 1, 2, 4, ..., so any allowed change is a subset sum."""
    remaining = np.stack([max_increase, max_decrease], axis=1)
    step = 1
    while remaining.any():
        for size_idx, direction in zip(*np.nonzero(remaining)):
            yield size_idx, min(step, remaining[size_idx, direction]) * (
                -1 if direction else 1
            )
        remaining = np.maximum(remaining - step, 0)
        step = 2 * step


def _changes(
    max_copies: int, tolerance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    table = pa.Table.from_batches(list(batches))
    table = table.sort_by([("distance", "ascending"), ("size", "ascending")])
    sizes, n_docs, extra_copies = (
        table[name].to_numpy() for name in ("size", "docs", "extra")
    )
    epochs = table["epochs"][0].as_py()
    target = round(table["target"][0].as_py())
    initial_counts = epochs * n_docs + extra_copies

    def absolute_error(counts: np.ndarray) -> int:
        return abs(sizes @ counts - target)

    best_counts = find_closest_counts(
        sizes,
        initial_counts,
        epochs * n_docs,
        min(epochs + 1, max_copies) * n_docs,
        target,
    )
    if absolute_error(best_counts) > tolerance * target:
        relaxed_counts = find_closest_counts(
            sizes, initial_counts, 0 * n_docs, max_copies * n_docs, target
        )
        best_counts = min(best_counts, relaxed_counts, key=absolute_error)
    changed_idx = np.flatnonzero(best_counts != initial_counts)
    deltas = (best_counts - initial_counts)[changed_idx]
    yield {
        **{name: table[name].take(changed_idx) for name in ("stream", "size")},
        "change": deltas,
        "at": lengths_to_offsets(np.maximum(deltas, 0))[:-1],
    }
