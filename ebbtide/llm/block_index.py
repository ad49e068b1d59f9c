"""Block-max index over one shard of vectors, with top-k search that prunes blocks by score bound.

A *term* is a signed dimension. The per-term maximum weights of a set of vectors give an upper bound
on all their scores in a single dot product. This applies to both a block and a whole shard.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1

# Limit the vectors scored per query and the queries in each search round (wave) to bound memory.
_WAVE_VECTORS, _WAVE_QUERIES = 4096, 1024


class Hits(NamedTuple):
    """Search results as parallel arrays of query row index, vector ID and score."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, selector: np.ndarray) -> Hits:
        """Return the hits selected by an index array or boolean mask."""
        return Hits(*(column[selector] for column in self))


_NO_HITS = Hits(*np.empty((3, 0), np.int64))


class BlockIndex:
    """Consecutive vectors grouped into blocks, each with a forward index and term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        self.n_blocks = math.ceil(len(ids) / block_rows)
        self.blocks_scored = 0
        rows = np.arange(self.n_blocks * block_rows).reshape(-1, block_rows)
        # Pad the last block by repeating its last vector, which leaves its maxima unchanged.
        self._is_real = rows < len(ids)
        rows = np.minimum(rows, len(ids) - 1)
        self._ids = ids[rows]
        self._maxima = term_maxima(vectors[rows])
        self._forward = np.ascontiguousarray(vectors[rows].swapaxes(1, 2))

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        thresholds: np.ndarray | int = LOWEST,
    ) -> Hits:
        """Return each query's top ``k`` hits at or above its threshold, by descending score.

        Each query visits blocks by descending upper bound and stops when the bound falls below its
        threshold. Queries advance in rounds (*waves*) of increasing size, so all queries that need
        the same block in a round share one matrix multiplication.
        """
        results = [_NO_HITS]
        thresholds = np.full(len(queries), thresholds, np.int64)
        for start in range(0, len(queries), _WAVE_QUERIES):
            batch = slice(start, start + _WAVE_QUERIES)
            batch_excluded_ids = None if excluded_ids is None else excluded_ids[batch]
            top_hits = self._search_in_waves(
                queries[batch], k, batch_excluded_ids, thresholds[batch]
            )
            results.append(top_hits._replace(query=top_hits.query + start))
        return Hits(*map(np.concatenate, zip(*results)))

    def _search_in_waves(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None,
        thresholds: np.ndarray,
    ) -> Hits:
        bounds = clip_to_int64(term_weights(queries) @ self._maxima.T)
        block_order = np.argsort(~bounds, axis=1)
        block_rows = self._ids.shape[1]
        top_hits = _NO_HITS
        kth_ids = np.full(len(queries), _HIGHEST)
        n_visited = 0
        round_size = math.ceil(k / block_rows)
        while True:
            round_size = min(round_size, math.ceil(_WAVE_VECTORS / block_rows))
            blocks = block_order[:, n_visited : n_visited + round_size]
            should_score = (
                np.take_along_axis(bounds, blocks, axis=1) >= thresholds[:, None]
            )
            if not should_score.any():
                return top_hits
            hits = self._score(
                queries, thresholds, should_score.nonzero()[0], blocks[should_score]
            )
            is_candidate = (hits.scores > thresholds[hits.query]) | (
                hits.ids <= kth_ids[hits.query]
            )
            if excluded_ids is not None:
                is_candidate &= hits.ids != excluded_ids[hits.query]

            merged = Hits(*map(np.concatenate, zip(top_hits, hits.take(is_candidate))))
            merged = merged.take(np.lexsort((merged.ids, ~merged.scores, merged.query)))
            rank = np.arange(len(merged.query)) - merged.query.searchsorted(
                merged.query
            )
            top_hits = merged.take(rank < k)
            kth_hits = merged.take(rank == k - 1)
            thresholds[kth_hits.query], kth_ids[kth_hits.query] = (
                kth_hits.scores,
                kth_hits.ids,
            )
            n_visited = n_visited + round_size
            round_size = 4 * round_size

    def _score(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        query_indices: np.ndarray,
        blocks: np.ndarray,
    ) -> Hits:
        """Score each (query, block) pair and return the hits at or above the query's threshold."""
        by_block = np.argsort(downcast_integers(blocks), kind="stable")
        query_indices = query_indices[by_block]
        blocks = blocks[by_block]
        scores = np.empty((len(blocks), self._ids.shape[1]), queries.dtype)
        boundaries = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
        for start, stop in pairwise(boundaries.tolist()):
            block_queries = queries.take(query_indices[start:stop], axis=0)
            np.dot(block_queries, self._forward[blocks[start]], out=scores[start:stop])
        self.blocks_scored += len(blocks)

        scores = clip_to_int64(scores) if scores.dtype == object else scores
        hit_indices = np.flatnonzero(
            scores >= thresholds.astype(scores.dtype)[query_indices, None]
        )
        pair, row = np.divmod(hit_indices, self._ids.shape[1])
        hits = Hits(
            query_indices[pair],
            self._ids[blocks[pair], row],
            clip_to_int64(scores.take(hit_indices)),
        )
        return hits.take(self._is_real[blocks[pair], row])


def term_maxima(vectors: np.ndarray) -> np.ndarray:
    """Return each term's maximum weight over the rows of a matrix, or of each matrix in a stack."""
    return np.concatenate([vectors.max(axis=-2), (-vectors).max(axis=-2)], axis=-1)


def term_weights(queries: np.ndarray) -> np.ndarray:
    """Return each query's non-negative weight for every term."""
    return np.maximum(np.concatenate([queries, -queries], axis=-1), 0)


def order_by_similarity(vectors: np.ndarray, block_rows: int) -> np.ndarray:
    """Return a permutation that groups similar vectors into blocks by principal-axis bisection."""
    order = np.arange(len(vectors))
    pending = [(0, len(vectors))]
    while pending:
        start, stop = pending.pop()
        if stop - start > block_rows:
            centred = vectors[order[start:stop]].astype(float)
            centred -= centred.mean(axis=0)
            projections = centred @ centred[np.square(centred).sum(axis=1).argmax()]
            for _ in range(3):
                projections = centred @ (
                    projections / (np.abs(projections).max() or 1) @ centred
                )
            order[start:stop] = order[start:stop][
                np.argsort(projections, kind="stable")
            ]
            middle = start + math.ceil((stop - start) / block_rows) // 2 * block_rows
            pending += [(start, middle), (middle, stop)]
    return order


def downcast_integers(vectors: np.ndarray) -> np.ndarray:
    """Cast integer values to the smallest signed dtype that can hold them."""
    return vectors.astype(
        np.min_scalar_type(min(int(vectors.min()), ~int(vectors.max())))
    )


def cast_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Pad integer matrices to equal width and cast to the fastest dtype with exact products."""
    width = max(matrix.shape[1] for matrix in matrices)
    max_dot_product = (
        width
        * max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices) ** 2
    )
    dtype = (
        np.float32
        if max_dot_product < 1 << 24
        else np.float64 if max_dot_product < 1 << 53 else object
    )
    return [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]).astype(dtype)
        for matrix in matrices
    ]


def clip_to_int64(scores: np.ndarray) -> np.ndarray:
    """Cast exact scores to int64, clipping values outside its range."""
    if scores.dtype == object:
        scores = scores.clip(LOWEST, _HIGHEST)
    return scores.astype(np.int64)
