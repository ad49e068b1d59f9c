"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

The index is built once by ordering the vectors by similarity and splitting them into contiguous
shards and blocks. A query visits a shard's blocks in descending order of upper bound, scores them
using their forward index, and stops when the next bound is below its k-th score.

Shards are pruned in the same way. A query first searches the shard whose centroid scores highest,
and is then routed only to the other shards whose upper bound reaches the resulting k-th score.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import SEED
from ebbtide.llm.block_index import (
    LOWEST,
    BlockIndex,
    clip_to_int64,
    cast_for_exact_matmul,
    downcast_integers,
    order_by_similarity,
    term_maxima,
    term_weights,
)
from ebbtide.llm.frames import get_shuffle_partitions, stage_table
from ebbtide.llm.text import lengths_to_offsets
from ebbtide.operators.ordering import number_rows
from ebbtide.storage import materialize
from ebbtide.tasks import map_batches, map_cogroups, map_groups

_NUM_HYPERPLANES = 48

# Maximum number of shard outlines (summary statistics) a task compares with one query batch.
_OUTLINES_PER_PAGE = 256

# With fewer shards than tasks, queries are split into up to this many batches for parallelism.
_BATCH_COUNT_THRESHOLD = 8

_VECTOR_SCHEMA = "vec_id long, vector array<long>"
_QUERY_SCHEMA = f"{_VECTOR_SCHEMA}, batch int, shard long, kth long"


def quantize(
    embeddings: DataFrame, scale: float = 64, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, quantizing each ``x`` to ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    components = F.col(column).cast("array<double>")
    is_valid = F.forall(components, lambda x: F.isnotnull(x) & (F.abs(x) < math.inf))
    return embeddings.filter(is_valid).select(
        "vec_id", F.transform(components, lambda x: F.floor(x * scale)).alias("vector")
    )


@dataclass(frozen=True)
class VectorIndex:
    """A persisted, sharded vector index, reusable across searches. Create it with :meth:`build`.

    Attributes:
        shards: one row per ``shard``, with its vectors in block order and an ``outline`` holding
            the maximum, minimum and mean of each dimension.
        blocks_scored: total number of blocks scored by all searches, including re-executed tasks.
    """

    shards: DataFrame
    n_shards: int
    n_blocks: int
    block_rows: int
    blocks_scored: Accumulator

    @classmethod
    def build(
        cls, vectors: DataFrame, block_rows: int = 16, shard_rows: int = 32_768
    ) -> VectorIndex:
        """Order the vectors by similarity and split them into shards and blocks.

        Smaller blocks give tighter bounds, but more bounds to evaluate. Identical vectors can
        span multiple shards.
        """
        if min(block_rows, shard_rows) < 1:
            raise ValueError("The sizes of blocks and shards must be positive")
        hashed = map_batches(
            _clean_vectors(vectors),
            _add_lsh_signature,
            f"{_VECTOR_SCHEMA}, direction long",
        )
        numbered = number_rows(hashed, ["direction", "vec_id"], "number")
        sharded = numbered.withColumn("shard", F.expr(f"(number - 1) div {shard_rows}"))
        schema = "shard long, n_blocks long, outline binary, content binary"
        shards = stage_table(
            map_groups(sharded, ["shard"], partial(_build_shard, block_rows), schema),
            "vectors",
        )
        counts = shards.agg(F.count("*"), F.zeroifnull(F.sum("n_blocks"))).first()
        return cls(
            shards,
            *counts,
            block_rows,
            vectors.sparkSession.sparkContext.accumulator(0),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        skip_own_id: bool = True,
        batch_rows: int = 32_768,
    ) -> DataFrame:
        """Search with up to about ``batch_rows`` queries per batch. See :func:`top_k_search`."""
        if min(k, batch_rows) < 1:
            raise ValueError("k and the size of a batch must be positive")
        queries = _clean_vectors(queries)
        partitions_per_shard = get_shuffle_partitions(queries) / max(self.n_shards, 1)
        n_batches = math.ceil(
            max(
                queries.count() / batch_rows,
                min(partitions_per_shard, _BATCH_COUNT_THRESHOLD),
            )
        )
        initial_columns = {
            "batch": F.pmod(F.hash("vec_id", "vector"), n_batches),
            "shard": F.lit(-1).cast("long"),
            "kth": F.lit(LOWEST),
        }
        nearest_per_page = self._route(
            queries.withColumns(initial_columns), n_batches, _select_nearest_shard
        )
        primary_routes = nearest_per_page.groupBy(
            "vec_id", "vector", "batch", "kth"
        ).agg(F.max_by("shard", F.struct("nearness", "shard")).alias("shard"))
        primary_hits = materialize(
            self._visit(primary_routes, k, skip_own_id, keep_vectors=True)
        )
        with_kth_score = primary_hits.withColumn(
            "kth", F.coalesce(F.get("hits.score", k - 1), "kth")
        )
        secondary_routes = self._route(
            with_kth_score.drop("hits"), n_batches, _select_candidate_shards
        )
        secondary_hits = self._visit(
            secondary_routes, k, skip_own_id, keep_vectors=False
        )

        hits = primary_hits.union(secondary_hits).select(
            F.col("vec_id").alias("query_id"), F.inline("hits")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return hits.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )

    def _route(self, queries: DataFrame, batches: int, choose: Callable) -> DataFrame:
        """Return one row per query and shard that ``choose`` selects from each page of outlines."""
        n_pages = max(math.ceil(self.n_shards / _OUTLINES_PER_PAGE), 1)
        outlines = self.shards.select(
            "shard", "outline", _explode_range(batches).alias("batch")
        )
        routed = map_cogroups(
            queries.withColumn("page", _explode_range(n_pages)),
            outlines.withColumn("page", (F.col("shard") % n_pages).cast("int")),
            ["batch", "page"],
            partial(_route, choose),
            f"{_QUERY_SCHEMA}, shards array<long>, nearness long",
        )
        return routed.withColumn("shard", F.explode("shards")).drop("shards")

    def _visit(
        self, routed: DataFrame, k: int, skip_own_id: bool, keep_vectors: bool
    ) -> DataFrame:
        """Add each query's ``hits`` from its ``shard``. Shards with no queries are not shuffled."""
        routed, keys = materialize(routed), ["shard", "batch"]
        shard_batches = routed.groupBy("shard").agg(
            F.collect_set("batch").alias("batches")
        )
        queried_shards = self.shards.join(shard_batches.hint("shuffle_hash"), "shard")
        replicated_shards = queried_shards.select(
            "shard", "content", F.explode("batches").alias("batch")
        )
        # A (shard, batch) group is compute-heavy for its size, so prevent partition coalescing.
        inputs = (
            df.repartition(get_shuffle_partitions(df), *keys)
            for df in (routed, replicated_shards)
        )
        search = partial(
            _search_shard,
            k,
            skip_own_id,
            keep_vectors,
            self.block_rows,
            self.blocks_scored,
        )
        schema = f"{_QUERY_SCHEMA}, hits array<struct<vec_id: long, score: long>>"
        return map_cogroups(*inputs, keys, search, schema)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    skip_own_id: bool = True,
    block_rows: int = 16,
    tile_shape: tuple[int, int] = (32_768, 32_768),
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, or all of them if there are fewer.

    Both inputs have ``vec_id`` and an integer array ``vector``, as from :func:`quantize`. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.

    Rows with a null id, vector or component are dropped, and duplicate rows count once. Different
    vectors with the same id are separate candidates, but share one ranking as queries. Shorter
    vectors are zero-padded, and scores are clipped to the int64 range. Empty inputs give an empty
    result, and other columns are ignored.

    Args:
        skip_own_id: whether to exclude candidates with the same id as the query.
        block_rows: number of vectors per block.
        tile_shape: approximate maximum number of queries and vectors compared in one task.
    """
    index = VectorIndex.build(vectors, block_rows, tile_shape[1])
    return index.search(queries, k, skip_own_id, tile_shape[0])


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    is_valid = F.isnotnull("vec_id") & F.forall("vector", lambda x: F.isnotnull(x))
    return materialize(vectors.filter(is_valid).distinct())


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _add_lsh_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a random-hyperplane LSH signature. Similar vectors tend to share leading bits."""
    for batch in batches:
        vectors = _to_matrix(batch["vector"])
        planes = np.random.default_rng(SEED).normal(
            size=(vectors.shape[1], _NUM_HYPERPLANES)
        )
        yield batch.append_column(
            "direction", (vectors @ planes > 0) @ (1 << np.arange(_NUM_HYPERPLANES))
        )


def _build_shard(block_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    table = pa.Table.from_batches(list(batches)).sort_by("number")
    vectors = _to_matrix(table["vector"])
    order = order_by_similarity(vectors, block_rows)
    maxima = vectors.max(0)
    minima = vectors.min(0)
    content = table["vec_id"].to_numpy()[order], downcast_integers(vectors[order])
    centroid = np.rint(vectors.mean(axis=0).clip(-(2**62), 2**62)).astype(np.int64)
    yield {
        "shard": table["shard"][:1],
        "n_blocks": [math.ceil(len(order) / block_rows)],
        "outline": [np.concatenate([maxima, minima, centroid]).tobytes()],
        "content": [pickle.dumps(content)],
    }


def _route(choose: Callable, queries: pa.Table, page: pa.Table) -> pa.Table | None:
    if not queries.num_rows or not page.num_rows:
        return None
    decoded = (
        np.frombuffer(blob, np.int64).reshape(3, -1)
        for blob in page["outline"].to_pylist()
    )
    outlines = _to_matrix(pa.array([row for outline in decoded for row in outline]))
    vectors, outlines = cast_for_exact_matmul(_to_matrix(queries["vector"]), outlines)
    shards = page["shard"].to_numpy()
    is_selected, scores = choose(
        queries, vectors, shards, outlines.reshape(len(shards), 3, -1)
    )
    offsets = lengths_to_offsets(is_selected.sum(axis=1)).astype(np.int32)
    shard_lists = pa.ListArray.from_arrays(
        offsets, np.broadcast_to(shards, is_selected.shape)[is_selected]
    )
    return queries.append_column("shards", shard_lists).append_column(
        "nearness", [scores.max(axis=1)]
    )


def _select_nearest_shard(
    queries: pa.Table, vectors: np.ndarray, shards: np.ndarray, outlines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    scores = clip_to_int64(vectors @ outlines[:, 2].T)
    return np.arange(len(shards)) == scores.argmax(axis=1, keepdims=True), scores


def _select_candidate_shards(
    queries: pa.Table, vectors: np.ndarray, shards: np.ndarray, outlines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    upper_bounds = clip_to_int64(term_weights(vectors) @ term_maxima(outlines[:, :2]).T)
    kth_score, primary_shard = (
        queries[name].to_numpy()[:, None] for name in ("kth", "shard")
    )
    return (upper_bounds >= kth_score) & (shards != primary_shard), upper_bounds


def _search_shard(
    k: int,
    skip_own_id: bool,
    keep_vectors: bool,
    block_rows: int,
    blocks_scored: Accumulator,
    queries: pa.Table,
    shard: pa.Table,
) -> pa.Table:
    ids, shard_vectors = pickle.loads(shard["content"][0].as_py())
    query_vectors, shard_vectors = cast_for_exact_matmul(
        _to_matrix(queries["vector"]), shard_vectors
    )
    index = BlockIndex(ids, shard_vectors, block_rows)
    excluded_ids = queries["vec_id"].to_numpy() if skip_own_id else None
    results = index.search(query_vectors, k, excluded_ids, queries["kth"].to_numpy())
    blocks_scored.add(index.blocks_scored)

    hits = pa.StructArray.from_arrays(
        [results.ids, results.scores], ["vec_id", "score"]
    )
    offsets = results.query.searchsorted(np.arange(len(query_vectors) + 1)).astype(
        np.int32
    )
    if not keep_vectors:
        queries = queries.drop_columns("vector").append_column(
            "vector", pa.nulls(len(query_vectors))
        )
    return queries.append_column("hits", pa.ListArray.from_arrays(offsets, hits))
