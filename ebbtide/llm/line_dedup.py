"""Incremental, reversible line-level deduplication across documents.

The index stores an exact document count and an owner (the smallest ``doc_id``) for each line.
Sharded cuckoo filters track the duplicate lines. Most lines are unique and are filtered out before
the join with the exact counts table. Cuckoo filters support deletion, so deleting a document
reverses its insertion: each line it owned is reassigned to the next document containing that line.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ebbtide.functions.literals import translate
from ebbtide.llm.cuckoo import CuckooFilter, FilterFullError
from ebbtide.llm.frames import private
from ebbtide.llm.text import (
    iter_chunks,
    select_id_and_text,
    text_or_empty,
    to_utf8_bytes,
)
from ebbtide.operators.bloom import bloom_split
from ebbtide.operators.joins import broadcast_if_small, salted_left_join
from ebbtide.operators.skew import hot_keys, piece_count
from ebbtide.storage import join_path, materialize, read_text, require_path, write_text
from ebbtide.tasks import map_batches, map_cogroups, map_groups

# The halves of a line's 128-bit hash: "high" selects the shard, "low" is the key in its filter.
_KEY_COLUMNS = ["high", "low"]

_TABLE_SCHEMAS = {
    "holders": "high long, low long, doc_id long",
    "counts": "high long, low long, refs long, owner long",
    "filters": "shard long, content binary",
}


def dedup_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Index ``docs`` and deduplicate lines across them. See :meth:`LineIndex.dedup`."""
    return LineIndex.empty(docs.sparkSession, min_chars).insert(docs).dedup(docs)


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of document lines. Inserts and deletes return a new index.

    A line's key is the line with surrounding whitespace stripped and ASCII letters lowercased.

    Attributes:
        holders: one row per key and document containing it.
        counts: the document count (``refs``) and smallest ``doc_id`` (``owner``) for each key.
        filters: one cuckoo filter per shard, containing the keys found in two or more documents.
        shards: number of filters, which grows with the number of duplicate keys.
        min_chars: minimum key length in code points. Shorter lines are never indexed or dropped.
        shard_keys: maximum average number of keys per filter. Tasks load one filter at a time, so
            this bounds task memory. It does not affect the result.
    """

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    shard_keys: int = 2_000_000

    @classmethod
    def empty(
        cls, spark: SparkSession, min_chars: int = 10, shards: int = 0
    ) -> LineIndex:
        """Create an empty index, defaulting to a few shards per shuffle partition."""
        tables = {
            name: spark.createDataFrame([], ddl).limit(0)
            for name, ddl in _TABLE_SCHEMAS.items()
        }
        return cls(
            **tables,
            shards=shards or piece_count(tables["counts"]),
            min_chars=min_chars,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by :meth:`save`."""
        settings = read_text(
            spark, require_path(spark, join_path(path, "index.json"), "line index")
        )
        tables = {
            n: spark.read.schema(s).parquet(join_path(path, n))
            for n, s in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, **json.loads(settings))

    def save(self, path: str) -> None:
        """Write the index to a directory that does not already contain one.

        The settings file is written last and serves as the commit marker.
        """
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(join_path(path, name))
        settings = json.dumps(
            {n: value for n, value in vars(self).items() if n not in _TABLE_SCHEMAS}
        )
        write_text(self.counts.sparkSession, join_path(path, "index.json"), settings)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents idempotently. To replace a document's text, delete the document first."""
        lines_df = self._lines(docs).distinct()
        new_lines_df = materialize(
            lines_df.join(self.holders, [*_KEY_COLUMNS, "doc_id"], "left_anti")
        )
        old_counts_df = self.counts.select(
            *_KEY_COLUMNS, "owner", "refs", F.col("refs").alias("before")
        )
        counts_df = (
            old_counts_df.union(
                new_lines_df.select(*_KEY_COLUMNS, "doc_id", F.lit(1), F.lit(0))
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(
                *[F.sum(n).alias(n) for n in ("refs", "before")],
                F.min("owner").alias("owner"),
            )
        )
        return self._recounted(self.holders.unionByName(new_lines_df), counts_df)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Delete documents by ``doc_id``, ignoring unknown ids."""
        ids_df = docs.select("doc_id").distinct()
        holders_df = materialize(self.holders.join(ids_df, "doc_id", "left_anti"))
        decrements_df = (
            self.holders.join(ids_df, "doc_id", "left_semi")
            .groupBy(*_KEY_COLUMNS)
            .count()
        )
        orphaned_keys_df = broadcast_if_small(
            self.counts.join(
                ids_df, F.col("owner") == F.col("doc_id"), "left_semi"
            ).select(*_KEY_COLUMNS)
        )
        candidates_df = holders_df.join(orphaned_keys_df, _KEY_COLUMNS, "left_semi")
        new_owners_df = candidates_df.groupBy(*_KEY_COLUMNS).agg(
            F.min("doc_id").alias("heir")
        )
        counts_df = self.counts.join(
            decrements_df.join(new_owners_df, _KEY_COLUMNS, "left"),
            _KEY_COLUMNS,
            "left",
        ).select(
            *_KEY_COLUMNS,
            (F.col("refs") - F.zeroifnull("count")).alias("refs"),
            F.col("refs").alias("before"),
            F.coalesce("heir", "owner").alias("owner"),
        )
        return self._recounted(holders_df, counts_df)

    def dedup(self, docs: DataFrame) -> DataFrame:
        """Drop every duplicate line whose key is owned by a document with a smaller id.

        Returns ``docs`` with the remaining lines as ``text``, plus ``n_lines`` (the original line
        count) and ``n_dropped``, overwriting input columns with those names. Other columns pass
        through. Lines are split on ``\\n``, and the owner keeps all occurrences of a key.

        Null or empty text counts as one empty line, and text is never truncated. Rows with the same
        id count as one document, but all are returned. Rows with a null id are not indexed and keep
        all their lines. Empty input produces an empty result.
        """
        salts = hot_keys(self.holders, "high")
        duplicates_df = self.counts.filter(F.col("refs") > 1).withColumnRenamed(
            "low", "shared_low"
        )
        doc_id_col = private("doc_id")
        keys_col = private("keys")
        result_col = private("result")
        drop_keys_df = materialize(
            salted_left_join(
                self._maybe_shared(docs, salts), duplicates_df, "high", salts
            )
            .filter(
                (F.col("low") == F.col("shared_low"))
                & (F.col("doc_id") > F.col("owner"))
            )
            .groupBy(F.col("doc_id").alias(doc_id_col))
            .agg(F.collect_set("low").alias(keys_col))
        )
        drop_lines_udf = F.arrow_udf(
            _drop_lines, "text string, n_lines long, n_dropped long"
        )
        # Shuffle only the documents that may have lines to drop.
        candidates_df, unchanged_df = bloom_split(
            docs, drop_keys_df.withColumnRenamed(doc_id_col, "doc_id"), "doc_id"
        )
        return (
            candidates_df.join(
                drop_keys_df, F.col("doc_id") == F.col(doc_id_col), "left"
            )
            .unionByName(unchanged_df, allowMissingColumns=True)
            .withColumn(result_col, drop_lines_udf(text_or_empty(), keys_col))
            .withColumns(
                {
                    name: F.col(result_col)[name]
                    for name in ("text", "n_lines", "n_dropped")
                }
            )
            .drop(doc_id_col, keys_col, result_col)
        )

    @property
    def _shard(self) -> Column:
        return F.pmod("high", self.shards).alias("shard")

    def _lines(self, docs: DataFrame) -> DataFrame:
        texts_df = select_id_and_text(docs).filter(F.isnotnull("doc_id"))
        return map_batches(
            texts_df,
            partial(_extract_line_keys, self.min_chars),
            _TABLE_SCHEMAS["holders"],
        )

    def _maybe_shared(self, docs: DataFrame, salts: dict[int, int]) -> DataFrame:
        """Return the candidate duplicate lines that match their shard's filter.

        Filters are replicated to each salt bucket of a hot key. Each filter sorts before its lines,
        so any number of lines can be streamed through it.
        """
        shard_replicas: dict[int, int] = {}
        for high, n_buckets in salts.items():
            shard_replicas[high % self.shards] = max(
                n_buckets, shard_replicas.get(high % self.shards, 1)
            )
        line_salt = F.pmod(F.hash("doc_id"), translate(F.col("high"), salts, 1))
        filter_salts = F.explode(
            F.sequence(F.lit(0), translate(F.col("shard"), shard_replicas, 1) - 1)
        )
        sorted_df = (
            self._lines(docs)
            .select("*", self._shard, line_salt.alias("piece"))
            .unionByName(
                self.filters.withColumn("piece", filter_salts), allowMissingColumns=True
            )
            .repartition("shard", "piece")
            .withColumn("run", 2 * F.col("shard") + F.isnull("content").cast("int"))
            .drop("shard", "piece")
            .sortWithinPartitions("run")
        )
        return map_batches(sorted_df, _probe_filters, _TABLE_SCHEMAS["holders"])

    def _recounted(self, holders_df: DataFrame, counts_df: DataFrame) -> LineIndex:
        """Return an index updated from ``counts_df``, whose ``before`` column has the old counts.

        If the shards are over capacity, reshard with room for twice the current number of keys.
        """
        index, counts_df = self, materialize(counts_df)
        required_shards = math.ceil(
            counts_df.filter(F.col("refs") > 1).count() / self.shard_keys
        )
        if required_shards > self.shards:
            index = replace(
                self, shards=2 * required_shards, filters=self.filters.limit(0)
            )
        active_df = counts_df.filter(F.col("refs") > 0).drop("before")
        return replace(
            index,
            holders=holders_df,
            counts=active_df,
            filters=index._filters_for(counts_df),
        )

    def _filters_for(self, counts_df: DataFrame) -> DataFrame:
        """Return the filters with new duplicate keys added and former duplicates removed."""
        is_duplicate = F.col("refs") > 1
        changes_df = counts_df.filter(is_duplicate != (F.col("before") > 1))
        updated_df = materialize(
            map_cogroups(
                changes_df.select(self._shard, "low", is_duplicate.alias("is_shared")),
                self.filters,
                ["shard"],
                _update_filter,
                _TABLE_SCHEMAS["filters"],
            )
        )
        # Rebuild missing or full filters from the exact counts table.
        rebuild_keys_df = (
            counts_df.filter(is_duplicate)
            .select(self._shard, "low")
            .join(broadcast_if_small(updated_df.select("shard")), "shard", "left_anti")
        )
        rebuilt_df = materialize(
            map_groups(
                rebuild_keys_df, ["shard"], _build_filter, _TABLE_SCHEMAS["filters"]
            )
        )
        return updated_df.union(rebuilt_df)


def _normalize_line(line: bytes) -> bytes:
    return line.strip().lower()


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<i8").reshape(-1, 2).T


def _extract_line_keys(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    def meets_min_length(key: bytes) -> bool:
        return (
            len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
        )

    for chunk in iter_chunks(batches):
        keys = [
            set(filter(meets_min_length, map(_normalize_line, text.split(b"\n"))))
            for text in to_utf8_bytes(chunk["text"])
        ]
        high, low = _hash_keys([key for doc_keys in keys for key in doc_keys])
        doc_ids = np.repeat(
            chunk["doc_id"].to_numpy(), [len(doc_keys) for doc_keys in keys]
        )
        yield {"high": high, "low": low, "doc_id": doc_ids}


def _build_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    keys = pa.Table.from_batches(list(batches))
    cuckoo_filter = CuckooFilter.holding(np.sort(keys["low"].to_numpy()))
    yield {"shard": keys["shard"][:1], "content": [cuckoo_filter.to_bytes()]}


def _update_filter(changes: pa.Table, stored: pa.Table) -> dict | None:
    if not stored.num_rows:
        return None
    cuckoo_filter = CuckooFilter(stored["content"][0].as_py())
    low_hashes = changes["low"].to_numpy()
    is_duplicate = changes["is_shared"].to_numpy()
    cuckoo_filter.remove(low_hashes[~is_duplicate])
    try:
        cuckoo_filter.insert(low_hashes[is_duplicate])
    except FilterFullError:
        return None
    return {"shard": stored["shard"], "content": [cuckoo_filter.to_bytes()]}


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match their shard's filter.

    An even ``run`` contains a shard's filter, if any, and the next run contains its lines.
    """
    cuckoo_filter, filter_run = None, None
    for batch in batches:
        runs = batch["run"].to_numpy()
        starts = np.flatnonzero(np.diff(runs, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, len(runs)]):
            run = runs[start]
            rows = batch.slice(start, stop - start)
            if run % 2 == 0:
                cuckoo_filter = CuckooFilter(rows["content"][0].as_py())
                filter_run = run
            elif run - 1 == filter_run:
                yield rows.filter(cuckoo_filter.contains(rows["low"].to_numpy()))


def _drop_lines(texts: pa.Array, lost_keys: pa.Array) -> pa.Array:
    deduped_texts, n_lines, n_dropped = [], [], []
    for text, drop_keys in zip(to_utf8_bytes(texts), lost_keys.to_pylist()):
        retained_lines = lines = text.split(b"\n")
        if drop_keys:
            drop_keys, (_, low_hashes) = set(drop_keys), _hash_keys(
                [_normalize_line(line) for line in lines]
            )
            retained_lines = [
                line
                for line, low in zip(lines, low_hashes.tolist())
                if low not in drop_keys
            ]
        deduped_texts.append(b"\n".join(retained_lines) if drop_keys else text)
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(retained_lines))
    counts = [pa.array(values, pa.int64()) for values in (n_lines, n_dropped)]
    fields = [pa.array(deduped_texts, pa.string()), *counts]
    return pa.StructArray.from_arrays(fields, ["text", "n_lines", "n_dropped"])
