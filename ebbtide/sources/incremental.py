"""Incremental Parquet tables with atomic, numbered commits.

Each increment is written to a new subfolder and becomes visible only once the manifest lists it.
Commits alternate between two manifest files, so the last committed state stays readable after a
crash. Writes are idempotent: an increment numbered at or below the last commit is skipped. Parts
at the same compaction level (``age``) are periodically compacted into the next level, which keeps
the part count low as the table grows. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import KW_ONLY, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.literals import create_literal_df
from ebbtide.storage import (
    exists,
    get_size_bytes,
    join_path,
    read_text,
    remove,
    write_text,
)

_BUCKET_COLUMN = "bucket_no"
_MAX_BUCKETS = 1 << 16


class Part(NamedTuple):
    """A data subfolder with its compaction level (``age``) and bucket count."""

    name: str
    age: int
    buckets: int


class Manifest(NamedTuple):
    """A table's parts, oldest first, with the number and note of its latest increment."""

    version: int = 0
    number: int | None = None
    note: str | None = None
    parts: Sequence[Part] = ()


@dataclass
class AppendedTable:
    """An append-only table that retains every row of every increment.

    Attributes:
        lookup_key: the columns used to hash-bucket parts larger than ``bucket_bytes``, so that
            :meth:`candidates` can prune buckets.
        merge_width: the number of parts compacted at once. Compacted parts written by this
            instance are deleted at the next compaction, giving active readers time to finish.
    """

    spark: SparkSession
    folder: str
    schema: str
    _: KW_ONLY
    lookup_key: Sequence[str] = ()
    bucket_bytes: int = 32 << 20
    merge_width: int = 8
    _written: set[str] = field(default_factory=set, init=False)
    _opened: dict[Part, DataFrame] = field(default_factory=dict, init=False)

    def manifest(self) -> Manifest:
        """Return the latest fully written manifest."""
        manifests = [Manifest()]
        for path in map(self._manifest_path, (0, 1)):
            if exists(self.spark, path) and get_size_bytes(self.spark, path):
                with suppress(json.JSONDecodeError):
                    *metadata, parts = json.loads(read_text(self.spark, path))
                    manifests.append(
                        Manifest(*metadata, [Part(*part) for part in parts])
                    )
        return max(manifests, key=lambda manifest: manifest.version)

    def last_number(self) -> int | None:
        """Return the number of the latest committed increment."""
        return self.manifest().number

    def holds(self, number: int) -> bool:
        """Return whether ``number`` is at or below the latest committed increment number."""
        last_committed = self.last_number()
        return last_committed is not None and number <= last_committed

    def add(
        self, rows: DataFrame, number: int | None = None, note: str | None = None
    ) -> None:
        """Append increment ``number`` (default: the next) if it is newer than the last commit."""
        old_manifest = self.manifest()
        if number is None:
            number = (old_manifest.number or 0) + 1
        if old_manifest.number is not None and number <= old_manifest.number:
            return
        parts = [*old_manifest.parts, self._write(rows, f"{number:020d}-increment")]
        if self._buckets_for(parts[-1:]) > 1:
            parts[-1] = self._rewrite(parts[-1:], number, age=0)
        width, compacted = self.merge_width, False
        while len(parts) >= width and parts[-width].age == parts[-1].age:
            parts[-width:] = [self._rewrite(parts[-width:], number, parts[-1].age + 1)]
            compacted = True
        new_manifest = Manifest(old_manifest.version + 1, number, note, parts)
        write_text(
            self.spark,
            self._manifest_path(new_manifest.version),
            json.dumps(new_manifest),
        )

        if compacted:
            for name in self._written - {
                part.name for part in [*old_manifest.parts, *parts]
            }:
                remove(self.spark, join_path(self.folder, name))
                self._written.remove(name)

    def read(self) -> DataFrame:
        """Read the table as of its latest committed increment."""
        return self._read(self.manifest().parts)

    def candidates(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match ``keys_df`` on ``lookup_key``.

        Bucketed parts are pruned to the buckets that those keys hash to.
        """
        parts = self.manifest().parts
        max_buckets = max((part.buckets for part in parts), default=1)
        if max_buckets == 1:
            return self._read(parts)
        bucket_rows = keys_df.select(self._bucket(max_buckets)).distinct().collect()
        return self._read(parts, [bucket for (bucket,) in bucket_rows])

    def _manifest_path(self, version: int) -> str:
        return join_path(self.folder, f"manifest-{version % 2}.json")

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.hash(*self.lookup_key), buckets)

    def _buckets_for(self, parts: Sequence[Part]) -> int:
        """Choose a power-of-two bucket count, so bucket IDs map to smaller counts by modulo."""
        if not self.lookup_key:
            return 1
        size_bytes = sum(
            get_size_bytes(self.spark, join_path(self.folder, part.name))
            for part in parts
        )
        return min(1 << (size_bytes // self.bucket_bytes).bit_length(), _MAX_BUCKETS)

    def _read(
        self, parts: Sequence[Part], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        unbucketed_paths = [
            join_path(self.folder, part.name) for part in parts if part.buckets == 1
        ]
        reader = self.spark.read.schema(self.schema)
        dfs = [reader.parquet(*unbucketed_paths)] if unbucketed_paths else []
        # File listing is slow for a bucketed part, so reuse its DataFrame while the part is in use.
        self._opened = {
            part: self._opened.get(part)
            or reader.parquet(join_path(self.folder, part.name))
            for part in parts
            if part.buckets > 1
        }
        for part, part_df in self._opened.items():
            if buckets is not None:
                bucket_ids = ", ".join(
                    map(str, {-1, *(bucket % part.buckets for bucket in buckets)})
                )
                part_df = part_df.filter(f"{_BUCKET_COLUMN} IN ({bucket_ids})")
            dfs.append(part_df.drop(_BUCKET_COLUMN))
        if not dfs:
            return create_literal_df(self.spark, [], self.schema).limit(0)
        return reduce(DataFrame.union, dfs)

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        return self._read(parts)

    def _rewrite(self, parts: Sequence[Part], number: int, age: int) -> Part:
        prefix = f"{number:020d}-merged"
        buckets = self._buckets_for(parts)
        merged_df = self._merged(parts)
        return self._write(
            merged_df,
            prefix,
            age,
            1 if buckets > 1 and merged_df.isEmpty() else buckets,
        )

    def _write(
        self, rows: DataFrame, prefix: str, age: int = 0, buckets: int = 1
    ) -> Part:
        part = Part(f"{prefix}-{uuid.uuid4().hex}", age, buckets)
        if buckets > 1:
            rows = rows.withColumn(_BUCKET_COLUMN, self._bucket(buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
        writer = rows.write.partitionBy(_BUCKET_COLUMN) if buckets > 1 else rows.write
        writer.parquet(join_path(self.folder, part.name))
        self._written.add(part.name)
        return part


@dataclass
class MergedTable(AppendedTable):
    """A merge-on-read table with one row per ``key``.

    ``combine`` reduces rows to one per key and must be associative and commutative.
    An upsert then only writes the incoming rows, which are combined with the rest at read time.
    """

    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, rows: DataFrame, number: int | None = None) -> None:
        """Upsert ``rows``, combining those whose keys already exist with the stored rows.

        Equivalent to :meth:`add` when ``rows`` is already unique by key.
        """
        self.add(self.combine(rows), number)

    def versions(self) -> DataFrame:
        """Return the stored row versions without combining them, as :meth:`candidates` does."""
        return super().read()

    def read(self) -> DataFrame:
        """Return the current row per key. Unchanged rows of a compacted base skip ``combine``."""
        parts = self.manifest().parts
        if len(parts) <= 1 or not parts[0].age:
            return self._merged(parts)
        base_df = self._read(parts[:1])
        changes_df = self._read(parts[1:])
        join_keys = list(self.key)
        matched_df = base_df.join(changes_df, join_keys, "left_semi").select(
            *base_df.columns
        )
        unchanged_df = base_df.join(changes_df, join_keys, "left_anti")
        return self.combine(matched_df.unionByName(changes_df)).unionByName(
            unchanged_df
        )

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        return self.combine(self._read(parts)) if len(parts) > 1 else self._read(parts)
