"""Helpers for running the library's NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import gc
import io
import math
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.storage import join_path, scratch_folder, write_bytes

# Equal-length lists, NumPy arrays or Arrow arrays, keyed by column name.
Columns = Mapping[str, object]

# Long texts fill Spark's default batches to 64 MB, and a task holds several copies off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 10 << 20

_SUMS_PER_MERGE = 64

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on every executor, once per application.

    Nothing is shipped if the package was loaded from an archive, as with ``--py-files``. Also sets
    a byte limit for Arrow batches if the session has not configured one.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = scratch_folder(spark, package_dir.name)
    zip_path = join_path(folder, f"{folder.rpartition('/')[2]}.zip")
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``function``, which yields the columns of ``schema``."""
    arrow_schema = _prepare_arrow_task(rows, schema)

    def process_partition(batches):
        for columns in function(batch for batch in batches if batch.num_rows):
            yield from _table(columns, arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but call ``function`` once per group."""
    arrow_schema = _prepare_arrow_task(rows, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield from _table(columns, arrow_schema).to_batches()

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table, pa.Table], Columns | None],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``function``. Both sides of a cogroup must fit in memory."""
    arrow_schema = _prepare_arrow_task(left, schema)

    def process_cogroup(left_table, right_table):
        columns = function(left_table, right_table)
        return (
            arrow_schema.empty_table()
            if columns is None
            else _table(columns, arrow_schema)
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def sum_over_tasks(
    blocks: RDD, function: Callable[[Iterator], np.ndarray]
) -> np.ndarray:
    """Sum the per-partition results of ``function``, using a tree reduce for many partitions."""

    def process_partition(partition: Iterator) -> list[np.ndarray]:
        _freeze_worker_gc()
        return [function(partition)]

    partial_sums = blocks.mapPartitions(process_partition)
    depth = math.ceil(math.log(blocks.getNumPartitions(), _SUMS_PER_MERGE))
    return partial_sums.treeReduce(np.add, depth) if depth > 1 else partial_sums.sum()


@cache
def _freeze_worker_gc() -> None:
    """Exclude a worker's loaded modules from the garbage collection that runs after each task.

    They live as long as the worker, and scanning them can take longer than a short task.
    """
    gc.collect()
    gc.freeze()


def _prepare_arrow_task(rows: DataFrame, schema: str) -> pa.Schema:
    ship_library(rows.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _table(columns: Columns, layout: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in layout.names}, schema=layout)
