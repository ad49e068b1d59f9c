"""DataFrame helpers for skew-aware joins, group aggregates and staging tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.operators.joins import salted_left_join
from ebbtide.operators.skew import hot_keys
from ebbtide.storage import (
    to_literal_path,
    exists,
    join_path,
    materialize,
    read_text,
    scratch_folder,
    write_text,
)

# A partial aggregate expression and the function that merges the partial results.
AggregateSpec = tuple[Column, Callable[[str], Column]]


def private(name: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{name}_{uuid.uuid4().hex[:8]}"


def get_shuffle_partitions(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder as Parquet and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size.
    """
    path = join_path(scratch_folder(df.sparkSession, purpose), "rows")
    write_parquet(df, path, "zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(
    spark: SparkSession,
    folder: str,
    build: Callable[[], DataFrame],
    fingerprint: str | None = None,
) -> DataFrame:
    """Read the table in ``folder``, building and writing it first if it has not been committed.

    Each attempt writes to its own subfolder, and the ``finished`` marker file records the committed
    attempt. If a ``fingerprint`` from :func:`fingerprint_input_files` is given, the table is
    rebuilt when its source files have changed.
    """
    marker_path = join_path(folder, "finished")
    marker_text = read_text(spark, marker_path) if exists(spark, marker_path) else ""
    attempt, _, stored_fingerprint = marker_text.partition(" ")
    if not attempt or fingerprint not in (None, stored_fingerprint):
        attempt = f"attempt-{uuid.uuid4().hex}"
        write_parquet(build(), join_path(folder, attempt), "zstd")
        write_text(spark, marker_path, f"{attempt} {fingerprint}")
    return spark.read.parquet(join_path(folder, attempt))


def fingerprint_input_files(*dfs: DataFrame) -> str:
    """Return a checksum of the paths, sizes and modification times of the input files."""
    paths = [to_literal_path(url) for df in dfs for url in df.inputFiles()]
    files_df = dfs[0].sparkSession.read.load(
        paths, "binaryFile", recursiveFileLookup=True
    )
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def write_parquet(df: DataFrame, path: str, compression: str) -> None:
    """Write a new Parquet table with row groups small enough to buffer when values are large."""
    df.write.option("parquet.block.size", 16 << 20).parquet(
        path, compression=compression
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately clean up its upstream shuffle files.

    Spark would otherwise keep them until its next garbage collection.
    """
    checkpointed_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def skew_aware_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a materialized ``df`` to ``lookup_df``, salting hot keys to spread the load."""
    return salted_left_join(df, lookup_df, key, hot_keys(df, key))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    aggregates: dict[str, AggregateSpec],
) -> DataFrame:
    """Add group aggregates to each row, like a window function but resistant to skew.

    Rows are salted by ``salt_by`` and pre-aggregated per salt, so the task that merges a group sees
    at most one row per shuffle partition, regardless of group size. The keys must not be null.
    """
    salt = private("salt")
    salted_df = df.withColumn(
        salt, F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(df))
    )
    window = Window.partitionBy(*keys)
    aggregated_df = (
        salted_df.groupBy(*keys, salt)
        .agg(*[partial.alias(name) for name, (partial, _) in aggregates.items()])
        .withColumns(
            {name: merge(name).over(window) for name, (_, merge) in aggregates.items()}
        )
    )
    return salted_df.join(aggregated_df, [*keys, salt]).drop(salt)


def fetch_documents(
    docs: DataFrame, requests: DataFrame, content_hash: Column
) -> DataFrame:
    """Return one full row of ``docs`` per row of ``requests``, even with null or duplicate ids.

    ``requests`` identifies a document by ``doc_id`` and ``content``, its ``content_hash`` value.
    Documents that match on both are interchangeable. Other columns of ``requests`` are added to the
    result, overwriting ``docs`` columns of the same name. Frequently requested documents are
    replicated across tasks to avoid skew.
    """
    key = private("key")
    row_num = private("copy")
    payload = private("extra")
    extra_cols = [
        name for name in requests.columns if name not in ("doc_id", "content")
    ]

    def build_join_key(digest: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("long"), digest)

    deduped_df = (
        docs.withColumn(key, build_join_key(content_hash))
        .withColumn(row_num, F.row_number().over(Window.partitionBy(key).orderBy(key)))
        .filter(F.col(row_num) == 1)
    )
    keyed_df = requests.select(
        build_join_key(F.col("content")).alias(key), F.struct("*").alias(payload)
    )
    keyed_df = materialize(keyed_df)
    if salts := hot_keys(keyed_df, key):
        joined_df = salted_left_join(keyed_df, deduped_df, key, salts).filter(
            F.isnotnull(row_num)
        )
    else:
        joined_df = deduped_df.join(keyed_df, key)
    return joined_df.withColumns(
        {name: F.col(payload)[name] for name in extra_cols}
    ).drop(key, row_num, payload)
