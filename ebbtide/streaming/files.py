"""File streams: reading a source folder, replaying a stored table, and handling micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbtide.session import SESSION_SETTINGS, STATE_STORE_SETTING
from ebbtide.sources.inspection import inspect_files, list_files, require_valid_files
from ebbtide.sources.schemas import Table
from ebbtide.sources.tables import parquet_path, read_table
from ebbtide.sources.versions import resolve_content_path
from ebbtide.storage import (
    join_path,
    require_path,
    scratch_folder,
    short_lived_checkpoints,
)

REPLAY_BATCHES = 3


class FileStream(NamedTuple):
    """A stream of ``rows``, and a ``check`` that validates the files added since its last call."""

    rows: DataFrame
    check: Callable[[], None]


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> FileStream:
    """Stream the Parquet files that arrive in ``source_dir``, using the schema of ``table``.

    A file with a missing column or a type mismatch fails the stream, naming the file, before any
    of its rows are processed. Once it is fixed under the same name, the stream can be resumed.
    """
    validated_files: set[str] = set()

    def validate_new_files() -> None:
        nonlocal validated_files
        files = set(
            list_files(spark, require_path(spark, source_dir, f"{table.name} inbox"))
        )
        require_valid_files(
            inspect_files(spark, files - validated_files, table, "parquet")
        )
        validated_files = files

    validate_new_files()
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return FileStream(reader.parquet(source_dir), validate_new_files)


def replay_table(
    spark: SparkSession, folder: str, table: Table, num_batches: int = REPLAY_BATCHES
) -> FileStream:
    """Replay a stored table as a stream of about ``num_batches`` batches, to backfill an output.

    A batch consists of whole files. A Parquet folder with enough files is streamed in place; any
    other table is first split into files in a scratch folder, without a shuffle.
    """
    df = read_table(spark, folder, table)
    source_dir = resolve_content_path(spark, parquet_path(folder, table))
    if source_dir is None or len(df.inputFiles()) < num_batches:
        source_dir = join_path(scratch_folder(spark, "replay"), table.name)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(source_dir)
        df = spark.read.schema(table.schema).parquet(source_dir)
    return read_file_stream(
        spark, source_dir, table, max(round(len(df.inputFiles()) / num_batches), 1)
    )


def start(
    stream: FileStream,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass the stream's new or updated rows to ``handle_batch``, checkpointing under ``folder``.

    With a trigger interval ``every``, such as ``"5 minutes"``, the query runs until it is stopped.
    Otherwise it processes the available data and terminates. After a restart, the last batch may
    be replayed with the same ID. State is kept on disk, unless the session sets its own state store.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream.check()
        with short_lived_checkpoints():
            handle_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", join_path(folder, "progress"))
        .trigger(**trigger)
    )
    conf = stream.rows.sparkSession.conf
    if conf.get(STATE_STORE_SETTING, None):
        return writer.start()
    # A query copies the config when it starts, so the session config can be restored immediately.
    conf.set(STATE_STORE_SETTING, SESSION_SETTINGS[STATE_STORE_SETTING])
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_SETTING)
