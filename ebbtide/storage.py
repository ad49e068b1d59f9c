"""Shared storage: checkpoints, scratch folders and small file operations on any Hadoop path."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "checkpoints", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = _create_folder(spark, Path(tempfile.gettempdir()).as_uri(), "ebbtide")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (checkpoints := _scoped_checkpoints.get()) is not None:
        checkpoints.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def short_lived_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints that :func:`materialize` wrote inside the block.

    Unless the session has checkpoint cleanup enabled, a stream would leak some with every batch.
    """
    checkpoints: list[DataFrame] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for df in checkpoints:
            checkpoint_file = (
                df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
            )
            remove(df.sparkSession, checkpoint_file.get())


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return _create_folder(spark, get_shared_folder(spark), purpose)


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a local path or a URL."""
    return posixpath.join(str(folder), *names)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def require_path(spark: SparkSession, location: str, what: str) -> str:
    """Return ``location`` if it exists, or raise ``FileNotFoundError`` naming ``what``."""
    if not exists(spark, location):
        raise FileNotFoundError(f"No {what} at {location}")
    return str(location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small folder, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def to_literal_path(url: str) -> str:
    """Decode a file URL and escape glob characters, so Spark reads it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(url))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete ``location``. Intended only for paths that this run created."""
    file_system, path = _resolve(spark, location)
    file_system.delete(path, True)


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small marker or metadata file."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file."""
    file_system, path = _resolve(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a file written by :func:`write_text`."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small file if it does not exist. Return whether it was created."""
    temp_path = f"{location}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    (file_system, source), (_, target) = _resolve(spark, temp_path), _resolve(
        spark, location
    )
    if not file_system.exists(target) and file_system.rename(source, target):
        return True
    remove(spark, temp_path)
    if not file_system.exists(target):
        raise OSError(f"Cannot rename a file to {location}")
    return False


def read_tail(spark: SparkSession, location: str, size: int) -> bytes:
    """Read the last ``size`` bytes of a file, or the whole file if it is shorter."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        stream.seek(max(file_system.getFileStatus(path).getLen() - size, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _create_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = join_path(parent, f"{purpose}-{uuid.uuid4().hex}")
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
