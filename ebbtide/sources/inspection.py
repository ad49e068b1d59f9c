"""Per-file schema validation using Parquet footers and CSV headers.

With an explicit schema, Spark fills missing columns with nulls and maps CSV fields by position.
Both cause silent data loss, so every file is validated first. Executors read the metadata with
PyArrow, which needs only a few kilobytes regardless of file size. The Spark session is used instead
for files that PyArrow cannot open, such as those on Hadoop-only file systems, and when there are
too few files to justify a job. Like Spark's file index, the result has one record per file.
"""

from __future__ import annotations

import csv
import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ebbtide.session import run_concurrently
from ebbtide.sources.schemas import Table
from ebbtide.storage import to_literal_path, read_tail
from ebbtide.tasks import map_batches

FORMATS = ("csv", "parquet")

FEW_FILES = 8
_FILES_PER_TASK = 256
_MAX_REPORTED_ERRORS = 5

_PARQUET_MAGIC = b"PAR1"
_MAX_HEADER_BYTES = 64 << 10
_STARTS_WITH_ID = re.compile(r'"?-?[0-9]')

# Extensions of compression formats whose framing only Hadoop can read.
_HADOOP_CODECS = (".deflate", ".lz4", ".snappy")


class FileIssue(NamedTuple):
    """A validation failure that prevents a file from being loaded.

    Attributes:
        problem: ``missing_column``, ``repeated_column``, ``wrong_type`` or ``unreadable_file``.
        column: the first declared column that has the problem.
    """

    problem: str
    column: str | None
    message: str


class FileSchema(NamedTuple):
    """A file's ordered column names and, for typed formats, their SQL types."""

    columns: tuple[str, ...] = ()
    types: tuple[str, ...] | None = None
    header: str | None = None
    error: str | None = None

    def fault(self, table: Table, given: Collection[str] = ()) -> FileIssue | None:
        """Return the first validation issue against ``table``, ignoring the ``given`` columns."""
        if self.error:
            return FileIssue("unreadable_file", None, f"cannot be read: {self.error}")
        required = [name for name in table.columns if name not in given]
        if missing := [name for name in required if name not in self.columns]:
            missing_message = (
                f"lacks the columns {missing}; it has {list(self.columns)}"
            )
            return FileIssue("missing_column", missing[0], missing_message)
        actual_types = (
            table.types if self.types is None else dict(zip(self.columns, self.types))
        )
        for name in required:
            if self.columns.count(name) > 1:
                return FileIssue(
                    "repeated_column", name, f"has the column {name} more than once"
                )
            if actual_types[name] != table.types[name]:
                mismatch_message = f"has the column {name} as {actual_types[name]}, not {table.types[name]}"
                return FileIssue("wrong_type", name, mismatch_message)
        return None


class InspectedFile(NamedTuple):
    """A file's URL, schema, footer row count (Parquet only) and validation issue, if any."""

    url: str
    layout: FileSchema
    n_rows: int | None
    fault: FileIssue | None


class FileValidationError(ValueError):
    """Raised when input files do not match the table's declared schema."""

    def __init__(self, files: Sequence[InspectedFile]):
        messages = [
            f"{unquote(file.url)} {file.fault.message}"
            for file in files[:_MAX_REPORTED_ERRORS]
        ]
        if len(files) > len(messages):
            messages.append(f"and {len(files) - len(messages)} more files")
        super().__init__("\n".join(messages))
        self.files = files


def list_files(spark: SparkSession, location: str | list[str]) -> list[str]:
    """Recursively list the URLs of the data files at ``location`` without reading them."""
    return spark.read.text(location, recursiveFileLookup=True).inputFiles()


def inspect_files(
    spark: SparkSession,
    urls: Iterable[str],
    table: Table,
    file_format: str,
    given: Collection[str] = (),
) -> list[InspectedFile]:
    """Validate each file against ``table``, matching columns by exact name in any order.

    Extra columns are allowed, and the partition columns in ``given`` need not be in the files.
    A CSV file that is empty or starts with an ID is treated as headerless, in the declared order.
    """
    if file_format not in FORMATS:
        raise ValueError(f"The format must be one of {FORMATS}, not {file_format}")
    urls = sorted(urls)
    metadata = (
        _read_metadata_on_executors(spark, urls, file_format)
        if len(urls) > FEW_FILES
        else {}
    )
    remaining_urls = [url for url in urls if url not in metadata]
    read_tasks = (
        partial(_describe_through_session, spark, url, file_format)
        for url in remaining_urls
    )
    metadata |= zip(remaining_urls, run_concurrently(spark, read_tasks, parallelism=32))

    @cache
    def validate_schema(schema: FileSchema) -> tuple[FileSchema, FileIssue | None]:
        if file_format == "csv" and schema == FileSchema():
            schema = FileSchema(tuple(table.columns))
        return schema, schema.fault(table, given)

    results = (
        (url, metadata[url][1], validate_schema(metadata[url][0])) for url in urls
    )
    return [
        InspectedFile(url, schema, n_rows, issue)
        for url, n_rows, (schema, issue) in results
    ]


def require_valid_files(files: Sequence[InspectedFile]) -> Sequence[InspectedFile]:
    """Return ``files``, or raise :class:`FileValidationError` naming invalid files and columns."""
    if invalid_files := [file for file in files if file.fault]:
        raise FileValidationError(invalid_files)
    return files


def group_paths_by_schema(
    files: Iterable[InspectedFile],
) -> dict[FileSchema, list[str]]:
    """Group file paths by schema so that each group can be loaded in a single read."""
    paths_by_schema = defaultdict(list)
    for file in files:
        paths_by_schema[file.layout].append(to_literal_path(file.url))
    return paths_by_schema


_FileMetadata = tuple[FileSchema, int | None]


def _read_metadata_on_executors(
    spark: SparkSession, urls: Sequence[str], file_format: str
) -> dict[str, _FileMetadata]:
    """Read file metadata on the executors, omitting files that PyArrow cannot read."""

    def read_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for url in (url for batch in batches for url in batch["url"].to_pylist()):
            if metadata := _read_metadata_with_arrow(url, file_format):
                schema, n_rows = metadata
                yield {"url": [url], "layout": [json.dumps(schema)], "n_rows": [n_rows]}

    urls_df = spark.createDataFrame(pa.table({"url": urls}))
    repartitioned_df = urls_df.repartition(1 + len(urls) // _FILES_PER_TASK)
    metadata_df = map_batches(
        repartitioned_df, read_metadata, "url string, layout string, n_rows long"
    )
    # Most files share a schema, so collect it once per partition rather than once per file.
    grouped = metadata_df.groupBy(F.spark_partition_id(), "layout")
    metadata_by_url = {}
    for _, schema_json, files in grouped.agg(
        F.collect_list(F.struct("url", "n_rows"))
    ).collect():
        schema = FileSchema(
            *[tuple(x) if isinstance(x, list) else x for x in json.loads(schema_json)]
        )
        metadata_by_url |= {url: (schema, n_rows) for url, n_rows in files}
    return metadata_by_url


def _read_metadata_with_arrow(url: str, file_format: str) -> _FileMetadata | None:
    if url.endswith(_HADOOP_CODECS):
        return None
    try:
        file_system, path = FileSystem.from_uri(url)
        if file_format == "parquet":
            return _parse_parquet_footer(pq.read_metadata(path, filesystem=file_system))
        with file_system.open_input_stream(path) as stream:
            head = stream.read(_MAX_HEADER_BYTES).decode("utf-8-sig", "replace")
    except (OSError, pa.ArrowException):
        return None
    return _parse_csv_header(re.match(r"[\r\n]*([^\r\n]*)", head)[1])


def _describe_through_session(
    spark: SparkSession, url: str, file_format: str
) -> _FileMetadata:
    if file_format == "csv":
        first_row = (
            spark.read.text(to_literal_path(url)).where(F.col("value") != "").first()
        )
        return _parse_csv_header(
            first_row.value[:_MAX_HEADER_BYTES] if first_row else ""
        )
    tail = read_tail(spark, unquote(url), 8)
    if not tail.endswith(_PARQUET_MAGIC):
        return FileSchema(error="it is cut short, or is no Parquet file"), None
    footer = read_tail(spark, unquote(url), int.from_bytes(tail[:4], "little") + 8)
    try:
        return _parse_parquet_footer(
            pq.read_metadata(pa.BufferReader(_PARQUET_MAGIC + footer))
        )
    except (OSError, pa.ArrowException) as error:
        return FileSchema(error=str(error)), None


def _parse_csv_header(line: str) -> _FileMetadata:
    if not line or _STARTS_WITH_ID.match(line):
        return FileSchema(), None
    return FileSchema(tuple(next(csv.reader([line]))), header=line), None


def _parse_parquet_footer(footer: pq.FileMetaData) -> _FileMetadata:
    schema = footer.schema.to_arrow_schema()
    int96_columns = {
        column.path for column in footer.schema if column.physical_type == "INT96"
    }
    types = (
        "timestamp" if field.name in int96_columns else _arrow_to_sql_type(field.type)
        for field in schema
    )
    return FileSchema(tuple(schema.names), tuple(types)), footer.num_rows


def _arrow_to_sql_type(kind: pa.DataType) -> str:
    """Return the Spark SQL type name, or Arrow's if unsupported (e.g. nanosecond timestamps)."""
    if pa.types.is_timestamp(kind) and kind.unit == "ns":
        return str(kind)
    try:
        return from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
    except PySparkTypeError:
        return str(kind)
