"""Strict parsing of external CSV files with one record per line.

Spark's CSV reader silently repairs broken quoting, rejects IDs written as ``17.0`` and does not
report why a line was rejected. This module reads lines as text and parses them with column
expressions, so every line is either a valid record or rejected with a reason. Columns are resolved
by name from each file's header, so column order may vary between files in a folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.literals import create_literal_df
from ebbtide.sources.inspection import (
    InspectedFile,
    inspect_files,
    list_files,
    group_paths_by_schema,
    require_valid_files,
)
from ebbtide.sources.schemas import Table
from ebbtide.storage import join_path, require_path, scratch_folder

log = logging.getLogger(__name__)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]+(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"
_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


class LoadedCsv(NamedTuple):
    """The typed records of a CSV input, and its malformed lines with their rejection reasons."""

    records: DataFrame
    set_aside: DataFrame


def source_url() -> Column:
    """Return the URL of each row's input file, aliased as ``source_file``."""
    return F.col("_metadata.file_path").alias("source_file", metadata={})


def read_lines(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the CSV lines at ``path`` for :func:`parse_lines`, raising if any file is invalid.

    The input may also be a ``.parquet`` archive with ``file_name`` and ``line`` columns. Archived
    lines are unordered, so their fields must follow the declared column order.
    """
    path = require_path(spark, path, "CSV input")
    if not _is_archive(path):
        files = inspect_files(spark, list_files(spark, path), table, "csv")
        return read_file_lines(spark, require_valid_files(files), table)
    archive_df = spark.read.schema("file_name string, line string").parquet(path)
    records_df = archive_df.filter(~F.col("line").startswith(table.columns[0]))
    return _add_column_positions(
        records_df.toDF("source_file", "line"), table.columns, table
    )


def read_file_lines(
    spark: SparkSession, files: Sequence[InspectedFile], table: Table
) -> DataFrame:
    """Read the lines of ``files`` for :func:`parse_lines`, skipping headers and empty lines."""
    dfs = []
    for schema, paths in group_paths_by_schema(files).items():
        text_df = spark.read.text(paths, recursiveFileLookup=True)
        lines_df = text_df.select(source_url(), F.col("value").alias("line"))
        records_df = lines_df.filter(~F.col("line").eqNullSafe(schema.header))
        dfs.append(_add_column_positions(records_df, schema.columns, table))
    if not dfs:
        return _add_column_positions(
            create_literal_df(spark, [], "source_file string, line string"), (), table
        )
    return reduce(DataFrame.union, dfs)


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse lines into typed records of ``table``, each with its ``source_file``.

    ``reason`` is null for valid records; malformed records retain their raw ``line``. An invalid
    date becomes null, whereas an invalid number rejects the record. The first declared column is
    the record ID and is required.
    """
    id_column = table.columns[0]
    # Use a generator (explode) so each line is split once rather than once per field reference.
    split_df = lines_df.withColumn(
        "fields", F.explode(F.array(_split_fields(F.col("line"))))
    )
    text_columns = {name: F.col(f"{name}_text") for name in table.columns}
    fields = {
        name: F.get("fields", F.col("places")[i])
        for i, name in enumerate(table.columns)
    }
    typed_df = split_df.withColumns(
        {f"{name}_text": F.nullif(field, F.lit("")) for name, field in fields.items()}
    ).withColumns(
        {
            name: _parse_value(text_columns[name], dtype)
            for name, dtype in table.types.items()
        }
    )

    reason = F.when(F.col("fields").isNull(), "broken quoting")
    reason = reason.when(F.size("fields") != F.col("width"), "wrong field count")
    reason = reason.when(text_columns[id_column].isNull(), f"missing {id_column}")
    for name, dtype in table.types.items():
        if dtype in ("bigint", "int", "double"):
            parse_failed = text_columns[name].isNotNull() & F.col(name).isNull()
            reason = reason.when(parse_failed, f"unreadable {name}")

    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return typed_df.withColumn("reason", reason).select(
        *table.columns, "reason", "source_file", line
    )


def is_mismatched_header(table: Table) -> Column:
    """Return whether a parsed line is a header that differs from its file's first line.

    This indicates concatenated files, whose subsequent lines would be parsed incorrectly.
    """
    matched_columns = F.array_intersect(
        _split_fields(F.col("line")), F.lit(table.columns)
    )
    return F.isnotnull("reason") & (F.size(matched_columns) > 1)


def load_csv(spark: SparkSession, path: str, table: Table) -> LoadedCsv:
    """Parse the CSV input at ``path`` and log the loaded and rejected row counts.

    Jobs read their input several times, so the text is parsed once into scratch Parquet files.
    """
    lines_df = read_lines(spark, path, table)
    reason = F.col("reason")
    if lines_df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism / 2:
        # Parsing costs far more than reading, and a compressed file is read by a single task.
        lines_df = lines_df.hint("rebalance")
    file_name = F.when(reason.isNotNull(), F.substring_index("source_file", "/", -1))
    parsed_df = (
        parse_lines(lines_df, table)
        .withColumn("file_name", file_name)
        .drop("source_file")
    )
    folder = join_path(scratch_folder(spark, "csv"), table.name)
    parsed_df.write.parquet(folder)

    staged_df = spark.read.schema(parsed_df.schema).parquet(folder)
    counts = dict(staged_df.groupBy(reason).count().collect())
    n_loaded = counts.pop(None, 0)
    if (
        counts
        and not _is_archive(path)
        and (extra_header := staged_df.filter(is_mismatched_header(table)).first())
    ):
        raise ValueError(
            f"{extra_header.file_name} has a second header: {extra_header.line}"
        )
    log.info(
        "%s: %d rows loaded, %d set aside %s",
        path,
        n_loaded,
        sum(counts.values()),
        counts,
    )
    return LoadedCsv(
        staged_df.filter(reason.isNull()).select(*table.columns),
        staged_df.filter(reason.isNotNull()).select("file_name", "line", reason),
    )


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _add_column_positions(
    lines_df: DataFrame, columns: Sequence[str], table: Table
) -> DataFrame:
    """Add the expected field count (``width``) and declared column positions (``places``)."""
    positions = [
        columns.index(name) if name in columns else -1 for name in table.columns
    ]
    layout_columns = {"places": F.lit(positions), "width": F.lit(len(columns))}
    return lines_df.filter(F.col("line") != "").withColumns(layout_columns)


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        content = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(quoted_fields, unquote)
    )


def _parse_value(text: Column, dtype: str) -> Column:
    """Cast ``text`` to ``dtype``, or return null if it does not match the accepted format."""
    if dtype == "string":
        return text
    if dtype == "timestamp_ntz":
        return F.when(text.rlike(_DATE_PATTERN), text.try_cast(dtype))
    if dtype == "double":
        number = text.try_cast(dtype)
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast(dtype)
    )
