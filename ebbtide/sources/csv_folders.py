"""Read and write directories of CSV files with headers, in a dialect that round-trips values.

Whitespace, quotes, line breaks and microseconds are preserved. CSV cannot distinguish empty strings
from null, and NaN is treated as missing, so both are read back as null. Overwriting a directory
creates a new version; see :mod:`ebbtide.sources.versions`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.literals import create_literal_df
from ebbtide.functions.numbers import nan_to_null
from ebbtide.sources.inspection import (
    InspectedFile,
    inspect_files,
    list_files,
    group_paths_by_schema,
    require_valid_files,
)
from ebbtide.sources.schemas import Table
from ebbtide.sources.versions import replacing, require_table

_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Create a CSV writer that saves ``df`` to a new directory, one file per task."""
    double_columns = {
        name: nan_to_null(F.col(name)) for name, dtype in df.dtypes if dtype == "double"
    }
    # Unlike the writer's timestamp format, a cast preserves microseconds and omits them when zero.
    timestamp_columns = {
        name: F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    return (
        df.withColumns(double_columns | timestamp_columns)
        .write.format("csv")
        .options(**_DIALECT, header=True, emptyValue="")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    )


def write_csv(df: DataFrame, path: str, table: Table) -> None:
    """Write only the columns of ``table``, replacing ``path`` once the write has completed."""
    with replacing(df.sparkSession, path) as location:
        create_csv_writer(df.select(*table.columns)).save(location)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a directory in this module's CSV dialect after validating every file's header."""
    urls = list_files(spark, require_table(spark, path, f"{table.name} files"))
    return read_csv_files(
        spark, require_valid_files(inspect_files(spark, urls, table, "csv")), table
    )


def read_csv_files(
    spark: SparkSession, files: Sequence[InspectedFile], table: Table
) -> DataFrame:
    """Read the columns of ``table`` using each file's own header, failing on malformed values.

    Only string columns can contain line breaks, so files without string columns stay splittable.
    """
    dfs = []
    for file_schema, paths in group_paths_by_schema(files).items():
        dtypes = [table.types.get(name, "string") for name in file_schema.columns]
        df = (
            spark.read.schema(
                ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(dtypes))
            )
            .options(**_DIALECT, header=file_schema.header is not None, mode="FAILFAST")
            .options(multiLine="string" in dtypes, recursiveFileLookup=True)
            .csv(paths)
        )
        dfs.append(
            df.select(
                *[f"c{file_schema.columns.index(name)}" for name in table.columns]
            )
        )
    if not dfs:
        return create_literal_df(spark, [], table.schema)
    return reduce(DataFrame.union, dfs).toDF(*table.columns)
