"""Locate and read input tables in any supported format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.sources.csv_folders import read_csv
from ebbtide.sources.inspection import inspect_files, require_valid_files
from ebbtide.sources.intake import FileIngest
from ebbtide.sources.raw_csv import load_csv
from ebbtide.sources.reports import ReportStore
from ebbtide.sources.schemas import Table
from ebbtide.sources.versions import require_table, resolve_table_paths
from ebbtide.storage import exists, join_path


def parquet_path(folder: str, table: Table) -> str:
    """Return the Parquet path for ``table`` under ``folder``."""
    return join_path(folder, f"{table.name}.parquet")


def get_file_ingest(spark: SparkSession, folder: str, table: Table) -> FileIngest:
    """Return the :class:`FileIngest` for ``table`` under ``folder``."""
    return FileIngest(spark, join_path(folder, f"{table.name}.intake"), table)


def read_table(
    spark: SparkSession, folder: str, table: Table, reports: ReportStore | None = None
) -> DataFrame:
    """Read ``table`` from ``folder`` using its declared schema.

    The first source that exists is used. For example, the lookup order for the orders table is:

    * ``shop_orders.parquet``: a Parquet file or folder;
    * ``shop_orders``: a CSV folder exported by this library;
    * ``shop_orders.intake``: rows loaded by :class:`FileIngest`;
    * ``shop_orders.csv``, ``orders.csv`` or ``orders_csv.parquet``: raw CSV, whose malformed
      lines are saved in ``reports`` as ``shop_orders_set_aside``.

    Columns are resolved by name in each file, in any order. A missing column or type mismatch
    raises ``FileValidationError``, which identifies the file and the column.
    """
    if resolve_table_paths(spark, parquet_path(folder, table)) is not None:
        return read_input_files(spark, parquet_path(folder, table), table)
    if resolve_table_paths(spark, join_path(folder, table.name)) is not None:
        return read_input_files(spark, join_path(folder, table.name), table, "csv")
    if exists(spark, (ingest := get_file_ingest(spark, folder, table)).folder):
        df = ingest.read().drop("source_file")
        require_valid_files(inspect_files(spark, df.inputFiles(), table, "parquet"))
        return df
    return read_raw_table(spark, folder, table, reports)


def read_input_files(
    spark: SparkSession, location: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read ``table`` from Parquet or CSV with a header by exact column name, ignoring extras."""
    if file_format == "csv":
        return read_csv(spark, location, table)
    paths = require_table(spark, location, f"{table.name} files")
    df = spark.read.schema(table.schema).parquet(*paths)
    urls, partition_columns = df.inputFiles(), []
    if any(f"/{name}=" in url for url in urls[:1] for name in table.columns):
        partition_columns = spark.read.text(paths).columns[1:]
    require_valid_files(
        inspect_files(spark, urls, table, file_format, partition_columns)
    )
    return df.select(*table.columns)


def read_raw_table(
    spark: SparkSession, folder: str, table: Table, reports: ReportStore | None = None
) -> DataFrame:
    """Like :func:`read_table`, but only from raw CSV."""
    short_name = table.name.removeprefix("shop_")
    for name in (f"{table.name}.csv", f"{short_name}.csv", f"{short_name}_csv.parquet"):
        if exists(spark, join_path(folder, name)):
            result = load_csv(spark, join_path(folder, name), table)
            if reports is not None:
                reports.save(f"{table.name}_set_aside", result.set_aside)
            return result.records
    raise FileNotFoundError(f"No {table.name} input in {folder}")


def conform_to_schema(
    df: DataFrame, table: Table, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast the columns of ``df`` to match the schema of ``table``.

    ``mapping`` maps target column names to source names where they differ. Values that fail to
    cast, such as invalid dates, become null, as do columns missing from ``df``.
    """
    source_names = {name: name for name in df.columns} | dict(mapping or {})
    columns = [
        (F.col(source_names[name]) if name in source_names else F.lit(None))
        .try_cast(dtype)
        .alias(name)
        for name, dtype in table.types.items()
    ]
    return df.select(*columns)
