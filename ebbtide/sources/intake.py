"""Incremental ingestion from a landing folder shared by systems with different column orders.

Unlike a delivery, which replaces a table atomically, ingestion loads the valid files and records
the others as rejected. A ledger tracks every file seen, so each run reads only new or modified
files, and readers see the latest valid version of each file.

Each run writes its rows to a separate folder and commits its ledger entries last. Rows are visible
only through the ledger, so a failed run has no effect and reruns are idempotent.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.literals import create_literal_df
from ebbtide.operators.joins import broadcast_if_small
from ebbtide.operators.merging import newest
from ebbtide.sources.incremental import AppendedTable
from ebbtide.sources.inspection import InspectedFile, inspect_files
from ebbtide.sources.raw_csv import (
    is_mismatched_header,
    read_file_lines,
    parse_lines,
    source_url,
)
from ebbtide.sources.schemas import Table
from ebbtide.storage import to_literal_path, join_path, materialize, require_path

log = logging.getLogger(__name__)

_FILE_KEY_COLUMNS = ["source_file", "size", "modified"]
_LEDGER_SCHEMA = (
    "source_file string, size long, modified timestamp, load_no long, load string, "
    "problem string, problem_column string, message string, rows_loaded long, rows_set_aside long"
)
_VALIDATION_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["source_file", "problem", "problem_column", "message"], pa.string()
        ),
        "footer_rows": pa.int64(),
    }
)


@dataclass(frozen=True)
class FileIngest:
    """Ingests files for ``table`` into ``folder`` and tracks them in a ledger."""

    spark: SparkSession
    folder: str
    table: Table

    def load(self, location: str, file_format: str) -> None:
        """Ingest new or modified ``csv`` or ``parquet`` files under ``location``.

        A whole file is rejected if it is unreadable or has a missing or duplicate column, a type
        mismatch or a second header. In a valid CSV file, only malformed lines are rejected. Rows
        are not deduplicated, and are retained if their file is deleted or redelivered invalid.
        """
        ledger = self._ledger()
        listing_df = self.spark.read.load(
            require_path(self.spark, location, "delivered files"),
            "binaryFile",
            recursiveFileLookup=True,
        )
        listing_df = listing_df.select(source_url(), "length", "modificationTime").toDF(
            *_FILE_KEY_COLUMNS
        )
        pending_df = materialize(
            listing_df.join(self.files(), _FILE_KEY_COLUMNS, "left_anti")
        )
        urls = pending_df.select("source_file").toArrow()["source_file"].to_pylist()
        if not urls:
            return
        files = inspect_files(self.spark, urls, self.table, file_format)
        load_id = f"load-{uuid.uuid4().hex}"
        load_no = (ledger.last_number() or 0) + 1
        self._parse(files, file_format).write.parquet(
            join_path(self.folder, f"load={load_id}")
        )

        entries_df = pending_df.withColumns(
            {"load_no": F.lit(load_no).cast("long"), "load": F.lit(load_id)}
        )
        ledger.add(
            entries_df.join(self._account(files, load_id), "source_file"), load_no
        )
        committed_df = ledger.read().filter(F.col("load") == load_id)
        agg_exprs = [F.count("*"), F.sum("rows_loaded"), F.sum("rows_set_aside")]
        for totals in committed_df.groupBy("problem").agg(*agg_exprs).collect():
            log.info("problem %s: %d files, %d rows loaded, %d set aside", *totals)

    def files(self) -> DataFrame:
        """Return each file's latest ledger entry, with any issue and loaded and rejected counts."""
        return _get_latest_entries(self._ledger().read())

    def read(self) -> DataFrame:
        """Return the valid ingested rows with the declared schema plus ``source_file``."""
        return (
            self._current()
            .filter(F.isnull("reason"))
            .select(*self.table.columns, "source_file")
        )

    def lines_set_aside(self) -> DataFrame:
        """Return the malformed lines from loaded files, each with its rejection ``reason``."""
        return (
            self._current()
            .filter(F.isnotnull("reason"))
            .select("source_file", "line", "reason")
        )

    def _ledger(self) -> AppendedTable:
        """Return the ledger, which retains superseded entries to identify stale stored rows."""
        return AppendedTable(
            self.spark, join_path(self.folder, "_ledger"), _LEDGER_SCHEMA
        )

    @property
    def _stored_schema(self) -> str:
        return f"{self.table.schema}, reason string, source_file string, line string"

    def _parse(self, files: Sequence[InspectedFile], file_format: str) -> DataFrame:
        valid_files = [file for file in files if not file.fault]
        empty_df = create_literal_df(self.spark, [], self._stored_schema)
        if file_format == "csv":
            return parse_lines(
                read_file_lines(self.spark, valid_files, self.table), self.table
            )
        if not valid_files:
            return empty_df
        paths = [to_literal_path(file.url) for file in valid_files]
        reader = self.spark.read.schema(self.table.schema).option(
            "recursiveFileLookup", True
        )
        return empty_df.unionByName(
            reader.parquet(*paths).select("*", source_url()), True
        )

    def _account(self, files: Sequence[InspectedFile], load_id: str) -> DataFrame:
        """Return each file's validation result and row counts, based on the rows actually written."""
        results = [
            (file.url, *(file.fault or [None] * 3), file.n_rows) for file in files
        ]
        results = self.spark.createDataFrame(
            pa.table(list(zip(*results)), schema=_VALIDATION_RESULT_SCHEMA)
        )
        rejected_csvs = [file for file in files if file.fault and file.layout.header]
        lines_df = self._stored([load_id]).unionByName(
            read_file_lines(self.spark, rejected_csvs, self.table), True
        )
        counts_df = lines_df.groupBy("source_file").agg(
            F.count("*").alias("counted"),
            F.count("reason").alias("malformed"),
            F.min(F.when(is_mismatched_header(self.table), F.col("line"))).alias(
                "stray"
            ),
        )
        problem = F.coalesce("problem", F.when(F.isnotnull("stray"), "second_header"))
        n_loaded = F.zeroifnull(
            F.when(F.isnull(problem), F.col("counted") - F.col("malformed"))
        )
        return results.join(counts_df, "source_file", "left").select(
            "source_file",
            problem.alias("problem"),
            "problem_column",
            F.coalesce("message", F.concat(F.lit("has the header "), "stray")).alias(
                "message"
            ),
            n_loaded.alias("rows_loaded"),
            (F.coalesce("footer_rows", "counted", F.lit(0)) - n_loaded).alias(
                "rows_set_aside"
            ),
        )

    def _stored(self, load_ids: Sequence[str]) -> DataFrame:
        schema = f"{self._stored_schema}, load string"
        if not load_ids:
            return create_literal_df(self.spark, [], schema)
        paths = [join_path(self.folder, f"load={load_id}") for load_id in load_ids]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _current(self) -> DataFrame:
        """Return stored rows, excluding files that were superseded or rejected during parsing."""
        entries_df = self._ledger().read()
        join_keys = ["source_file", "load"]
        accepted_df = _get_latest_entries(entries_df.filter(F.isnull("problem")))
        stored_df = self._stored(
            [row.load for row in accepted_df.select("load").distinct().collect()]
        )
        was_read = F.isnull("problem") | (F.col("problem") == "second_header")
        excluded_df = (
            entries_df.filter(was_read)
            .join(accepted_df, join_keys, "left_anti")
            .select(join_keys)
        )
        if excluded_df.isEmpty():
            return stored_df
        return stored_df.join(broadcast_if_small(excluded_df), join_keys, "left_anti")


def _get_latest_entries(entries_df: DataFrame) -> DataFrame:
    return newest(entries_df, ["source_file"], ["load_no"])
