"""Report tables stored as JSON Lines for dashboards and downstream jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.session import run_concurrently
from ebbtide.sources.versions import VersionedFolder
from ebbtide.storage import exists, join_path, read_text, write_text

_SCHEMA_FILE = "_schema.json"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class ReportAudit(NamedTuple):
    """The result of :meth:`ReportStore.audit`."""

    report: str
    found: bool
    n_rows: int
    unchanged: bool


@dataclass(frozen=True)
class ReportStore:
    """A versioned folder with one part per report.

    Each report's schema is stored in a sidecar file so that its types are restored on load.
    """

    spark: SparkSession
    folder: str

    def save(self, name: str, report_df: DataFrame) -> None:
        """Write a report, overwriting any existing report with the same name."""
        self.save_all({name: report_df})

    def save_all(self, reports: Mapping[str, DataFrame]) -> None:
        """Write reports concurrently. If any write fails, all existing reports are unchanged."""
        with self.saving() as save:
            run_concurrently(
                self.spark, [partial(save, *item) for item in reports.items()]
            )

    @contextmanager
    def saving(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Yield a function that writes a named report and reads it back for downstream use.

        The function is thread-safe. All reports are committed atomically when the block exits.
        """

        def save(name: str, report_df: DataFrame) -> DataFrame:
            path = transaction.new_part(name)
            report_df.write.options(
                **_TIMESTAMP_FORMAT_OPTIONS, ignoreNullFields=False
            ).json(path)
            write_text(
                self.spark, join_path(path, _SCHEMA_FILE), report_df.schema.json()
            )
            return self._read(path, report_df.schema)

        with VersionedFolder(self.spark, self.folder).update() as transaction:
            yield save

    def load(self, name: str) -> DataFrame | None:
        """Load a report, falling back to an unversioned subfolder. Return ``None`` if missing."""
        paths = VersionedFolder(self.spark, self.folder).paths()
        path = paths.get(name, join_path(self.folder, name))
        schema_file = join_path(path, _SCHEMA_FILE)
        if not exists(self.spark, schema_file):
            return None
        schema = StructType.fromJson(json.loads(read_text(self.spark, schema_file)))
        return self._read(path, schema)

    def audit(self, name: str, expected_df: DataFrame | None) -> ReportAudit:
        """Compare a report's types and rows with ``expected_df``; ``None`` expects no report."""
        actual_df = self.load(name)
        if actual_df is None:
            return ReportAudit(name, False, 0, expected_df is None)
        if expected_df is None or actual_df.dtypes != expected_df.dtypes:
            return ReportAudit(name, True, actual_df.count(), False)
        n_rows, n_mismatches = (
            actual_df.withColumn("_sign", F.lit(1))
            .unionByName(expected_df.withColumn("_sign", F.lit(-1)))
            .groupBy(*actual_df.columns)
            .agg(
                F.count_if(F.col("_sign") > 0).alias("_loaded"),
                F.sum("_sign").alias("_surplus"),
            )
            .agg(F.zeroifnull(F.sum("_loaded")), F.count_if(F.col("_surplus") != 0))
            .first()
        )
        return ReportAudit(name, True, n_rows, n_mismatches == 0)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .options(**_TIMESTAMP_FORMAT_OPTIONS, mode="FAILFAST")
            .json(path)
        )
