"""Parquet tables bucketed by customer to avoid downstream shuffles.

Spark only reads bucketing metadata from its catalog. Reading a directory registers it in the
session catalog, so only the data files need to persist and no metastore is required.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ebbtide.sources.schemas import Table
from ebbtide.storage import qualify_path

BUCKET_KEY = "customer_id"

_BUCKETED_MARKER = "bucketed"


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by customer into ``count`` files, each sorted by customer and ``order``."""

    table: Table
    count: int
    order: Sequence[str] = ()

    def write(self, df: DataFrame, location: str) -> None:
        """Write ``df`` to a new directory. Each customer's rows must fit in a single task."""
        location = qualify_path(df.sparkSession, location)
        repartitioned_df = df.select(*self.table.columns).repartition(
            self.count, BUCKET_KEY
        )
        writer = repartitioned_df.write.bucketBy(self.count, BUCKET_KEY).sortBy(
            BUCKET_KEY, *self.order
        )
        writer.saveAsTable(self._name(location), "parquet", path=location)

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table so that windows, aggregations and joins by customer need no shuffle."""
        location = qualify_path(spark, location)
        table_name = self._name(location)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.table.schema}) USING parquet "
            f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({', '.join([BUCKET_KEY, *self.order])}) "
            f"INTO {self.count} BUCKETS LOCATION '{escaped_location}'"
        )
        return spark.table(table_name).withMetadata(
            BUCKET_KEY, {_BUCKETED_MARKER: True}
        )

    def _name(self, location: str) -> str:
        return f"{self.table.name}_{sha256(location.encode()).hexdigest()[:16]}"


def is_bucketed(rows: DataFrame) -> bool:
    """Return whether ``rows`` was read from a bucketed table."""
    return bool(rows.schema[BUCKET_KEY].metadata.get(_BUCKETED_MARKER))


def by_customer(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition ``rows`` by customer, unless it was read from a bucketed table.

    This only controls where the shuffle happens; Spark still adds one wherever the plan needs it.
    If ``tasks`` is omitted, Spark chooses the number of partitions from the shuffle size.
    """
    if is_bucketed(rows):
        return rows
    return (
        rows.repartition(tasks, BUCKET_KEY) if tasks else rows.repartition(BUCKET_KEY)
    )
