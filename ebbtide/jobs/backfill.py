"""Resumable backfill of a feature table with one versioned partition per cutoff."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.timestamps import latest_month_starts
from ebbtide.jobs.inputs import Inputs
from ebbtide.operators.features import DEFAULT_FEATURES, FeatureSpec
from ebbtide.sources.versions import VersionedFolder, resolve_part_paths
from ebbtide.storage import exists, join_path, read_text, write_text

log = logging.getLogger(__name__)

BACKFILL_MONTHS = 12
_COMPLETION_MARKER = "_COMPLETE"


def backfill_features(
    inputs: Inputs,
    output_dir: str,
    cutoffs: Sequence[datetime] | None = None,
    spec: FeatureSpec = DEFAULT_FEATURES,
    redo: bool = False,
) -> DataFrame:
    """Backfill ``output_dir/features`` for ``cutoffs`` and return their stored rows.

    Cutoffs default to the last twelve month starts. Completed partitions with the same features
    are skipped unless ``redo`` is set. The remaining cutoffs are computed in one pass and their
    partitions are overwritten in a single atomic commit. Other partitions are unchanged.
    """
    spark = inputs.customers.sparkSession
    table_path = join_path(output_dir, "features")
    if cutoffs is None:
        cutoffs = latest_month_starts(inputs.history.latest, BACKFILL_MONTHS)
    partition_paths = {} if redo else resolve_part_paths(spark, table_path)
    pending = [
        cutoff
        for cutoff in cutoffs
        if _read_feature_names(spark, partition_paths.get(_partition_name(cutoff)))
        != spec.names
    ]
    log.info("backfilling %d of %d cutoffs", len(pending), len(cutoffs))

    features_df = inputs.features_at(pending, spec)
    features_df = features_df.select("cutoff", "customer_id", *spec.names)
    if not cutoffs:
        return features_df
    if pending:
        _overwrite_partitions(features_df, table_path, pending)
    partition_paths = resolve_part_paths(spark, table_path)
    return spark.read.schema(features_df.schema).parquet(
        *{partition_paths[_partition_name(cutoff)] for cutoff in cutoffs}
    )


def read_backfill(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all completed partitions. Features added after a partition was written are null in it."""
    table_path = join_path(output_dir, "features")
    completed_paths = [
        path
        for path in resolve_part_paths(spark, table_path).values()
        if _read_feature_names(spark, path)
    ]
    if not completed_paths:
        raise FileNotFoundError(f"No backfilled features at {table_path}")
    return spark.read.parquet(*completed_paths, mergeSchema=True)


def _overwrite_partitions(
    df: DataFrame, table_path: str, cutoffs: Sequence[datetime]
) -> None:
    as_of = F.rpad(
        F.regexp_replace(F.col("cutoff").cast("string"), "[^0-9]", ""), 20, "0"
    )
    with VersionedFolder(df.sparkSession, table_path).update() as txn:
        txn.write_parts(df.withColumn("as_of", as_of).write.format("parquet"), "as_of")
        for name in map(_partition_name, cutoffs):
            if name not in txn.parts:
                df.limit(0).write.parquet(txn.new_part(name))
            marker_path = join_path(table_path, txn.parts[name], _COMPLETION_MARKER)
            write_text(df.sparkSession, marker_path, " ".join(df.columns[2:]))


def _partition_name(cutoff: datetime) -> str:
    return f"as_of={cutoff.year:04d}{cutoff:%m%d%H%M%S%f}"


def _read_feature_names(spark: SparkSession, partition_path: str | None) -> list[str]:
    if partition_path is None or not exists(
        spark, marker_path := join_path(partition_path, _COMPLETION_MARKER)
    ):
        return []
    return read_text(spark, marker_path).split()
