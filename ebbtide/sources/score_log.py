"""The score log and published predictions, both partitioned by scoring run.

Each run is a part of a versioned folder, so all runs in a single write are overwritten atomically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ebbtide.sources.csv_folders import create_csv_writer, read_csv
from ebbtide.sources.schemas import RUN_PREDICTIONS, SCORE_LOG
from ebbtide.sources.tables import parquet_path
from ebbtide.sources.versions import VersionedFolder
from ebbtide.storage import join_path

_MAX_READABLE_NAME = 40


def log_scores(scores: DataFrame, folder: str) -> None:
    """Write runs to the score log in ``folder``. Logging an existing run again overwrites it."""
    writer = scores.select(*SCORE_LOG.columns, _run_folder_name()).write.format(
        "parquet"
    )
    _replace_runs(scores.sparkSession, writer, parquet_path(folder, SCORE_LOG))


def write_run_predictions(predictions: DataFrame, folder: str) -> None:
    """Write each run's predictions as CSV with a header, preserving other runs in ``folder``."""
    writer = create_csv_writer(
        predictions.select(*RUN_PREDICTIONS.columns, _run_folder_name())
    )
    _replace_runs(
        predictions.sparkSession, writer, join_path(folder, RUN_PREDICTIONS.name)
    )


def read_run_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all runs in ``folder``. Model names are never null, so blanks are read as empty strings."""
    df = read_csv(spark, join_path(folder, RUN_PREDICTIONS.name), RUN_PREDICTIONS)
    return df.fillna("", "model_name")


def _replace_runs(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    with VersionedFolder(spark, path).update() as transaction:
        transaction.write_parts(writer, "run")


def _run_folder_name() -> Column:
    """Build a filesystem-safe folder name; the hash avoids collisions between sanitized names."""
    model_name = F.col("model_name")
    sanitized = F.substring(
        F.regexp_replace(model_name, "[^A-Za-z0-9_]", "_"), 1, _MAX_READABLE_NAME
    )
    timestamp = F.regexp_replace(F.col("cutoff").cast("string"), "[^0-9]", "")
    return F.concat_ws("-", sanitized, timestamp, F.hex(F.xxhash64(model_name))).alias(
        "run"
    )
