"""SparkSession setup for the CLI and a helper for running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# These settings do not affect query results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Compress checkpoints and clean them up once they are no longer referenced.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Build wide plans faster and reuse generated code across streaming micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state grows with the customer base, so store it on disk in RocksDB.
    STATE_STORE_SETTING: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "ebbtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    spark_conf = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=spark_conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], parallelism: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Loads and reports consist of short stages, which leave the cluster mostly idle when run
    sequentially. The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
