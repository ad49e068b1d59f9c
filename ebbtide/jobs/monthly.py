"""Monthly point-in-time scoring, using only the orders loaded before each cutoff."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.literals import create_literal_df
from ebbtide.functions.timestamps import segment_number
from ebbtide.jobs.inputs import get_latest_profiles
from ebbtide.models.classifier import ChurnModel
from ebbtide.operators.as_known import is_known, known_orders
from ebbtide.operators.blocks import FeatureBlock
from ebbtide.operators.cleaning import OrderHistory, clean_history
from ebbtide.operators.metrics import SCORE
from ebbtide.operators.risk import as_predictions
from ebbtide.sources.schemas import CUSTOMERS, DELIVERED_ORDERS, Table
from ebbtide.sources.tables import read_table
from ebbtide.sources.versions import VersionedFolder
from ebbtide.storage import exists, join_path

log = logging.getLogger(__name__)

MONTHLY_RUN = Table(
    "monthly_run",
    {
        "cutoff": "timestamp_ntz",
        "customer_id": "bigint",
        "recency": "bigint",
        "frequency": "bigint",
        "monetary": "double",
        SCORE: "double",
        "risk_bucket": "string",
    },
)


def get_history_as_of(raw_orders: DataFrame, cutoff: datetime | None) -> OrderHistory:
    """Filter to orders placed and loaded before ``cutoff``, then clean only that subset."""
    return clean_history(raw_orders.filter(is_known(cutoff)))


def score_monthly(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    history_dir: str,
    cutoffs: Sequence[datetime],
    redo: bool = False,
    blocks: Sequence[FeatureBlock] = (),
) -> DataFrame:
    """Add one scoring run per cutoff to the history and return these runs via :func:`read_runs`.

    Existing runs are skipped so an interrupted job can resume; ``redo`` overwrites them instead.
    Pending runs share their scans and a single shuffle of the orders, and are committed atomically.
    """
    model = ChurnModel.load(spark, model_dir, blocks)
    history = VersionedFolder(spark, history_dir)
    pending = sorted(
        set(cutoffs) - (set() if redo else _list_stored_runs(history).keys())
    )
    if pending:
        orders_as_of = known_orders(
            read_table(spark, input_dir, DELIVERED_ORDERS), pending
        )
        customers = get_latest_profiles(read_table(spark, input_dir, CUSTOMERS))
        scores = as_predictions(
            model.score(orders_as_of.features(customers, model.features))
        )
        output_df = scores.select(
            *MONTHLY_RUN.columns, segment_number("cutoff", pending).alias("run")
        )
        with history.update() as txn:
            runs_dir = txn.new_folder("runs")
            output_df.write.parquet(runs_dir, partitionBy="run")
            for run_number, cutoff in enumerate(pending, 1):
                txn.assign(cutoff.isoformat(), join_path(runs_dir, f"run={run_number}"))

    runs = read_runs(spark, history_dir, cutoffs)
    for row in sorted(runs.groupBy("cutoff", "risk_bucket").count().collect()):
        log.info("run of %s, %s risk: %d customers", *row)
    return runs


def read_runs(
    spark: SparkSession, history_dir: str, cutoffs: Collection[datetime] | None = None
) -> DataFrame:
    """Read the stored runs for ``cutoffs`` (default: all) and add a ``previous_bucket`` column.

    ``previous_bucket`` is the customer's risk bucket in the immediately preceding stored run,
    regardless of which job invocation wrote it.
    """
    run_paths = _list_stored_runs(VersionedFolder(spark, history_dir))
    run_numbers = {cutoff: n for n, cutoff in enumerate(sorted(run_paths), 1)}
    requested = {
        n for cutoff, n in run_numbers.items() if cutoffs is None or cutoff in cutoffs
    }
    required_paths = [
        run_paths[cutoff] for cutoff, n in run_numbers.items() if {n, n + 1} & requested
    ]
    # A run with no customers has no partition directory.
    existing_paths = [path for path in required_paths if exists(spark, path)]
    runs = create_literal_df(spark, [], MONTHLY_RUN.schema)
    if existing_paths:
        runs = spark.read.schema(MONTHLY_RUN.schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )

    run_number = F.col("number")
    window = Window.partitionBy("customer_id").orderBy("number")
    is_consecutive = F.lag(run_number).over(window) == run_number - 1
    return (
        runs.withColumn("number", segment_number("cutoff", run_numbers))
        .withColumn(
            "previous_bucket", F.when(is_consecutive, F.lag("risk_bucket").over(window))
        )
        .filter(run_number.isin(requested))
        .drop("number")
    )


def _list_stored_runs(history: VersionedFolder) -> Mapping[datetime, str]:
    return {
        datetime.fromisoformat(name): path for name, path in history.paths().items()
    }
