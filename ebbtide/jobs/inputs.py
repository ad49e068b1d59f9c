"""Load the cleaned inputs shared by the training, tuning and scoring jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs import layout
from ebbtide.jobs.prepare import read_prepared
from ebbtide.operators.cleaning import OrderHistory, clean_customers, clean_history
from ebbtide.operators.features import FeatureSpec, history_snapshots
from ebbtide.operators.merging import latest_profiles
from ebbtide.session import run_concurrently
from ebbtide.sources.schemas import CUSTOMERS, ORDERS
from ebbtide.sources.tables import read_raw_table, read_table
from ebbtide.storage import materialize


class Inputs(NamedTuple):
    """Cleaned order history and customers."""

    history: OrderHistory
    customers: DataFrame

    def features_at(
        self, cutoffs: Sequence[datetime | None], spec: FeatureSpec
    ) -> DataFrame:
        """Compute features as of each cutoff for every customer with order history."""
        return history_snapshots(self.history, self.customers, cutoffs, spec)


def load_inputs(
    spark: SparkSession, input_dir: str, output_dir: str, raw_csv: bool = False
) -> Inputs:
    """Read and clean orders and customers, logging dropped rows. Raise if a table is missing.

    ``raw_csv`` requires raw CSV input. Malformed CSV lines are saved with the reports in
    ``output_dir``. Output from :mod:`ebbtide.jobs.prepare` is already clean and is used as is.
    """
    if not raw_csv and (prepared := read_prepared(spark, input_dir)):
        return Inputs(prepared.history, prepared.customers)
    reader = read_raw_table if raw_csv else read_table
    report_store = layout.reports(spark, output_dir)
    loaders = [
        lambda: clean_history(reader(spark, input_dir, ORDERS, report_store)),
        lambda: get_latest_profiles(reader(spark, input_dir, CUSTOMERS, report_store)),
    ]
    return Inputs(*run_concurrently(spark, loaders))


def get_latest_profiles(raw_customers: DataFrame) -> DataFrame:
    """Clean, deduplicate and materialize customers, keeping the latest profile for each."""
    return clean_customers(raw_customers, lambda df: materialize(latest_profiles(df)))
