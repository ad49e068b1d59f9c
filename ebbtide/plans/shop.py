"""Loaders for the shared query inputs in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.timestamps import latest_month_starts
from ebbtide.jobs.backfill import BACKFILL_MONTHS
from ebbtide.jobs.inputs import Inputs
from ebbtide.jobs.prepare import PreparedInputs, prepare
from ebbtide.operators import cleaning, runs
from ebbtide.sources.schemas import CUSTOMERS, ORDERS, SCORE_LOG
from ebbtide.sources.tables import read_table
from ebbtide.storage import scratch_folder


def load_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders that have a customer ID and an order date."""
    return cleaning.filter_valid_orders(read_table(spark, data_dir, ORDERS))


def load_order_history(spark: SparkSession, data_dir: str) -> cleaning.OrderHistory:
    """Load the valid orders and their date range."""
    return cleaning.uncapped_history(read_table(spark, data_dir, ORDERS))


def load_clean_history(spark: SparkSession, data_dir: str) -> cleaning.OrderHistory:
    """Load the valid orders and their date range, with order values capped."""
    return cleaning.clean_history(read_table(spark, data_dir, ORDERS))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers that have a registration date."""
    return cleaning.registered_customers(read_table(spark, data_dir, CUSTOMERS))


def load_feature_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Load the cleaned order history and customers used to build features."""
    return Inputs(load_clean_history(spark, data_dir), customers(spark, data_dir))


def build_prepared_tables(spark: SparkSession, data_dir: str) -> PreparedInputs:
    """Write the cleaned orders and customers to new tables bucketed by customer."""
    return prepare(spark, data_dir, scratch_folder(spark, "prepared"))


def get_month_starts(spark: SparkSession, data_dir: str) -> list[datetime]:
    """Return the start dates of the last 12 months of the order history."""
    return latest_month_starts(
        load_order_history(spark, data_dir).latest, BACKFILL_MONTHS
    )


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid scores of every logged run."""
    return runs.valid_scores(read_table(spark, data_dir, SCORE_LOG))


def load_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scores joined to their churn outcomes, excluding those with no known outcome."""
    return runs.score_outcomes(
        scores(spark, data_dir), load_order_history(spark, data_dir)
    )


def load_outcomes_with_baseline_features(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load the score outcomes with the features used by the rule-based baseline."""
    return runs.outcomes_with_rule_inputs(
        scores(spark, data_dir), load_order_history(spark, data_dir)
    )
