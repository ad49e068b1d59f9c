"""Export scoring runs and the star schema as CSV for systems outside Spark."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs.predict import log_risk_buckets
from ebbtide.operators.joins import join_dimension
from ebbtide.operators.risk import as_predictions
from ebbtide.session import run_concurrently
from ebbtide.sources.csv_folders import create_csv_writer, read_csv
from ebbtide.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from ebbtide.sources.score_log import read_run_predictions, write_run_predictions
from ebbtide.sources.versions import replacing, together
from ebbtide.storage import join_path

STAR_TABLES = (ORDERS, CUSTOMERS, PRODUCTS)


def publish_runs(scores: DataFrame, output_dir: str) -> DataFrame:
    """Write each run in ``scores`` to its own directory and return all runs published so far.

    Republishing a run overwrites only that run's directory.
    """
    write_run_predictions(as_predictions(scores), output_dir)
    published = read_run_predictions(scores.sparkSession, output_dir)
    log_risk_buckets(published)
    return published


def export_star_schema(
    orders: DataFrame, customers: DataFrame, products: DataFrame, output_dir: str
) -> None:
    """Atomically overwrite the CSV exports of all three tables, using their declared columns."""
    spark, writes = orders.sparkSession, []
    with together(), ExitStack() as stack:
        for df, table in zip((orders, customers, products), STAR_TABLES):
            path = stack.enter_context(
                replacing(spark, join_path(output_dir, table.name))
            )
            writes.append(
                partial(create_csv_writer(df.select(*table.columns)).save, path)
            )
        run_concurrently(spark, writes)


def read_star_schema(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all exported orders, joined to the customer and product dimensions."""
    orders, customers, products = (
        read_csv(spark, join_path(export_dir, table.name), table)
        for table in STAR_TABLES
    )
    joined = join_dimension(
        join_dimension(orders, products, "product_id"), customers, "customer_id", orders
    )
    return joined.select(*ORDERS.columns, *CUSTOMERS.columns[1:], *PRODUCTS.columns[1:])
