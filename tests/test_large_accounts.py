"""Accounts too large for one task are pre-aggregated by day, whatever their share of orders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ebbtide.functions.timestamps import timestamp
from ebbtide.operators import activity
from ebbtide.operators.features import feature_snapshots
from ebbtide.operators.skew import hot_keys
from ebbtide.plans import shop
from ebbtide.plans.catalog import named_queries
from ebbtide.sources.schemas import CUSTOMERS, ORDERS
from tests.support import assert_same_rows, day, write_table
from tests.test_task_sizes import PartitionCountCaptured

LARGE_ACCOUNT, N_ORDERS, N_DAYS = -1, 600_000, 600

QUERIES = ["full_refit_job", "predict_job", "train_job", "out_of_time_backtest"]


@pytest.fixture(scope="module")
def large_account_dir(spark, tmp_path_factory):
    """Write a synthetic dataset in which one account places every fifth order."""
    data_dir = tmp_path_factory.mktemp("large_account")
    row_id = F.col("id")
    offset_seconds = row_id * (N_DAYS * 86_400 / N_ORDERS)
    column_exprs = {
        "order_id": row_id,
        "customer_id": F.when(row_id % 5 == 0, LARGE_ACCOUNT).otherwise(row_id % 499),
        "order_date": timestamp(day(0)) + F.make_dt_interval(secs=offset_seconds),
        "total_value": row_id % 9973 / 100,
    }
    columns = [
        column_exprs.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in ORDERS.types.items()
    ]
    spark.range(N_ORDERS).select(columns).write.parquet(
        str(data_dir / f"{ORDERS.name}.parquet")
    )
    write_table(
        data_dir,
        CUSTOMERS,
        [{"customer_id": LARGE_ACCOUNT, "registration_date": day(0)}],
    )
    return str(data_dir)


@pytest.fixture(autouse=True)
def one_shuffle_partition(spark):
    """Use one shuffle partition so that a 20% share of orders is below the hot-key threshold."""
    config_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(config_key)
    spark.conf.set(config_key, 1)
    yield
    spark.conf.set(config_key, original_partitions)


def test_hot_account_is_detected_by_order_count_alone(spark, large_account_dir):
    history = shop.load_clean_history(spark, large_account_dir)
    assert hot_keys(history.orders, "customer_id") == {}
    assert history.hot_accounts == [LARGE_ACCOUNT]
    assert list(activity.hot_accounts(history.orders, None)) == [LARGE_ACCOUNT]


def test_daily_preaggregation_preserves_feature_values(spark, large_account_dir):
    history, customers = shop.load_feature_inputs(spark, large_account_dir)
    args = history.orders, customers, [day(300.5), day(480)]
    preaggregated_df = feature_snapshots(*args, label_days=90, hot=history.hot_accounts)
    assert_same_rows(preaggregated_df, feature_snapshots(*args, label_days=90, hot=()))


@pytest.mark.parametrize("name", QUERIES)
def test_large_account_task_receives_daily_aggregates(
    spark, large_account_dir, monkeypatch, name
):
    def capture_counts(df, n_partitions):
        account_df = df.filter(F.col("customer_id") == LARGE_ACCOUNT)
        raise PartitionCountCaptured(
            *account_df.agg(F.count("*"), F.sum("day.n_orders")).first()
        )

    monkeypatch.setattr(activity, "by_customer", capture_counts)
    with pytest.raises(PartitionCountCaptured) as exc_info:
        named_queries()[name](spark, large_account_dir)
    n_rows, n_orders = exc_info.value.args
    assert n_rows < 2 * N_DAYS
    assert n_orders == N_ORDERS // 5
