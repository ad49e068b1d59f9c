"""Tests for user-defined feature blocks in snapshots, training data and backfills."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ebbtide.functions.timestamps import timestamp, whole_days
from ebbtide.jobs import layout
from ebbtide.jobs.backfill import backfill_features
from ebbtide.jobs.inputs import Inputs
from ebbtide.operators.as_known import known_orders
from ebbtide.operators.blocks import basket_features, contract_features
from ebbtide.operators.cleaning import clean_history
from ebbtide.operators.datasets import DEFAULT_DATASET, labelled_dataset, training_data
from ebbtide.operators.features import DEFAULT_FEATURES, feature_snapshots
from ebbtide.operators.risk import as_predictions
from ebbtide.plans import datasets, shop
from ebbtide.plans import shop_sql as sql
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_customers_df,
    day,
    make_orders_df,
    run_sql,
)

BLOCK_VALUES_SQL = f"""
    SELECT snapshot, customer_id, count(DISTINCT product_id) AS distinct_products,
        coalesce(avg(if(quantity < 1, 1, quantity)), 0) AS avg_quantity,
        count(*) FILTER (contract_date >= cutoff) AS open_contracts
    FROM ({datasets.AUGMENTED_TRAINING_SET_SQL}) JOIN ({sql.ORDERS}) USING (customer_id)
    WHERE order_date < cutoff GROUP BY ALL
"""


def careless(orders, cutoff):
    """Aggregate orders without a cutoff filter, which would leak the label given the full history."""
    recency = whole_days(F.max("order_date"), timestamp(cutoff)).alias("silence")
    return orders.groupBy("customer_id").agg(F.count("*").alias("seen"), recency)


def constant(name, value, orders, cutoff):
    return orders.select("customer_id", F.lit(value).alias(name)).distinct()


def snapshots(spark, orders, cutoffs, *blocks):
    spec = DEFAULT_FEATURES.with_blocks(spark, blocks)
    return feature_snapshots(
        make_orders_df(spark, orders), make_customers_df(spark, []), cutoffs, spec
    )


def test_block_receives_only_orders_before_cutoff(spark):
    just_before = day(10) - timedelta(microseconds=1)
    orders = [
        (1, order_date, 1.0)
        for order_date in (day(0), just_before, day(10), day(15), day(30))
    ]
    rows = collect_by_key(
        snapshots(spark, orders, [day(10), day(20)], careless), "cutoff"
    )
    assert (rows[day(10)][-2:], rows[day(20)][-2:]) == ((2, 0), (4, 5))
    assert snapshots(spark, orders, [], careless).columns[-2:] == ["seen", "silence"]


def test_block_input_excludes_late_arriving_orders_in_monthly_runs(spark):
    orders = make_orders_df(spark, [(1, day(0), 1.0), (1, day(5), 1.0)])
    loaded_at = F.when(F.col("order_id") == 2, timestamp(day(10))).otherwise(
        F.col("loaded_at")
    )
    as_of_orders = known_orders(
        orders.withColumn("loaded_at", loaded_at), [day(10), day(11)]
    )
    spec = DEFAULT_FEATURES.with_blocks(spark, [careless])
    features_df = as_of_orders.features(make_customers_df(spark, []), spec).select(
        "cutoff", "seen"
    )
    assert sorted(features_df.collect()) == [(day(10), 1), (day(11), 2)]


def test_missing_and_non_finite_block_values_default_to_zero(spark):
    def incomplete_block(orders, cutoff):
        values = F.lit([1.5, float("nan"), float("inf"), None])
        values_df = orders.sparkSession.range(1).select(
            F.posexplode(values).alias("customer_id", "x")
        )
        return values_df.withColumn("flag", F.col("customer_id") == 1)

    features_df = snapshots(
        spark, [(n, day(0), 1.0) for n in (0, 1, 2, 3, 9)], [day(1)], incomplete_block
    )
    actual = sorted(features_df.select("customer_id", "x", "flag").collect())
    assert actual == [(0, 1.5, 0), (1, 0, 1), (2, 0, 0), (3, 0, 0), (9, 0, 0)]


@pytest.mark.parametrize(
    ("blocks", "complaint"),
    [
        ([partial(constant, "Recency", 1)], "Recency of .*:constant repeats a name"),
        ([partial(constant, "is_churned", 1)], "is_churned .* repeats a name"),
        ([careless, partial(constant, "seen", 1)], "seen .* repeats a name"),
        ([partial(constant, "a.b", 1)], "needs a name of letters"),
        ([partial(constant, "colour", "red")], "colour .* is a string"),
        ([lambda orders, cutoff: orders.select("quantity")], "one customer_id"),
    ],
)
def test_block_with_invalid_columns_is_rejected(spark, blocks, complaint):
    with pytest.raises(ValueError, match=complaint):
        DEFAULT_FEATURES.with_blocks(spark, blocks)


def test_block_with_duplicate_customer_ids_raises(spark):
    def ungrouped(orders, cutoff):
        return orders.select("customer_id", F.lit(1).alias("one"))

    features_df = snapshots(
        spark, [(7, day(0), 1.0)] * 2, [day(1)], careless, ungrouped
    )
    with pytest.raises(SparkRuntimeException, match="ungrouped repeats customer 7"):
        features_df.collect()


def test_block_features_are_computed_as_of_each_snapshot_cutoff(spark, odd_dir):
    spec = DEFAULT_DATASET.with_blocks(spark, [basket_features, contract_features])
    augmented_df = training_data(
        *shop.load_feature_inputs(spark, odd_dir), spec
    ).augmented
    expected = run_sql(BLOCK_VALUES_SQL, odd_dir)
    assert_same_rows(augmented_df.select(expected.column_names), expected)


def test_backfill_recomputes_cutoffs_missing_a_new_feature(spark, tmp_path):
    history = clean_history(make_orders_df(spark, [(1, day(0), 1.0)] * 2))
    inputs = Inputs(history, make_customers_df(spark, []))
    backfill = partial(backfill_features, inputs, str(tmp_path), [day(5)])
    backfill()
    assert backfill(DEFAULT_FEATURES.with_blocks(spark, [careless])).first()[-2:] == (
        2,
        5,
    )
