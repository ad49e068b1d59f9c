"""Tests for data cleaning, the exact percentile used to cap outliers, and exact rounding."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbtide.functions.numbers import rounded_money, rounded_ratio, to_units
from ebbtide.operators.cleaning import clean_customers, clean_history
from ebbtide.operators.quantiles import exact_percentile
from ebbtide.sources.schemas import ORDERS
from ebbtide.sources.tables import conform_to_schema
from tests.support import (
    collect_by_key,
    make_customers_df,
    day,
    make_df,
    make_orders_df,
)


def test_invalid_orders_are_dropped_and_logged(spark, caplog):
    rows = [(1, day(1), 5.0), (None, day(9), 5.0), (2, None, 5.0), (1, day(3), None)]
    with caplog.at_level("INFO", "ebbtide"):
        history = clean_history(make_orders_df(spark, rows))
    assert (history.earliest, history.latest, history.orders.count()) == (
        day(1),
        day(3),
        2,
    )
    assert "2 rows kept, 2 dropped" in caplog.text


def test_outliers_are_capped_and_missing_values_are_null(spark):
    values = [10.0] * 200 + [1e9, -50.0, None, math.nan]
    raw_df = make_orders_df(
        spark, [(n, day(0), value) for n, value in enumerate(values)]
    )
    cleaned = collect_by_key(clean_history(raw_df).orders)
    assert [cleaned[n].total_value for n in range(199, 204)] == [
        10.0,
        20.0,
        -50.0,
        None,
        None,
    ]


def test_rejects_customer_with_null_id(spark):
    with pytest.raises(ValueError, match="no customer_id"):
        clean_customers(make_customers_df(spark, [(1, day(0)), (None, day(0))]))


def test_source_columns_are_renamed_and_cast(spark):
    raw_rows = [("7", "2021-01-02"), ("x", "2021-02-30")]
    source_df = make_df(spark, "who string, order_date string", raw_rows)
    conformed_df = conform_to_schema(source_df, ORDERS, {"customer_id": "who"})
    assert conformed_df.columns == ORDERS.columns
    assert conformed_df.select("customer_id", "order_date", "price").collect() == [
        (7, day(1), None),
        (None, None, None),
    ]


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40),
    st.sampled_from([0.0, 0.5, 0.99, 1.0]),
)
@example([1.0 + n * 2**-52 for n in range(30)] + [1.001], 0.5)
@example([0.0, -0.0, 5e-324, -5e-324, 1e-320], 0.5)
def test_exact_percentile_matches_numpy(spark, values, quantile):
    df = make_df(
        spark, "value double", [(value,) for value in [*values, None, math.nan]]
    )
    actual = exact_percentile(df, F.col("value"), quantile)
    assert np.quantile(values, quantile, method="lower") <= actual
    assert actual <= np.quantile(values, quantile, method="higher")
    tolerance = 100 * math.ulp(max(map(abs, values)))
    assert actual == pytest.approx(np.quantile(values, quantile), abs=tolerance)


def test_exact_percentile_handles_dense_bin(spark):
    rng = random.Random(1)
    values = [100 + rng.random() ** 8 for _ in range(20_000)]
    df = make_df(spark, "value double", [(value,) for value in values])
    actual = exact_percentile(df, F.col("value"), 0.25)
    assert actual == pytest.approx(np.quantile(values, 0.25), rel=1e-15)


@pytest.mark.parametrize(
    ("values", "median"),
    [([0.1, 0.2], 0.15), ([1.0, math.inf], math.inf), ([2.5, 2.5], 2.5)],
)
def test_exact_percentile_interpolates_between_decimals(spark, values, median):
    df = make_df(spark, "value double", [(value,) for value in values])
    assert exact_percentile(df, F.col("value"), 0.5) == median


def test_rounding_is_half_to_even_on_exact_decimals(spark):
    pairs = product([*range(-260, 260), 535, 12_345_678_905], (1, 2, 4, 8, 200))
    amount = F.col("cents") / 100
    rounded_df = make_df(spark, "cents bigint, n bigint", pairs).select(
        "cents",
        "n",
        rounded_money(to_units(amount), divisor=F.col("n")).alias("money"),
        rounded_ratio(F.col("cents"), F.col("n") * 100, 2).alias("ratio"),
    )
    for row in rounded_df.collect():
        expected = (Decimal(row.cents) / 100 / row.n).quantize(
            Decimal("0.01"), ROUND_HALF_EVEN
        )
        assert row.money == row.ratio == float(expected)
        assert str(row.money) != "-0.0"
