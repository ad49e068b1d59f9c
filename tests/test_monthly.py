"""Processing multiple cutoffs with shared scans matches processing each cutoff separately."""

from __future__ import annotations

import math
import uuid
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.functions.timestamps import latest_month_starts
from ebbtide.jobs import monthly
from ebbtide.jobs.inputs import Inputs
from ebbtide.jobs.monthly import get_history_as_of, read_runs, score_monthly
from ebbtide.operators.as_known import known_orders
from ebbtide.operators.features import DEFAULT_FEATURES
from ebbtide.operators.quantiles import cumulative_percentiles
from ebbtide.plans import shop
from ebbtide.session import run_concurrently
from ebbtide.sources.schemas import DELIVERED_ORDERS
from ebbtide.sources.tables import read_table
from tests.odd_shop import LATEST_ORDER_DATE
from tests.support import assert_same_rows, day, make_df, make_recency_model

CUTOFFS = latest_month_starts(LATEST_ORDER_DATE, 12)


@pytest.fixture
def score(spark, odd_dir, tmp_path):
    make_recency_model(10).save(spark, str(tmp_path / "model"))

    def run_scoring(output_name, cutoffs):
        paths = odd_dir, str(tmp_path / "model"), str(tmp_path / output_name)
        return score_monthly(spark, *paths, cutoffs)

    return run_scoring


@pytest.mark.parametrize("share", [0.0, 0.5, 0.99])
def test_cumulative_percentiles_match_numpy_over_expanding_window(spark, share):
    rng = np.random.default_rng(0)
    step_values = [
        [None, math.nan],
        [3.0],
        (1000 + rng.random(3000) * 1e-9).tolist(),
        [],
        rng.integers(-5, 5, 4000).astype(float).tolist(),
        rng.lognormal(5, 3, 5000).round(2).tolist(),
    ]
    df = make_df(
        spark,
        "step int, x double",
        [(n, x) for n, values in enumerate(step_values) for x in values],
    )
    actual = cumulative_percentiles(
        df, F.col("x"), F.col("step"), len(step_values), share
    )
    expected = [
        np.quantile(sum(step_values[1:end], []), share)
        for end in range(2, len(step_values) + 1)
    ]
    assert actual[0] is None and actual[1:] == pytest.approx(expected, rel=1e-12)


def test_multi_cutoff_features_and_cap_match_single_cutoff(spark, odd_dir):
    orders = read_table(spark, odd_dir, DELIVERED_ORDERS)
    customers = shop.customers(spark, odd_dir)
    as_of_orders = known_orders(orders, CUTOFFS)
    single_history = get_history_as_of(orders, CUTOFFS[3])
    assert (
        as_of_orders.caps[CUTOFFS[3]]
        == single_history.cap
        != as_of_orders.caps[CUTOFFS[-1]]
    )
    customer_ids = [
        row.customer_id
        for row in single_history.orders.select("customer_id").distinct().collect()
    ]
    batched_df = as_of_orders.features(customers, hot=customer_ids[::2]).filter(
        f"cutoff = '{CUTOFFS[3]}'"
    )
    assert_same_rows(
        batched_df,
        Inputs(single_history, customers).features_at(CUTOFFS[3:4], DEFAULT_FEATURES),
    )


def test_scan_and_shuffle_counts_are_independent_of_cutoff_count(
    spark, shop_dir, capsys
):
    orders = read_table(spark, shop_dir, DELIVERED_ORDERS)
    sc = spark.sparkContext

    def measure_query_cost(n_cutoffs):
        sc.setJobGroup(group_id := uuid.uuid4().hex, "caps")
        as_of_orders = known_orders(orders, latest_month_starts(day(1090), n_cutoffs))
        sc.setJobGroup(None, None)
        as_of_orders.features(shop.customers(spark, shop_dir)).explain("formatted")
        plan = capsys.readouterr().out
        job_ids = sc.statusTracker().getJobIdsForGroup(group_id)
        return len(job_ids), plan.count("shop_orders.parquet"), plan.count(") Exchange")

    # The second scan and shuffle come from the hot account's daily pre-aggregation.
    assert measure_query_cost(2) == measure_query_cost(30) == (4, 2, 2)


def test_scoring_cutoffs_individually_matches_batched_scoring(spark, score, tmp_path):
    batched_df = score("at once", CUTOFFS)
    run_concurrently(
        spark, [partial(score, "one by one", [cutoff]) for cutoff in CUTOFFS[:-1]]
    )
    latest_df = score("one by one", CUTOFFS[-1:])
    assert_same_rows(latest_df, batched_df.filter(f"cutoff = '{CUTOFFS[-1]}'"))
    assert_same_rows(read_runs(spark, str(tmp_path / "one by one")), batched_df)

    rows = batched_df.collect()
    buckets = {
        (row.customer_id, CUTOFFS.index(row.cutoff)): row.risk_bucket for row in rows
    }
    for row in rows:
        assert row.previous_bucket == buckets.get(
            (row.customer_id, CUTOFFS.index(row.cutoff) - 1)
        )
    assert {("low", "high"), ("high", "low")} <= {row[-2:] for row in rows}


def test_returns_no_rows_when_cutoffs_are_empty_or_precede_all_orders(score):
    for cutoffs in ([], [day(-30_000)]):
        scores_df = score("history", cutoffs)
        assert scores_df.count() == 0 and scores_df.columns == [
            *monthly.MONTHLY_RUN.columns,
            "previous_bucket",
        ]
