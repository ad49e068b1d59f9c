"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math

import pytest

from ebbtide.plans import drift, evaluation, quality, reporting, shop_sql
from tests.support import run_sql


@pytest.fixture(params=["odd_dir", "shop_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(approx_df, exact_table, key_length):
    """Pair approximate rows with exact rows, keyed on the first ``key_length`` columns."""
    expected = {
        tuple(row.values())[:key_length]: row for row in exact_table.to_pylist()
    }
    actual = approx_df.collect()
    assert sorted(row[:key_length] for row in actual) == sorted(expected)
    return [(row, expected[row[:key_length]]) for row in actual]


def test_value_cap(spark, folder):
    values = sorted(
        run_sql(shop_sql.ORDERS, folder)["total_value"].drop_null().to_pylist()
    )
    report = quality.approx_value_cap(spark, folder).first()
    n = len(values)
    assert (
        values[math.floor(0.989 * n) - 1] <= report.p99 <= values[math.ceil(0.991 * n)]
    )
    assert (report.n_values, report.cap) == (n, 2 * report.p99)
    assert report.n_capped == sum(value > report.cap for value in values)


def test_ranking_metrics(spark, folder):
    exact = run_sql(evaluation.RANKING_METRICS_SQL, folder)
    for actual, expected in pair_with_exact_rows(
        evaluation.approx_ranking_metrics(spark, folder), exact, 2
    ):
        assert (actual.positives, actual.negatives) == (
            expected["positives"],
            expected["negatives"],
        )
        assert actual.roc_auc == pytest.approx(expected["roc_auc"], abs=0.002)
        assert actual.pr_auc == pytest.approx(expected["pr_auc"], abs=0.01)


def test_feature_drift(spark, folder):
    exact = run_sql(drift.FEATURE_DRIFT_SQL, folder)
    for actual, expected in pair_with_exact_rows(
        drift.approx_feature_drift(spark, folder), exact, 2
    ):
        assert (actual.n_current, actual.n_earlier) == (
            expected["n_current"],
            expected["n_earlier"],
        )
        assert 0 <= actual.ks <= 1
        assert actual.ks == pytest.approx(expected["ks"], abs=0.01)


def test_active_customers(spark, folder):
    query = f"""
        WITH placed AS (SELECT customer_id, order_date::DATE AS day FROM ({shop_sql.ORDERS}))
        SELECT order_day, window_days, count(*) AS orders, count(DISTINCT customer_id) AS customers
        FROM (SELECT DISTINCT day AS order_day, unnest([30, 60, 90]) AS window_days FROM placed)
        JOIN placed ON day > order_day - window_days AND day <= order_day
        GROUP BY ALL
    """
    approx_df = reporting.approx_active_customers(spark, folder)
    for actual, expected in pair_with_exact_rows(approx_df, run_sql(query, folder), 2):
        assert actual.n_orders == expected["orders"]
        assert actual.active_customers == pytest.approx(
            expected["customers"], rel=0.05, abs=2
        )
