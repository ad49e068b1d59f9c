"""Tests for train/test splits, training snapshots and walk-forward folds."""

from __future__ import annotations

from datetime import timedelta

import pytest

from ebbtide.operators import datasets
from ebbtide.operators.cleaning import uncapped_history
from ebbtide.operators.datasets import DatasetSpec, NotEnoughHistory
from ebbtide.operators.splits import interleaved_split, ordered_holdout
from ebbtide.plans import shop
from tests.support import make_customers_df, day, make_orders_df


def ids(df):
    return {row.customer_id for row in df.select("customer_id").collect()}


def make_order_history(spark, order_days):
    """Build an order history from one sequence of order day offsets per customer."""
    rows = [
        (customer_id, day(n), 1.0)
        for customer_id, days in enumerate(order_days)
        for n in days
    ]
    return uncapped_history(make_orders_df(spark, rows))


@pytest.mark.parametrize(
    ("fraction", "tested"),
    [
        (0.2, {5, 10}),
        (0.3, {3, 6, 9}),
        (0.4, {2, 4, 6, 8, 10}),
        (0.9, {2, 4, 6, 8, 10}),
    ],
)
def test_assigns_every_nth_customer_to_test_split(spark, fraction, tested):
    customers_df = make_customers_df(spark, [(n, day(0)) for n in range(10, 0, -1)])
    assert (
        ids(interleaved_split(customers_df, fraction).filter("split_name = 'test'"))
        == tested
    )


def test_rejects_out_of_range_test_fraction(spark):
    with pytest.raises(ValueError, match="test_fraction"):
        interleaved_split(make_customers_df(spark, []), 0)


def test_holds_out_most_recently_registered_customers(spark):
    customers_df = make_customers_df(
        spark, [(0, None), *[(n, day(-n)) for n in range(1, 7)]]
    )
    assert ids(ordered_holdout(customers_df).filter("held_out")) == {0, 1}


def test_snapshots_follow_spec_and_exclude_test_customers(spark, odd_dir, caplog):
    history, customers_df = shop.load_feature_inputs(spark, odd_dir)
    spec = DatasetSpec(period_days=60, snapshot_count=2, snapshot_step_days=45)
    with caplog.at_level("INFO", "ebbtide"):
        data = datasets.training_data(history, customers_df, spec)
    cutoffs = dict(data.augmented.select("snapshot", "cutoff").distinct().collect())
    assert cutoffs == {
        n: history.latest - timedelta(days=60 + 45 * n) for n in range(3)
    }
    assert ids(data.augmented) == ids(data.labelled) - ids(data.test)
    assert "snapshot 2:" in caplog.text


def test_folds_raise_on_insufficient_history(spark):
    with pytest.raises(NotEnoughHistory, match="180 days"):
        datasets.walk_forward_folds(
            make_order_history(spark, [(0, 180)] * 40), make_customers_df(spark, [])
        )


def test_skips_small_folds_without_renumbering(spark, caplog):
    history = make_order_history(spark, [(0,)] + [(400, 980)] * 40)
    folds_df = datasets.walk_forward_folds(history, make_customers_df(spark, []))
    assert dict(folds_df.select("fold", "cutoff").distinct().collect()) == {
        2: day(490),
        3: day(690),
    }
    assert "fold 1 at 2021-10-18 00:00:00 is skipped" in caplog.text


def test_no_usable_folds_raises_but_summary_succeeds(spark):
    history = make_order_history(spark, [(0, 900)] * 9)
    customers_df = make_customers_df(spark, [])
    with pytest.raises(NotEnoughHistory, match="No fold"):
        datasets.walk_forward_folds(history, customers_df)
    summary_rows = datasets.dataset_summary(history, customers_df).collect()
    assert {row.dataset for row in summary_rows} == {
        "labels",
        "train",
        "test",
        "augmented",
        "snapshot",
    }


@pytest.mark.parametrize(("anchor", "churned"), [("cutoff", 16), ("last_order", 0)])
def test_fold_anchor_determines_label_window_start(spark, anchor, churned):
    # The only fold has its cutoff at day 200; the last order in the next 90 days is on day 230.
    history = make_order_history(spark, [(0, 150, 400)] * 20 + [(0, 230, 400)] * 20)
    customers_df = make_customers_df(spark, [])
    spec = DatasetSpec(fold_count=1, fold_anchor=anchor)
    fold_rows = datasets.walk_forward_folds(history, customers_df, spec).collect()
    assert {row.cutoff for row in fold_rows} == {day(200)}
    assert (len(fold_rows), sum(row.is_churned for row in fold_rows)) == (32, churned)
    summary_df = datasets.dataset_summary(history, customers_df, spec).filter(
        "dataset LIKE 'fold%'"
    )
    assert sum(row.churned for row in summary_df.collect()) == churned
