"""Tests that the CLI dispatches each job with the given options."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pytest

from ebbtide import cli
from ebbtide.config import MODEL_NAME
from ebbtide.jobs import upserts
from ebbtide.jobs.backfill import read_backfill
from ebbtide.models.classifier import SingleTaskTraining
from ebbtide.operators.blocks import basket_features
from ebbtide.operators.datasets import DatasetSpec
from ebbtide.plans import catalog, churn, incremental
from ebbtide.sources.reports import ReportStore
from ebbtide.sources.schemas import DELIVERED_ORDERS, ORDERS
from ebbtide.sources.tables import read_table
from ebbtide.streaming.aggregates import CustomerState
from tests.support import assert_same_rows, run_sql

FEATURE_BLOCK_OPTION = "--block ebbtide.operators.blocks:basket_features"


def run(command):
    cli.main(command.split())


def test_export_round_trips_and_supports_backfill(spark, shop_dir, tmp_path):
    export_dir = tmp_path / "copy"
    run(f"export --input {shop_dir} --output {export_dir}")
    exported_df, original_df = (
        read_table(spark, str(path), ORDERS).fillna(0)
        for path in (export_dir, shop_dir)
    )
    assert_same_rows(exported_df, original_df)

    run(f"backfill --input {export_dir} --output {tmp_path} --cutoff 2022-03-01")
    backfill_df = read_backfill(spark, str(tmp_path))
    assert backfill_df.select("cutoff").distinct().collect() == [
        (datetime(2022, 3, 1),)
    ]


@pytest.mark.parametrize(
    ("name", "table", "statement"),
    [
        ("orders", upserts.current_orders, incremental.CURRENT_ORDERS_SQL),
        ("customers", upserts.current_customers, incremental.CURRENT_CUSTOMERS_SQL),
        ("risk", upserts.current_risk, incremental.CURRENT_RISK_SQL),
        ("monthly-totals", upserts.monthly_totals, incremental.MONTHLY_TOTALS_SQL),
    ],
    ids=["orders", "customers", "risk", "monthly-totals"],
)
def test_merge_is_idempotent(spark, odd_dir, tmp_path, name, table, statement):
    for _ in range(2):
        run(f"merge {name} --input {odd_dir} --output {tmp_path}")
    assert_same_rows(table(spark, str(tmp_path)).read(), run_sql(statement, odd_dir))


def test_stream_processes_available_input_and_terminates(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, DELIVERED_ORDERS).write.parquet(str(tmp_path / "inbox"))
    run(f"stream-orders customer-state --input {tmp_path}/inbox --output {tmp_path}")
    state_df = CustomerState(spark, str(tmp_path)).read()
    assert_same_rows(state_df, run_sql(incremental.CUSTOMER_STATE_SQL, odd_dir))


def test_runs_query_by_name(spark, odd_dir, tmp_path, capsys):
    run(f"query churn_labels --input {odd_dir} --output {tmp_path}")
    output_df = spark.read.parquet(str(tmp_path / "churn_labels.parquet"))
    assert_same_rows(output_df, run_sql(churn.CHURN_LABELS_SQL, odd_dir))
    with pytest.raises(SystemExit):
        run("query --help")
    assert "stream_inactivity_alerts" in capsys.readouterr().out


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(
        catalog.named_queries()
    )


def test_dashboard_overwrites_existing_reports(spark, odd_dir, tmp_path):
    store = ReportStore(spark, str(tmp_path / "dashboard"))
    store.save("gates", spark.range(1000))
    run(f"dashboard --input {odd_dir} --output {tmp_path} --gate max_ece=0.5")
    ece_gates_df = store.load("gates").filter("check_name = 'max_ece'")
    assert ece_gates_df.select("threshold").distinct().collect() == [(0.5,)]
    curves = ["roc_curve", "calibration_curve"]
    counts = ["risk_counts", "category_counts"]
    for name in [*curves, *counts, "score_histogram", "category_summary", "headline"]:
        assert not store.load(name).isEmpty()


@pytest.mark.parametrize(
    ("command", "job", "expected"),
    [
        (
            "tune --trials 4 --folds 2 --seed 1",
            "tune",
            [DatasetSpec(fold_count=2), 4, 1, []],
        ),
        ("train --snapshots 1", "train", [DatasetSpec(snapshot_count=1), {}, [], None]),
        ("train --gate max_ece=1", "train", [DatasetSpec(), {"max_ece": 1}, [], None]),
        (
            f"train --one-task {FEATURE_BLOCK_OPTION}",
            "train",
            [DatasetSpec(), {}, [basket_features], SingleTaskTraining()],
        ),
        (
            f"refit --period-days 30 {FEATURE_BLOCK_OPTION}",
            "refit",
            [DatasetSpec(30), [basket_features]],
        ),
        ("prepare --buckets 64", "prepare", [64]),
        (
            "predict --cutoff 2024-01-01T06:00",
            "predict",
            [datetime(2024, 1, 1, 6), MODEL_NAME, []],
        ),
        (
            f"predict --model-name v2 {FEATURE_BLOCK_OPTION}",
            "predict",
            [None, "v2", [basket_features]],
        ),
        (
            "run --period-days 60",
            "train_and_predict",
            [DatasetSpec(period_days=60), []],
        ),
    ],
)
def test_model_commands_forward_options(spark, monkeypatch, command, job, expected):
    calls = []
    monkeypatch.setattr(
        cli, job, lambda *args, **kwargs: calls.append([*args, *kwargs.values()])
    )
    run(f"{command} --input in --output out")
    assert calls == [[spark, "in", "out", *expected]]
