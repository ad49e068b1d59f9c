"""Tests for quality gate selection, thresholds and result messages."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ebbtide.operators.gates import (
    QUALITY_GATES,
    apply_gates,
    difference_measurement,
    prediction_coverage,
)
from tests.support import collect_by_key, make_df


def collect_gate_results(spark, thresholds=None, **measurements):
    df = make_df(spark, "measurement string, measured double", measurements.items())
    return collect_by_key(apply_gates(df, thresholds=thresholds), "check_name")


@pytest.mark.parametrize(
    ("towards", "failing"), [(None, 0), (math.inf, 4), (-math.inf, 9)]
)
def test_bounds_are_inclusive(spark, towards, failing):
    measurements = {
        gate.measurement: math.nextafter(gate.threshold, towards or gate.threshold)
        for gate in QUALITY_GATES
    }
    results = collect_gate_results(spark, **measurements)
    assert [results[gate.check_name].gate_no for gate in QUALITY_GATES] == list(
        range(1, 14)
    )
    failed = [name for name, row in results.items() if not row.passed]
    assert len(failed) == failing
    assert all(name.startswith("max_") == (towards > 0) for name in failed)


def test_gates_skip_missing_measurements_and_fail_on_null_or_nan(spark):
    results = collect_gate_results(
        spark, roc_auc=None, pr_auc=math.nan, ece=0.05, unrelated=1.0
    )
    assert {name: row.passed for name, row in results.items()} == {
        "min_roc_auc": False,
        "min_pr_auc": False,
        "max_ece": True,
    }


def test_doubles_are_compared_without_tolerance(spark):
    results = collect_gate_results(
        spark, delta_roc_auc=0.70 - 0.75, delta_pr_auc=0.45 - 0.50
    )
    assert not results["ml_vs_baseline_roc_auc"].passed
    assert results["ml_vs_baseline_pr_auc"].passed


def test_message_format(spark):
    results = collect_gate_results(spark, roc_auc=0.90715, brier_score=0.3)
    assert results["min_roc_auc"].message == "min_roc_auc: 0.9072 >= 0.65 → PASS"
    assert (
        results["max_brier_score"].message == "max_brier_score: 0.3000 <= 0.25 → FAIL"
    )


def test_difference_message_shows_both_operands(spark):
    gap = difference_measurement(
        spark.range(1), [], F.lit("train_test_roc_gap"), F.lit(0.95), F.lit(0.75)
    )
    message = "max_train_test_roc_gap: 0.9500 - 0.7500 = 0.2000 <= 0.15 → FAIL"
    assert apply_gates(gap).first().message == message


def test_thresholds_can_be_overridden_by_name(spark):
    gate = collect_gate_results(spark, {"min_roc_auc": 0.9}, roc_auc=0.8)["min_roc_auc"]
    assert (gate.threshold, gate.passed) == (0.9, False)
    with pytest.raises(ValueError, match="min_rock_auc"):
        collect_gate_results(spark, {"min_rock_auc": 0.9}, roc_auc=0.8)


@pytest.mark.parametrize(
    ("scored", "customers", "expected"),
    [(75, 100, (0.75, True)), (10, 100, (0.1, False)), (3, 0, (3.0, True))],
)
def test_coverage_counts_each_scored_customer_once(spark, scored, customers, expected):
    predictions = spark.range(scored).toDF("customer_id")
    row = prediction_coverage(
        predictions.union(predictions), spark.range(customers), []
    ).first()
    assert (row.coverage, row.passed) == expected
