"""Accuracy regression tests for the full-size model queries on the sample dataset."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest

from ebbtide.jobs.predict import predict
from ebbtide.models.classifier import DEFAULT_PARAMS
from ebbtide.operators import cleaning, labels
from ebbtide.operators.gates import QUALITY_GATES
from ebbtide.operators.metrics import SCORE, evaluate
from ebbtide.plans import baseline, churn, drift, features, loading, modelling
from ebbtide.plans import shop_sql as sql
from tests.node_checks import assert_tree_nodes_consistent
from tests.support import assert_same_rows, collect_by_key, run_sql
from tests.test_feature_blocks import BLOCK_VALUES_SQL

PARALLEL_QUERIES = 5


def parametrize_sample_dataset(query):
    return pytest.mark.parametrize(
        "result", [(query, "sample")], indirect=True, ids=["sample"]
    )


def parametrize_edge_case_dataset(query):
    return pytest.mark.parametrize(
        "result", [(query, "odd")], indirect=True, ids=["odd"]
    )


@pytest.fixture(scope="module")
def started(request, spark, shop_dir, odd_dir):
    """Run the selected tests' queries concurrently; sequential fits would leave most cores idle."""
    data_dirs = {"sample": shop_dir, "odd": odd_dir}
    tests = [item for item in request.session.items if item.path == request.path]
    cases = [
        item.callspec.params["result"]
        for item in tests
        if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(PARALLEL_QUERIES) as pool:
        yield {case: pool.submit(case[0], spark, data_dirs[case[1]]) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started):
    return started[request.param].result()


@parametrize_sample_dataset(modelling.train_job)
def test_training_passes_all_quality_gates(result):
    gates = sorted(result.collect())
    assert [(gate.check_name, gate.threshold) for gate in gates if gate.passed] == [
        (gate.check_name, gate.threshold) for gate in QUALITY_GATES
    ]


@parametrize_sample_dataset(modelling.train_classifier)
def test_classifier_outperforms_baseline_on_holdout_set(spark, shop_dir, result):
    model_metrics = evaluate(result).first()
    baseline_metrics = baseline.baseline_metrics(spark, shop_dir).first()
    assert model_metrics.n_samples == baseline_metrics.n_samples
    assert (
        model_metrics.roc_auc > baseline_metrics.roc_auc
        and model_metrics.pr_auc > baseline_metrics.pr_auc
    )
    assert model_metrics.brier_score < baseline_metrics.brier_score


@parametrize_sample_dataset(modelling.feature_importance)
def test_recent_activity_ranks_among_top_features(result):
    features_by_rank = collect_by_key(result, "importance_rank")
    top_features = {features_by_rank[rank].feature for rank in (1, 2, 3)}
    assert top_features & {"recency", "orders_last_90d"}
    assert "country_encoded" not in top_features


@parametrize_sample_dataset(modelling.predict_job)
def test_predictions_cover_and_rank_every_customer_with_history(
    spark, shop_dir, result
):
    customers_with_history = features.rfm_features(spark, shop_dir).select(
        "customer_id"
    )
    assert_same_rows(result.select("customer_id"), customers_with_history)
    outcomes = result.join(churn.churn_labels(spark, shop_dir), "customer_id")
    assert evaluate(outcomes).first().roc_auc > 0.85


@parametrize_sample_dataset(modelling.csv_to_predictions_job)
def test_predictions_from_raw_csv_meet_roc_auc_threshold(spark, shop_dir, result):
    labels_df = labels.churn_labels(
        cleaning.uncapped_history(loading.load_orders_csv(spark, shop_dir))
    )
    assert evaluate(result.join(labels_df, "customer_id")).first().roc_auc > 0.85


@parametrize_sample_dataset(modelling.forecast_scores)
def test_forecast_assigns_higher_churn_risk_to_inactive_customers(result):
    scores = result.collect()
    inactive_mean_score = mean(row[SCORE] for row in scores if row.recency > 90)
    active_mean_score = mean(row[SCORE] for row in scores if row.recency <= 30)
    assert inactive_mean_score - active_mean_score > 0.3


@parametrize_sample_dataset(modelling.out_of_time_backtest)
def test_model_outperforms_baseline_in_each_backtest_period(result):
    periods = collect_by_key(result, "period_no")
    assert all(periods[n].model_roc_auc > periods[n].rule_roc_auc for n in (1, 2, 3))


@parametrize_sample_dataset(modelling.boosting_curve)
def test_boosting_improves_without_overfitting(result):
    curve = collect_by_key(result, "n_trees")
    assert sorted(curve) == list(range(10, 201, 10))
    assert curve[200].train_log_loss < curve[10].train_log_loss
    assert curve[200].test_log_loss < 0.6
    assert curve[200].train_roc_auc - curve[200].test_roc_auc < 0.15


def test_adversarial_validation_detects_only_chronological_split(spark, shop_dir):
    splits = collect_by_key(drift.adversarial_auc(spark, shop_dir), "split_kind")
    assert 0.4 < splits["interleaved"].adversarial_auc < 0.6
    assert splits["ordered"].adversarial_auc > 0.9


@parametrize_edge_case_dataset(modelling.report_store)
def test_stored_reports_pass_audit(result):
    audits = collect_by_key(result, "report")
    assert [name for name, audit in audits.items() if not audit.found] == ["best_model"]
    assert len(audits) == 11 and all(audit.unchanged for audit in audits.values())


@parametrize_edge_case_dataset(modelling.stream_request_scoring)
def test_requests_with_history_are_scored(spark, odd_dir, result):
    requests_with_history = features.request_features(spark, odd_dir).select(
        "request_id"
    )
    assert_same_rows(result.where("scored").select("request_id"), requests_with_history)


@parametrize_sample_dataset(modelling.tune_job)
def test_tuning_selects_best_trial_above_roc_auc_threshold(result):
    trials = collect_by_key(result, "trial")
    assert sorted(trials) == list(range(1, 31))
    assert {trial.folds_scored for trial in trials.values()} == {3}
    assert {trial.l1_penalty for trial in trials.values()} == {0, 0.1, 0.5}
    (best_trial,) = [trial for trial in trials.values() if trial.is_best]
    assert (
        best_trial.mean_roc_auc
        == max(trial.mean_roc_auc for trial in trials.values())
        > 0.6
    )


def test_full_refit_uses_all_rows_in_every_tree_and_scores_correctly(
    spark, shop_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(modelling, "scratch_folder", lambda *_: str(tmp_path))
    nodes = modelling.full_refit_job(spark, shop_dir)
    training_pdf = run_sql(
        sql.with_features(sql.labelled(sql.SNAPSHOT_CUSTOMERS)), shop_dir
    ).to_pandas()
    log_odds = assert_tree_nodes_consistent(
        nodes, training_pdf, replace(DEFAULT_PARAMS, row_share=1.0)
    )

    expected = training_pdf.assign(chance=1 / (1 + np.exp(-log_odds))).query(
        "snapshot == 0"
    )
    predictions = predict(spark, shop_dir, str(tmp_path))
    scores = dict(predictions.select("customer_id", SCORE).collect())
    assert scores == pytest.approx(
        dict(zip(expected.customer_id, expected.chance)), abs=1e-6
    )
    outcomes = predictions.join(churn.churn_labels(spark, shop_dir), "customer_id")
    assert evaluate(outcomes).first().roc_auc > 0.85


@parametrize_sample_dataset(modelling.custom_features_job)
def test_custom_features_are_used_and_preserve_model_quality(shop_dir, result):
    expected = run_sql(BLOCK_VALUES_SQL, shop_dir)
    assert_same_rows(
        result.where("split_name = 'train'").select(expected.column_names), expected
    )
    metrics = evaluate(result.where("split_name = 'test' AND snapshot = 0")).first()
    assert (
        metrics.roc_auc > 0.85
        and metrics.n_samples == result.count() - expected.num_rows
    )
    assert 0 < result.first().added_importance < 1
