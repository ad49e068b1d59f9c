"""Tests for training, tuning and scoring small ensembles on the edge-case and sample datasets."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ebbtide import cli
from ebbtide.jobs import end_to_end, layout
from ebbtide.jobs.dashboard import build_dashboard
from ebbtide.jobs.monthly import read_runs
from ebbtide.jobs.predict import predict
from ebbtide.jobs.train import train
from ebbtide.models import diagnostics
from ebbtide.models.classifier import ChurnModel, SingleTaskTraining, fit_classifier
from ebbtide.models.fitting import to_json
from ebbtide.models.trees import BoostingParams
from ebbtide.models.tuning import SEARCH_SPACE, sample_trials, score_trials
from ebbtide.operators import datasets
from ebbtide.operators.features import request_features
from ebbtide.operators.gates import QUALITY_GATES
from ebbtide.operators.metrics import SCORE, ranking_metrics
from ebbtide.operators.risk import as_predictions
from ebbtide.plans import shop
from ebbtide.sources.schemas import FEATURE_REQUESTS, PREDICTIONS, SCORE_LOG
from ebbtide.sources.tables import read_table
from ebbtide.streaming.files import read_file_stream
from ebbtide.streaming.scoring import RequestScoring
from tests.odd_shop import CUTOFF, DAY, LATEST_ORDER_DATE
from tests.support import assert_same_rows, collect_by_key

SMALL_BOOSTING_PARAMS = BoostingParams(n_trees=12, learning_rate=0.2)


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return datasets.training_data(*shop.load_feature_inputs(spark, odd_dir))


@pytest.fixture(scope="module")
def model(data):
    return fit_classifier(data.augmented, SMALL_BOOSTING_PARAMS)


@pytest.fixture
def output_dir(spark, model, tmp_path):
    """Return an output directory containing the saved model."""
    model.save(spark, layout.get_model_dir(str(tmp_path)))
    return str(tmp_path)


def test_model_meets_roc_auc_threshold_on_holdout_set(model, data):
    assert ranking_metrics(model.score(data.test)).first().roc_auc > 0.8


@pytest.mark.parametrize("max_rows", [SMALL_BOOSTING_PARAMS.max_rows, 300])
def test_single_task_training_is_independent_of_partitioning_and_row_order(
    data, max_rows
):
    def fit_and_serialize(df, params):
        return to_json(fit_classifier(df, params, method=SingleTaskTraining()).trees)

    params = replace(SMALL_BOOSTING_PARAMS, max_rows=max_rows)
    train_df = data.augmented
    repartitioned_dfs = [
        train_df.coalesce(1).sortWithinPartitions("monetary"),
        train_df.repartition(5, "recency"),
    ]
    (trees_json,) = {fit_and_serialize(df, params) for df in repartitioned_dfs}
    assert (trees_json == fit_and_serialize(train_df, SMALL_BOOSTING_PARAMS)) == (
        max_rows >= train_df.count()
    )


def test_reloaded_model_scores_match_regardless_of_column_order(
    spark, model, data, output_dir
):
    loaded_model = ChurnModel.load(spark, layout.get_model_dir(output_dir))
    rescored_df = loaded_model.score(data.test.select(*reversed(data.test.columns)))
    assert collect_by_key(rescored_df.select("customer_id", SCORE)) == collect_by_key(
        model.score(data.test).select("customer_id", SCORE)
    )


def test_feature_importances_are_ranked_and_sum_to_one(spark, model):
    ranked_rows = model.feature_importance(spark).orderBy("importance_rank").collect()
    importances = [row.importance for row in ranked_rows]
    assert {row.feature for row in ranked_rows} == set(model.features.names)
    assert importances == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)


def test_training_makes_no_splits_on_tiny_input_and_raises_on_empty_input(spark, data):
    model = fit_classifier(
        data.augmented.limit(10), replace(SMALL_BOOSTING_PARAMS, n_trees=3)
    )
    importance = model.feature_importance(spark).select("feature", "importance")
    assert importance.collect() == [(name, 0) for name in model.features.names]
    with pytest.raises(datasets.NotEnoughHistory):
        fit_classifier(data.augmented.limit(0), SMALL_BOOSTING_PARAMS)


def test_boosting_curve_matches_models_with_same_tree_count(model, data):
    curve = collect_by_key(
        diagnostics.boosting_curve(model, data.augmented, data.test, step=5), "n_trees"
    )
    assert sorted(curve) == [5, 10, 12]
    assert curve[12].train_log_loss < curve[5].train_log_loss
    staged_models = {
        5: fit_classifier(data.augmented, replace(SMALL_BOOSTING_PARAMS, n_trees=5)),
        12: model,
    }
    for n_trees, staged_model in staged_models.items():
        scored_df = staged_model.score(data.test)
        losses = [
            -math.log(abs(1 - row.is_churned - row[SCORE]))
            for row in scored_df.collect()
        ]
        assert curve[n_trees].n_test == len(losses)
        assert curve[n_trees].test_log_loss == pytest.approx(sum(losses) / len(losses))
        assert curve[n_trees].test_roc_auc == pytest.approx(
            ranking_metrics(scored_df).first().roc_auc
        )


def test_backtest_trains_on_previous_period(spark, odd_dir, data):
    backtest = diagnostics.out_of_time_backtest(
        *shop.load_feature_inputs(spark, odd_dir), 2, SMALL_BOOSTING_PARAMS
    )
    periods = collect_by_key(backtest, "period_no")
    assert [periods[n].cutoff for n in (1, 2)] == [
        LATEST_ORDER_DATE - 90 * DAY,
        LATEST_ORDER_DATE - 180 * DAY,
    ]
    assert periods[1].n_test == data.labelled.count()
    assert periods[1].n_train == periods[2].n_test
    assert min(period.model_roc_auc for period in periods.values()) > 0.7


def test_trial_sampling_is_deterministic_and_covers_search_space():
    trials = sample_trials()
    assert len(trials) == 30
    assert trials == sample_trials() != sample_trials(seed=1)
    for name, values in SEARCH_SPACE.items():
        assert {getattr(trial, name) for trial in trials} == set(values)


def test_trial_scoring_skips_single_class_folds(spark, shop_dir):
    folds = datasets.walk_forward_folds(*shop.load_feature_inputs(spark, shop_dir))
    is_fold_2_validation = (F.col("fold") == 2) & (F.col("fold_role") == "validation")
    folds = folds.withColumn(
        "is_churned", F.when(is_fold_2_validation, 1).otherwise(F.col("is_churned"))
    )
    large_params, small_params = (
        BoostingParams(n_trees=n, min_child_weight=1) for n in (6, 2)
    )
    trials = collect_by_key(
        score_trials(folds, [large_params, small_params, large_params, small_params]),
        "trial",
    )

    def compute_fold_auc(params, fold):
        fold_df = folds.filter(F.col("fold") == fold)
        fold_model = fit_classifier(
            fold_df.filter("fold_role = 'train'"), params, method=SingleTaskTraining()
        )
        return (
            ranking_metrics(
                fold_model.score(fold_df.filter("fold_role = 'validation'"))
            )
            .first()
            .roc_auc
        )

    mean_aucs = [
        (compute_fold_auc(params, 1) + compute_fold_auc(params, 3)) / 2
        for params in (large_params, small_params)
    ]
    assert [trials[n].mean_roc_auc for n in (1, 2, 3, 4)] == pytest.approx(
        mean_aucs * 2
    )
    assert {trial.folds_scored for trial in trials.values()} == {2}
    assert [n for n in trials if trials[n].is_best] == [
        1 + mean_aucs.index(max(mean_aucs))
    ]

    unscored_trial = score_trials(folds.filter("fold = 2"), [large_params]).first()
    assert (
        unscored_trial.folds_scored,
        unscored_trial.mean_roc_auc,
        unscored_trial.is_best,
    ) == (0, None, False)


def test_small_model_passes_all_quality_gates_on_sample_dataset(
    spark, shop_dir, tmp_path
):
    params = BoostingParams(n_trees=30, learning_rate=0.2)
    reports = train(spark, shop_dir, str(tmp_path), params=params)
    passed_gates = [
        gate.check_name for gate in sorted(reports["gates"].collect()) if gate.passed
    ]
    assert passed_gates == [gate.check_name for gate in QUALITY_GATES]
    metrics = collect_by_key(reports["metrics"], "predictor")
    assert metrics["model"].roc_auc > metrics["baseline"].roc_auc


def test_scoring_requires_saved_model(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="trained model"):
        predict(spark, odd_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="trained model"):
        RequestScoring(shop.load_feature_inputs(spark, odd_dir), str(tmp_path))


def test_predict_overwrites_previous_predictions(
    spark, odd_dir, model, data, output_dir
):
    customer_ids = (
        shop.load_valid_orders(spark, odd_dir).select("customer_id").distinct()
    )
    forecast = predict(spark, odd_dir, output_dir, cutoff=LATEST_ORDER_DATE + DAY)
    assert_same_rows(forecast.select("customer_id"), customer_ids)
    expected = as_predictions(model.score(data.labelled)).select(*PREDICTIONS.columns)
    assert_same_rows(predict(spark, odd_dir, output_dir), expected)


def test_invalid_input_schema_leaves_predictions_unchanged(spark, odd_dir, output_dir):
    published_df = predict(spark, odd_dir, output_dir)
    original_rows = published_df.collect()
    for name in ("shop_orders", "shop_customers"):
        source_df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        source_df.withColumnRenamed("order_date", "x").write.parquet(
            f"{output_dir}/in/{name}.parquet"
        )
    with pytest.raises(ValueError, match="order_date"):
        predict(spark, f"{output_dir}/in", output_dir)
    assert published_df.select("*").collect() == original_rows


def test_dashboard_lists_each_scoring_run_once(spark, odd_dir, model, data, output_dir):
    for cutoff in (None, LATEST_ORDER_DATE + DAY, None):
        predict(spark, odd_dir, output_dir, cutoff, model_name="v1")
    runs = collect_by_key(
        build_dashboard(spark, odd_dir, output_dir, scores_dir=output_dir), "cutoff"
    )
    assert {cutoff: run.model_name for cutoff, run in runs.items()} == {
        CUTOFF: "v1",
        LATEST_ORDER_DATE + DAY: "v1",
    }
    assert runs[LATEST_ORDER_DATE + DAY].roc_auc is None
    expected = ranking_metrics(model.score(data.labelled)).first()
    assert runs[CUTOFF].roc_auc == pytest.approx(expected.roc_auc)
    score_log_df = read_table(spark, output_dir, SCORE_LOG)
    assert score_log_df.count() == sum(run.customers_scored for run in runs.values())


def test_monthly_scoring_resumes_and_recomputes_only_requested_runs(
    spark, odd_dir, output_dir
):
    def run_and_list_files(*options):
        path_args = (
            f"--input {odd_dir} --model {output_dir}/model --output {output_dir}/runs"
        )
        cli.main(["monthly", *path_args.split(), *options])
        return set(read_runs(spark, f"{output_dir}/runs").inputFiles())

    early_arg, late_arg = (
        f"--cutoff={cutoff}" for cutoff in (CUTOFF, LATEST_ORDER_DATE)
    )
    initial_files = run_and_list_files(early_arg)
    resumed_files = run_and_list_files(early_arg, late_arg)
    assert (
        initial_files < resumed_files
        and run_and_list_files(late_arg, "--redo") & resumed_files == initial_files
    )


def test_run_interrupted_after_training_resumes_at_scoring(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(end_to_end, "predict_with", fail_stage)
        end_to_end.train_and_predict(
            spark, odd_dir, str(tmp_path), params=SMALL_BOOSTING_PARAMS
        )
    monkeypatch.setattr(end_to_end, "train_on", fail_stage)
    predictions = collect_by_key(
        end_to_end.train_and_predict(spark, odd_dir, str(tmp_path))
    )
    assert len(predictions) > 200
    with pytest.raises(RuntimeError, match="stopped"):
        end_to_end.train_and_predict(spark, odd_dir, str(tmp_path))


def test_streaming_scores_match_batch_without_duplicates(
    spark, odd_dir, model, output_dir
):
    inputs = shop.load_feature_inputs(spark, odd_dir)
    requests = read_table(spark, odd_dir, FEATURE_REQUESTS)
    for incoming_df in (requests.filter("request_id % 2 = 0"), requests):
        incoming_df.write.parquet(f"{output_dir}/inbox", mode="append")
        job = RequestScoring(inputs, output_dir)
        job.start(
            read_file_stream(spark, f"{output_dir}/inbox", FEATURE_REQUESTS)
        ).awaitTermination()

    responses = job.read()
    batch_scores = model.score(
        request_features(requests, inputs.history.orders, inputs.customers)
    )
    expected = as_predictions(batch_scores.select(*FEATURE_REQUESTS.columns, SCORE))
    assert_same_rows(responses.select(*FEATURE_REQUESTS.columns), requests.distinct())
    assert_same_rows(responses.filter("scored").drop("scored"), expected)
    unscored_df = responses.filter("NOT scored").select(SCORE, "risk_bucket")
    assert unscored_df.distinct().collect() == [(None, None)]
