"""Training, tuning and scoring queries. Each uses a new directory and fits the models it needs."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.literals import create_literal_df
from ebbtide.jobs import layout
from ebbtide.jobs.end_to_end import train_and_predict
from ebbtide.jobs.inputs import Inputs, load_inputs
from ebbtide.jobs.monthly import get_history_as_of, score_monthly
from ebbtide.jobs.predict import predict, score_customers
from ebbtide.jobs.refit import refit
from ebbtide.jobs.train import train, train_on
from ebbtide.jobs.tune import tune
from ebbtide.models import diagnostics, explaining
from ebbtide.models.classifier import ChurnModel, fit_classifier
from ebbtide.operators.blocks import basket_features, contract_features
from ebbtide.operators.datasets import DEFAULT_DATASET, labelled_dataset, training_data
from ebbtide.operators.features import DEFAULT_FEATURES
from ebbtide.operators.metrics import LABEL, SCORE
from ebbtide.operators.risk import as_predictions
from ebbtide.plans import shop
from ebbtide.plans.datasets import LABELLED_DATASET_SQL
from ebbtide.plans.evaluation import metrics_sql
from ebbtide.session import run_concurrently
from ebbtide.sources.schemas import DELIVERED_ORDERS, FEATURE_REQUESTS
from ebbtide.sources.tables import read_table
from ebbtide.storage import scratch_folder
from ebbtide.streaming.files import replay_table
from ebbtide.streaming.scoring import RequestScoring


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the results of its 13 quality gates.

    The gates check that the saved model is accurate, calibrated, not overfitted and no worse than
    the rule-based baseline, and that the train and test customers are similarly distributed.
    """
    return train(spark, data_dir, scratch_folder(spark, "train"))["gates"].drop(
        "message"
    )


def tune_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hyperparameter tuning job and return its 30 random search trials.

    Each trial has the sampled parameters and their mean ROC-AUC over the walk-forward folds.
    """
    return tune(spark, data_dir, scratch_folder(spark, "tune"))


def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, run the scoring job and return the published predictions.

    Every customer with order history gets a churn probability and a risk bucket.
    """
    return predict(
        spark, data_dir, _create_model_folder(shop.load_feature_inputs(spark, data_dir))
    )


def csv_to_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the raw CSV files and return the published predictions.

    Each stage saves its output, so an interrupted run can resume without retraining.
    """
    return train_and_predict(spark, data_dir, scratch_folder(spark, "end-to-end"))


def report_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and train, then check that every saved report round-trips unchanged.

    Neither job writes ``best_model``, so its row shows the audit result for a missing report.
    """
    output_dir = scratch_folder(spark, "reports")
    trials = tune(spark, data_dir, output_dir)
    reports = {
        layout.BEST_PARAMS_REPORT: trials.filter("is_best"),
        **train(spark, data_dir, output_dir),
    }
    store = layout.reports(spark, output_dir)
    audits = [
        partial(store.audit, name, reports.get(name))
        for name in [*reports, "best_model"]
    ]
    schema = "report string, found boolean, n_rows bigint, unchanged boolean"
    return create_literal_df(
        spark, [audit._asdict() for audit in run_concurrently(spark, audits)], schema
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the classifier, then score the test set with the reloaded model.

    The result includes the label and the unrounded probability for computing metrics.
    """
    data = training_data(*shop.load_feature_inputs(spark, data_dir))
    model_dir = scratch_folder(spark, "model")
    fit_classifier(data.augmented).save(spark, model_dir)
    return (
        ChurnModel.load(spark, model_dir)
        .score(data.test)
        .select("customer_id", LABEL, SCORE)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's features by split gain.

    The importances sum to 1 and show which customer behaviour drives the predictions.
    """
    return _train_model(shop.load_feature_inputs(spark, data_dir)).feature_importance(
        spark
    )


def feature_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's univariate predictive power for churn on the training set.

    Run this before fitting to detect uninformative features and possible target leakage.
    """
    train_df = labelled_dataset(*shop.load_feature_inputs(spark, data_dir)).filter(
        "split_name = 'train'"
    )
    return diagnostics.feature_signal(train_df, DEFAULT_FEATURES.names)


_TRAINING_VALUES = f"""
    UNPIVOT (FROM ({LABELLED_DATASET_SQL}) WHERE split_name = 'train')
    ON {", ".join(DEFAULT_FEATURES.names)} INTO NAME feature VALUE value
"""
FEATURE_SIGNAL_SQL = f"""
    SELECT feature, roc_auc, abs(2 * roc_auc - 1) AS strength
    FROM ({metrics_sql(_TRAINING_VALUES, "feature", score="value")})
"""


def forecast_scores(
    spark: SparkSession, data_dir: str, *, cutoff: datetime | None = None
) -> DataFrame:
    """Predict each customer's churn risk for the 90 days after ``cutoff``.

    The cutoff defaults to one day after the latest order. Unlike standard scoring, this uses all
    orders and predicts a period that has not been observed yet.
    """
    inputs = shop.load_feature_inputs(spark, data_dir)
    scores = score_customers(
        _train_model(inputs), inputs, cutoff or inputs.history.cutoff(days_back=-1)
    )
    return as_predictions(scores.select("customer_id", "cutoff", "recency", SCORE))


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model against the rule-based baseline in each of the last three periods.

    Each model is fitted on the preceding period, because testing on held-out customers from the
    same period overestimates production performance.
    """
    return diagnostics.out_of_time_backtest(*shop.load_feature_inputs(spark, data_dir))


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's train and test metrics after every ten trees.

    Once the test loss stops decreasing, more trees only add run time.
    """
    data = training_data(*shop.load_feature_inputs(spark, data_dir))
    return diagnostics.boosting_curve(
        fit_classifier(data.augmented), data.augmented, data.test
    )


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to score the request stream.

    Each request is scored once, using the customer's orders before the request timestamp.
    """
    inputs = shop.load_feature_inputs(spark, data_dir)
    job = RequestScoring(inputs, _create_model_folder(inputs))
    job.start(replay_table(spark, data_dir, FEATURE_REQUESTS)).awaitTermination()
    return job.read()


def model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the classifier as a table of tree nodes that other systems can audit and apply."""
    store = layout.reports(spark, scratch_folder(spark, "trees"))
    store.save(
        "nodes",
        explaining.node_table(
            spark, _train_model(shop.load_feature_inputs(spark, data_dir))
        ),
    )
    return store.load("nodes")


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to each customer's score, strongest first."""
    data = training_data(*shop.load_feature_inputs(spark, data_dir))
    return explaining.explain_scores(fit_classifier(data.augmented), data.labelled)


def monthly_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 12 monthly cutoffs with one model, using only the orders loaded as of each cutoff."""
    cutoffs = shop.get_month_starts(spark, data_dir)
    orders = read_table(spark, data_dir, DELIVERED_ORDERS)
    initial_history = get_history_as_of(orders, min(cutoffs, default=None))
    artifacts_dir = _create_model_folder(
        Inputs(initial_history, shop.customers(spark, data_dir))
    )
    score_history_dir = scratch_folder(spark, "score-history")
    return score_monthly(
        spark, data_dir, layout.get_model_dir(artifacts_dir), score_history_dir, cutoffs
    )


def full_refit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the classifier on all snapshots of all customers and return its tree nodes.

    Each root node covers all rows, and each node's sums can be verified from the preceding trees.
    """
    return refit(spark, data_dir, scratch_folder(spark, "refit"))


def custom_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score with two custom feature blocks and return their values per labelled row.

    ``added_importance`` is the three added features' share of the model's total gain.
    """
    output_dir = scratch_folder(spark, "blocks")
    blocks = [basket_features, contract_features]
    inputs = load_inputs(spark, data_dir, output_dir)
    spec = DEFAULT_DATASET.with_blocks(spark, blocks)
    data = training_data(*inputs, spec)
    added_features = [feature.name for feature in spec.features.added]
    importance_df = train_on(data, inputs.customers, output_dir, spec)[
        "feature_importance"
    ]
    predict(spark, data_dir, output_dir, blocks=blocks)

    train_df = data.augmented.withColumn("split_name", F.lit("train"))
    labelled_df = train_df.unionByName(data.test.withColumn("snapshot", F.lit(0)), True)
    added_importance = sum(
        row.importance
        for row in importance_df.collect()
        if row.feature in added_features
    )
    scored_df = ChurnModel.load(spark, layout.get_model_dir(output_dir)).score(
        labelled_df
    )
    output_columns = [
        "snapshot",
        "customer_id",
        "split_name",
        LABEL,
        *added_features,
        SCORE,
    ]
    return scored_df.select(
        *output_columns, F.lit(added_importance).alias("added_importance")
    )


def _train_model(inputs: Inputs) -> ChurnModel:
    return fit_classifier(training_data(*inputs).augmented)


def _create_model_folder(inputs: Inputs) -> str:
    spark = inputs.customers.sparkSession
    artifacts_dir = scratch_folder(spark, "scoring")
    _train_model(inputs).save(spark, layout.get_model_dir(artifacts_dir))
    return artifacts_dir
