"""Check the baseline, metrics, calibration and risk buckets against manual and brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate
from statistics import mean

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ebbtide.operators import baseline, calibration, metrics, risk, runs
from ebbtide.plans import evaluation, shop
from tests.support import collect_by_key, make_df

SCORED_SCHEMA = "churn_probability double, is_churned int"


@pytest.fixture(scope="module")
def five_customers(spark):
    schema = (
        "customer_id bigint, recency bigint, orders_last_60d bigint, is_churned int"
    )
    rows = [(1, 5, 3, 0), (2, 100, 0, 1), (3, 45, 2, 0), (4, 200, 0, 1), (5, 30, 5, 0)]
    return make_df(spark, schema, rows)


def test_rule_predictions_and_scores(five_customers):
    scored = collect_by_key(baseline.rule_scores(five_customers))
    assert [scored[n].rule_prediction for n in range(1, 6)] == [0, 1, 0, 1, 0]
    assert [scored[n].rule_score for n in range(1, 6)] == [0.025, 0.7, 0.225, 1.0, 0.15]


def test_rule_score_is_normalized_over_input_customers(five_customers):
    scored = collect_by_key(
        baseline.rule_scores(five_customers.filter("customer_id != 4"))
    )
    assert scored[1].rule_score == 0.05


def test_rule_falls_back_to_recency_when_window_column_is_missing(five_customers):
    scored = collect_by_key(
        baseline.rule_scores(five_customers.drop("orders_last_60d"), period_days=150)
    )
    assert (scored[2].rule_prediction, scored[2].rule_score) == (0, 0.5)
    assert (scored[4].rule_prediction, scored[4].rule_score) == (1, 1.0)


def test_rule_metrics_and_calibration(five_customers):
    actual = baseline.baseline_metrics(five_customers).first()
    assert tuple(actual) == pytest.approx((5, 0.4, 1, 1, 0.03275, 1, 1, 1))
    scored_df = baseline.rule_scores(five_customers).withColumnRenamed(
        "rule_score", metrics.SCORE
    )
    assert calibration.calibration_error(scored_df).first() == (5, 0.14, 0.133333)


def test_ranking_metrics_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    scores = [round(rng.random(), rng.choice([1, 5])) for _ in range(400)]
    rows = [(score, int(rng.random() < score)) for score in scores]
    churned, retained = (
        [s for s, label in rows if label == target] for target in (1, 0)
    )
    actual = metrics.ranking_metrics(make_df(spark, SCORED_SCHEMA, rows)).first()
    concordance = [(a > b) + (a == b) / 2 for a in churned for b in retained]
    precisions = [mean(label for s, label in rows if s >= score) for score in churned]
    assert (actual.roc_auc, actual.pr_auc) == pytest.approx(
        (mean(concordance), mean(precisions))
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([0, 1, 1, 1], (0.5, 0.75)), ([1, 1], (None, 1.0)), ([0], (None, None))],
)
def test_ranking_metrics_with_tied_scores(spark, labels, expected):
    scored_df = make_df(spark, SCORED_SCHEMA, [(0.5, label) for label in labels])
    actual = metrics.ranking_metrics(scored_df).first()
    assert (actual.roc_auc, actual.pr_auc) == expected


def test_calibration_bins_include_upper_edge(spark):
    scored_df = make_df(
        spark, SCORED_SCHEMA, [(score, 0) for score in (0.0, 0.1, 0.5, 0.7, 1.0)]
    )
    curve_df = calibration.calibration_curve(scored_df).select("bin_no", "n_scores")
    assert dict(curve_df.collect()) == {0: 2, 4: 1, 6: 1, 9: 1}


def test_compare_metrics_raises_on_customer_count_mismatch(five_customers):
    full_metrics = baseline.baseline_metrics(five_customers)
    subset_metrics = baseline.baseline_metrics(five_customers.filter("customer_id > 1"))
    with pytest.raises(PySparkException, match="on 5 customers but the baseline on 4"):
        metrics.compare_metrics(full_metrics, subset_metrics).select("delta").collect()


def test_rank_candidates_breaks_ties_by_earliest_candidate(spark):
    by_trial = {3: [0.3, 0.2, 0.1], 2: [0.1, 0.2, 0.3, None], 1: [None], 0: [0.1]}
    scores = [(trial, score) for trial, scores in by_trial.items() for score in scores]
    ranked_df = runs.rank_candidates(
        make_df(spark, "trial int, roc_auc double", scores), "trial"
    )
    assert sorted(ranked_df.collect()) == [
        (0, 1, 0.1, 3),
        (2, 3, 0.2, 1),
        (3, 3, 0.2, 2),
    ]


def test_risk_bucket_uses_unrounded_probability(spark):
    scores_df = make_df(
        spark, SCORED_SCHEMA, [(0.6999996,), (0.7,), (0.4,), (0.3999999,), (None,)]
    )
    assert risk.as_predictions(scores_df.drop("is_churned")).collect() == [
        (0.7, "medium"),
        (0.7, "high"),
        (0.4, "medium"),
        (0.4, "low"),
        (None, None),
    ]


def reference_isotonic_regression(rows):
    """Compute isotonic regression by brute force, using the max-min formula over interval means."""
    labels = defaultdict(list)
    for score, label in sorted(rows):
        labels[score].append(label)
    cum_sums = [0, *accumulate(map(sum, labels.values()))]
    cum_counts = [0, *accumulate(map(len, labels.values()))]

    def min_mean(start, first_end):
        ends = range(first_end, len(cum_sums))
        return min(
            (cum_sums[end] - cum_sums[start]) / (cum_counts[end] - cum_counts[start])
            for end in ends
        )

    return {
        s: max(min_mean(start, n) for start in range(n))
        for n, s in enumerate(labels, 1)
    }


@pytest.mark.parametrize("fan_in", [2, 64])
def test_recalibration_matches_reference_implementation(
    spark, odd_dir, as_if_large, monkeypatch, fan_in
):
    monkeypatch.setattr(calibration, "_POOLING_FAN_IN", fan_in)
    outcomes = defaultdict(list)
    for row in shop.load_score_outcomes(spark, odd_dir).collect():
        outcomes[row.model_name, row.cutoff].append(
            (row.churn_probability, row.is_churned)
        )
    expected = {
        (*run, score): fitted
        for run, rows in outcomes.items()
        for score, fitted in reference_isotonic_regression(rows).items()
    }
    result_df = evaluation.score_recalibration(spark, odd_dir)
    assert {
        row[:3]: row.calibrated_probability for row in result_df.collect()
    } == expected
    assert result_df.agg(F.sum("n_scores")).first()[0] == sum(
        map(len, outcomes.values())
    )
