"""Check tree exports, Shapley values, RFM scores, paired tests and monthly runs against plain Python."""

from __future__ import annotations

import math
import random
from functools import partial
from itertools import permutations
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.models.classifier import ChurnModel
from ebbtide.models.explaining import explain_scores, node_table
from ebbtide.models.trees import BoostingParams
from ebbtide.operators.challenger import challenger_test
from ebbtide.operators.features import DEFAULT_FEATURES
from ebbtide.operators.grading import rfm_segments
from ebbtide.operators.metrics import SCORE, ranking_metrics
from ebbtide.operators.runs import score_outcomes
from ebbtide.plans import evaluation, modelling, reporting, shop
from ebbtide.session import run_concurrently
from tests.support import day, make_df, run_sql

FEATURE_NAMES = DEFAULT_FEATURES.names


def test_node_table_reproduces_scores_and_shapley_values(spark):
    rng = np.random.default_rng(0)
    features = np.zeros((500, 22))
    features[:, :4] = rng.integers(6, size=(500, 4))
    labels = (
        rng.random(500) < features[:, 0] * features[:, 1] / 30 + features[:, 2] / 30
    )
    model = ChurnModel(BoostingParams(n_trees=6).fit(features, labels, seed=0))
    nodes = {
        (row.tree_no, row.node_no): row for row in node_table(spark, model).collect()
    }

    def predict_log_odds(known_features):
        def evaluate_subtree(tree_no, node_no):
            node = nodes[tree_no, node_no]
            children = (2 * node_no, 2 * node_no + 1)
            if node.feature is None:
                thresholded_gradient = math.copysign(
                    max(abs(node.gradient_sum) - 0.1, 0), node.gradient_sum
                )
                assert math.isclose(
                    node.leaf_value,
                    -0.05 * thresholded_gradient / (node.hessian_sum + 1),
                )
                return node.leaf_value
            if node.feature in known_features:
                return evaluate_subtree(
                    tree_no, children[known_features[node.feature] >= node.threshold]
                )
            weighted_values = (
                evaluate_subtree(tree_no, child) * nodes[tree_no, child].hessian_sum
                for child in children
            )
            return sum(weighted_values) / node.hessian_sum

        return nodes[1, 1].base_log_odds + sum(
            evaluate_subtree(tree_no, 1) for tree_no in range(1, 7)
        )

    schema = ", ".join(
        ["customer_id bigint", *[f"{name} double" for name in FEATURE_NAMES]]
    )
    features_df = make_df(
        spark,
        schema,
        [(customer_id, *features[customer_id].tolist()) for customer_id in range(5)],
    )
    for row in explain_scores(model, features_df).collect():
        customer_features, marginal_contributions = (
            dict(zip(FEATURE_NAMES, features[row.customer_id].tolist())),
            [],
        )
        for ordering in permutations(FEATURE_NAMES[:4]):
            coalition = {
                name: customer_features[name]
                for name in ordering[: (*ordering, row.feature).index(row.feature)]
            }
            marginal_contributions.append(
                predict_log_odds(coalition | {row.feature: row.feature_value})
                - predict_log_odds(coalition)
            )
        assert (row.contribution, row.expected_log_odds) == pytest.approx(
            (mean(marginal_contributions), predict_log_odds({}))
        )
        assert row.churn_probability == pytest.approx(
            1 / (1 + math.exp(-predict_log_odds(customer_features)))
        )


def test_tied_customers_get_same_rfm_score(spark):
    schema = "customer_id bigint, recency bigint, frequency bigint, monetary double, is_churned int"
    rows = [
        (1, 9, 1, -2.0, 1),
        (2, 9, 1, -2.0, 0),
        (3, 5, 1, 0.0, 1),
        (4, 1, 7, 3.0, 0),
    ]
    assert sorted(rfm_segments(make_df(spark, schema, rows)).collect()) == [
        (1, 1, 1, 1, "111", 2, 0.5),
        (2, 1, 1, 1, "111", 2, 0.5),
        (3, 3, 1, 3, "313", 1, 1.0),
        (4, 4, 4, 4, "444", 1, 0.0),
    ]


def test_challenger_test_matches_brute_force_delong(spark):
    rng = random.Random(0)
    labels = np.arange(60) % 3 == 0
    scores = {model: np.array([rng.randrange(5) / 8 for _ in labels]) for model in "ab"}
    scores["a"] += labels / 4
    rows = [
        (m, day(0), n, scores[m][n], int(labels[n])) for m in "ab" for n in range(60)
    ]
    rows += [("a", day(0), 99, 0.5, 1), ("c", day(0), 0, 0.5, 1)]
    schema = "model_name string, cutoff timestamp_ntz, customer_id bigint, churn_probability double"
    (actual,) = challenger_test(
        make_df(spark, f"{schema}, is_churned int", rows)
    ).collect()

    a, b = (
        (np.sign(probs[labels, None] - probs[~labels]) + 1) / 2
        for probs in scores.values()
    )
    std_error = math.sqrt(
        (a - b).mean(1).var(ddof=1) / 20 + (a - b).mean(0).var(ddof=1) / 40
    )
    assert actual[3:9] == pytest.approx(
        (20, 40, a.mean(), b.mean(), (a - b).mean(), std_error)
    )
    assert actual.significant == (abs(actual.delta) > 1.96 * std_error)


def test_queries_satisfy_invariants_on_sample_shop(spark, shop_dir):
    queries = [
        modelling.monthly_scoring_job,
        modelling.score_explanations,
        modelling.model_trees,
    ]
    queries += [evaluation.challenger_test, reporting.rfm_segments]
    jobs = [
        partial(lambda query: query(spark, shop_dir).toPandas(), query)
        for query in queries
    ]
    history, explanations, nodes, comparisons, segments = run_concurrently(spark, jobs)

    first_cutoff = history.cutoff.min()
    last_cutoff = history.cutoff.max()
    as_of_clause = f"FROM shop_orders WHERE order_date < '{last_cutoff}' AND loaded_at < '{last_cutoff}'"
    (count_row,) = run_sql(
        f"SELECT count(customer_id) AS n {as_of_clause}", shop_dir
    ).to_pylist()
    assert history[history.cutoff == last_cutoff].frequency.sum() == count_row["n"]
    assert history.cutoff.nunique() == 12
    assert history[history.cutoff == first_cutoff].previous_bucket.isna().all()
    schema = "cutoff timestamp_ntz, customer_id bigint, churn_probability double"
    scores_df = make_df(
        spark, schema, history[["cutoff", "customer_id", SCORE]].itertuples(index=False)
    )
    score_log_df = scores_df.withColumn("model_name", F.lit("monthly"))
    metrics_df = ranking_metrics(
        score_outcomes(score_log_df, shop.load_order_history(spark, shop_dir)),
        ["cutoff"],
    )
    assert [run.roc_auc > 0.65 for run in metrics_df.collect()] == [True] * 10
    top_features = set(
        explanations.contribution.abs()
        .groupby(explanations.feature)
        .mean()
        .nlargest(3)
        .index
    )
    assert (
        top_features & {"recency", "orders_last_90d"}
        and "country_encoded" not in top_features
    )
    assert (
        nodes.tree_no.max() == 200
        and nodes.gain.min() >= 0.1
        and nodes.hessian_sum.min() >= 5
    )
    assert len(comparisons) and (comparisons.ci_low <= comparisons.ci_high).all()
    assert set(segments.recency_score) == {1, 2, 3, 4, 5}
