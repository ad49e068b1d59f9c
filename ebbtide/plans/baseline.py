"""The rule-based baseline, with model comparisons and quality gates for scoring runs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import CHURN_PERIOD_DAYS
from ebbtide.functions.timestamps import latest_month_starts
from ebbtide.jobs import layout
from ebbtide.operators import baseline, gates, runs
from ebbtide.operators.runs import RUN_KEYS
from ebbtide.operators.splits import interleaved_split
from ebbtide.plans import shop
from ebbtide.plans import shop_sql as sql
from ebbtide.plans.datasets import LABELLED_DATASET_SQL
from ebbtide.plans.evaluation import CALIBRATION_ERROR_SQL, RUN_METRICS_SQL, metrics_sql
from ebbtide.session import run_concurrently
from ebbtide.storage import scratch_folder

BACKTEST_MONTHS = 12

_METRICS = (
    "roc_auc, pr_auc, brier_score, weighted_precision, weighted_recall, weighted_f1"
)


def _rule_sql(features: str, by: str = "") -> str:
    max_recency = f"max(recency) OVER ({by and f'PARTITION BY {by}'})"
    return f"""
        SELECT *, (recency > 90 OR orders_last_60d = 0)::INT AS rule_prediction,
            greatest(recency / greatest({max_recency}, 1), if(orders_last_60d = 0, 0.7::DOUBLE, 0))
                AS rule_score
        FROM ({features})
    """


def _rule_metrics_sql(labelled_sql: str, by: str = "") -> str:
    return metrics_sql(
        _rule_sql(labelled_sql, by), by, "rule_score", "rule_prediction = 1"
    )


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline prediction and score for every customer with history.

    The rule needs no training: it flags customers inactive for 60 days, and ranks by recency.
    """
    history = shop.load_order_history(spark, data_dir)
    features = baseline.rule_inputs(history.orders, [history.cutoff()])
    return baseline.rule_scores(features.drop("cutoff"))


RULE_SCORES_SQL = _rule_sql(f"""
    SELECT customer_id, recency, orders_last_60d FROM ({sql.order_features(sql.CURRENT_CUSTOMERS)})
""")


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based baseline on the test set.

    A model should outperform these metrics on the same customers to be worth running.
    """
    history = shop.load_order_history(spark, data_dir)
    labelled = baseline.rule_inputs(
        history.orders, [history.cutoff()], CHURN_PERIOD_DAYS
    )
    registrations = shop.customers(spark, data_dir).select(
        "customer_id", "registration_date"
    )
    split = interleaved_split(labelled.join(registrations, "customer_id", "left"))
    return baseline.baseline_metrics(split.filter(F.col("split_name") == "test"))


_TEST_ROWS = f"FROM ({LABELLED_DATASET_SQL}) WHERE split_name = 'test'"
BASELINE_METRICS_SQL = f"""
    SELECT n_samples, churn_rate, {_METRICS} FROM ({_rule_metrics_sql(_TEST_ROWS)})
"""


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline at each of the last twelve month starts with known outcomes.

    A single cutoff may be unrepresentative. A full year shows seasonal variation in the baseline.
    """
    history = shop.load_order_history(spark, data_dir)
    cutoffs = latest_month_starts(history.cutoff(), BACKTEST_MONTHS)
    labelled = baseline.rule_inputs(history.orders, cutoffs, CHURN_PERIOD_DAYS)
    return baseline.baseline_metrics(labelled, ["cutoff"])


_BACKTEST_CUTOFFS = f"""
    SELECT date_trunc('month', {sql.CUTOFF}) - n * INTERVAL 1 MONTH AS cutoff FROM range(12) t(n)
"""
_BACKTEST_ROWS = sql.labelled(
    sql.order_features(sql.customers_as_of(_BACKTEST_CUTOFFS))
)
RULE_BACKTEST_SQL = f"""
    SELECT cutoff, n_samples, churn_rate, {_METRICS}
    FROM ({_rule_metrics_sql(_BACKTEST_ROWS, "cutoff")})
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the baseline on six metrics, using the same customers and labels.

    Customers without history are excluded from both, since the baseline cannot score them.
    """
    return runs.compare_with_rule(
        shop.load_outcomes_with_baseline_features(spark, data_dir)
    )


_COMPARABLE_ROWS = f"""
    WITH outcomes AS ({sql.OUTCOMES})
    FROM outcomes JOIN ({sql.order_features("FROM outcomes")}) USING (customer_id, cutoff)
"""
MODEL_COMPARISON_SQL = f"""
    SELECT model_name, cutoff, metric, n_samples, model_value, baseline_value,
        model_value - baseline_value AS delta, metric <> 'brier_score' AS higher_is_better
    FROM (
        FROM ({metrics_sql(_COMPARABLE_ROWS, "model_name, cutoff")})
        UNPIVOT INCLUDE NULLS (model_value FOR metric IN ({_METRICS}))
    ) JOIN (
        FROM ({_rule_metrics_sql(_COMPARABLE_ROWS, "model_name, cutoff")})
        UNPIVOT INCLUDE NULLS (baseline_value FOR metric IN ({_METRICS}))
    ) USING (model_name, cutoff, metric, n_samples)
"""


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run scored at least half as many customers as are registered.

    A run can have good metrics and still be unusable if most customers have no score.
    """
    customers = shop.customers(spark, data_dir)
    return gates.prediction_coverage(shop.scores(spark, data_dir), customers, RUN_KEYS)


PREDICTION_COVERAGE_SQL = f"""
    SELECT model_name, cutoff, count(*) AS scored, customers,
        scored / greatest(customers, 1) AS coverage, coverage >= 0.5 AS passed
    FROM ({sql.SCORES}), (SELECT count(*) AS customers FROM ({sql.PROFILES}))
    GROUP BY model_name, cutoff, customers
"""


def quality_gates(
    spark: SparkSession, data_dir: str, *, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Evaluate quality gates for every run with known outcomes, then save and return the results.

    Failures are reported as rows rather than raised. ``thresholds`` overrides bounds by check name.
    """
    outcomes = shop.load_outcomes_with_baseline_features(spark, data_dir)
    customers = shop.customers(spark, data_dir)
    metric_jobs = [
        partial(runs.run_metrics, outcomes),
        partial(runs.compare_with_rule, outcomes),
    ]
    metrics, comparison = run_concurrently(spark, metric_jobs)
    gate_results = runs.run_gates(outcomes, metrics, comparison, customers, thresholds)
    store = layout.reports(spark, scratch_folder(spark, "gates"))
    store.save("gates", gate_results)
    return store.load("gates")


def _format_value_sql(value: str) -> str:
    return f"coalesce(printf('%.4f', round({value}, 4)), 'null')"


QUALITY_GATES_SQL = f"""
    WITH comparison AS ({MODEL_COMPARISON_SQL}), metrics AS ({RUN_METRICS_SQL})
    SELECT model_name, cutoff, check_name, measured, bound::DOUBLE AS threshold,
        coalesce(if(sign = '<=', measured <= threshold, measured >= threshold), false) AS passed,
        concat(
            check_name, ': ', operands, {_format_value_sql("measured")}, ' ', sign, ' ',
            threshold, ' → ', if(passed, 'PASS', 'FAIL')
        ) AS message
    FROM (
        SELECT model_name, cutoff, 'min_roc_auc' AS check_name, roc_auc AS measured FROM metrics
        UNION ALL SELECT model_name, cutoff, 'max_brier_score', brier_score FROM metrics
        UNION ALL SELECT model_name, cutoff, 'max_ece', ece FROM ({CALIBRATION_ERROR_SQL})
        UNION ALL SELECT model_name, cutoff, 'min_coverage', coverage
            FROM ({PREDICTION_COVERAGE_SQL}) SEMI JOIN metrics USING (model_name, cutoff)
        UNION ALL SELECT model_name, cutoff, 'ml_vs_baseline_' || metric, delta FROM comparison
        UNION ALL SELECT model_name, cutoff, 'baseline_min_' || replace(metric, 'weighted_', ''),
            baseline_value FROM comparison
    )
    JOIN (VALUES
        ('min_roc_auc', '>=', 0.65), ('max_brier_score', '<=', 0.25), ('max_ece', '<=', 0.10),
        ('min_coverage', '>=', 0.50), ('ml_vs_baseline_roc_auc', '>=', -0.05),
        ('ml_vs_baseline_pr_auc', '>=', -0.05), ('baseline_min_roc_auc', '>=', 0.65),
        ('baseline_min_pr_auc', '>=', 0.40), ('baseline_min_precision', '>=', 0.55),
        ('baseline_min_recall', '>=', 0.55)
    ) gates(check_name, sign, bound) USING (check_name)
    LEFT JOIN (
        SELECT model_name, cutoff, 'ml_vs_baseline_' || metric AS check_name,
            concat({_format_value_sql("model_value")}, ' - ', {_format_value_sql("baseline_value")}, ' = ') AS operands
        FROM comparison
    ) USING (model_name, cutoff, check_name)
"""
