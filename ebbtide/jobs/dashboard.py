"""Build the retention dashboard's reports for every logged scoring run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import CHURN_PERIOD_DAYS
from ebbtide.functions.categories import RISK_BUCKETS
from ebbtide.jobs.inputs import get_latest_profiles
from ebbtide.operators import risk, runs, segments
from ebbtide.operators.calibration import calibration_curve
from ebbtide.operators.cleaning import uncapped_history
from ebbtide.operators.metrics import roc_curve
from ebbtide.operators.runs import RUN_KEYS
from ebbtide.session import run_concurrently
from ebbtide.sources.reports import ReportStore
from ebbtide.sources.schemas import CUSTOMERS, ORDERS, SCORE_LOG
from ebbtide.sources.tables import read_table
from ebbtide.storage import join_path, materialize


def build_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    period_days: int = CHURN_PERIOD_DAYS,
    thresholds: Mapping[str, float] | None = None,
    scores_dir: str | None = None,
) -> DataFrame:
    """Overwrite the reports in ``output_dir/dashboard`` and return summary metrics per run.

    The score log is read from ``scores_dir`` (e.g. the scoring job's output directory), which
    defaults to ``input_dir``. Runs too recent to have known outcomes get counts but no metrics,
    curves or quality gates. All ten reports are committed atomically to keep the panels consistent.
    """
    score_log = runs.valid_scores(read_table(spark, scores_dir or input_dir, SCORE_LOG))
    scores, history, customers = run_concurrently(
        spark,
        [
            lambda: materialize(score_log),
            lambda: uncapped_history(read_table(spark, input_dir, ORDERS)),
            lambda: get_latest_profiles(read_table(spark, input_dir, CUSTOMERS)),
        ],
    )
    outcomes = runs.outcomes_with_rule_inputs(scores, history, period_days)
    store = ReportStore(spark, join_path(output_dir, "dashboard"))
    report_builders = {
        "comparison": partial(runs.compare_with_rule, outcomes, period_days),
        "metrics": partial(runs.run_metrics, outcomes),
        "roc_curve": partial(roc_curve, outcomes, RUN_KEYS),
        "calibration_curve": partial(calibration_curve, outcomes, RUN_KEYS),
        "score_histogram": partial(risk.score_histogram, scores, RUN_KEYS),
        "risk_counts": partial(risk.risk_counts, scores, RUN_KEYS),
        "category_counts": partial(segments.category_counts, customers),
        "category_summary": partial(
            segments.category_summary, outcomes, customers, RUN_KEYS
        ),
    }
    with store.saving() as save:

        def build_report(name: str) -> DataFrame:
            return save(name, report_builders[name]())

        comparison, metrics, *_ = run_concurrently(
            spark, [partial(build_report, name) for name in report_builders]
        )
        gates = runs.run_gates(outcomes, metrics, comparison, customers, thresholds)
        derived_reports = {
            "gates": gates,
            "headline": headline_figures(scores, metrics),
        }
        run_concurrently(
            spark, [partial(save, *item) for item in derived_reports.items()]
        )
    return store.load("headline")


def headline_figures(scores: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per run with customer counts by risk bucket and four key metrics, if known."""
    return (
        risk.risk_totals(scores, RUN_KEYS)
        .join(metrics, RUN_KEYS, "left")
        .select(
            *RUN_KEYS,
            sum(map(F.col, RISK_BUCKETS)).alias("customers_scored"),
            *[F.col(bucket).alias(f"{bucket}_risk") for bucket in RISK_BUCKETS],
            "roc_auc",
            "pr_auc",
            "brier_score",
            "ece",
        )
    )
