"""Evaluation of logged scoring runs against observed churn outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs import layout
from ebbtide.operators import calibration, challenger, metrics, runs
from ebbtide.operators.runs import RUN_KEYS
from ebbtide.plans import shop
from ebbtide.plans import shop_sql as sql
from ebbtide.storage import scratch_folder

_WEIGHTED_METRICS = """
    ((tp + fn) * coalesce(tp / nullif(tp + fp, 0), 0)
        + (tn + fp) * coalesce(tn / nullif(tn + fn, 0), 0))
        / nullif(tp + fp + fn + tn, 0) AS weighted_precision,
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS weighted_recall,
    ((tp + fn) * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
        + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0))
        / nullif(tp + fp + fn + tn, 0) AS weighted_f1
"""
_CONFUSION_COUNTS = """
    count(*) FILTER (flagged AND is_churned = 1) AS tp,
    count(*) FILTER (flagged AND is_churned = 0) AS fp,
    count(*) FILTER (NOT flagged AND is_churned = 1) AS fn,
    count(*) FILTER (NOT flagged AND is_churned = 0) AS tn
"""


def metrics_sql(
    scores_sql: str,
    group_by: str = "",
    score: str = "churn_probability",
    flag_expr: str = "score >= 0.5",
) -> str:
    """Build SQL for all metrics per group of ``scores_sql``; ROC-AUC uses the rank-sum formula."""
    keys, partition_clause = (
        (f"{group_by},", f"PARTITION BY {group_by}") if group_by else ("", "")
    )
    return f"""
        SELECT *, {_WEIGHTED_METRICS} FROM (
            SELECT {keys} count(*) AS n_samples, avg(is_churned) AS churn_rate, {_CONFUSION_COUNTS},
                tp + fn AS positives, fp + tn AS negatives,
                (sum(mid_rank * is_churned) - positives * (positives + 1) / 2)
                    / nullif(positives * negatives, 0) AS roc_auc,
                avg(precision_here) FILTER (is_churned = 1) AS pr_auc,
                avg((score - is_churned) ** 2) AS brier_score
            FROM (
                SELECT *, {flag_expr} AS flagged,
                    (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                    avg(is_churned) OVER ({partition_clause} ORDER BY score DESC) AS precision_here
                FROM (SELECT *, {score} AS score FROM ({scores_sql}))
                WINDOW rising AS ({partition_clause} ORDER BY score)
            )
            GROUP BY ({group_by})
        )
    """


RUN_METRICS_SQL = metrics_sql(sql.OUTCOMES, "model_name, cutoff")


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged scores whose 90-day label window has ended, with their churn labels.

    All other queries in this module build on these rows. Customers with no orders count as churned.
    """
    return shop.load_score_outcomes(spark, data_dir)


SCORE_OUTCOMES_SQL = sql.OUTCOMES


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision for each run.

    Both measure how well a run ranks churners first, independent of the decision threshold.
    """
    return metrics.ranking_metrics(shop.load_score_outcomes(spark, data_dir), RUN_KEYS)


RANKING_METRICS_SQL = f"""
    SELECT model_name, cutoff, positives, negatives, roc_auc, pr_auc FROM ({RUN_METRICS_SQL})
"""


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC within 0.002 and average precision within 0.01, without sorting scores.

    Suitable for frequent monitoring. Falls back to exact computation for runs whose scores are
    too tightly clustered to meet these error bounds.
    """
    return metrics.binned_ranking_metrics(
        shop.load_score_outcomes(spark, data_dir), RUN_KEYS
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Brier score and class-weighted precision, recall and F1 at threshold 0.5.

    These evaluate the probabilities and predicted labels rather than the ranking.
    """
    return metrics.classification_metrics(
        shop.load_score_outcomes(spark, data_dir), RUN_KEYS
    )


CLASSIFICATION_METRICS_SQL = f"""
    SELECT model_name, cutoff, n_samples, churn_rate, brier_score, COLUMNS('^weighted_')
    FROM ({RUN_METRICS_SQL})
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each run, dropping redundant points.

    Each point gives the true positive rate and false positive rate at one threshold.
    """
    return metrics.roc_curve(shop.load_score_outcomes(spark, data_dir), RUN_KEYS)


ROC_CURVE_SQL = f"""
    WITH points AS (
        SELECT model_name, cutoff, threshold,
            sum(neg) OVER falling / sum(neg) OVER run AS fpr,
            sum(pos) OVER falling / sum(pos) OVER run AS tpr
        FROM (
            SELECT model_name, cutoff, churn_probability AS threshold,
                sum(is_churned) AS pos, sum(1 - is_churned) AS neg
            FROM ({sql.OUTCOMES}) GROUP BY ALL
        )
        WINDOW run AS (PARTITION BY model_name, cutoff),
            falling AS (PARTITION BY model_name, cutoff ORDER BY threshold DESC)
        QUALIFY sum(pos) OVER run > 0 AND sum(neg) OVER run > 0 AND (
            row_number() OVER falling = 1
            OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER falling
        )
    )
    SELECT model_name, cutoff,
        row_number() OVER (PARTITION BY model_name, cutoff ORDER BY threshold DESC) AS point_no,
        threshold, fpr, tpr
    FROM points
    UNION SELECT model_name, cutoff, 0, NULL, 0, 0 FROM points
"""


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed churn rate and mean predicted probability in ten bins for each run.

    Where they differ, the probabilities are miscalibrated and unreliable for campaign budgeting.
    """
    return calibration.calibration_curve(
        shop.load_score_outcomes(spark, data_dir), RUN_KEYS
    )


CALIBRATION_CURVE_SQL = f"""
    SELECT model_name, cutoff,
        len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE < churn_probability])::INT AS bin_no,
        count(*) AS n_scores, avg(churn_probability) AS mean_predicted_value,
        avg(is_churned) AS fraction_of_positives
    FROM ({sql.OUTCOMES}) GROUP BY ALL
"""


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's expected calibration error (ECE) with actual and positional bin weights.

    ``ece`` summarises the calibration curve for the quality gates. ``ece_positional`` is only for
    comparison with reports that match weights to bins by position.
    """
    return calibration.calibration_error(
        shop.load_score_outcomes(spark, data_dir), RUN_KEYS
    )


CALIBRATION_ERROR_SQL = f"""
    SELECT model_name, cutoff, count(*)::INT AS n_bins,
        round(sum(gap * n_scores) / sum(n_scores), 6) AS ece,
        round(coalesce(sum(gap * bar) / sum(bar), 0), 6) AS ece_positional
    FROM (
        SELECT *, abs(fraction_of_positives - mean_predicted_value) AS gap,
            row_number() OVER (PARTITION BY model_name, cutoff ORDER BY bin_no) - 1 AS place
        FROM ({CALIBRATION_CURVE_SQL})
    )
    LEFT JOIN (
        SELECT model_name, cutoff, count(*) AS bar,
            len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE <= churn_probability]) AS place
        FROM ({sql.SCORES}) GROUP BY ALL
    ) USING (model_name, cutoff, place)
    GROUP BY model_name, cutoff
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts and class-weighted metrics at thresholds from 5% to 95%.

    This shows the trade-off between contacting too many customers and missing churners.
    """
    return metrics.threshold_sweep(shop.load_score_outcomes(spark, data_dir), RUN_KEYS)


THRESHOLD_SWEEP_SQL = f"""
    SELECT model_name, cutoff, threshold_pct, {_CONFUSION_COUNTS}, {_WEIGHTED_METRICS}
    FROM (
        SELECT *, n::INT AS threshold_pct, churn_probability >= n / 100 AS flagged
        FROM ({sql.OUTCOMES}), range(5, 100, 5) t(n)
    )
    GROUP BY model_name, cutoff, threshold_pct
"""


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the cumulative share of churners per risk decile for each run.

    This estimates how many churners a campaign reaches if its budget covers only the top deciles.
    """
    return metrics.decile_lift(shop.load_score_outcomes(spark, data_dir), RUN_KEYS)


RISK_DECILE_LIFT_SQL = f"""
    SELECT *,
        churned / customers / nullif(sum(churned) OVER run / sum(customers) OVER run, 0) AS lift,
        sum(churned) OVER (run ORDER BY decile) / nullif(sum(churned) OVER run, 0) AS captured_share
    FROM (
        SELECT model_name, cutoff, decile, count(*) AS customers, sum(is_churned)::BIGINT AS churned
        FROM (
            SELECT *, (
                10 * (row_number() OVER (scores ORDER BY churn_probability DESC, customer_id) - 1)
                // count(*) OVER scores + 1
            )::INT AS decile
            FROM ({sql.OUTCOMES}) WINDOW scores AS (PARTITION BY model_name, cutoff)
        )
        GROUP BY ALL
    )
    WINDOW run AS (PARTITION BY model_name, cutoff)
"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by mean ROC-AUC across their runs, and save the top row as a report.

    Runs are weighted equally regardless of size, and single-class runs are skipped.
    """
    ranked_df = runs.rank_candidates(ranking_metrics(spark, data_dir), "model_name")
    ranked_df = ranked_df.withColumnsRenamed(
        {"times_scored": "runs_scored", "rank": "model_rank"}
    )
    report_store = layout.reports(spark, scratch_folder(spark, "best-model"))
    report_store.save("best_model", ranked_df.filter("model_rank = 1"))
    return ranked_df


MODEL_RANKING_SQL = f"""
    SELECT model_name, count(*) AS runs_scored, avg(roc_auc) AS mean_roc_auc,
        row_number() OVER (ORDER BY avg(roc_auc) DESC, model_name)::INT AS model_rank
    FROM ({RUN_METRICS_SQL}) WHERE roc_auc IS NOT NULL GROUP BY model_name
"""


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from predicted probability to observed churn for each run.

    Applying it corrects an over- or underconfident model without reversing any of its rankings.
    """
    return calibration.isotonic_calibration(
        shop.load_score_outcomes(spark, data_dir), RUN_KEYS
    )


def challenger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models' ranking quality on the same customers, with a 95% confidence interval."""
    return challenger.challenger_test(shop.load_score_outcomes(spark, data_dir))
