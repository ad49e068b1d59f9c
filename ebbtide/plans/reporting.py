"""Reports for the retention team on the customer base, churn risk and revenue at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import CHURN_PERIOD_DAYS
from ebbtide.jobs.dashboard import build_dashboard
from ebbtide.operators import features, grading, risk, segments
from ebbtide.operators.runs import RUN_KEYS
from ebbtide.plans import shop
from ebbtide.plans import shop_sql as sql
from ebbtide.plans.churn import CHURN_LABELS_SQL
from ebbtide.plans.evaluation import CALIBRATION_ERROR_SQL, RUN_METRICS_SQL, metrics_sql
from ebbtide.sources.schemas import PRODUCTS
from ebbtide.sources.tables import read_table
from ebbtide.storage import scratch_folder


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard reports and return the summary metrics for each run.

    The reports cover the score histogram, risk counts, ROC and calibration curves, category
    tables, baseline comparison and quality gates.
    """
    return build_dashboard(spark, data_dir, scratch_folder(spark, "dashboard"))


HEADLINE_FIGURES_SQL = f"""
    SELECT counts.*, roc_auc, pr_auc, brier_score, ece
    FROM (
        SELECT model_name, cutoff, count(*) AS customers_scored,
            count(*) FILTER (bucket = 'high') AS high_risk,
            count(*) FILTER (bucket = 'medium') AS medium_risk,
            count(*) FILTER (bucket = 'low') AS low_risk
        FROM (SELECT *, {sql.RISK_BUCKET} AS bucket FROM ({sql.SCORES})) GROUP BY ALL
    ) counts
    LEFT JOIN ({RUN_METRICS_SQL}) USING (model_name, cutoff)
    LEFT JOIN ({CALIBRATION_ERROR_SQL}) USING (model_name, cutoff)
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered customers by segment, channel and country, in display order.

    Values are not normalised, so misspelt categories appear as separate rows.
    """
    return segments.category_counts(shop.customers(spark, data_dir))


CATEGORY_COUNTS_SQL = f"""
    SELECT dimension, category, count(*) AS customers, row_number() OVER (
        PARTITION BY dimension
        ORDER BY list_position(CASE dimension
            WHEN 'segment' THEN ['bronze', 'silver', 'gold', 'platinum']
            WHEN 'channel' THEN ['organic', 'email', 'social', 'paid_search']
        END, category), category
    )::INT AS display_rank
    FROM ({sql.CATEGORIES}) GROUP BY dimension, category
"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted churn rates by segment, channel and country for each run.

    A gap between the two indicates that the model is miscalibrated for that group.
    """
    customers = shop.customers(spark, data_dir)
    return segments.category_summary(
        shop.load_score_outcomes(spark, data_dir), customers, RUN_KEYS
    )


CATEGORY_SUMMARY_SQL = f"""
    SELECT model_name, cutoff, dimension, category, count(*) AS customers,
        avg(is_churned) AS actual_churn_rate, avg(churn_probability) AS predicted_churn_rate
    FROM ({sql.OUTCOMES}) JOIN ({sql.CATEGORIES}) USING (customer_id) GROUP BY ALL
"""


def category_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC and average precision by segment, channel and country for each run.

    Campaigns select targets within a market, so the model must also rank well within each group.
    """
    customers = shop.customers(spark, data_dir)
    return segments.category_ranking_metrics(
        shop.load_score_outcomes(spark, data_dir), customers, RUN_KEYS
    )


_RUN_CATEGORY = "model_name, cutoff, dimension, category"
_CATEGORY_OUTCOMES = (
    f"FROM ({sql.OUTCOMES}) JOIN ({sql.CATEGORIES}) USING (customer_id)"
)
CATEGORY_RANKING_METRICS_SQL = f"""
    SELECT {_RUN_CATEGORY}, positives, negatives, roc_auc, pr_auc
    FROM ({metrics_sql(_CATEGORY_OUTCOMES, _RUN_CATEGORY)})
"""


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in the high, medium and low risk buckets for each run.

    The high-risk count determines the retention team's workload. Empty buckets have a count of 0.
    """
    return risk.risk_counts(shop.scores(spark, data_dir), RUN_KEYS)


RISK_COUNTS_SQL = f"""
    SELECT model_name, cutoff, risk_bucket,
        count(*) FILTER ({sql.RISK_BUCKET} = risk_bucket) AS customers
    FROM ({sql.SCORES}), unnest(['high', 'medium', 'low']) t(risk_bucket) GROUP BY ALL
"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of churn probabilities for each run.

    The distribution shows whether a model separates customers or gives them similar scores.
    """
    return risk.score_histogram(shop.scores(spark, data_dir), RUN_KEYS)


SCORE_HISTOGRAM_SQL = f"""
    SELECT model_name, cutoff, n::INT AS bin_no, n / 40 AS lower_edge, (n + 1) / 40 AS upper_edge,
        count(*) FILTER (least(floor(churn_probability * 40), 39) = n) AS customers
    FROM ({sql.SCORES}), range(40) t(n) GROUP BY ALL
"""


def spend_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 90-day spend and expected loss by risk bucket for each run.

    Unlike customer counts, which weight all customers equally, this measures risk in revenue.
    """
    orders = shop.load_clean_history(spark, data_dir).orders
    return risk.spend_at_risk(shop.scores(spark, data_dir), orders, RUN_KEYS)


SPEND_AT_RISK_SQL = f"""
    SELECT model_name, cutoff, {sql.RISK_BUCKET} AS risk_bucket,
        count(DISTINCT s.customer_id) AS customers, coalesce(sum(amount), 0) AS recent_spend,
        coalesce(sum(amount * churn_probability), 0) AS expected_loss
    FROM ({sql.SCORES}) s
    LEFT JOIN ({sql.CLEAN_ORDERS}) o ON o.customer_id = s.customer_id
        AND order_date >= cutoff - INTERVAL 90 DAY AND order_date < cutoff
    GROUP BY ALL
"""


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most valuable high-risk customers per country for each run.

    The list is used for retention calls. Customers are ranked by total spend before the cutoff.
    """
    history, customers = shop.load_feature_inputs(spark, data_dir)
    return risk.retention_targets(
        shop.scores(spark, data_dir), history.orders, customers, RUN_KEYS
    )


RETENTION_TARGETS_SQL = f"""
    SELECT model_name, cutoff, country, row_number() OVER (
            PARTITION BY model_name, cutoff, country ORDER BY monetary DESC, customer_id
        )::INT AS target_rank, customer_id, churn_probability, monetary
    FROM ({sql.SCORES})
    JOIN ({sql.order_features(sql.SCORES)}) USING (customer_id, cutoff)
    JOIN ({sql.PROFILES}) USING (customer_id)
    WHERE churn_probability >= 0.7::DOUBLE AND country IS NOT NULL
    QUALIFY target_rank <= 100
"""


def churn_by_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate among past buyers of each product type and margin group.

    Customers count in every category they bought from, and are considered retained if they order
    any product again.
    """
    history = shop.load_order_history(spark, data_dir)
    products = read_table(spark, data_dir, PRODUCTS)
    return segments.churn_by_product_group(history.orders, products, history.cutoff())


CHURN_BY_PRODUCT_GROUP_SQL = f"""
    SELECT dimension, category, count(DISTINCT customer_id) AS buyers,
        count(DISTINCT customer_id) FILTER (is_churned = 1) AS churned,
        churned / buyers AS churn_rate
    FROM ({sql.ORDERS})
    JOIN ({CHURN_LABELS_SQL}) USING (customer_id)
    JOIN (UNPIVOT shop_products ON product_type, margin_group INTO NAME dimension VALUE category)
        USING (product_id)
    WHERE order_date < cutoff GROUP BY dimension, category
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly registration cohort that orders in each subsequent month.

    Comparing cohorts at the same age shows whether retention is improving for newer customers.
    """
    orders = shop.load_valid_orders(spark, data_dir)
    return segments.cohort_retention(orders, shop.customers(spark, data_dir))


COHORT_RETENTION_SQL = f"""
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
        cohort_size, count(DISTINCT customer_id) AS active_customers,
        active_customers / cohort_size AS active_share
    FROM ({sql.ORDERS}) JOIN (
        SELECT customer_id, date_trunc('month', registration_date)::DATE AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM ({sql.PROFILES})
    ) USING (customer_id)
    WHERE order_date >= cohort_month GROUP BY cohort_month, months_since, cohort_size
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over trailing 30-, 60- and 90-day windows for each day.

    The estimates have a standard error below 1%. The accompanying order counts are exact.
    """
    return segments.active_customers(shop.load_valid_orders(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary scores and segment churn rate."""
    history = shop.load_clean_history(spark, data_dir)
    labelled_df = features.rfm_features(
        history.orders, history.cutoff(), CHURN_PERIOD_DAYS
    )
    return grading.rfm_segments(labelled_df)
