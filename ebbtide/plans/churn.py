"""Churn labels and rates, and the order gap analysis used to choose the churn period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import activity, datasets, gaps, labels
from ebbtide.plans import shop
from ebbtide.plans import shop_sql as sql

_ORDER_SPANS = f"""
    SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order
    FROM ({sql.ORDERS}) GROUP BY customer_id
"""


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label eligible customers as churned if they have no orders in the last 90 days of data.

    This is the model's target variable. Only customers with an order at or before the cutoff are
    eligible, since newer customers have not been observed for a full churn period.
    """
    return labels.churn_labels(shop.load_order_history(spark, data_dir))


CHURN_LABELS_SQL = sql.labelled(f"""
    SELECT customer_id, {sql.CUTOFF} AS cutoff, {sql.LATEST_ORDER_DATE} AS t_max
    FROM ({_ORDER_SPANS}) WHERE first_order <= {sql.CUTOFF}
""")


def window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn labels at the five earlier snapshots, using the 90 days after each.

    A customer who returns only after the label window still counts as churned for that snapshot.
    """
    history = shop.load_order_history(spark, data_dir)
    prior_cutoffs = {
        n: cutoff for n, cutoff in datasets.snapshot_cutoffs(history).items() if n > 0
    }
    labelled = labels.window_labels(history.orders, list(prior_cutoffs.values()))
    return labelled.select(datasets.cutoff_number(prior_cutoffs).alias("snapshot"), "*")


WINDOW_LABELS_SQL = sql.labelled(f"""
    SELECT snapshot, customer_id, cutoff
    FROM ({_ORDER_SPANS}), (
        SELECT n::INT AS snapshot, {sql.CUTOFF} - n * INTERVAL 30 DAY AS cutoff
        FROM range(1, 6) t(n)
    )
    WHERE first_order <= cutoff
""")


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day churn rate at the start of each month in the order history.

    This shows churn trends and seasonality. A churned customer counts as churned every month
    until they return.
    """
    return labels.monthly_churn_rate(shop.load_order_history(spark, data_dir))


_ELIGIBLE_BY_MONTH = f"""
    SELECT customer_id, cutoff FROM (
        SELECT *, unnest(
            generate_series(date_trunc('month', first_order), {sql.CUTOFF}, INTERVAL 1 MONTH)
        ) AS cutoff
        FROM ({_ORDER_SPANS})
    )
    WHERE first_order <= cutoff
"""
MONTHLY_CHURN_RATE_SQL = f"""
    SELECT cutoff, count(*) AS eligible, sum(is_churned)::BIGINT AS churned,
        avg(is_churned) AS churn_rate
    FROM ({sql.labelled(_ELIGIBLE_BY_MONTH)}) GROUP BY cutoff
"""


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders and compute the whole days since the previous order.

    These gaps are used to choose the churn period.
    """
    return gaps.order_gaps(shop.load_valid_orders(spark, data_dir))


ORDER_GAPS_SQL = f"""
    SELECT customer_id, row_number() OVER so_far AS order_no, order_id, order_date,
        {sql.whole_days_between("lag(order_date) OVER so_far", "order_date")} AS gap_days
    FROM ({sql.ORDERS})
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


def prepared_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned orders clustered by customer, then compute order gaps without a shuffle."""
    history = shop.build_prepared_tables(spark, data_dir).history
    return history.per_customer(
        lambda part: gaps.order_gaps(part.orders, part.hot_accounts)
    )


def churn_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate and share of longer gaps for candidate periods of 30 to 180 days.

    A shorter period detects churn sooner, but mislabels more temporarily inactive customers.
    """
    return labels.churn_period_sweep(shop.load_order_history(spark, data_dir))


CHURN_PERIOD_SWEEP_SQL = f"""
    SELECT period_days, cutoff, count(*) FILTER (first_order <= cutoff) AS eligible,
        count(*) FILTER (last_order <= cutoff) AS churned,
        churned / nullif(eligible, 0) AS churn_rate, longer_gap_share
    FROM ({_ORDER_SPANS}), (
        SELECT period_days, {sql.LATEST_ORDER_DATE} - period_days * INTERVAL 1 DAY AS cutoff,
            avg((gap_days > period_days)::INT) AS longer_gap_share
        FROM unnest([30, 60, 90, 120, 180]) t(period_days), ({ORDER_GAPS_SQL})
        GROUP BY period_days
    )
    GROUP BY period_days, cutoff, longer_gap_share
"""


def gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the days between orders, and the median recency.

    The churn period should be longer than most gaps between repeat orders.
    """
    return gaps.gap_percentiles(shop.load_order_history(spark, data_dir))


GAP_PERCENTILES_SQL = f"""
    SELECT count(gap_days) AS n_gaps, quantile_cont(gap_days, 0.5) AS p50,
        quantile_cont(gap_days, 0.75) AS p75, quantile_cont(gap_days, 0.8) AS p80,
        quantile_cont(gap_days, 0.85) AS p85, quantile_cont(gap_days, 0.9) AS p90,
        (
            SELECT quantile_cont(recency, 0.5) FROM (
                SELECT {sql.whole_days_between("max(order_date)", sql.CUTOFF)} AS recency
                FROM ({sql.ORDERS}) WHERE order_date < {sql.CUTOFF} GROUP BY customer_id
            )
        ) AS median_recency
    FROM ({ORDER_GAPS_SQL})
"""


def approx_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap percentiles overall and per segment, to check that one churn period fits all.

    Percentiles come from a histogram of gap lengths, which is as compact as a sketch but exact.
    """
    orders = shop.load_valid_orders(spark, data_dir)
    customers = shop.customers(spark, data_dir)
    return gaps.gap_percentiles_by_segment(orders, customers)


SEGMENT_GAP_PERCENTILES_SQL = f"""
    SELECT segment_group, unnest([50, 75, 80, 85, 90]) AS pct, count(*) AS n_gaps,
        unnest(quantile_cont(gap, [0.5, 0.75, 0.8, 0.85, 0.9])) AS gap_days
    FROM (
        SELECT gap_days AS gap, unnest(
            ['all', if(segment IN ('bronze', 'silver', 'gold', 'platinum'), segment, 'other')]
        ) AS segment_group
        FROM ({ORDER_GAPS_SQL}) LEFT JOIN ({sql.PROFILES}) USING (customer_id)
        WHERE gap_days IS NOT NULL
    )
    GROUP BY segment_group
"""


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative repurchase probability by days of inactivity (Kaplan-Meier).

    Unlike the gap percentiles, this includes customers who have not returned, as censored
    observations. Once the curve flattens, a longer churn period adds little.
    """
    return gaps.repurchase_curve(shop.load_order_history(spark, data_dir))


REPURCHASE_CURVE_SQL = f"""
    SELECT *, 1 - product(1 - ended / reached) OVER (ORDER BY silent_days) AS repurchase_chance
    FROM (
        SELECT silent_days, sum(count(*)) OVER (ORDER BY silent_days DESC)::BIGINT AS reached,
            count(next_order) AS ended, count(*) - count(next_order) AS ongoing
        FROM (
            SELECT lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                    AS next_order,
                {sql.whole_days_between("order_date", "coalesce(next_order, latest)")} AS silent_days
            FROM ({sql.ORDERS}), (SELECT {sql.LATEST_ORDER_DATE} AS latest)
        )
        GROUP BY silent_days
    )
"""


def activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders into activity spells, split at gaps of over 90 days.

    Each spell's outcome reveals churn and reactivation, which a single churn label cannot show.
    """
    return activity.activity_spells(shop.load_order_history(spark, data_dir))


ACTIVITY_SPELLS_SQL = f"""
    SELECT customer_id, spell_no, min(order_date) AS first_order, max(order_date) AS last_order,
        count(*) AS n_orders,
        CASE WHEN spell_no < max(spell_no) OVER (PARTITION BY customer_id) THEN 'returned'
             WHEN max(order_date) <= {sql.CUTOFF} THEN 'churned' ELSE 'active' END AS outcome
    FROM (
        SELECT *,
            (1 + count(*) FILTER (breaks) OVER (PARTITION BY customer_id ORDER BY order_date))::INT
                AS spell_no
        FROM (
            SELECT customer_id, order_date, order_date - INTERVAL 90 DAY
                > lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS breaks
            FROM ({sql.ORDERS})
        )
    )
    GROUP BY customer_id, spell_no
"""
