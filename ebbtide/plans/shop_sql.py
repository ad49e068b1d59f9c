"""Shared fragments for the SQL equivalents of the DataFrame queries."""

from __future__ import annotations


def cap_order_values(orders_sql: str) -> str:
    """Build SQL that adds ``amount``, the order value capped at twice its 99th percentile."""
    return f"""
        WITH usable AS ({orders_sql})
        SELECT usable.*, CASE WHEN total_value > cap THEN cap ELSE total_value END AS amount
        FROM usable, (SELECT 2 * quantile_cont(total_value, 0.99) AS cap FROM usable)
    """


ORDERS = """
    SELECT * REPLACE (
        if(isnan(price), NULL, price) AS price,
        if(isnan(total_value), NULL, total_value) AS total_value
    )
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""
CLEAN_ORDERS = cap_order_values(ORDERS)
LATEST_ORDER_DATE = (
    "(SELECT max(order_date) FROM shop_orders WHERE customer_id IS NOT NULL)"
)
CUTOFF = f"({LATEST_ORDER_DATE} - INTERVAL 90 DAY)"
PROFILES = "SELECT * FROM shop_customers WHERE registration_date IS NOT NULL"
SCORES = """
    SELECT DISTINCT model_name, cutoff, customer_id, churn_probability
    FROM score_log WHERE churn_probability BETWEEN 0 AND 1 AND NOT isnan(churn_probability)
"""
RISK_BUCKET = """
    CASE WHEN churn_probability >= 0.7::DOUBLE THEN 'high'
         WHEN churn_probability >= 0.4::DOUBLE THEN 'medium' ELSE 'low' END
"""
CATEGORIES = f"""
    UNPIVOT (SELECT customer_id, segment, marketing_channel AS channel, country FROM ({PROFILES}))
    ON segment, channel, country INTO NAME dimension VALUE category
"""
CATEGORY_CODES = """
    coalesce(list_position(['bronze', 'silver', 'gold', 'platinum'], segment), 0)::BIGINT - 1
        AS segment_encoded,
    coalesce(list_position(['organic', 'social', 'email', 'paid_search'], marketing_channel), 0)
        ::BIGINT - 1 AS channel_encoded,
    coalesce(list_position(['AU', 'CA', 'DE', 'ES', 'FR', 'NL', 'UK', 'US'], country), 0)
        ::BIGINT - 1 AS country_encoded
"""


def whole_days_between(start: str, end: str) -> str:
    """Build SQL that counts the complete 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def round_ratio_half_even(numerator: str, denominator: str | int, scale: int) -> str:
    """Build SQL that rounds the ratio of two integers half to even, using integer arithmetic."""
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    dividend = f"(2 * abs({numerator})::HUGEINT * {10**scale} + {divisor})"
    quotient = f"({dividend} // (2 * {divisor}) - ({dividend} % (4 * {divisor}) = 2 * {divisor})::INT)"
    return f"(sign({numerator}) * {quotient})::DOUBLE / {10**scale}"


def customers_as_of(cutoffs_sql: str, orders_sql: str = ORDERS) -> str:
    """Build SQL that joins each cutoff row to every customer who ordered strictly before it."""
    return f"""
        SELECT c.*, customer_id
        FROM ({cutoffs_sql}) c,
            (SELECT customer_id, min(order_date) AS since FROM ({orders_sql}) GROUP BY customer_id)
        WHERE since < c.cutoff
    """


def labelled(spine_sql: str, orders_sql: str = ORDERS) -> str:
    """Build SQL that labels each ``(customer_id, cutoff)`` row with churn in the next 90 days."""
    return f"""
        SELECT r.*, (NOT EXISTS (
            SELECT 1 FROM ({orders_sql}) o
            WHERE o.customer_id = r.customer_id
              AND o.order_date > r.cutoff AND o.order_date <= r.cutoff + INTERVAL 90 DAY
        ))::INT AS is_churned
        FROM ({spine_sql}) r
    """


def order_features(
    spine_sql: str, orders_sql: str = CLEAN_ORDERS, order_filter: str = "true"
) -> str:
    """Build SQL for the 18 order features of each ``(customer_id, cutoff)`` with prior orders.

    ``order_filter`` is an additional predicate on the order ``o`` and the spine row ``m``.
    """
    trailing_features = "".join(f"""
        count(*) FILTER (order_date >= cutoff - INTERVAL {days} DAY) AS orders_last_{days}d,
        {round_ratio_half_even(f"sum(if(order_date >= cutoff - INTERVAL {days} DAY, units, 0))", 10**8, 2)}
            AS spend_last_{days}d,""" for days in (30, 60, 90))
    recent_count = "count(*) FILTER (k BETWEEN 3 AND 5)"
    prior_count = "count(*) FILTER (k BETWEEN 0 AND 2)"
    return f"""
        SELECT customer_id, cutoff,
            {whole_days_between("max(order_date)", "cutoff")} AS recency,
            count(*) AS frequency,
            {round_ratio_half_even("sum(units)", 10**8, 2)} AS monetary,
            {round_ratio_half_even("sum(units)", f"count(amount) * {10**8}", 2)} AS avg_order_value,
            max(amount) AS max_order_value,
            coalesce({round_ratio_half_even("sum(gap)", "count(gap)", 2)}, 0) AS avg_inter_order_days,
            coalesce(round_even(round(100 * stddev_samp(gap), 9), 0) / 100, 0)
                AS std_inter_order_days,
            {trailing_features}
            {round_ratio_half_even("orders_last_30d", "orders_last_90d + 1", 4)} AS ratio_recent_historical,
            {round_ratio_half_even("sum(weight)", 35, 6)} AS order_frequency_slope,
            {round_ratio_half_even("sum(weight * units)", 35 * 10**8, 6)} AS spend_slope,
            {round_ratio_half_even(recent_count, 3, 4)} AS rolling_avg_orders_3m,
            {round_ratio_half_even(recent_count, f"{prior_count} + 3", 4)} AS spend_change_ratio
        FROM (
            SELECT m.customer_id, m.cutoff, order_date, amount,
                coalesce(round(amount * {10**8}), 0)::HUGEINT AS units,
                {whole_days_between("lag(order_date) OVER earlier", "order_date")} AS gap,
                5 - date_diff('month', order_date, m.cutoff - INTERVAL 1 DAY) AS k,
                if(k BETWEEN 0 AND 5, 2 * k - 5, 0) AS weight
            FROM (SELECT DISTINCT customer_id, cutoff FROM ({spine_sql})) m
            JOIN ({orders_sql}) o ON o.customer_id = m.customer_id AND order_date < m.cutoff
            WHERE {order_filter}
            WINDOW earlier AS (PARTITION BY m.customer_id, m.cutoff ORDER BY order_date)
        )
        GROUP BY customer_id, cutoff
    """


def with_features(
    spine_sql: str, orders_sql: str = CLEAN_ORDERS, order_filter: str = "true"
) -> str:
    """Build SQL that adds all 22 features to ``spine_sql``, dropping rows with no prior orders."""
    return f"""
        WITH moments AS ({spine_sql})
        SELECT moments.*,
            f.* EXCLUDE (customer_id, cutoff) REPLACE (
                coalesce(avg_order_value, 0) AS avg_order_value,
                coalesce(max_order_value, 0) AS max_order_value
            ),
            greatest({whole_days_between("p.registered", "cutoff")}, 0) AS tenure_days,
            coalesce(segment_encoded, 0) AS segment_encoded,
            coalesce(channel_encoded, 0) AS channel_encoded,
            coalesce(country_encoded, 0) AS country_encoded
        FROM moments
        JOIN ({order_features("FROM moments", orders_sql, order_filter)}) f USING (customer_id, cutoff)
        LEFT JOIN (SELECT customer_id, registration_date AS registered, {CATEGORY_CODES} FROM ({PROFILES})) p
            USING (customer_id)
    """


def ks_statistic(observations_sql: str, group_by: str) -> str:
    """Build SQL for the sample sizes and exact two-sample Kolmogorov-Smirnov statistic per group.

    It compares the distribution of ``value`` between rows where ``is_base`` is true and false.
    """
    return f"""
        SELECT {group_by}, n_base, n_other,
            max(abs(base_so_far * n_other - other_so_far * n_base)) / (n_base * n_other) AS ks
        FROM (
            SELECT {group_by},
                count(*) FILTER (is_base) OVER whole AS n_base,
                count(*) FILTER (NOT is_base) OVER whole AS n_other,
                count(*) FILTER (is_base) OVER so_far AS base_so_far,
                count(*) FILTER (NOT is_base) OVER so_far AS other_so_far
            FROM ({observations_sql})
            WINDOW whole AS (PARTITION BY {group_by}), so_far AS (PARTITION BY {group_by} ORDER BY value)
        )
        WHERE n_base > 0 AND n_other > 0
        GROUP BY {group_by}, n_base, n_other
    """


CURRENT_CUSTOMERS = customers_as_of(f"SELECT {CUTOFF} AS cutoff")
SNAPSHOT_CUSTOMERS = customers_as_of(
    f"SELECT n::INT AS snapshot, {CUTOFF} - n * INTERVAL 30 DAY AS cutoff FROM range(6) t(n)"
)
OUTCOMES = labelled(f"FROM ({SCORES}) WHERE cutoff <= {CUTOFF}")
