"""Customer features as of the training cutoff, monthly cutoffs and request timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import CHURN_PERIOD_DAYS, TRAILING_WINDOWS
from ebbtide.jobs.backfill import backfill_features
from ebbtide.operators import cleaning, features
from ebbtide.operators.as_known import KnownOrders, known_orders
from ebbtide.operators.features import DEFAULT_FEATURES, FeatureSpec
from ebbtide.plans import shop
from ebbtide.plans import shop_sql as sql
from ebbtide.sources.schemas import DELIVERED_ORDERS, FEATURE_REQUESTS, ORDERS
from ebbtide.sources.tables import conform_to_schema, read_table
from ebbtide.storage import join_path, scratch_folder

# Maps the columns required for labels and features to their names in a TPC-H style orders table.
TPCH_ORDER_COLUMNS = {
    "order_id": "o_orderkey",
    "customer_id": "o_custkey",
    "order_date": "o_orderdate",
    "total_value": "o_totalprice",
}

_ORDER_FEATURES = sql.order_features(sql.CURRENT_CUSTOMERS)


def rfm_features(
    spark: SparkSession, data_dir: str, *, cutoff: datetime | None = None
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) features before the cutoff.

    Orders with a null amount count towards frequency but not towards the average order value.
    """
    history = shop.load_clean_history(spark, data_dir)
    return features.rfm_features(history.orders, cutoff or history.cutoff())


RFM_FEATURES_SQL = f"""
    SELECT customer_id, recency, frequency, monetary, avg_order_value, max_order_value
    FROM ({_ORDER_FEATURES})
"""


def time_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime | None = None,
    windows: Sequence[int] = TRAILING_WINDOWS,
) -> DataFrame:
    """Compute each customer's order intervals and trailing 30/60/90-day activity at the cutoff.

    Inactivity is a stronger signal for a weekly customer than for one who orders twice a year.
    """
    history = shop.load_clean_history(spark, data_dir)
    cutoff = cutoff or history.cutoff()
    return features.time_features(history.orders, cutoff, windows, history.hot_accounts)


TIME_FEATURES_SQL = f"""
    SELECT customer_id, COLUMNS('inter_order|_last_'), ratio_recent_historical
    FROM ({_ORDER_FEATURES})
"""


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's orders and spend by month for the six months up to the cutoff.

    Months without orders are zero-filled, and the last month is usually partial. The trend
    features are fitted to this series.
    """
    history = shop.load_clean_history(spark, data_dir)
    return features.monthly_activity(history.orders, history.cutoff())


MONTHLY_ACTIVITY_SQL = f"""
    SELECT m.customer_id, month_index, month_start, count(order_date) AS monthly_orders,
        coalesce(sum(amount), 0) AS monthly_spend
    FROM (
        SELECT c.*, n::INT AS month_index,
            (date_trunc('month', cutoff - INTERVAL 1 DAY) - (5 - n) * INTERVAL 1 MONTH)::DATE
                AS month_start
        FROM ({sql.CURRENT_CUSTOMERS}) c, range(6) t(n)
    ) m
    LEFT JOIN ({sql.CLEAN_ORDERS}) o ON o.customer_id = m.customer_id AND order_date < cutoff
        AND date_trunc('month', order_date) = month_start
    GROUP BY ALL
"""


def trend_features(
    spark: SparkSession, data_dir: str, *, cutoff: datetime | None = None
) -> DataFrame:
    """Compute six-month order and spend slopes, and compare recent with earlier activity.

    These features identify customers who still order but whose activity is declining.
    """
    history = shop.load_clean_history(spark, data_dir)
    return features.trend_features(history.orders, cutoff or history.cutoff())


TREND_FEATURES_SQL = f"""
    SELECT customer_id, order_frequency_slope, spend_slope, rolling_avg_orders_3m,
        spend_change_ratio
    FROM ({_ORDER_FEATURES})
"""


def customer_attributes(
    spark: SparkSession, data_dir: str, *, spec: FeatureSpec = DEFAULT_FEATURES
) -> DataFrame:
    """Compute tenure at the cutoff and category codes for every registered customer.

    Codes are indices into the fixed vocabularies of ``spec``, so they are consistent between
    training and scoring regardless of which values occur. Unknown values are encoded as -1.
    """
    cutoff = shop.load_order_history(spark, data_dir).cutoff()
    return features.customer_attributes(shop.customers(spark, data_dir), cutoff, spec)


CUSTOMER_ATTRIBUTES_SQL = f"""
    SELECT customer_id, if(tenure < 0, 0, tenure) AS tenure_days, {sql.CATEGORY_CODES}
    FROM (
        SELECT *, {sql.whole_days_between("registration_date", sql.CUTOFF)} AS tenure FROM ({sql.PROFILES})
    )
"""


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime | None = None,
    spec: FeatureSpec = DEFAULT_FEATURES,
) -> DataFrame:
    """Build all 22 features for every customer with order history before the cutoff.

    This is the model input. It contains no nulls and uses no data from the cutoff onwards.
    """
    history, customers = shop.load_feature_inputs(spark, data_dir)
    cutoff = cutoff or history.cutoff()
    return features.feature_matrix(
        history.orders, customers, cutoff, spec, history.hot_accounts
    )


FEATURE_MATRIX_SQL = (
    f"SELECT * EXCLUDE (cutoff) FROM ({sql.with_features(sql.CURRENT_CUSTOMERS)})"
)


def prepared_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean tables bucketed by customer, and build the feature matrix without a shuffle.

    The result matches ``feature_matrix``. Later jobs that read these tables also avoid the shuffle.
    """
    history, customers, _ = shop.build_prepared_tables(spark, data_dir)
    features_df = features.history_snapshots(history, customers, [history.cutoff()])
    return features_df.select("customer_id", *DEFAULT_FEATURES.names)


def cohort_features(
    spark: SparkSession, data_dir: str, *, segment: str = "platinum"
) -> DataFrame:
    """Build one segment's feature matrix, filtering out nearly all other orders before the shuffle.

    The cutoff and outlier cap come from the full dataset, so the features are compatible with a
    model trained on all customers.
    """
    history, customers = shop.load_feature_inputs(spark, data_dir)
    cohort_df = customers.filter(F.col("segment") == segment)
    features_df = features.history_snapshots(
        history, cohort_df, [history.cutoff()], cohort=cohort_df
    )
    return features_df.select("customer_id", *DEFAULT_FEATURES.names)


COHORT_FEATURES_SQL = f"""
    FROM ({FEATURE_MATRIX_SQL})
    WHERE customer_id IN (SELECT customer_id FROM ({sql.PROFILES}) WHERE segment = 'platinum')
"""


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature matrix for the last twelve month starts, and return the stored rows.

    Later experiments can then read historical features without rescanning the orders.
    """
    return backfill_features(
        shop.load_feature_inputs(spark, data_dir), scratch_folder(spark, "backfill")
    )


_LAST_MONTH_STARTS = f"""
    SELECT date_trunc('month', {sql.LATEST_ORDER_DATE}) - n * INTERVAL 1 MONTH AS cutoff FROM range(12) t(n)
"""
FEATURE_BACKFILL_SQL = sql.with_features(sql.customers_as_of(_LAST_MONTH_STARTS))


def known_value_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact point-in-time outlier cap at each of the last twelve month starts.

    A large month-over-month change in the cap shifts every spend feature.
    """
    return _load_orders_as_of_month_starts(spark, data_dir).cap_report()


_POINT_IN_TIME_ORDERS = f"""
    SELECT *, if(total_value > cap, cap, total_value) AS amount
    FROM (
        SELECT *, 2 * quantile_cont(total_value, 0.99) OVER (PARTITION BY known_at) AS cap
        FROM ({sql.ORDERS}) JOIN (SELECT cutoff AS known_at FROM ({_LAST_MONTH_STARTS}))
            ON order_date < known_at AND loaded_at < known_at
    )
"""
KNOWN_VALUE_CAPS_SQL = f"""
    SELECT known_at AS cutoff, cap, count(*) AS n_values,
        count(*) FILTER (total_value > cap) AS n_capped
    FROM ({_POINT_IN_TIME_ORDERS}) WHERE total_value IS NOT NULL GROUP BY ALL
"""


def known_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 22 features at the last twelve month starts, using only orders loaded before each.

    Unlike a backfill, this is point-in-time correct: it matches what a job would have seen then.
    """
    features_df = _load_orders_as_of_month_starts(spark, data_dir).features(
        shop.customers(spark, data_dir)
    )
    return features_df.drop("registration_date")


POINT_IN_TIME_FEATURES_SQL = sql.with_features(
    sql.customers_as_of(_LAST_MONTH_STARTS),
    _POINT_IN_TIME_ORDERS,
    "o.known_at = m.cutoff",
)


def _load_orders_as_of_month_starts(spark: SparkSession, data_dir: str) -> KnownOrders:
    orders = read_table(spark, data_dir, DELIVERED_ORDERS)
    return known_orders(orders, shop.get_month_starts(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer features as of each request's reference timestamp.

    Use this to look up a customer's features at the time of an event, such as a support call.
    Requests for customers with no prior orders are omitted.
    """
    history, customers = shop.load_feature_inputs(spark, data_dir)
    requests = read_table(spark, data_dir, FEATURE_REQUESTS)
    return features.request_features(
        requests, history.orders, customers, hot=history.hot_accounts
    )


_REQUESTS = "SELECT DISTINCT * RENAME (reference_date AS cutoff) FROM feature_requests"
REQUEST_FEATURES_SQL = f"""
    SELECT * RENAME (cutoff AS reference_date) FROM ({sql.with_features(_REQUESTS)})
"""


def late_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose features depend on late-arriving orders not yet loaded at the cutoff.

    Training sees these orders but live scoring would not, and this leakage inflates model metrics.
    """
    history = cleaning.uncapped_history(read_table(spark, data_dir, DELIVERED_ORDERS))
    return features.late_order_impact(history.orders, history.cutoff())


LATE_ORDER_IMPACT_SQL = f"""
    SELECT customer_id, count(*) AS frequency,
        count(*) FILTER (loaded_at < cutoff) AS frequency_known,
        {sql.whole_days_between("max(order_date)", "cutoff")} AS recency,
        {sql.whole_days_between("max(order_date) FILTER (loaded_at < cutoff)", "cutoff")} AS recency_known
    FROM ({sql.ORDERS}), (SELECT {sql.CUTOFF} AS cutoff)
    WHERE order_date < cutoff
    GROUP BY customer_id, cutoff HAVING max(loaded_at) >= cutoff
"""


def mapped_orders_churn_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn labels and RFM features for a TPC-H style ``orders`` table.

    Any orders table can be analysed this way by mapping four of its columns.
    """
    tpch_orders = spark.read.parquet(join_path(data_dir, "orders.parquet"))
    history = cleaning.clean_history(
        conform_to_schema(tpch_orders, ORDERS, TPCH_ORDER_COLUMNS)
    )
    return features.rfm_features(
        history.orders, history.cutoff(), label_days=CHURN_PERIOD_DAYS
    )


_MAPPED_ORDERS = sql.cap_order_values("""
    SELECT o_custkey AS customer_id, o_orderdate AS order_date,
        if(isnan(o_totalprice), NULL, o_totalprice) AS total_value
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
""")
_MAPPED_CUSTOMERS = sql.customers_as_of(
    f"SELECT max(order_date) - INTERVAL 90 DAY AS cutoff FROM ({_MAPPED_ORDERS})",
    _MAPPED_ORDERS,
)
MAPPED_ORDERS_CHURN_RFM_SQL = f"""
    SELECT customer_id, is_churned, recency, frequency, monetary, avg_order_value, max_order_value
    FROM ({sql.labelled(sql.order_features(_MAPPED_CUSTOMERS, _MAPPED_ORDERS), _MAPPED_ORDERS)})
"""
