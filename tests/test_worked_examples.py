"""Queries on a shop small enough that every expected value was worked out by hand.

The latest order is on day 200, so the cutoff is day 110. Of the six scored customers, 1 and 3 order
again by day 200 and the others do not.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from ebbtide.operators.risk import spend_at_risk
from ebbtide.plans import (
    churn,
    drift,
    evaluation,
    features,
    modelling,
    quality,
    reporting,
)
from ebbtide.sources.schemas import CUSTOMERS, DELIVERED_ORDERS, PRODUCTS, SCORE_LOG
from tests.support import day, make_df, make_orders_df, write_table

# Customer, day, amount, product and the day of loading.
ORDERS = [
    (1, 0, 10.0, 1, 0),
    (1, 90, 20.0, 1, 110),
    (1, 200, 10.0, 1, 200),
    (2, 10, 30.0, 2, 10),
    (2, 10, 30.0, 1, 10),
    (2, 110, 5.0, 2, 110),
    (3, 20, 40.0, 2, 150),
    (3, 111, 10.0, None, 111),
    (4, 40, -5.0, 9, 109),
    (5, 19, 60.0, 2, 19),
]
PROFILES = [
    (1, day(0), "US", "gold", "email"),
    (2, day(5), "US", "gold", "email"),
    (3, day(15), "DE", "silver", None),
    (4, day(31), "US", "Gold", "email"),
    (5, day(35), "US", "silver", "radio"),
]
RUNS = {
    day(20): {1: 0.1, 2: 0.4, 3: 0.4, 7: 0.9},
    day(110): {1: 0.7, 2: 0.9, 3: 0.2, 4: 0.5, 5: 0.7, 6: 0.4},
}
LAST_RUN_FILTER = f"cutoff = TIMESTAMP_NTZ '{day(110)}'"

# For each query: a filter, the columns to look at, and their rows in ascending order.
EXPECTED = {
    evaluation.roc_curve: (
        LAST_RUN_FILTER,
        "point_no threshold fpr tpr",
        [
            (0, None, 0, 0),
            (1, 0.9, 0, 0.25),
            (2, 0.7, 0.5, 0.5),
            (3, 0.4, 0.5, 1),
            (4, 0.2, 1, 1),
        ],
    ),
    evaluation.classification_metrics: (
        LAST_RUN_FILTER,
        "n_samples churn_rate brier_score weighted_precision weighted_recall weighted_f1",
        [(6, 4 / 6, 1.24 / 6, 4 / 6, 4 / 6, 4 / 6)],
    ),
    evaluation.threshold_sweep: (
        f"{LAST_RUN_FILTER} AND threshold_pct IN (20, 40, 70, 95)",
        "threshold_pct tp fp fn tn weighted_precision weighted_recall weighted_f1",
        [
            (20, 4, 2, 0, 0, 4 / 9, 4 / 6, 8 / 15),
            (40, 4, 1, 0, 1, 13 / 15, 5 / 6, 22 / 27),
            (70, 2, 1, 2, 1, 5 / 9, 3 / 6, 18 / 35),
            (95, 0, 0, 4, 2, 1 / 9, 2 / 6, 1 / 6),
        ],
    ),
    evaluation.risk_decile_lift: (
        LAST_RUN_FILTER,
        "decile churned lift captured_share",
        [
            (1, 1, 1.5, 0.25),
            (2, 0, 0, 0.25),
            (4, 1, 1.5, 0.5),
            (6, 1, 1.5, 0.75),
            (7, 1, 1.5, 1),
            (9, 0, 0, 1),
        ],
    ),
    modelling.feature_signal: (
        "feature IN ('recency', 'frequency', 'max_order_value')",
        "feature roc_auc strength",
        [("frequency", 0.5, 0), ("max_order_value", 0.25, 0.5), ("recency", 0.75, 0.5)],
    ),
    reporting.category_ranking_metrics: (
        f"{LAST_RUN_FILTER} AND dimension = 'country'",
        "category roc_auc pr_auc",
        [("DE", None, None), ("US", 0.5, (1 + 2 / 3 + 3 / 4) / 3)],
    ),
    drift.feature_ks: (
        "feature IN ('recency', 'frequency', 'max_order_value')",
        "feature n_train n_test ks",
        [
            ("frequency", 4, 1, 0.5),
            ("max_order_value", 4, 1, 1),
            ("recency", 4, 1, 0.75),
        ],
    ),
    drift.feature_drift_over_time: (
        "feature = 'recency'",
        "snapshot n_current n_earlier ks",
        [(1, 5, 5, 0.6), (2, 5, 5, 0.8), (3, 5, 3, 0.8)],
    ),
    drift.score_drift: (
        "true",
        "n_scores n_previous mean_probability previous_mean ks",
        [(6, 4, 3.4 / 6, 0.45, 5 / 12)],
    ),
    drift.risk_migration: (
        "true",
        "from_bucket to_bucket customers",
        [
            ("high", "unscored", 1),
            ("low", "high", 1),
            ("medium", "high", 1),
            ("medium", "low", 1),
            ("unscored", "high", 1),
            ("unscored", "medium", 2),
        ],
    ),
    churn.gap_percentiles: (
        "true",
        "n_gaps p50 p75 p80 p85 p90 median_recency",
        [(5, 91, 100, 102, 104, 106, 90)],
    ),
    churn.activity_spells: (
        "customer_id <= 3",
        "customer_id spell_no last_order n_orders outcome",
        [
            (1, 1, day(90), 2, "returned"),
            (1, 2, day(200), 1, "active"),
            (2, 1, day(10), 2, "returned"),
            (2, 2, day(110), 1, "churned"),
            (3, 1, day(20), 1, "returned"),
            (3, 2, day(111), 1, "active"),
        ],
    ),
    churn.monthly_churn_rate: (
        "true",
        "cutoff eligible churned churn_rate",
        [
            (day(0), 1, 0, 0),
            (day(31), 4, 1, 0.25),
            (day(59), 5, 2, 0.4),
            (day(90), 5, 3, 0.6),
        ],
    ),
    churn.churn_period_sweep: (
        "true",
        "period_days eligible churned longer_gap_share",
        [
            (30, 5, 4, 0.8),
            (60, 5, 4, 0.8),
            (90, 5, 3, 0.6),
            (120, 5, 2, 0),
            (180, 4, 1, 0),
        ],
    ),
    features.late_order_impact: (
        "true",
        "customer_id frequency frequency_known recency recency_known",
        [(1, 2, 1, 20, 110), (3, 1, 0, 90, None)],
    ),
    quality.integrity_checks: (
        "rows_failed > 0",
        "check_name rows_checked rows_failed",
        [
            ("bad_base_price", 2, 1),
            ("bad_flag", 10, 10),
            ("bad_total_value", 10, 1),
            ("before_registration", 10, 1),
            ("missing_product", 10, 1),
            ("repeated_order_id", 10, 1),
            ("unknown_channel", 5, 2),
            ("unknown_product", 10, 1),
            ("unknown_segment", 5, 1),
        ],
    ),
    reporting.cohort_retention: (
        "true",
        "cohort_month months_since cohort_size active_share",
        [
            (date(2021, 1, 1), 0, 3, 1),
            (date(2021, 1, 1), 3, 3, 1),
            (date(2021, 1, 1), 6, 3, 1 / 3),
            (date(2021, 2, 1), 0, 2, 0.5),
        ],
    ),
    reporting.churn_by_product_group: (
        "true",
        "category buyers churned churn_rate",
        [("books", 2, 1, 0.5), ("low", 4, 2, 0.5), ("toys", 3, 2, 2 / 3)],
    ),
    reporting.spend_at_risk: (
        LAST_RUN_FILTER,
        "risk_bucket customers recent_spend expected_loss",
        [("high", 3, 20, 14), ("low", 1, 40, 8), ("medium", 2, -5, -2.5)],
    ),
    reporting.retention_targets: (
        "true",
        "country target_rank customer_id monetary",
        [("US", 1, 2, 60), ("US", 2, 5, 60), ("US", 3, 1, 30)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """The future rows of every query. Run one by one, they would leave most cores idle."""
    folder = tmp_path_factory.mktemp("small_shop")
    tables = [
        (
            DELIVERED_ORDERS,
            [
                "order_id",
                "customer_id",
                "order_date",
                "total_value",
                "product_id",
                "loaded_at",
            ],
            [
                (n, who, day(n), value, item, day(load))
                for who, n, value, item, load in ORDERS
            ],
        ),
        (CUSTOMERS, CUSTOMERS.columns, PROFILES),
        (
            PRODUCTS,
            PRODUCTS.columns,
            [(1, "books", 9.0, "low"), (2, "toys", 0.0, "low")],
        ),
        (
            SCORE_LOG,
            SCORE_LOG.columns,
            [(*s, "m", at) for at in RUNS for s in RUNS[at].items()],
        ),
    ]
    for table, names, rows in tables:
        write_table(folder, table, [dict(zip(names, row)) for row in rows])

    def run(query, condition, columns, _):
        return sorted(
            query(spark, str(folder))
            .filter(condition)
            .select(*columns.split())
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(run, query, *case) for query, case in EXPECTED.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_a_query_gives_the_values_worked_out_by_hand(results, query):
    def tolerant(value):
        return (
            pytest.approx(value, abs=1e-12) if isinstance(value, int | float) else value
        )

    expected = [tuple(map(tolerant, row)) for row in EXPECTED[query][-1]]
    assert [tuple(row) for row in results[query].result()] == expected


def test_holidays_and_seasons_begin_and_end_with_their_days(spark, tmp_path):
    expected = [
        (datetime(2020, 2, 12, 23, 59), 0.9, False, 1.0, False),
        (datetime(2020, 2, 14, 23, 59), 0.9, False, 1.5, True),
        (datetime(2021, 4, 1), 1.1, False, 1.0, False),
        (datetime(2021, 10, 1), 1.2, True, 1.0, False),
        (datetime(2022, 11, 24), 1.4, True, 1.5, True),
        (datetime(2022, 12, 19), 1.5, True, 1.0, False),
    ]
    moments = [None, *[row[0] for row in expected]]
    write_table(
        tmp_path, DELIVERED_ORDERS, [{"order_date": moment} for moment in moments]
    )
    enriched = quality.calendar_enrichment(spark, str(tmp_path))
    assert sorted(enriched.drop("order_id").collect()) == expected


def test_spend_at_risk_rounds_nothing(spark):
    orders = make_orders_df(spark, [(1, day(0), 1.0000004)] * 1000)
    scores = make_df(spark, SCORE_LOG.schema, [(1, 0.5, "m", day(1))])
    assert spend_at_risk(scores, orders, []).first() == (
        "medium",
        1,
        1000.0004,
        500.0002,
    )
