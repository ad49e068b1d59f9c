"""Feature and score drift between splits, over time and across scoring runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import SNAPSHOT_COUNT
from ebbtide.models import adversarial
from ebbtide.operators import datasets, drift, runs
from ebbtide.operators.features import DEFAULT_FEATURES, feature_snapshots
from ebbtide.operators.splits import ordered_holdout
from ebbtide.plans import shop
from ebbtide.plans import shop_sql as sql
from ebbtide.plans.datasets import LABELLED_DATASET_SQL
from ebbtide.session import run_concurrently

_FEATURES = DEFAULT_FEATURES.names
_UNPIVOT_FEATURES_CLAUSE = f"ON {', '.join(_FEATURES)} INTO NAME feature VALUE value"


def feature_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their train/test Kolmogorov-Smirnov (KS) statistic, largest first.

    Test metrics are representative of the training population only if these statistics are small.
    """
    return drift.feature_shift(
        datasets.labelled_dataset(*shop.load_feature_inputs(spark, data_dir)), _FEATURES
    )


_SPLIT_VALUES = f"""
    SELECT *, split_name = 'train' AS is_base FROM (UNPIVOT ({LABELLED_DATASET_SQL}) {_UNPIVOT_FEATURES_CLAUSE})
"""
FEATURE_KS_SQL = f"""
    SELECT feature, n_base AS n_train, n_other AS n_test, ks,
        row_number() OVER (ORDER BY ks DESC, list_position({_FEATURES}, feature))::INT AS shift_rank
    FROM ({sql.ks_statistic(_SPLIT_VALUES, "feature")})
"""


def feature_drift_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact KS statistic against each of the five earlier snapshots.

    Large feature drift is an early sign that a model needs retraining.
    """
    return drift.feature_drift(
        _build_feature_snapshots(spark, data_dir), _FEATURES, SNAPSHOT_COUNT
    )


_SNAPSHOT_VALUES = f"""
    SELECT n::INT AS snapshot, feature, value, v.snapshot = 0 AS is_base
    FROM (UNPIVOT ({sql.with_features(sql.SNAPSHOT_CUSTOMERS)}) {_UNPIVOT_FEATURES_CLAUSE}) v, range(1, 6) t(n)
    WHERE v.snapshot IN (0, n)
"""
FEATURE_DRIFT_SQL = f"""
    SELECT snapshot, feature, n_base AS n_current, n_other AS n_earlier, ks
    FROM ({sql.ks_statistic(_SNAPSHOT_VALUES, "snapshot, feature")})
"""


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate feature drift to within 0.01, using sketches instead of a full sort.

    The shuffle size is independent of the number of distinct values.
    """
    return drift.feature_drift(
        _build_feature_snapshots(spark, data_dir), _FEATURES, SNAPSHOT_COUNT, error=0.01
    )


def adversarial_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run adversarial validation with a random forest on the actual split and a date-based split.

    An AUC near 0.5 means train and test have similar joint feature distributions. The split by
    registration date serves as an example of a biased split.
    """
    dataset_df = ordered_holdout(
        datasets.labelled_dataset(*shop.load_feature_inputs(spark, data_dir))
    )
    splits = {
        "interleaved": F.col("split_name") == "test",
        "ordered": F.col("held_out"),
    }
    tasks = [
        partial(adversarial.adversarial_auc, dataset_df, is_test, _FEATURES)
        for is_test in splits.values()
    ]
    results = run_concurrently(spark, tasks)
    interleaved_df, ordered_df = (
        result.select(F.lit(kind).alias("split_kind"), "*")
        for kind, result in zip(splits, results)
    )
    return interleaved_df.unionByName(ordered_df)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each model's predicted probabilities between consecutive runs.

    This requires no labels, so it can flag problems 90 days before the quality metrics do.
    """
    return runs.score_drift(shop.scores(spark, data_dir))


_PAIRED_SCORES = f"""
    SELECT pair.*, customer_id, churn_probability, s.cutoff = pair.cutoff AS is_base
    FROM (
        SELECT *, lag(cutoff) OVER (PARTITION BY model_name ORDER BY cutoff) AS previous_cutoff
        FROM (SELECT DISTINCT model_name, cutoff FROM ({sql.SCORES}))
    ) pair
    JOIN ({sql.SCORES}) s ON s.model_name = pair.model_name
    WHERE previous_cutoff IS NOT NULL AND s.cutoff IN (pair.cutoff, previous_cutoff)
"""
SCORE_DRIFT_SQL = f"""
    WITH paired AS (SELECT *, churn_probability AS value FROM ({_PAIRED_SCORES}))
    SELECT model_name, cutoff, previous_cutoff, n_base AS n_scores, n_other AS n_previous,
        avg(value) FILTER (is_base) AS mean_probability,
        avg(value) FILTER (NOT is_base) AS previous_mean, ks
    FROM paired JOIN ({sql.ks_statistic("FROM paired", "model_name, cutoff")})
        USING (model_name, cutoff)
    GROUP BY ALL
"""


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between risk buckets across consecutive runs.

    A customer missing from one of the two runs is assigned to ``unscored`` for that run.
    """
    return runs.risk_migration(shop.scores(spark, data_dir))


RISK_MIGRATION_SQL = f"""
    SELECT model_name, cutoff, from_bucket, to_bucket, previous_cutoff, count(*) AS customers
    FROM (
        SELECT model_name, cutoff, previous_cutoff, customer_id,
            coalesce(max({sql.RISK_BUCKET}) FILTER (NOT is_base), 'unscored') AS from_bucket,
            coalesce(max({sql.RISK_BUCKET}) FILTER (is_base), 'unscored') AS to_bucket
        FROM ({_PAIRED_SCORES}) GROUP BY ALL
    )
    GROUP BY ALL
"""


def _build_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    history, customers = shop.load_feature_inputs(spark, data_dir)
    cutoffs = datasets.snapshot_cutoffs(history)
    cutoff_times = list(cutoffs.values())
    snapshots_df = feature_snapshots(
        history.orders, customers, cutoff_times, hot=history.hot_accounts
    )
    return snapshots_df.withColumn("snapshot", datasets.cutoff_number(cutoffs))
