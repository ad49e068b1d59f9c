"""Churn risk reports that require scores but no observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import CHURN_PERIOD_DAYS, HIGH_RISK
from ebbtide.functions.categories import RISK_BUCKETS, risk_bucket
from ebbtide.functions.numbers import from_units, null_to_zero
from ebbtide.operators.features import rfm_columns
from ebbtide.operators.metrics import SCORE
from ebbtide.operators.totals import with_totals

HISTOGRAM_BINS = 40
TARGETS_PER_COUNTRY = 100


def as_predictions(scores: DataFrame) -> DataFrame:
    """Add ``risk_bucket`` from the unrounded score, then round the score to 6 decimal places."""
    raw_score = F.col(SCORE)
    return scores.withColumns(
        {"risk_bucket": risk_bucket(raw_score), SCORE: F.bround(raw_score, 6)}
    )


def risk_totals(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count customers per group in wide format, with one column per risk bucket."""
    bucket = risk_bucket(F.col(SCORE))
    return scores.groupBy(*by).agg(
        *[F.count_if(bucket == b).alias(b) for b in RISK_BUCKETS]
    )


def risk_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count customers per group and risk bucket, including empty buckets."""
    return risk_totals(scores, by).unpivot(
        list(by), list(RISK_BUCKETS), "risk_bucket", "customers"
    )


def score_histogram(
    scores: DataFrame, by: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count customers per group in equal-width probability bins, including empty bins."""
    bin_no = F.col("bin_no")
    score_bin = F.least(F.floor(F.col(SCORE) * bins), F.lit(bins - 1)).cast("int")
    return (
        scores.groupBy(*by, score_bin.alias("bin_no"))
        .count()
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_no, "count"))).alias(
                "filled"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            *by,
            bin_no,
            (bin_no / bins).alias("lower_edge"),
            ((bin_no + 1) / bins).alias("upper_edge"),
            null_to_zero(F.try_element_at("filled", bin_no)).alias("customers"),
        )
    )


def spend_at_risk(
    scores: DataFrame,
    orders: DataFrame,
    by: Sequence[str],
    window_days: int = CHURN_PERIOD_DAYS,
) -> DataFrame:
    """Sum spend and expected loss per risk bucket over the lookback window before each cutoff."""
    spend = null_to_zero(from_units(F.col(f"spend_{window_days}d")))
    return (
        with_totals(scores, orders, [window_days])
        .groupBy(*by, risk_bucket(F.col(SCORE)).alias("risk_bucket"))
        .agg(
            F.count("*").alias("customers"),
            F.sum(spend).alias("recent_spend"),
            F.sum(spend * F.col(SCORE)).alias("expected_loss"),
        )
    )


def retention_targets(
    scores: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    by: Sequence[str],
    max_per_country: int = TARGETS_PER_COUNTRY,
) -> DataFrame:
    """Return the top high-risk customers per country, ranked by spend before their score's cutoff.

    Spark applies the rank limit in each task before the shuffle, so a large country's rows do not
    all end up in one task.
    """
    countries = customers.select("customer_id", "country").dropna()
    rank_window = Window.partitionBy(*by, "country").orderBy(
        F.desc("monetary"), "customer_id"
    )
    return (
        with_totals(scores.filter(F.col(SCORE) >= HIGH_RISK), orders, windows=())
        .filter(F.col("frequency") > 0)
        .withColumn("monetary", rfm_columns()["monetary"])
        .join(countries, "customer_id")
        .withColumn("target_rank", F.row_number().over(rank_window))
        .filter(F.col("target_rank") <= max_per_country)
        .select(*by, "country", "target_rank", "customer_id", SCORE, "monetary")
    )
