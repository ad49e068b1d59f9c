"""Categorical encoding and risk buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.config import HIGH_RISK, MEDIUM_RISK

RISK_BUCKETS = ("high", "medium", "low")


def ordinal_code(category: Column, vocabulary: Sequence[str]) -> Column:
    """Return the zero-based index of ``category`` in ``vocabulary``, or -1 if null or unknown."""
    vocabulary_array = F.lit(list(vocabulary)).cast("array<string>")
    return F.coalesce(F.array_position(vocabulary_array, category), F.lit(0)) - 1


def risk_bucket(
    probability: Column,
    high_threshold: float = HIGH_RISK,
    medium_threshold: float = MEDIUM_RISK,
) -> Column:
    """Map a churn probability to ``high``, ``medium`` or ``low``, preserving nulls."""
    return (
        F.when(probability >= high_threshold, "high")
        .when(probability >= medium_threshold, "medium")
        .when(probability.isNotNull(), "low")
    )
