"""Quality gates: thresholds that a model should meet. Failures are reported, never raised."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.literals import explode_records
from ebbtide.storage import materialize


class QualityGate(NamedTuple):
    """An inclusive bound on a measurement: upper if the name starts with ``max_``, else lower."""

    check_name: str
    measurement: str
    threshold: float


QUALITY_GATES = (
    QualityGate("min_roc_auc", "roc_auc", 0.65),
    QualityGate("max_brier_score", "brier_score", 0.25),
    QualityGate("max_ece", "ece", 0.10),
    QualityGate("min_coverage", "coverage", 0.50),
    QualityGate("min_pr_auc", "pr_auc", 0.20),
    QualityGate("max_train_test_roc_gap", "train_test_roc_gap", 0.15),
    QualityGate("ml_vs_baseline_roc_auc", "delta_roc_auc", -0.05),
    QualityGate("ml_vs_baseline_pr_auc", "delta_pr_auc", -0.05),
    QualityGate("baseline_min_roc_auc", "baseline_roc_auc", 0.65),
    QualityGate("baseline_min_pr_auc", "baseline_pr_auc", 0.40),
    QualityGate("baseline_min_precision", "baseline_weighted_precision", 0.55),
    QualityGate("baseline_min_recall", "baseline_weighted_recall", 0.55),
    QualityGate("max_adversarial_auc", "adversarial_auc", 0.70),
)
THRESHOLDS = {gate.check_name: gate.threshold for gate in QUALITY_GATES}


def unpivot_measurements(
    df: DataFrame, group_cols: list[str], *value_cols: str
) -> DataFrame:
    """Unpivot columns into the ``measurement`` and ``measured`` format that the gates expect."""
    return df.unpivot(group_cols, list(value_cols), "measurement", "measured")


def difference_measurement(
    df: DataFrame, group_cols: list[str], name: Column, left: Column, right: Column
) -> DataFrame:
    """Compute the measurement ``left - right`` and format its ``operands`` for the gate message."""
    operands = F.format_string("%.4f - %.4f = ", left, right).alias("operands")
    return df.select(
        *group_cols,
        name.alias("measurement"),
        (left - right).alias("measured"),
        operands,
    )


def comparison_measurements(
    comparison: DataFrame, group_cols: list[str]
) -> list[DataFrame]:
    """Extract the ``delta_`` and ``baseline_`` measurements from a model-baseline comparison."""
    comparison = materialize(comparison)
    baseline = F.col("baseline_value")
    delta_name, baseline_name = (
        F.concat(F.lit(prefix), "metric") for prefix in ("delta_", "baseline_")
    )
    return [
        difference_measurement(
            comparison, group_cols, delta_name, F.col("model_value"), baseline
        ),
        comparison.select(
            *group_cols, baseline_name.alias("measurement"), baseline.alias("measured")
        ),
    ]


def apply_gates(
    *measurements: DataFrame, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Return a pass/fail result per group and gate. ``thresholds`` overrides defaults by check name.

    A gate is skipped if its measurement has no row, and fails if the measurement is null.
    """
    if unknown := set(thresholds or {}) - set(THRESHOLDS):
        raise ValueError(f"Unknown gates: {sorted(unknown)}")
    bounds = THRESHOLDS | dict(thresholds or {})
    gates = [
        {
            "gate_no": gate_no,
            "check_name": name,
            "reads": measurement,
            "threshold": bounds[name],
        }
        for gate_no, (name, measurement, _) in enumerate(QUALITY_GATES, 1)
    ]
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), measurements)
    group_cols = df.drop("measurement", "measured", "operands").columns
    operands = (
        F.coalesce("operands", F.lit("")) if "operands" in df.columns else F.lit("")
    )

    value = F.col("measured")
    threshold = F.col("threshold")
    is_upper_bound = F.col("check_name").startswith("max_")
    passed = F.when(is_upper_bound, value <= threshold).otherwise(value >= threshold)
    passed = F.coalesce(passed & ~F.isnan(value), F.lit(False))
    message = F.format_string(
        "%s: %s%.4f %s %s → %s",
        "check_name",
        operands,
        value,
        F.when(is_upper_bound, "<=").otherwise(">="),
        threshold,
        F.when(passed, "PASS").otherwise("FAIL"),
    )
    schema = "gate_no int, check_name string, reads string, threshold double"
    return (
        df.select("*", explode_records(gates, schema))
        .filter(F.col("measurement") == F.col("reads"))
        .withColumns({"passed": passed, "message": message})
        .select(
            *group_cols, "gate_no", "check_name", value, threshold, "passed", "message"
        )
    )


def prediction_coverage(
    predictions: DataFrame,
    customers: DataFrame,
    group_cols: list[str],
    min_coverage: float = THRESHOLDS["min_coverage"],
) -> DataFrame:
    """Compute the ratio of distinct scored customers in each group to the total customer count.

    Predictions are not joined to ``customers``, so unknown customers can push coverage above 1.
    """
    n_customers = customers.count()
    coverage = F.col("scored") / max(n_customers, 1)
    return (
        predictions.groupBy(*group_cols)
        .agg(F.count_distinct("customer_id").alias("scored"))
        .withColumns(
            {
                "customers": F.lit(n_customers).cast("long"),
                "coverage": coverage,
                "passed": coverage >= min_coverage,
            }
        )
    )
