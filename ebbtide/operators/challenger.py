"""Pairwise ROC-AUC significance testing with the DeLong test (DeLong et al., 1988)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.joins import salted_left_join
from ebbtide.operators.metrics import LABEL, SCORE, cumulative_score_counts
from ebbtide.operators.skew import hot_keys
from ebbtide.storage import materialize

_MODEL_PAIR_KEYS = ["cutoff", "model_a", "model_b"]


def challenger_test(outcomes: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute the ROC-AUC difference per cutoff and model pair, on customers scored by both.

    The confidence interval spans ``z`` standard errors on each side. A pair needs at least two
    customers per class. Placement values use cumulative score counts to avoid a cross join.
    """
    outcomes, churned = materialize(outcomes), F.col(LABEL) == 1
    a, b = (
        outcomes.withColumnsRenamed({"model_name": f"model_{x}", SCORE: x})
        for x in "ab"
    )
    both_scores = F.posexplode(F.array(F.col("a") + 0.0, F.col("b") + 0.0)).alias(
        "side", SCORE
    )
    join_key = F.to_json(
        F.struct(F.col("cutoff").cast("string"), *_MODEL_PAIR_KEYS[1:], "side", SCORE)
    )
    scored = materialize(
        a.join(b, ["cutoff", "customer_id", LABEL])
        .filter("model_a < model_b")
        .select(*_MODEL_PAIR_KEYS, "customer_id", LABEL, both_scores)
    ).withColumn("place", join_key)
    counts = cumulative_score_counts(scored, [*_MODEL_PAIR_KEYS, "side"]).withColumn(
        "place", join_key
    )
    counts = counts.select("place", "pos", "neg", "tp", "fp")

    # Number of opposite-class customers with a higher score, counting ties as half.
    placement = F.when(churned, F.expr("fp - neg / 2")).otherwise(
        F.expr("tp - pos / 2")
    )
    per_customer = (
        salted_left_join(scored, counts, "place", hot_keys(scored, "place"))
        .groupBy(*_MODEL_PAIR_KEYS, "customer_id", LABEL)
        .agg(
            *[
                F.max(F.when(F.col("side") == i, placement)).alias(x)
                for i, x in enumerate("ab")
            ]
        )
    )
    positives = F.count_if(churned)
    negatives = F.count_if(~churned)
    diff = F.expr("a - b")
    variance = F.try_divide(F.var_samp(F.when(churned, diff)), negatives**2 * positives)
    variance += F.try_divide(
        F.var_samp(F.when(~churned, diff)), positives**2 * negatives
    )
    aucs = {
        x: 1 - F.try_divide(F.avg(F.when(churned, F.col(x))), negatives) for x in "ab"
    }
    delta = F.expr("roc_auc_a - roc_auc_b")
    margin = z * F.col("std_error")
    return (
        per_customer.groupBy(*_MODEL_PAIR_KEYS)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            *[auc.alias(f"roc_auc_{x}") for x, auc in aucs.items()],
            (aucs["a"] - aucs["b"]).alias("delta"),
            F.sqrt(variance).alias("std_error"),
        )
        .filter("positives > 1 AND negatives > 1")
        .withColumns({"ci_low": delta - margin, "ci_high": delta + margin})
        .withColumn("significant", F.expr("ci_low > 0 OR ci_high < 0"))
    )
