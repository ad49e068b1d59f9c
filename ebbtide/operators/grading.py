"""Recency, frequency and monetary (RFM) scores from 1 to 5, for targeting without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.metrics import LABEL
from ebbtide.operators.ordering import group_sum, running_sum, sort_into_slices
from ebbtide.storage import materialize


def rfm_segments(labelled_rfm: DataFrame) -> DataFrame:
    """Compute each customer's RFM scores and segment, with the segment's size and churn rate.

    Scores are quintiles based on the share of customers ranked strictly worse, so tied values
    get the same score.
    """
    measures = {
        "recency_score": -F.col("recency"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    df = materialize(labelled_rfm)
    values = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    sorted_counts = sort_into_slices(
        values.groupBy("measure", "value").count(), ["measure"], ["value"]
    )
    lower_bounds = (
        sorted_counts.scan(
            reached=running_sum(F.col("count")), total=group_sum(F.col("count"))
        )
        .rows.groupBy(
            "measure", F.expr("5 * (reached - `count`) div total + 1").alias("grade")
        )
        .agg(F.min("value"))
    )
    scores = dict.fromkeys(measures, F.lit(1))
    for measure_index, score, lower_bound in sorted(lower_bounds.collect()):
        name = list(measures)[measure_index]
        scores[name] = F.when(measures[name] >= lower_bound, score).otherwise(
            scores[name]
        )

    scored = df.withColumns(scores).withColumn(
        "rfm_segment", F.concat_ws("", *measures)
    )
    # Safe to broadcast: there are at most 125 segments.
    segments = scored.groupBy("rfm_segment").agg(
        F.count("*").alias("segment_customers"),
        F.avg(LABEL).alias("segment_churn_rate"),
    )
    joined = scored.join(F.broadcast(segments), "rfm_segment")
    return joined.select("customer_id", *measures, *segments.columns)
