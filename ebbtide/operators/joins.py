"""Skew-aware joins for data dominated by a hot key, such as a guest account."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.literals import translate
from ebbtide.operators.skew import hot_keys, piece_count
from ebbtide.storage import materialize

_SALT = "_salt"


def broadcast_limit(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate the size of ``df`` in one pass and check it against the broadcast threshold."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(8 * (len(df.columns) + 1)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a derived table and add a broadcast hint if it fits the threshold.

    Adaptive query execution would also broadcast it, but only after shuffling the other side.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``facts`` to a stored dimension table that has one row per ``key``.

    Spark broadcasts the dimension if its file size is within the broadcast threshold. Otherwise,
    the hot keys in ``facts`` are salted. Pass ``key_source`` to detect hot keys from a DataFrame
    that has the same keys and is cheaper to scan.
    """
    size_bytes = dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(size_bytes)) <= broadcast_limit(dimension):
        return facts.join(dimension, key, "left")
    salt_counts = hot_keys(facts if key_source is None else key_source, key)
    return salted_left_join(facts, dimension, key, salt_counts)


def salted_left_join(
    facts: DataFrame, dimension: DataFrame, key: str, salt_counts: Mapping[object, int]
) -> DataFrame:
    """Left-join on a salted key, with ``salt_counts`` giving the number of buckets per hot key.

    Each dimension row is replicated once per salt bucket. Fact rows with a null join key never
    match, so they are distributed across all tasks.
    """
    n_buckets = F.when(F.isnull(key), piece_count(facts)).otherwise(
        translate(F.col(key), salt_counts, 1)
    )
    fact_salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), n_buckets)
    dimension_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    return (
        facts.withColumn(_SALT, fact_salt)
        .join(dimension.withColumn(_SALT, dimension_salts), [key, _SALT], "left")
        .drop(_SALT)
    )
