"""User-defined features, added to the built-in ones in every snapshot, fold and scoring run.

A *block* is a function that takes orders and a cutoff and returns at most one row per
``customer_id``. All its other columns are features::

    def weekend_orders(orders: DataFrame, cutoff: datetime) -> DataFrame:
        on_weekend = orders.where(F.weekday("order_date") >= 5)
        return on_weekend.groupBy("customer_id").agg(F.count("*").alias("weekend_orders"))

A block receives only cleaned orders from strictly before the cutoff, which prevents data leakage
however it is written. Missing customers, nulls and non-finite values are filled with 0.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from ebbtide.functions.literals import create_literal_df
from ebbtide.functions.timestamps import timestamp
from ebbtide.sources.schemas import ORDERS

FeatureBlock = Callable[[DataFrame, datetime], DataFrame]

# Non-feature columns used in snapshots, splits, folds and scores.
RESERVED_NAMES = frozenset(
    """churn_probability customer_id cutoff fold fold_role held_out is_churned registration_date
    risk_bucket snapshot split_name""".split()
)

# Blocks are called with empty orders and this cutoff to infer their output schema.
_PLACEHOLDER_CUTOFF = datetime(2000, 1, 1)


class MissingFeatures(ValueError):
    """Raised when a model requires features that none of the given blocks provides."""


class AddedFeature(NamedTuple):
    """A block's output column: its name, SQL type and source block as ``module:function``."""

    name: str
    kind: str
    origin: str


def block_features(
    spark: SparkSession, blocks: Sequence[FeatureBlock], built_in_names: Collection[str]
) -> tuple[AddedFeature, ...]:
    """Validate the blocks' schemas and return their features in order. Name collisions raise."""
    used_names = {name.lower() for name in (*RESERVED_NAMES, *built_in_names)}
    features = []
    for block in blocks:
        schema = block(
            create_literal_df(spark, [], ORDERS.schema), _PLACEHOLDER_CUTOFF
        ).schema
        if schema.names.count("customer_id") != 1:
            raise ValueError(
                f"The block {_qualified_name(block)} must return one customer_id column"
            )
        for field in (field for field in schema if field.name != "customer_id"):
            error_prefix = f"The feature {field.name} of {_qualified_name(block)}"
            if field.name.lower() in used_names:
                raise ValueError(
                    f"{error_prefix} repeats a name that is already in use"
                )
            if not re.fullmatch(r"[A-Za-z]\w*", field.name, re.ASCII):
                raise ValueError(
                    f"{error_prefix} needs a name of letters, digits and underscores"
                )
            if not isinstance(field.dataType, NumericType | BooleanType):
                raise ValueError(
                    f"{error_prefix} is a {field.dataType.simpleString()}, not a number"
                )
            dtype = (
                "long"
                if isinstance(field.dataType, IntegralType | BooleanType)
                else "double"
            )
            features.append(AddedFeature(field.name, dtype, _qualified_name(block)))
            used_names.add(field.name.lower())
    return tuple(features)


def require_features(
    required: Sequence[AddedFeature], provided: Collection[str]
) -> None:
    """Raise :class:`MissingFeatures` listing any required features that are not provided."""
    if missing := [
        f"{name} (from {origin})"
        for name, _, origin in required
        if name not in provided
    ]:
        raise MissingFeatures(f"No block that was given provides {', '.join(missing)}")


def with_block_features(
    df: DataFrame,
    orders_by_cutoff: Mapping[datetime, DataFrame],
    blocks: Sequence[FeatureBlock],
    required: Sequence[AddedFeature],
) -> DataFrame:
    """Add the ``required`` features to ``df`` in order, joining on ``customer_id`` and ``cutoff``.

    Blocks are opaque, so each runs once per cutoff in ``orders_by_cutoff``. The results are merged
    in a single aggregation, which also detects duplicate customers, and joined to ``df`` once.
    """
    if not required:
        return df
    join_keys, results = ["customer_id", "cutoff"], []
    placeholder = {
        _PLACEHOLDER_CUTOFF: create_literal_df(df.sparkSession, [], ORDERS.schema)
    }
    for cutoff, orders in (orders_by_cutoff or placeholder).items():
        history = orders.filter(F.col("order_date") < timestamp(cutoff)).select(
            *ORDERS.columns
        )
        for block_idx, block in enumerate(blocks):
            result = block(history, cutoff).filter(F.isnotnull("customer_id"))
            cols = [
                _finite_or_null(feature)
                for feature in required
                if feature.name in result.columns
            ]
            tag_cols = [
                timestamp(cutoff).alias("cutoff"),
                F.lit(block_idx).alias("_block"),
            ]
            results.append(
                result.select(F.col("customer_id").cast("long"), *tag_cols, *cols)
            )
    require_features(required, {name for result in results for name in result.columns})
    unioned = reduce(
        lambda acc, other: acc.unionByName(other, allowMissingColumns=True), results
    )

    names = [feature.name for feature in required]
    duplicate_checks = [
        F.when(F.count_if(F.col("_block") == block_idx) > 1, _qualified_name(block))
        for block_idx, block in enumerate(blocks)
    ]
    error_message = F.format_string(
        "The block %s repeats customer %d", "_repeating", "customer_id"
    )
    features_df = (
        unioned.groupBy(*join_keys)
        .agg(
            F.coalesce(*duplicate_checks).alias("_repeating"),
            *[F.max(n).alias(n) for n in names],
        )
        .filter(
            F.when(F.isnull("_repeating"), True).otherwise(F.raise_error(error_message))
        )
    )
    return (
        df.join(features_df, join_keys, "left")
        .select(*df.columns, *names)
        .fillna(0, names)
    )


def _finite_or_null(feature: AddedFeature) -> Column:
    value = F.col(feature.name).cast(feature.kind)
    return F.when(F.abs(value.cast("double")) < float("inf"), value).alias(feature.name)


def _qualified_name(block: FeatureBlock) -> str:
    function = getattr(block, "func", block)
    return f"{function.__module__}:{getattr(function, '__qualname__', type(function).__name__)}"


def basket_features(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Feature block: compute each customer's distinct product count and average order quantity."""
    return orders.groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("distinct_products"),
        F.avg("quantity").alias("avg_quantity"),
    )


def contract_features(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Feature block: count each customer's orders with a contract date at or after the cutoff."""
    open_contracts = orders.filter(F.col("contract_date") >= timestamp(cutoff))
    return open_contracts.groupBy("customer_id").agg(
        F.count("*").alias("open_contracts")
    )
