"""Embed small parameter tables, such as cutoffs and thresholds, as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_literal(value: object, sql_type: str) -> Column:
    """Build a nested array or struct literal, sent to the JVM in one call regardless of size."""
    json_str = json.dumps(value, default=datetime.isoformat)
    return F.from_json(F.lit(json_str), sql_type, {"mode": "FAILFAST"})


def explode_records(records: Iterable[Mapping[str, object]], schema: str) -> Column:
    """Explode each row in a ``select`` into one row per record, with its fields as columns."""
    return F.inline(nested_literal(list(records), f"array<struct<{schema}>>"))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame that can be evaluated without a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records, schema))


def translate(key: Column, mapping: Mapping[object, float], default: float) -> Column:
    """Look up ``key`` in ``mapping``, falling back to ``default``."""
    if not mapping:
        return F.lit(default)
    keys = F.lit(list(mapping))
    if isinstance(next(iter(mapping)), int):
        # Spark casts the lookup key to the map's key type, which is too narrow if inferred from
        # small integers.
        keys = keys.cast("array<long>")
    lookup_map = F.map_from_arrays(keys, F.lit(list(mapping.values())))
    return F.coalesce(lookup_map[key], F.lit(default))
