"""Registry of the predefined queries, looked up by name from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbtide.plans import (
    baseline,
    churn,
    datasets,
    drift,
    evaluation,
    features,
    incremental,
    loading,
    modelling,
    quality,
    reporting,
)

Query = Callable[[SparkSession, str], DataFrame]

# Listed in pipeline order.
TOPICS = (
    loading,
    quality,
    churn,
    features,
    datasets,
    modelling,
    baseline,
    evaluation,
    drift,
    reporting,
    incremental,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions in ``TOPICS`` whose first parameters are ``spark, data_dir``."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
