"""Declared schemas of the retailer's tables. Readers never use schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name and its columns' SQL types, in column order."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


ORDERS = Table(
    "shop_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "order_date": "timestamp_ntz",
        "contract_date": "timestamp_ntz",
        "quantity": "bigint",
        "price": "double",
        "total_value": "double",
        "holiday_flag": "int",
        "seasonal_flag": "int",
    },
)

# The orders table with each row's load timestamp.
DELIVERED_ORDERS = Table(ORDERS.name, {**ORDERS.types, "loaded_at": "timestamp_ntz"})

CUSTOMERS = Table(
    "shop_customers",
    {
        "customer_id": "bigint",
        "registration_date": "timestamp_ntz",
        "country": "string",
        "segment": "string",
        "marketing_channel": "string",
        "birth_date": "timestamp_ntz",
        "last_profile_update": "timestamp_ntz",
    },
)

PRODUCTS = Table(
    "shop_products",
    {
        "product_id": "bigint",
        "product_type": "string",
        "base_price": "double",
        "margin_group": "string",
    },
)

PROFILE_UPDATES = Table("profile_updates", {"update_id": "bigint", **CUSTOMERS.types})

FEATURE_REQUESTS = Table(
    "feature_requests",
    {
        "request_id": "bigint",
        "customer_id": "bigint",
        "reference_date": "timestamp_ntz",
    },
)

SCORE_LOG = Table(
    "score_log",
    {
        "customer_id": "bigint",
        "churn_probability": "double",
        "model_name": "string",
        "cutoff": "timestamp_ntz",
    },
)

PREDICTIONS = Table(
    "predictions",
    {"customer_id": "bigint", "churn_probability": "double", "risk_bucket": "string"},
)

RUN_PREDICTIONS = Table(
    "run_predictions",
    {"model_name": "string", "cutoff": "timestamp_ntz", **PREDICTIONS.types},
)
