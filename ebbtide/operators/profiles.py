"""Customer profile history (SCD Type 2) for point-in-time lookups that don't leak later updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.timestamps import timestamp
from ebbtide.operators.ordering import (
    preceding_max,
    next_value,
    row_number,
    sort_groups,
)
from ebbtide.operators.skew import hot_keys
from ebbtide.storage import materialize

# The columns that features read. An update starts a new period only if it changes one of them.
TRACKED_COLUMNS = ("registration_date", "country", "segment", "marketing_channel")


def profile_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods from one profile version per ``last_profile_update``.

    Each period covers ``[valid_from, valid_to)``, where a null bound is open-ended. Change
    detection is null-safe and compares strings exactly. Frequently updated accounts are split
    into slices to handle skew.
    """
    versions = materialize(
        versions.withColumnRenamed("last_profile_update", "valid_from")
    )
    hot_customer_ids = hot_keys(versions, "customer_id")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    sorted_versions = sort_groups(
        versions, "customer_id", ["valid_from"], hot_customer_ids
    )
    with_previous = sorted_versions.scan(
        before=preceding_max(F.struct("valid_from", tracked_values.alias("values")))
    )
    changes = with_previous.rows.filter(
        ~F.col("before.values").eqNullSafe(tracked_values)
    )
    periods = sort_groups(
        changes, "customer_id", ["valid_from"], hot_customer_ids
    ).scan(version_no=row_number(), valid_to=next_value(F.col("valid_from")))
    version_no = F.col("version_no").cast("int")
    return periods.rows.select(
        "customer_id", version_no, "valid_from", "valid_to", *TRACKED_COLUMNS
    )


def profiles_as_of(periods: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the profiles valid at ``as_of``, usable as the customers input to any feature."""
    as_of_ts = timestamp(as_of)
    start = F.col("valid_from")
    end = F.col("valid_to")
    is_valid = (start.isNull() | (start <= as_of_ts)) & (
        end.isNull() | (as_of_ts < end)
    )
    return periods.filter(is_valid).select("customer_id", *TRACKED_COLUMNS)
