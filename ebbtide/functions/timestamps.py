"""Arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp(dt: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret ``dt`` in the system time zone."""
    return F.lit(dt and dt.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Build an interval of ``count`` 24-hour days. Unlike ``date_add``, it keeps the time of day."""
    return F.expr(f"INTERVAL '{count:d}' DAY")


def whole_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``; 23:00 to 01:00 the next day is 0."""
    return (end - start).cast("interval day").cast("long")


def period_number(ts: Column, period_days: int) -> Column:
    """Return the index of the tumbling window that contains ``ts``, counted from 1970-01-01."""
    return F.floor(F.unix_date(ts.cast("date")) / period_days)


def segment_number(column: str, boundaries: Iterable[datetime]) -> Column:
    """Count distinct ``boundaries`` at or before the timestamp in ``column`` by binary search."""
    sorted_boundaries = sorted(set(boundaries))

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        predicate = f"{column} < TIMESTAMP_NTZ '{sorted_boundaries[mid]}'"
        return f"if({predicate}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return F.expr(build_search_sql(0, len(sorted_boundaries)))


def month_number(ts: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


def latest_month_starts(as_of: datetime | None, count: int) -> list[datetime]:
    """Return the last ``count`` month starts (midnight) at or before ``as_of``, oldest first."""
    if as_of is None:
        return []
    end_month = as_of.year * 12 + as_of.month - 1
    return [
        datetime(month // 12, month % 12 + 1, 1)
        for month in range(end_month - count + 1, end_month + 1)
    ]
