"""Retail calendar with seasonal and holiday demand multipliers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly demand relative to the baseline, starting with January.
SEASON_MULTIPLIERS = (0.8, 0.9, 1.0, 1.1, 1.1, 1.0, 0.9, 0.9, 1.0, 1.2, 1.4, 1.5)
HIGH_SEASON_ABOVE = 1.1

# Shopping holidays as (month, first day, last day).
HOLIDAYS = ((2, 13, 14), (10, 30, 31), (11, 24, 30), (12, 20, 31))
HOLIDAY_MULTIPLIER = 1.5


def season_multiplier(date: Column) -> Column:
    """Return the demand multiplier for the month of ``date``, relative to a baseline month."""
    return F.element_at(F.lit(list(SEASON_MULTIPLIERS)), F.month(date))


def is_high_season(date: Column) -> Column:
    """Return whether the seasonal multiplier for ``date`` exceeds the high-season threshold."""
    return season_multiplier(date) > HIGH_SEASON_ABOVE


def is_holiday(date: Column) -> Column:
    """Return whether ``date`` is a shopping holiday, ignoring the year."""
    holiday_keys = [
        100 * month + d
        for month, first, last in HOLIDAYS
        for d in range(first, last + 1)
    ]
    return (F.month(date) * 100 + F.dayofmonth(date)).isin(holiday_keys)


def holiday_multiplier(date: Column) -> Column:
    """Return the demand multiplier for ``date``, relative to a non-holiday in the same month."""
    return F.when(is_holiday(date), HOLIDAY_MULTIPLIER).when(date.isNotNull(), 1.0)


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return the season and holiday multipliers and flags as a mapping for ``withColumns``."""
    return {
        "season_multiplier": season_multiplier(date),
        "is_high_season": is_high_season(date),
        "holiday_multiplier": holiday_multiplier(date),
        "is_holiday": is_holiday(date),
    }
