"""Null handling, clipping, and exact summation and rounding of monetary amounts.

Amounts that will be rounded are summed in fixed point, as integer *units* of 1e-12 stored in
38-digit decimals. Each amount is interpreted by its decimal string representation. Sums of any
realistic size are exact, so they do not depend on row order and a half cent is detected as a tie.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_PLACES = 12

_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"

# Can be multiplied by four without overflowing a long.
_SAFE_LONG_LIMIT = 2 * 10**18


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def clip_upper(value: Column, upper_bound: float | Column) -> Column:
    """Clip ``value`` to at most ``upper_bound``. Unlike ``least``, this preserves nulls."""
    return F.when(value > upper_bound, upper_bound).otherwise(value)


def null_to_zero(value: Column) -> Column:
    """Replace null with zero, preserving the data type of ``value``."""
    return F.coalesce(value, F.lit(0))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true ``conditions`` per row. Comparing against sorted edges gives a bin index."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def array_sum(values: Column) -> Column:
    """Sum a numeric array as a double, ignoring nulls."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + null_to_zero(x))


def to_units(amount: Column) -> Column:
    """Convert an amount to fixed-point units. Whole cents skip the slow string conversion."""
    cents = F.rint(amount * 100)
    from_cents = cents.cast("long").cast("decimal(15, 0)") * 10 ** (MONEY_PLACES - 2)
    from_decimal = amount.cast(f"decimal(32, {MONEY_PLACES})") * 10**MONEY_PLACES
    is_whole_cents = (cents / 100 == amount) & (F.abs(cents) < 1e15)
    return F.when(is_whole_cents, from_cents.cast(_INTEGER_DECIMAL_TYPE)).otherwise(
        from_decimal.cast(_INTEGER_DECIMAL_TYPE)
    )


def from_units(units: Column) -> Column:
    """Convert fixed-point units to an unrounded monetary amount."""
    return units.cast("double") / 10**MONEY_PLACES


def rounded_ratio(numerator: Column, denominator: Column | int, places: int) -> Column:
    """Return the ratio of two integers, rounded half to even, or null if the denominator is 0.

    Scaling before the single division keeps ties exact; rounding the quotient afterwards would not.
    """
    scale = 10.0**places
    return F.rint(F.try_divide(numerator * scale, F.lit(denominator))) / scale + 0.0


def rounded_money(units: Column, places: int = 2, divisor: Column | int = 1) -> Column:
    """Return ``units / divisor`` as an amount rounded half to even, or null if ``divisor`` is 0.

    Supports up to six decimal places. Rounding uses the remainder because Spark's division would
    already round the quotient. Dividing 38-digit decimals is slow, so sums that fit in 64 bits run
    the same calculation on longs.
    """
    divisor = F.nullif(F.lit(divisor), F.lit(0))
    quantum = 10 ** (MONEY_PLACES - places)
    decimal_divisor = divisor.cast(_INTEGER_DECIMAL_TYPE)
    step = divisor.cast("long") * quantum
    decimal_result = _round_to_multiple(units, decimal_divisor * quantum) / (
        decimal_divisor * 10**MONEY_PLACES
    )
    long_result = F.call_function(
        "div", _round_to_multiple(units.cast("long"), step), step
    )
    fits_in_long = (F.abs(units) < _SAFE_LONG_LIMIT) & divisor.between(
        1, _SAFE_LONG_LIMIT // quantum
    )
    return F.when(fits_in_long, long_result / 10**places).otherwise(
        decimal_result.cast("double")
    )


def _round_to_multiple(units: Column, step: Column) -> Column:
    remainder = F.pmod(units, 2 * step)
    num_steps = (2 * remainder > step).cast("int") + (2 * remainder >= 3 * step).cast(
        "int"
    )
    return units - remainder + num_steps * step
