"""Monetary rounding is consistent between 64-bit integer and 38-digit decimal arithmetic."""

from __future__ import annotations

from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from ebbtide.functions.numbers import MONEY_PLACES, rounded_money
from tests.support import make_df


@pytest.mark.parametrize("places", [2, 6])
def test_sums_round_half_to_even_within_and_beyond_int64_range(spark, capsys, places):
    magnitudes = [
        0,
        5 * 10**5,
        15 * 10**5,
        5 * 10**9,
        15 * 10**9,
        2 * 10**18,
        2**63,
        10**25 + 5 * 10**9,
    ]
    sums = [
        sign * magnitude + offset
        for magnitude, sign, offset in product(magnitudes, (1, -1), (-1, 0, 1))
    ]
    divisors = [0, 1, 3, 35, 2 * 10**8, 2 * 10**8 + 1, 10**10]
    df = make_df(spark, "units string, n bigint", product(map(str, sums), divisors))
    money_col = rounded_money(F.col("units").cast("decimal(38, 0)"), places, F.col("n"))
    rounded_df = df.coalesce(1).withColumn("money", money_col)
    for units, divisor, actual in rounded_df.collect():
        expected = divisor and round(
            Fraction(int(units), divisor * 10**MONEY_PLACES), places
        )
        assert actual == (float(expected) if divisor else None)
    rounded_df.explain()
    assert " div " in capsys.readouterr().out
