"""Exact decimal means and shares against a brute-force Decimal computation."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from autoledger.functions.measures import exact_mean, percent, ratio


def _half_up(value: Decimal, digits: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)


def test_mean_of_many_rows_is_rounded_once(spark):
    # 100.00 over 20,001 rows is 0.0049997...: rounding the six-place average
    # would give 0.01; the exact mean rounds to 0.00.
    rows = [(Decimal("100.00"),)] + [(Decimal("0.00"),)] * 20000
    df = spark.createDataFrame(rows, "x decimal(12,2)")
    assert df.agg(exact_mean(F.col("x"), 2)).first()[0] == Decimal("0.00")


def test_mean_of_no_values_is_null(spark):
    df = spark.createDataFrame([(None,)], "x decimal(12,2)")
    assert df.agg(exact_mean(F.col("x"), 2)).first()[0] is None


def test_ratio_of_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "n long, d long")
    assert df.select(ratio(F.col("n"), F.col("d"), 2, scale=0)).first()[0] is None


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.decimals(min_value=Decimal("-100000"), max_value=Decimal("10000000"), places=2, allow_nan=False),
        min_size=1,
        max_size=30,
    ),
    st.integers(min_value=0, max_value=3),
)
def test_exact_mean_matches_decimal_brute_force(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(12,2)")
    got = df.agg(exact_mean(F.col("x"), digits)).first()[0]
    total = sum(values, Decimal(0))
    exact = total / Decimal(len(values))
    # Half away from zero: round the magnitude half up, keep the sign.
    expected = _half_up(abs(total) / Decimal(len(values)), digits)
    expected = -expected if exact < 0 else expected
    assert got == expected


@settings(max_examples=20, deadline=None)
@given(st.integers(min_value=0, max_value=10**9), st.integers(min_value=1, max_value=10**9))
def test_percent_matches_decimal_brute_force(spark, part, whole):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    got = df.select(percent(F.col("p"), F.col("w"), 1, scale=0)).first()[0]
    assert got == _half_up(Decimal(100 * part) / Decimal(whole), 1)
