"""Parsing of catalogue and sales text, on small hand-made rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from autoledger.functions import parsing


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_speed_takes_first_digit_run(spark):
    got = _one(spark, parsing.parse_speed, ["250 km/h", "250km/h", "250 km/h (limited)", "N/A", None, ""])
    assert got == [250, 250, 250, None, None, None]


def test_acceleration_rounds_half_up_from_first_number(spark):
    got = _one(spark, parsing.parse_acceleration, ["5.5 sec", "10.5 - 12 sec", "3.25 s", "3.249 s", "N/A", None, "7 s"])
    assert got == [Decimal("5.5"), Decimal("10.5"), Decimal("3.3"), Decimal("3.2"), None, None, Decimal("7.0")]


def test_price_is_positive_or_null(spark):
    values = ["$45,000", "45000", "$12,000-$15,000", "$1,100,000", "$0", "-$5", "N/A", "", None]
    got = _one(spark, parsing.parse_price, values)
    assert got == [
        Decimal("45000.00"),
        Decimal("45000.00"),
        Decimal("12000.00"),
        Decimal("1100000.00"),
        None,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "text,category",
    [
        ("Petrol (Hybrid)", "Hybrid"),
        ("plug in hybrid", "Hybrid"),
        ("Plug-in Hybrid", "Hybrid"),
        ("hydrogen fuel cell", "Hydrogen"),
        ("EV", "Electric"),
        ("Electric ", "Electric"),
        ("Petrol/Diesel", "Petrol"),
        ("Gasoline", "Petrol"),
        ("diesel ", "Diesel"),
        ("Gas", "Other"),
        ("CNG", "Other"),
        ("Levels", "Other"),
        ("   ", None),
        ("", None),
        (None, None),
    ],
)
def test_fuel_categories(spark, text, category):
    assert _one(spark, parsing.normalize_fuel, [text]) == [category]


def test_sales_typing_turns_bad_text_into_null(spark):
    assert _one(spark, parsing.parse_iso_date, ["2023-02-28", "2023-02-30", "2021-13-01", "2023-2-3", None]) == [
        datetime.date(2023, 2, 28),
        None,
        None,
        None,
        None,
    ]
    assert _one(spark, parsing.parse_smallint, ["1", "0", "-1", "99999", "", None]) == [1, 0, -1, None, None, None]
    decimals = _one(spark, lambda c: parsing.parse_decimal(c, 12, 2), ["12345.67", "N/A", "-1.00", "0.00"])
    assert decimals == [Decimal("12345.67"), None, Decimal("-1.00"), Decimal("0.00")]


def test_brand_folding(spark):
    got = _one(spark, parsing.clean_brand, ["Valcor", "VALCOR", " valcor  ", "Åkerlund"])
    assert got == ["VALCOR", "VALCOR", "VALCOR", "ÅKERLUND"]
