"""Column expressions that turn raw catalogue and sales text into typed values.

Every expression is a built-in Spark function, so parsing stays inside
whole-stage code generation; nothing here runs Python per row.  Unparseable
text becomes NULL through ``try_cast`` whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "FUEL_RULES",
    "is_blank",
    "parse_speed",
    "parse_acceleration",
    "parse_price",
    "normalize_fuel",
    "parse_iso_date",
    "parse_smallint",
    "parse_decimal",
    "clean_brand",
]

# Fuel categories, tested in this order on the lower-cased fuel text; the
# first matching regular expression wins.  Non-blank text matching none of
# them is 'Other'; blank or NULL text has no category.
FUEL_RULES: list[tuple[str, str]] = [
    ("Hybrid", "hybrid|plug"),
    ("Hydrogen", "hydrogen"),
    ("Electric", r"electric|\bev\b"),
    ("Petrol", "petrol|gasoline"),
    ("Diesel", "diesel"),
]
FUEL_OTHER = "Other"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_blank(text: Column) -> Column:
    """True for NULL text or text made only of spaces."""
    return text.isNull() | (F.trim(text) == F.lit(""))


def _first_match(text: Column, pattern: str) -> Column:
    """First match of ``pattern`` in ``text``; NULL when there is none."""
    found = F.regexp_extract(text, pattern, 0)
    return F.when(found != F.lit(""), found)


def parse_speed(top_speed: Column) -> Column:
    """Top speed in km/h: the first run of ASCII digits, as an int."""
    return _first_match(top_speed, "[0-9]+").try_cast("int")


def parse_acceleration(acceleration: Column) -> Column:
    """0-100 km/h time: the first decimal number, half up to 1 dp.

    Half-up rounding to one place depends only on the first two fractional
    digits, so the number is cut after them before the cast; this keeps the
    rounding exact for any number of digits in the text.
    """
    number = _first_match(acceleration, r"[0-9]+(\.[0-9]{1,2})?")
    return F.round(number.try_cast("decimal(38,2)"), 1).try_cast("decimal(4,1)")


def parse_price(price: Column) -> Column:
    """Catalogue price in dollars, positive or NULL.

    '$' and ',' are removed, then the first number with an optional leading
    minus sign is read as decimal(12,2).  Zero, negative and missing prices
    give NULL.
    """
    stripped = F.regexp_replace(price, "[$,]", "")
    value = _first_match(stripped, r"-?[0-9]+(\.[0-9]+)?").try_cast("decimal(12,2)")
    return F.when(value > 0, value)


def normalize_fuel(fuel: Column, rules: list[tuple[str, str]] | None = None) -> Column:
    """Fold a fuel spelling into one category, following ``rules`` in order."""
    lowered = F.lower(fuel)
    result = None
    for category, pattern in rules or FUEL_RULES:
        test = lowered.rlike(pattern)
        result = F.when(test, F.lit(category)) if result is None else result.when(test, F.lit(category))
    return result.when(~is_blank(fuel), F.lit(FUEL_OTHER))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-mm-dd`` text as a date; NULL when missing or not a real date."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_smallint(text: Column) -> Column:
    """Integer text as a smallint; NULL when unparseable or out of range."""
    value = text.try_cast("int")
    return F.when(value.between(-32768, 32767), value.cast("smallint"))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Decimal text; NULL when unparseable or too large.  Signs are kept."""
    return text.try_cast(f"decimal({precision},{scale})")


def clean_brand(brand: Column) -> Column:
    """Brand name folded to one spelling: outer spaces removed, upper case."""
    return F.upper(F.trim(brand))
