"""Exact decimal measures.

Money and means are reported as decimals rounded half away from zero.  Spark's
``avg`` on a decimal already rounds to six places, so ``round(avg(x), 2)``
rounds twice and can be off by one unit in the last place.  The helpers here
round the exact quotient once, in integer arithmetic on ``decimal(38,0)``
values, which is exact whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = ["ratio", "exact_mean", "percent"]


def _as_units(value: Column, scale: int) -> Column:
    """|value| expressed as an integer number of 10**-scale units."""
    return (F.abs(value.cast(f"decimal(38,{scale})")) * F.lit(10**scale)).cast(
        "decimal(38,0)"
    )


def ratio(num: Column, den: Column, digits: int, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places.

    ``num`` and ``den`` may be integers or decimals with at most ``scale``
    fractional digits.  The result is ``decimal(38, digits)``; it is NULL when
    either input is NULL or ``den`` is zero.
    """
    a = _as_units(num, scale) * F.lit(10**digits)
    b = _as_units(den, scale)
    x = a * F.lit(2) + b
    y = b * F.lit(2)
    # x - x % y is an exact multiple of y, so the division below is exact.
    quotient = ((x - x % y) / y).cast("decimal(38,0)")
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    scaled = (signed / F.lit(10**digits)).cast(f"decimal(38,{digits})")
    return F.when(b != 0, scaled)


def exact_mean(values: Column, digits: int, scale: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL ``values``, rounded once.

    NULL when the group has no non-NULL value.
    """
    return ratio(F.sum(values), F.count(values), digits, scale)


def percent(part: Column, whole: Column, digits: int, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return ratio(part.cast(f"decimal(38,{scale})") * F.lit(100), whole, digits, scale)
