"""Selections of accepted sales by date range and by country and year.

On a fact stored by year (see ``operators.warehouse.write_fact_by_date``)
these filters prune folders and row groups.  On the raw feed, where the date
is still text, the range is first applied to the text itself: for valid
``yyyy-mm-dd`` dates text order is date order, so the comparison is exact
for every row that can be accepted, and Parquet statistics on the text
column let the scan skip row groups before any parsing or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

__all__ = [
    "text_date_range",
    "text_year",
    "sales_in_date_range",
    "sales_for_country",
]


def text_date_range(sales_text: DataFrame, start: str, end: str) -> DataFrame:
    """Raw sales whose date text lies between two ISO dates (inclusive).

    A coarse, pushed-down pre-filter: rows it keeps are still parsed and
    validated, and no row that can be accepted in the range is dropped.
    """
    return sales_text.filter((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") <= F.lit(end)))


def text_year(sales_text: DataFrame, year: int) -> DataFrame:
    """Raw sales whose date text starts with the given year."""
    return sales_text.filter(F.col("sale_date").startswith(f"{year:04d}-"))


def sales_in_date_range(sales: DataFrame, start: str, end: str) -> DataFrame:
    """Accepted sales with start <= sale_date <= end, by sale date."""
    return sales.filter(
        F.col("sale_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    ).select("txn_ref", "sale_date", "coche_id", "total_price")


def sales_for_country(sales: DataFrame, country: str, year: int) -> DataFrame:
    """Accepted sales in ``country`` (exact text) during calendar ``year``."""
    first = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    last = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    return sales.filter(
        (F.col("country") == F.lit(country)) & F.col("sale_date").between(first, last)
    ).select("txn_ref", "sale_date", "dealer_id", "total_price")
