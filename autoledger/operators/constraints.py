"""Constraint checks of the warehouse, run before anything is written.

Parquet tables enforce no NOT NULL, CHECK, primary or foreign key, so the
loader checks them itself.  Every check returns violations in one shape,
``(table_name, rule, row_key)`` as strings, so they can be unioned into one
quality report.  Each check is a single pass of column tests (``explode`` of
an array of broken rule names), a grouped count, or an anti join; none
collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.functions.parsing import is_blank, parse_decimal, parse_iso_date
from autoledger.operators.catalog import CATALOG_LENGTH_LIMITS
from autoledger.operators.sales import PAYMENT_METHODS

__all__ = [
    "VIOLATION_COLUMNS",
    "FACT_NOT_NULL",
    "FACT_LENGTH_LIMITS",
    "RULE_FIELDS",
    "check_columns",
    "check_rules",
    "check_unique",
    "check_foreign_keys",
    "violation_summary",
]

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]

# Fact columns that may not be NULL (blank or unparseable text counts as NULL).
FACT_NOT_NULL = [
    "sale_date",
    "customer_id",
    "dealer_id",
    "salesperson_id",
    "car_id",
    "quantity",
    "unit_price",
    "total_price",
    "payment_method",
    "country",
]

# Text length limits of the fact columns, in characters.
FACT_LENGTH_LIMITS = {
    "customer_id": 10,
    "dealer_id": 10,
    "salesperson_id": 10,
    "payment_method": 20,
    "country": 50,
}

# Fields of a sale that the business rules read.
RULE_FIELDS = ["quantity", "unit_price", "total_price", "payment_method"]

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _explode_rules(df: DataFrame, table: str, key: Column, tests: list[tuple[str, Column]]) -> DataFrame:
    """One row per broken rule.

    Rows that break none are filtered out first: Spark moves the filter below a de-duplication of
    ``df``, which then holds only the few bad rows in memory.
    """
    broken = F.filter(
        F.array(*[F.when(test, F.lit(rule)) for rule, test in tests]), lambda r: r.isNotNull()
    )
    return df.filter(reduce(Column.__or__, [test for _, test in tests])).select(
        F.lit(table).alias("table_name"),
        F.explode(broken).alias("rule"),
        key.cast("string").alias("row_key"),
    )


def check_columns(sales_text: DataFrame, cleaned_cars: DataFrame) -> DataFrame:
    """NOT NULL, length and range violations of sales and cars.

    ``sales_text`` is the feed de-duplicated by txn_ref, with its fields as
    text; ``cleaned_cars`` is the cleaned catalogue before cars are rejected
    for length.
    """
    quantity_text = F.trim(F.col("quantity"))
    quantity_is_integer = F.coalesce(quantity_text.rlike(_INTEGER_TEXT), F.lit(False))
    missing = {
        "sale_date": parse_iso_date(F.col("sale_date")).isNull(),
        "quantity": ~quantity_is_integer,
        "unit_price": parse_decimal(F.col("unit_price"), 12, 2).isNull(),
        "total_price": parse_decimal(F.col("total_price"), 14, 2).isNull(),
        "car_id": F.col("car_id").isNull(),
    }
    tests = [
        (f"not_null:{c}", missing.get(c, is_blank(F.col(c)))) for c in FACT_NOT_NULL
    ]
    tests += [(f"length:{c}", F.length(F.col(c)) > limit) for c, limit in FACT_LENGTH_LIMITS.items()]
    quantity_value = F.when(quantity_is_integer, quantity_text.try_cast("decimal(38,0)"))
    tests.append(("range:quantity", quantity_is_integer & ~quantity_value.between(1, 32767)))
    fact = _explode_rules(sales_text, "fact_sales", F.col("txn_ref"), tests)

    car_tests = [(f"length:{c}", F.length(F.col(c)) > limit) for c, limit in CATALOG_LENGTH_LIMITS.items()]
    cars = _explode_rules(cleaned_cars, "dim_coche", F.col("coche_id"), car_tests)
    return fact.unionByName(cars)


def check_rules(sales_typed: DataFrame) -> DataFrame:
    """Business-rule violations of de-duplicated typed sales; NULL passes."""
    tests = [
        ("quantity_positive", F.col("quantity") <= 0),
        ("unit_price_positive", F.col("unit_price") <= 0),
        ("total_price_positive", F.col("total_price") <= 0),
        ("payment_method", ~F.col("payment_method").isin(PAYMENT_METHODS)),
    ]
    return _explode_rules(
        sales_typed, "fact_sales", F.col("txn_ref"), [(r, F.coalesce(t, F.lit(False))) for r, t in tests]
    )


def _repeats(df: DataFrame, table: str, column: str) -> DataFrame:
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("_times"))
        .filter(F.col("_times") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(f"unique:{column}").alias("rule"),
            F.col(column).cast("string").alias("row_key"),
        )
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated key values of the seven warehouse tables and two name columns.

    ``tables`` maps warehouse table names to DataFrames.  Name uniqueness is
    case-sensitive.
    """
    keys = {
        "dim_marca": ["marca_id", "nombre"],
        "dim_combustible": ["combustible_id", "tipo"],
        "dim_coche": ["coche_id"],
        "dim_customer": ["customer_id"],
        "dim_dealer": ["dealer_id"],
        "dim_salesperson": ["salesperson_id"],
        "fact_sales": ["sale_id"],
    }
    parts = [_repeats(tables[t], t, c) for t, columns in keys.items() if t in tables for c in columns]
    return reduce(DataFrame.unionByName, parts)


def _dangling(child: DataFrame, table: str, key: str, parent: DataFrame, parent_key: str, row_key: str) -> DataFrame:
    present = parent.select(F.col(parent_key).alias(key)).distinct()
    return (
        child.filter(F.col(key).isNotNull())
        .join(present, key, "left_anti")
        .select(
            F.lit(table).alias("table_name"),
            F.lit(f"fk:{key}").alias("rule"),
            F.col(row_key).cast("string").alias("row_key"),
        )
    )


def check_foreign_keys(
    sales_typed: DataFrame, dim_coche: DataFrame, dim_marca: DataFrame, dim_combustible: DataFrame
) -> DataFrame:
    """Sales naming no loaded car, and cars naming no brand or fuel row.

    A NULL reference is not a foreign key violation (NULL fuel is valid).
    """
    return reduce(
        DataFrame.unionByName,
        [
            _dangling(sales_typed, "fact_sales", "car_id", dim_coche, "coche_id", "txn_ref"),
            _dangling(dim_coche, "dim_coche", "marca_id", dim_marca, "marca_id", "coche_id"),
            _dangling(dim_coche, "dim_coche", "combustible_id", dim_combustible, "combustible_id", "coche_id"),
        ],
    )


def violation_summary(*violations: DataFrame) -> DataFrame:
    """Number of distinct violating rows per (table_name, rule)."""
    union = reduce(DataFrame.unionByName, [v.select(*VIOLATION_COLUMNS) for v in violations])
    return (
        union.groupBy("table_name", "rule")
        .agg(F.count_distinct("row_key").alias("violations"))
        .orderBy("table_name", "rule")
    )
