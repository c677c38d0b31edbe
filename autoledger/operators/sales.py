"""Validation and loading of the sales feed.

The feed holds resent copies of some transactions and a small share of bad
records.  Loading it:

1. collapses resent copies to one record per ``txn_ref`` (first arrival);
2. tests every record against the load rules in one pass, producing an array
   of broken rule names per record;
3. accepts the records that break nothing and quarantines the rest with each
   rule they break.

The only shuffles are the de-duplication (a hash aggregate on ``txn_ref``
with map-side combining; a transaction has only a few copies, so no key is
hot) and the lookup of the car in the loaded catalogue.  The catalogue is
about a hundredth of the feed; Spark broadcasts its key column when the
measured size is under the broadcast threshold and otherwise sort-merges,
with adaptive execution splitting the partition of a very popular car.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.functions.parsing import is_blank
from autoledger.operators.keys import assign_ids_by_date

__all__ = [
    "PAYMENT_METHODS",
    "SALE_RULES",
    "FACT_COLUMNS",
    "dedupe_sale_feed",
    "repaired_payment",
    "with_broken_rules",
    "checked_sales",
    "accepted_from_checked",
    "rejected_from_checked",
    "accepted_sales",
    "well_formed_sales",
    "quarantine_sales",
    "assign_sale_ids",
    "load_sales",
    "build_id_dimension",
]

# The accepted payment methods, compared exactly (case and spaces matter).
PAYMENT_METHODS = ["Cash", "Financing", "Leasing"]

# Largest quantity of one sale (the range of a smallint).
MAX_QUANTITY = 32767

# Text length limits of the fact columns, in characters.
SALE_LENGTH_LIMITS: dict[str, int] = {
    "customer_id": 10,
    "dealer_id": 10,
    "salesperson_id": 10,
    "country": 50,
}

# Rule names of the load, in the order they are reported.
SALE_RULES = [
    "sale_date",
    "quantity",
    "unit_price",
    "total_price",
    "customer_id",
    "dealer_id",
    "salesperson_id",
    "country",
    "payment_method",
    "car_id",
]

FACT_COLUMNS = [
    "txn_ref",
    "sale_id",
    "sale_date",
    "customer_id",
    "dealer_id",
    "salesperson_id",
    "coche_id",
    "quantity",
    "unit_price",
    "total_price",
    "payment_method",
    "country",
]

_SALE_FIELDS = [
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


def dedupe_sale_feed(typed: DataFrame) -> DataFrame:
    """One record per txn_ref: its fields, the earliest ``received_at`` and
    ``copies``, the number of times it was received.

    Resent copies carry the same fields and differ only in arrival time, so
    grouping by all fields keeps exactly one row per transaction.  The
    aggregation buffer is fixed-width (a minimum and a count), so Spark runs
    it as a hash aggregate with map-side combining, without sorting the feed.
    Fields that ``typed`` lacks are left out: a caller that needs only a few
    selects them first, and no more than these are held in memory.
    """
    extra = [c for c in typed.columns if c not in {"txn_ref", "received_at", *_SALE_FIELDS}]
    fields = extra + [c for c in _SALE_FIELDS if c in typed.columns]
    return typed.groupBy("txn_ref", *fields).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies")
    )


def _missing_or_longer(column: str, limit: int) -> Column:
    return is_blank(F.col(column)) | (F.length(F.col(column)) > limit)


def _rule_tests(car_known: Column) -> dict[str, Column]:
    """Each rule name mapped to a test that is true when the rule is broken."""
    tests = {
        "sale_date": F.col("sale_date").isNull(),
        "quantity": F.col("quantity").isNull() | ~F.col("quantity").between(1, MAX_QUANTITY),
        "unit_price": F.col("unit_price").isNull() | (F.col("unit_price") <= 0),
        "total_price": F.col("total_price").isNull() | (F.col("total_price") <= 0),
    }
    for column, limit in SALE_LENGTH_LIMITS.items():
        tests[column] = _missing_or_longer(column, limit)
    tests["payment_method"] = ~F.coalesce(F.col("payment_method").isin(PAYMENT_METHODS), F.lit(False))
    tests["car_id"] = ~car_known
    return {rule: tests[rule] for rule in SALE_RULES}


def _broken_rules(car_known: Column) -> Column:
    broken = [F.when(test, F.lit(rule)) for rule, test in _rule_tests(car_known).items()]
    return F.filter(F.array(*broken), lambda rule: rule.isNotNull())


def repaired_payment(method: Column) -> Column:
    """The accepted payment method that ``method`` is but for outer spaces and the case of ASCII
    letters; any other text unchanged."""
    folded = F.translate(F.trim(method), string.ascii_uppercase, string.ascii_lowercase)
    known = F.coalesce(*[F.when(folded == name.lower(), F.lit(name)) for name in PAYMENT_METHODS])
    return F.coalesce(known, method)


def with_broken_rules(deduped: DataFrame, cars: DataFrame) -> DataFrame:
    """``deduped`` plus ``rules``: the array of load rules each record breaks.

    ``cars`` is the loaded catalogue; a sale whose car_id is not among its
    ``coche_id`` values breaks the ``car_id`` rule.
    """
    known = cars.select(F.col("coche_id").alias("car_id"), F.lit(True).alias("_car_known"))
    joined = deduped.join(known, "car_id", "left")
    rules = _broken_rules(F.coalesce(F.col("_car_known"), F.lit(False)))
    return joined.select(*deduped.columns, rules.alias("rules"))


def checked_sales(typed: DataFrame, cars: DataFrame) -> DataFrame:
    """The de-duplicated feed with the array of rules each record breaks."""
    return with_broken_rules(dedupe_sale_feed(typed), cars)


def accepted_from_checked(checked: DataFrame) -> DataFrame:
    """Accepted sales (no broken rule) from ``checked_sales`` rows."""
    return checked.filter(F.size("rules") == 0).select(
        "txn_ref",
        "sale_date",
        "customer_id",
        "dealer_id",
        "salesperson_id",
        F.col("car_id").alias("coche_id"),
        "quantity",
        "unit_price",
        "total_price",
        "payment_method",
        "country",
    )


def rejected_from_checked(checked: DataFrame) -> DataFrame:
    """Rejected records with raw fields, copy count and rules, from ``checked_sales`` rows."""
    return checked.filter(F.size("rules") > 0)


def accepted_sales(typed: DataFrame, cars: DataFrame) -> DataFrame:
    """The accepted sales, without ids: one row per txn_ref breaking no rule."""
    return accepted_from_checked(checked_sales(typed, cars))


def well_formed_sales(typed: DataFrame) -> DataFrame:
    """Sales that break no rule of their own; whether the catalogue holds their car isn't looked up.

    For reports that join with the catalogue anyway: they can aggregate these sales by car first,
    and the join then leaves out unknown cars.
    """
    return accepted_from_checked(dedupe_sale_feed(typed).withColumn("rules", _broken_rules(F.lit(True))))


def quarantine_sales(typed: DataFrame, cars: DataFrame) -> DataFrame:
    """Every rejected record with its raw fields, copy count and broken rules.

    Copies of a record break the same rules, so only the rejected ones are brought together.
    """
    rejected = dedupe_sale_feed(rejected_from_checked(with_broken_rules(typed, cars)))
    return rejected.select(*[c for c in rejected.columns if c != "rules"], "rules")


def assign_sale_ids(sales: DataFrame, start: int = 0) -> DataFrame:
    """Add ``sale_id``: start+1 .. start+N in (sale_date, txn_ref) order."""
    return assign_ids_by_date(sales, "sale_date", "txn_ref", "sale_id", start=start)


def load_sales(typed: DataFrame, cars: DataFrame, start: int = 0) -> DataFrame:
    """The fact table: accepted sales with their ids, in FACT_COLUMNS order."""
    return assign_sale_ids(accepted_sales(typed, cars), start).select(*FACT_COLUMNS)


def build_id_dimension(fact: DataFrame, column: str) -> DataFrame:
    """A dimension of the distinct values of one id column of accepted sales."""
    return fact.select(column).distinct()
