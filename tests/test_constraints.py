"""Every table check against made-up rows that break it, next to rows that just pass."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from autoledger import jobs
from autoledger.operators import constraints, sales as sales_ops
from autoledger.sources import raw

GOOD = {"txn_ref": 1, "sale_date": "2024-02-29", "customer_id": "CL00000001", "dealer_id": "DL001", "salesperson_id": "SP0001", "car_id": 5, "quantity": "32767", "unit_price": "0.01", "total_price": "0.01", "payment_method": "Cash", "country": "x" * 50}
TEXT = ", ".join(f"{c} {'long' if c in ('txn_ref', 'car_id') else 'string'}" for c in GOOD)
CAR = {"coche_id": 1, "marca": "m" * 100, "modelo": "m" * 150, "motor": None, "cc_bateria": "c" * 50, "caballos_hp": None, "torque_nm": None, "asientos": "1234567890"}


def found(violations):
    return sorted(map(tuple, violations.select("table_name", "rule", "row_key").collect()))


def before_grouping(df, capsys):
    """The part of the plan that is done before records are brought together by txn_ref."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    return plan[plan.rindex("HashAggregate(keys=[txn_ref"):]


def received(spark):
    return spark.createDataFrame([(*GOOD.values(), 1)], TEXT + ", received_at long")


@pytest.mark.parametrize(
    ("changes", "rules"),
    [
        ({}, []),
        ({"sale_date": "2023-02-29"}, ["not_null:sale_date"]),
        ({"customer_id": " "}, ["not_null:customer_id"]),
        ({"customer_id": "CL000000001"}, ["length:customer_id"]),
        ({"dealer_id": None, "salesperson_id": ""}, ["not_null:dealer_id", "not_null:salesperson_id"]),
        ({"car_id": None}, ["not_null:car_id"]),
        ({"quantity": "32768"}, ["range:quantity"]),
        ({"quantity": "0"}, ["range:quantity"]),
        ({"quantity": "one"}, ["not_null:quantity"]),
        ({"unit_price": "N/A", "total_price": None}, ["not_null:total_price", "not_null:unit_price"]),
        ({"country": "x" * 51}, ["length:country"]),
    ],
)
def test_columns_of_sales(spark, changes, rules):
    sales = spark.createDataFrame([tuple((GOOD | changes).values())], TEXT)
    cars = spark.createDataFrame([tuple(CAR.values())], "coche_id long, " + ", ".join(f"{c} string" for c in list(CAR)[1:]))
    assert found(constraints.check_columns(sales, cars)) == [("fact_sales", rule, "1") for rule in rules]


def test_columns_of_cars(spark):
    long = CAR | {"coche_id": 7, "marca": "m" * 101, "asientos": "12345678901"}
    cars = spark.createDataFrame([tuple(CAR.values()), tuple(long.values())], "coche_id long, " + ", ".join(f"{c} string" for c in list(CAR)[1:]))
    assert found(constraints.check_columns(spark.createDataFrame([], TEXT), cars)) == [("dim_coche", "length:asientos", "7"), ("dim_coche", "length:marca", "7")]


def test_unique_keys_and_names(spark):
    brands = spark.createDataFrame([(1, "A"), (1, "B"), (2, "a"), (3, "B"), (4, "B")], "marca_id int, nombre string")
    fact = spark.createDataFrame([(1,), (2,), (2,)], "sale_id long")
    dealers = spark.createDataFrame([("x",), ("X",)], "dealer_id string")
    violations = constraints.check_unique({"dim_marca": brands, "fact_sales": fact, "dim_dealer": dealers})
    assert found(violations) == [("dim_marca", "unique:marca_id", "1"), ("dim_marca", "unique:nombre", "B"), ("fact_sales", "unique:sale_id", "2")]


def test_rules_and_summary(spark):
    rows = [(1, 0, Decimal("1"), Decimal("-1"), "Cash"), (2, 1, Decimal("0"), Decimal("1"), "cash"), (3, None, None, None, None), (4, -1, Decimal("1"), Decimal("1"), "Leasing")]
    sales = spark.createDataFrame(rows, "txn_ref long, quantity int, unit_price decimal(12,2), total_price decimal(14,2), payment_method string")
    broken = constraints.check_rules(sales)
    assert found(broken) == [("fact_sales", "payment_method", "2"), ("fact_sales", "quantity_positive", "1"), ("fact_sales", "quantity_positive", "4"), ("fact_sales", "total_price_positive", "1"), ("fact_sales", "unit_price_positive", "2")]
    counts = {r.rule: r.violations for r in constraints.violation_summary(broken, broken).collect()}
    assert counts == {"payment_method": 1, "quantity_positive": 2, "total_price_positive": 1, "unit_price_positive": 1}


def test_people_are_checked_without_numbering_sales(spark, sf_small, capsys):
    jobs._staged_tables(spark, sf_small)["dim_customer"].explain()
    assert "Window" not in capsys.readouterr().out


def test_only_sales_with_violations_are_brought_together_for_columns(spark, capsys):
    cars = spark.createDataFrame([], "coche_id long, " + ", ".join(f"{c} string" for c in list(CAR)[1:]))
    assert "Filter" in before_grouping(constraints.check_columns(sales_ops.dedupe_sale_feed(received(spark)), cars), capsys)


def test_only_sales_with_violations_are_brought_together_for_rules(spark, capsys):
    typed = raw.type_sales(sales_ops.dedupe_sale_feed(received(spark)))
    assert "Filter" in before_grouping(constraints.check_rules(typed), capsys)


def test_rules_bring_together_only_the_fields_they_read(spark, scratch, capsys):
    # Made up for the test: sale 2 was received twice and names no accepted payment method.
    bad = received(spark).withColumns({"txn_ref": F.lit(2).cast("long"), "payment_method": F.lit("Barter")})
    feed = received(spark).union(bad).union(bad.withColumn("received_at", F.lit(9).cast("long")))
    feed.withColumn("received_at", F.timestamp_seconds("received_at")).write.parquet(f"{scratch}/sale_feed.parquet")
    broken = jobs.check_rules(spark, scratch)
    assert found(broken) == [("fact_sales", "payment_method", "2")]
    grouped = before_grouping(broken, capsys)
    assert "Filter" in grouped and "payment_method" in grouped and "country" not in grouped


def test_references_are_brought_together_without_other_fields(spark, sf_small, capsys):
    feed = spark.createDataFrame([(1, 5, 2), (1, 5, 1), (2, None, 1)], "txn_ref long, car_id long, received_at long")
    assert sorted(map(tuple, sales_ops.dedupe_sale_feed(feed).collect())) == [(1, 5, 1, 2), (2, None, 1, 1)]
    assert "country" not in before_grouping(jobs.check_foreign_keys(spark, sf_small), capsys)


def test_only_rejected_sales_are_brought_together(spark, capsys):
    cars = spark.createDataFrame([(5,)], "coche_id long")
    bad = received(spark).withColumns({"txn_ref": F.lit(2).cast("long"), "payment_method": F.lit("Barter")})
    later = bad.withColumn("received_at", F.lit(9).cast("long"))
    rejected = sales_ops.quarantine_sales(raw.type_sales(received(spark).union(later).union(bad)), cars)
    assert [(r.txn_ref, r.received_at, r.copies, r.rules) for r in rejected.collect()] == [(2, 1, 2, ["payment_method"])]
    assert "Join" in before_grouping(rejected, capsys)
