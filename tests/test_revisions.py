"""Corrections of stored sales and merged cars, on a small warehouse made up for the test."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest

from autoledger.operators import editions, revisions, warehouse

CARS = "car_id long, brand string, model string, engine string, capacity string, power string, top_speed string, acceleration string, price string, fuel string, seats string, torque string"
SALES = "txn_ref long, sale_date date, customer_id string, dealer_id string, salesperson_id string, car_id long, quantity smallint, unit_price decimal(12,2), total_price decimal(14,2), payment_method string, country string, received_at timestamp_ntz"
MODELS = [(1, "Aro", "One"), (2, "ARO", " one "), (3, "Aro", "Two"), (4, "Bel", "One"), (5, "Aro", "ONE")]
DAY = datetime.date(2023, 5, 1)


def sale(ref, car=1, customer="C1", day=DAY, total="100.00", method="Cash"):
    return (ref, day, customer, "D1", "S1", car, 1, Decimal(total), Decimal(total), method, "Spain", datetime.datetime(2023, 6, 1))


@pytest.fixture()
def wh(spark, scratch):
    cars = spark.createDataFrame([(*m, "e", "c", "p", "200", "5.0", "$9,000", "Petrol", "5", "t") for m in MODELS], CARS)
    sales = [sale(1), sale(2, car=2), sale(3, car=5, customer="C2"), sale(4, car=4, customer="C3"), sale(5, method="Barter")]
    return warehouse.rebuild_warehouse(spark, cars, spark.createDataFrame(sales, SALES), os.path.join(scratch, "wh"))


def contents(wh):
    return {name: sorted(map(tuple, wh.table(name).collect()), key=str) for name in [*warehouse.WAREHOUSE_TABLES, "annual_summary", "quarantine_sales"]}


def corrections(wh):
    rows = [
        (*sale(1), True),
        (*sale(2, car=3, customer="C9", day=datetime.date(2022, 5, 1), total="70.00"), False),
        (*sale(3, customer="C8", method="Barter"), False),
        (*sale(5), False),  # in quarantine, so not in the fact
        (*sale(77), True),
    ]
    return wh.spark.createDataFrame(rows, SALES + ", cancels boolean")


def test_corrections_change_their_sales_alone(wh):
    before = {r.txn_ref: r for r in wh.sales().collect()}
    outcome = {r.txn_ref: tuple(r)[1:] for r in revisions.apply_sale_corrections(wh, corrections(wh)).collect()}
    assert outcome == {
        1: ("cancelada", None, None),
        2: ("corregida", datetime.date(2022, 5, 1), Decimal("70.00")),
        3: ("rechazada", DAY, Decimal("100.00")),
        5: ("rechazada", None, None),
        77: ("rechazada", None, None),
    }
    after = {r.txn_ref: r for r in wh.sales().collect()}
    assert set(after) == {2, 3, 4} and after[3] == before[3] and after[4] == before[4]
    assert (after[2].sale_id, after[2].coche_id, after[2].customer_id) == (before[2].sale_id, 3, "C9")
    assert {r.customer_id for r in wh.table("dim_customer").collect()} == {"C9", "C2", "C3"}
    assert {r.anio: r.num_ventas for r in wh.table("annual_summary").groupBy("anio").agg({"num_ventas": "sum"}).withColumnRenamed("sum(num_ventas)", "num_ventas").collect()} == {2022: 1, 2023: 2}
    stored, edition = contents(wh), editions.newest(wh.spark, wh.load_path(0))
    revisions.apply_sale_corrections(wh, corrections(wh))
    assert contents(wh) == stored and editions.newest(wh.spark, wh.load_path(0)) == edition


def test_merged_cars_hand_over_their_sales(wh, monkeypatch):
    before = contents(wh)
    by_brand = sorted(map(tuple, wh.spark.table("v_ventas_por_marca").collect()))
    replace = editions.replace
    with monkeypatch.context() as failing:  # sales have moved, the catalogue isn't written
        failing.setattr(editions, "replace", lambda rows, path: 1 / 0 if path.endswith("dim_coche") else replace(rows, path))
        with pytest.raises(ZeroDivisionError):
            revisions.merge_duplicate_models(wh)
    assert sorted(map(tuple, revisions.merge_duplicate_models(wh).collect())) == [(1, 1, 3), (2, 1, 0), (3, 3, 0), (4, 4, 1), (5, 1, 0)]
    after = contents(wh)
    assert after["dim_coche"] == [r for r in before["dim_coche"] if r[0] not in (2, 5)]
    assert [r[:6] + r[7:] for r in after["fact_sales"]] == [r[:6] + r[7:] for r in before["fact_sales"]]
    assert after["annual_summary"] == before["annual_summary"]
    assert sorted(map(tuple, wh.spark.table("v_ventas_por_marca").collect())) == by_brand
    assert sorted(map(tuple, revisions.merge_duplicate_models(wh).collect())) == [(1, 1, 3), (3, 3, 0), (4, 4, 1)]
    assert contents(wh) == after


def test_later_sales_may_name_a_merged_car(wh):
    revisions.merge_duplicate_models(wh)
    late = wh.spark.createDataFrame([(*sale(9, car=5), 1)], SALES + ", batch_no int")
    assert [r.accepted for r in warehouse.append_sale_batches(wh, late).collect()] == [True]
    assert {r.txn_ref: r.coche_id for r in wh.sales().collect()}[9] == 1
