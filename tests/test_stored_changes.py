"""Changes to the stored warehouse: batches taken out again and repaired sales loaded."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from autoledger import jobs
from autoledger.operators import editions, warehouse
from autoledger.sources import raw


@pytest.fixture()
def wh(spark, sf_small, scratch):
    return warehouse.rebuild_warehouse(
        spark,
        raw.read_catalog_raw(spark, jobs.table_path(sf_small, "car_catalog")),
        raw.read_sales_raw(spark, jobs.table_path(sf_small, "sale_feed"), unread_text=True),
        os.path.join(scratch, "wh"),
    )


def contents(wh):
    return {name: sorted(map(tuple, wh.table(name).collect()), key=str) for name in [*warehouse.WAREHOUSE_TABLES, "annual_summary", "quarantine_sales"]}


def batch(wh, numbers, customers):
    """Made-up batches of one sale each, by the given customers."""
    sale = wh.sales().limit(1).withColumnRenamed("coche_id", "car_id").drop("sale_id", "txn_ref", "customer_id")
    keys = wh.spark.createDataFrame([(9_000_000_000 + n, n, c) for n, c in zip(numbers, customers)], "txn_ref long, batch_no int, customer_id string")
    return keys.crossJoin(sale).withColumn("received_at", F.lit("2025-07-01").cast("timestamp_ntz"))


def test_withdrawn_batch_leaves_no_trace(wh):
    before = contents(wh)
    warehouse.append_sale_batches(wh, batch(wh, [1, 2, 3], ["CL99999991", "CL99999992", "CL99999993"]))
    appended = contents(wh)
    assert warehouse.withdraw_sale_batch(wh, 2)
    after = contents(wh)
    assert len(after["fact_sales"]) == len(before["fact_sales"]) + 2
    assert set(after["fact_sales"]) == {r for r in appended["fact_sales"] if r[0] != 9_000_000_002}
    assert set(after["dim_customer"]) == set(appended["dim_customer"]) - {("CL99999992",)}
    assert wh.table("annual_summary").agg(F.sum("num_ventas")).first()[0] == len(after["fact_sales"])
    assert wh.spark.table("v_ventas_por_marca").agg(F.sum("num_ventas")).first()[0] == len(after["fact_sales"])
    held = {r.batch_no: (r.accepted, r.stored_rows) for r in warehouse.stored_batches(wh).collect()}
    assert held == {1: (True, 1), 2: (True, 0), 3: (True, 1)}
    for unknown in (2, 77):
        assert not warehouse.withdraw_sale_batch(wh, unknown)
        assert contents(wh) == after
    assert warehouse.withdraw_sale_batch(wh, 1) and warehouse.withdraw_sale_batch(wh, 3)
    assert contents(wh) == before


def test_interrupted_withdrawal_changes_nothing(wh):
    warehouse.append_sale_batches(wh, batch(wh, [1, 2], ["CL99999991", "CL99999992"]))
    before = contents(wh)
    # What a write leaves that ended before its last step: files without the mark of completion.
    wh.sales().limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(editions.folder(wh.load_path(1), 2))
    assert contents(wh) == before
    assert warehouse.withdraw_sale_batch(wh, 1)
    assert len(contents(wh)["fact_sales"]) == len(before["fact_sales"]) - 1


def test_repaired_sales_move_once(wh, monkeypatch):
    before = contents(wh)
    spelled = {r.txn_ref: r.payment_method for r in wh.table("quarantine_sales").collect()}
    rules = {r.txn_ref: r.rules for r in wh.table("quarantine_sales").collect()}
    repairable = {t for t, p in spelled.items() if p and p.strip(" ").capitalize() in ("Cash", "Financing", "Leasing") and rules[t] == ["payment_method"]}
    assert repairable
    replace = editions.replace
    with monkeypatch.context() as failing:  # the fact is written, the quarantine isn't
        failing.setattr(editions, "replace", lambda rows, path: 1 / 0 if "quarantine" in path else replace(rows, path))
        with pytest.raises(ZeroDivisionError):
            warehouse.reload_repaired_sales(wh)
    outcome = {r.txn_ref: r for r in warehouse.reload_repaired_sales(wh).collect()}
    after = contents(wh)
    assert set(outcome) == set(spelled)
    assert {t for t, r in outcome.items() if r.recovered} == repairable
    assert all(r.recovered == (r.broken_rules == 0) for r in outcome.values())
    assert set(before["fact_sales"]) <= set(after["fact_sales"])
    new = sorted(set(after["fact_sales"]) - set(before["fact_sales"]), key=lambda r: r[1])
    assert {r[0] for r in new} == repairable and len(after["fact_sales"]) == len(before["fact_sales"]) + len(repairable)
    assert [r[1] for r in new] == list(range(len(before["fact_sales"]) + 1, len(after["fact_sales"]) + 1))
    assert {r.txn_ref for r in wh.table("quarantine_sales").collect()} == set(spelled) - repairable
    assert not any(r.recovered for r in warehouse.reload_repaired_sales(wh).collect())
    assert contents(wh) == after


def test_brand_view_and_function_agree_after_an_append(spark, sf_small):
    rows = jobs.current_brand_sales(spark, sf_small).collect()
    assert rows and all(r.ingresos_funcion == r.ingresos_totales for r in rows)
    assert sum(r.num_ventas for r in rows) == spark.table("fact_sales").count()
