"""Stored warehouse: rebuild, append, refresh, preview and layouts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from autoledger import jobs
from autoledger.operators import warehouse
from autoledger.operators.sales import SALE_RULES, quarantine_sales
from autoledger.sources import raw


def _rebuild(spark, folder, root):
    return warehouse.rebuild_warehouse(
        spark,
        raw.read_catalog_raw(spark, jobs.table_path(folder, "car_catalog")),
        raw.read_sales_raw(spark, jobs.table_path(folder, "sale_feed")),
        root,
    )


def _snapshot(wh):
    return {name: sorted(map(tuple, wh.table(name).collect())) for name in warehouse.WAREHOUSE_TABLES}


def test_rebuild_twice_gives_the_same_tables(spark, sf_small, scratch):
    first = _snapshot(_rebuild(spark, sf_small, os.path.join(scratch, "wh")))
    second = _snapshot(_rebuild(spark, sf_small, os.path.join(scratch, "wh")))
    assert first == second
    ids = [r[1] for r in first["fact_sales"]]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_append_reaches_every_reader_once(spark, sf_medium, scratch):
    wh = _rebuild(spark, sf_medium, os.path.join(scratch, "wh"))
    before, old_max = wh.sales().count(), wh.sales().agg(F.max("sale_id")).first()[0]
    batches = raw.read_sale_batches(spark, jobs.table_path(sf_medium, "sale_batches"))
    status = {r["batch_no"]: r for r in warehouse.append_sale_batches(wh, batches).collect()}
    accepted = [b for b, r in status.items() if r["accepted"]]
    added = sum(status[b]["rows"] for b in accepted)
    assert accepted and len(accepted) < len(status) and added > 0
    for _ in range(2):
        counts = {r["tabla"]: r["registros"] for r in warehouse.table_row_counts(wh.tables()).collect()}
        assert counts["fact_sales"] == wh.sales().count() == spark.table("fact_sales").count() == before + added
        assert spark.table("v_ventas_por_marca").agg(F.sum("num_ventas")).first()[0] == before + added
        assert wh.table("annual_summary").agg(F.sum("num_ventas")).first()[0] == before + added
        new = wh.sales().filter(F.col("sale_id") > old_max)
        assert new.count() == new.select("sale_id").distinct().count() == added
        assert new.join(batches.filter(~F.col("batch_no").isin(accepted)), "txn_ref", "left_semi").isEmpty()
        warehouse.append_sale_batches(wh, batches)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert _rebuild(spark, sf_medium, wh.root).sales().count() == before
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_preview_writes_nothing(spark, sf_medium, scratch):
    wh = _rebuild(spark, sf_medium, os.path.join(scratch, "wh"))
    before = wh.sales().count()
    batches = raw.read_sale_batches(spark, jobs.table_path(sf_medium, "sale_batches")).drop("batch_no")
    staged = warehouse.preview_sales(wh, batches)
    assert staged.agg(F.max_by("txn_ref", "sale_id")).first() == staged.agg(F.max("txn_ref")).first()
    assert staged.agg(F.min("sale_id")).first()[0] == before + 1
    assert warehouse.preview_sales(wh, batches.withColumn("quantity", F.lit(0).cast("smallint"))).isEmpty()
    assert wh.sales().count() == before


def test_quarantine_keeps_unread_text(spark, sf_medium, scratch):
    feed = raw.read_sales_text(spark, jobs.table_path(sf_medium, "sale_feed"))
    cars = jobs._cars(spark, sf_medium)
    kept = quarantine_sales(raw.type_sales(feed, unread_text=True), cars).select("sale_date_text", "quantity_text", "unit_price_text").distinct().collect()
    found = {x for row in kept for x in row}
    assert {"2023-02-30", "99999", "N/A"} <= found


def test_layouts_keep_every_row(spark, sf_small, scratch):
    fact = jobs.load_sales(spark, sf_small)
    expected = sorted(map(tuple, fact.select("txn_ref", "sale_id").collect()))
    by_date = os.path.join(scratch, "by_date")
    warehouse.write_fact_by_date(fact, by_date)
    assert sorted(map(tuple, spark.read.parquet(by_date).select("txn_ref", "sale_id").collect())) == expected
    in_range = warehouse.read_fact_in_date_range(spark, by_date, "2023-03-01", "2023-05-31")
    plan = in_range._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sale_year" in plan
    by_country = os.path.join(scratch, "by_country")
    warehouse.write_fact_by_country(fact, by_country)
    assert sorted(map(tuple, spark.read.parquet(by_country).select("txn_ref", "sale_id").collect())) == expected
    by_car = warehouse.write_fact_by_car(fact, "fact_by_car_test", os.path.join(scratch, "by_car"), 8)
    assert sorted(map(tuple, by_car.select("txn_ref", "sale_id").collect())) == expected


def test_batch_outcomes_agree_with_the_appender(spark, data_root, sf_small, scratch):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = sf_small
    wh = _rebuild(spark, folder, os.path.join(scratch, "wh"))
    batches = raw.read_sale_batches(spark, jobs.table_path(folder, "sale_batches"))
    appended = warehouse.append_sale_batches(wh, batches).collect()
    status = {r["batch_no"]: (r["accepted"], r["rows"], r["bad_rows"]) for r in appended}
    outcomes = jobs.batch_outcomes(spark, folder).collect()
    assert {r["batch_no"]: (r["accepted"], r["rows"], r["bad_rows"]) for r in outcomes} == status
    for r in outcomes:
        named = [] if r["broken_rules"] is None else r["broken_rules"].split(", ")
        assert named == [rule for rule in SALE_RULES if r[f"bad_{rule}"] > 0]
        assert r["accepted"] == (r["broken_rules"] is None)


def test_checked_sales_are_stored_with_their_rules(spark, sf_small, scratch):
    wh = _rebuild(spark, sf_small, os.path.join(scratch, "wh"))
    checked = wh.table("checked_sales")
    assert checked.filter(F.size("rules") == 0).count() == wh.sales().count()
    assert checked.filter(F.size("rules") > 0).count() == wh.table("quarantine_sales").count()
