"""Numbering by date, and the bucketed fact: ids, sizes of buckets, joins and plans."""

from __future__ import annotations

import collections
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from autoledger import jobs
from autoledger.operators import keys, warehouse


@pytest.mark.parametrize("range_bits", [2, 20])
def test_ids_follow_date_and_reference(spark, range_bits):
    rows = [(f"2024-01-{1 + i * i % 5:02d}", (i * 7919) % 1000 - 300) for i in range(500)]
    sales = spark.createDataFrame(rows, "day string, ref long").withColumn("day", F.to_date("day")).repartition(7)
    found = keys.assign_ids_by_date(sales, "day", "ref", "id", start=40, range_bits=range_bits).collect()
    assert [(str(r.day), r.ref) for r in sorted(found, key=lambda r: r.id)] == sorted(rows)
    assert sorted(r.id for r in found) == list(range(41, 541))
    assert keys.assign_ids_by_date(sales.limit(0), "day", "ref", "id").count() == 0


def test_popular_car_is_split_over_buckets(spark, scratch):
    cars = [1] * 6000 + [2] * 1000 + list(range(3, 5003))
    fact = spark.createDataFrame([(i, car) for i, car in enumerate(cars)], "txn_ref long, coche_id long")
    path = os.path.join(scratch, "by_car")
    stored = warehouse.write_fact_by_car(fact, "sliced_fact_test", path, 8)
    assert sorted(map(tuple, stored.collect())) == sorted((i, c) for i, c in enumerate(cars))
    sizes = collections.Counter()
    for file in glob.glob(f"{path}/*.parquet"):
        sizes[file.split("_")[-1].split(".")[0]] += pq.read_metadata(file).num_rows
    assert len(sizes) == 8 and max(sizes.values()) < 2 * len(cars) / 8
    catalog = spark.createDataFrame([(c, f"m{c}") for c in range(2, 5003)] + [(1, "m1")], "coche_id long, modelo string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = warehouse.join_by_car("sliced_fact_test", catalog)
        plan = joined._jdf.queryExecution().sparkPlan().toString()
        assert "Bucketed: true" in joined._jdf.queryExecution().executedPlan().toString(), plan
        assert {(r.txn_ref, r.coche_id, r.modelo) for r in joined.collect()} == {(i, c, f"m{c}") for i, c in enumerate(cars)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_reports_by_brand_aggregate_by_car_before_the_join(spark, sf_small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (jobs.sales_by_brand, jobs.top_brands_by_year, jobs.fuel_market_share, jobs.compare_brands):
            plan = report(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
            joins = [i for i, line in enumerate(plan) if "Join" in line and "coche_id" in line]
            assert joins, report
            for i in joins:  # the side with the sales is a grouped one
                assert any("Aggregate [coche_id" in line or "Aggregate [car_id" in line for line in plan[i + 1 : i + 4]), plan[i : i + 6]
            assert not any("Join" in line and "car_id" in line and "coche_id" in line and "LeftOuter" in line for line in plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_bucketed_fact_is_worked_out_twice_at_most(spark, scratch):
    worked_out = spark.sparkContext.accumulator(0)

    def count(row):
        worked_out.add(1)
        return row

    rows = spark.sparkContext.parallelize([(i, i % 50) for i in range(1000)], 2).map(count)
    fact = spark.createDataFrame(rows, "txn_ref long, coche_id long")
    assert warehouse.write_fact_by_car(fact, "counted_fact_test", os.path.join(scratch, "by_car"), 4).count() == 1000
    assert worked_out.value <= 2000
