"""Pieces of the streaming job that run on plain DataFrames: batch verdicts
and versioned summary snapshots."""

from __future__ import annotations

import datetime
import os

from pyspark import SparkFiles

from autoledger.sources.raw import SALES_RAW_SCHEMA
from autoledger.streaming import ingest


def test_one_bad_record_rejects_its_whole_batch(spark):
    rows = [
        # Made-up checked records: feed rows (no batch) and rows of batches 1 and 2.
        (1, None, []),
        (2, None, ["quantity"]),
        *[(10 + i, 1, []) for i in range(50)],
        (99, 1, ["car_id", "country"]),
        (100, 2, []),
        (101, 2, []),
    ]
    checked = spark.createDataFrame(rows, "txn_ref long, batch_no int, rules array<string>")
    verdict = {r["txn_ref"]: r["accepted"] for r in ingest._judge(checked).collect()}
    assert len(verdict) == len(rows)
    assert verdict[1] is True and verdict[2] is False
    assert not any(verdict[t] for t, b, _ in rows if b == 1)
    assert verdict[100] and verdict[101]


def test_snapshot_reads_the_latest_committed_version(spark, scratch):
    path = os.path.join(scratch, "summary")
    for version, total in [(1, 10), (2, 25)]:
        spark.createDataFrame([("2024-01-01", total)], "sale_date string, ingresos long").write.parquet(
            os.path.join(path, f"version={version}")
        )
    # A folder left by an interrupted write has no success marker and is ignored.
    os.makedirs(os.path.join(path, "version=3"))
    assert ingest.read_snapshot(spark, path).collect()[0]["ingresos"] == 25
    assert ingest.read_snapshot(spark, path, before=2).collect()[0]["ingresos"] == 10
    assert ingest.read_snapshot(spark, path, before=1) is None
    assert ingest.read_snapshot(spark, os.path.join(scratch, "missing")) is None


def test_finished_runs_leave_no_state_on_executors(spark, scratch):
    cars = spark.createDataFrame([(1, "Audi")], "coche_id long, marca string")
    tables = ingest.StreamTables(os.path.join(scratch, "tables"), summaries=("annual",))
    local = os.path.dirname(SparkFiles.getRootDirectory())
    states = lambda: {name for name in os.listdir(local) if name.startswith("StateStoreId")}
    before = states()
    for day in (1, 2):
        # Made-up sales; the first one is sent again on the second day.
        sales = [(ref, "2024-01-0%d" % ref, "C1", "D1", "S1", 1, "1", "10.00", "10.00", "Cash", "Spain", datetime.datetime(2024, 1, day)) for ref in (1, day)]
        spark.createDataFrame(sales, SALES_RAW_SCHEMA).write.parquet(os.path.join(scratch, "landing", f"day-{day}"))
        ingest.run_sales_stream(spark, os.path.join(scratch, "landing", "*"), cars, tables, max_files_per_trigger=None)
    assert states() <= before
    assert [r["num_ventas"] for r in ingest.annual_summary_from_partials(spark, tables).collect()] == [2]
