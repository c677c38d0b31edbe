"""Every job with DuckDB SQL returns exactly what the DuckDB query states,
on the smallest tables and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import duckdb
import pytest

from autoledger import jobs, duckdb_sql

RAW_TABLES = ["car_catalog", "sale_feed", "sale_batches", "markets", "brand_probes"]


def _normal(value):
    if isinstance(value, (float, Decimal)):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def _rows(rows):
    return sorted((tuple(_normal(v) for v in row) for row in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{jobs.table_path(folder, table)}')")
    return con


def _folders(data_root):
    folders = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.mark.parametrize("name", duckdb_sql.available())
def test_job_matches_duckdb_sql(spark, data_root, name):
    for folder in _folders(data_root):
        expected = _duck(folder).execute(duckdb_sql.query_sql(name)).fetchall()
        result = getattr(jobs, name)(spark, folder)
        assert _rows(result.collect()) == _rows(expected), f"{name} differs on {folder}"
