"""Loading a small made-up catalogue and sales feed with odd rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from autoledger.operators import catalog, sales
from autoledger.sources.raw import CATALOG_RAW_SCHEMA, SALES_RAW_SCHEMA, type_sales

T = datetime.datetime


def _catalog(spark):
    # Invented catalogue rows: a repeat, brand spellings, a too-long model.
    rows = [
        (1, "Valcor", "Arden 3", "1.5L", "1,498 cc", "150 hp", "205 km/h", "8.9 sec", "$38,900", "Petrol", "5", "250 Nm"),
        (1, "Valcor", "Arden 3", "1.5L", "1,498 cc", "150 hp", "205 km/h", "8.9 sec", "$38,900", "Petrol", "5", "250 Nm"),
        (2, " VALCOR ", "arden 3 ", None, None, None, "N/A", None, "$0", None, None, None),
        (3, "Merani", "Zeta", "EV", "100 kWh", "300 hp", "250km/h", "3.25 s", "45000", "EV", "4", "400 Nm"),
        (4, "Merani", "M" * 151, "V8", "4,000 cc", "500 hp", "300 km/h", "4 s", "$120,000", "Gasoline", "2", "600 Nm"),
        (5, "Ferrox", "Rosso", "V12", "6,500 cc", "800 hp", "340 km/h", "2.9 sec", "$1,309,600", "Petrol (Hybrid)", "2", "700 Nm"),
    ]
    return spark.createDataFrame(rows, CATALOG_RAW_SCHEMA)


def _feed(spark):
    # Invented sale records: a resent copy, and one record per broken rule.
    base = ("2023-01-10", "CL00000001", "DL001", "SP0001", 1, "1", "100.00", "100.00", "Cash", "Spain")
    rows = [
        (10, *base, T(2023, 1, 10, 9)),
        (10, *base, T(2023, 3, 1, 9)),
        (11, "2023-01-10", "CL00000002", "DL001", "SP0002", 3, "2", "50.00", "95.00", "Leasing", "México", T(2023, 1, 11)),
        (12, "2022-12-31", "CL00000002", "DL002", "SP0002", 5, "1", "900.00", "900.00", "Financing", "Spain", T(2024, 2, 1)),
        (20, "2023-02-30", *base[1:], T(2023, 3, 2)),
        (21, *base[:5], "0", *base[6:], T(2023, 3, 2)),
        (22, *base[:5], "99999", *base[6:], T(2023, 3, 2)),
        (23, *base[:5], "", *base[6:], T(2023, 3, 2)),
        (24, *base[:6], "N/A", *base[7:], T(2023, 3, 2)),
        (25, *base[:7], "-1.00", *base[8:], T(2023, 3, 2)),
        (26, base[0], "CL000000011", *base[2:], T(2023, 3, 2)),
        (27, base[0], base[1], None, *base[3:], T(2023, 3, 2)),
        (28, *base[:8], "cash", base[9], T(2023, 3, 2)),
        (29, *base[:8], "Crypto", base[9], T(2023, 3, 2)),
        (30, *base[:3], "SP0001", 999, *base[5:], T(2023, 3, 2)),
        (31, *base[:3], "SP0001", 4, *base[5:], T(2023, 3, 2)),
        (32, *base[:9], "X" * 52, T(2023, 3, 2)),
        (33, *base[:9], "  ", T(2023, 3, 2)),
    ]
    return spark.createDataFrame(rows, SALES_RAW_SCHEMA)


def test_catalog_load_folds_brands_and_rejects_long_text(spark):
    cars = catalog.load_catalog(_catalog(spark))
    got = {r["coche_id"]: r for r in cars.collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert got[1]["marca"] == got[2]["marca"] == "VALCOR"
    assert got[2]["modelo"] == "arden 3 "
    assert got[2]["precio_usd"] is None and got[2]["velocidad_max_kmh"] is None
    assert got[3]["combustible"] == "Electric" and got[3]["aceleracion_0_100"] == Decimal("3.3")
    assert got[5]["combustible"] == "Hybrid" and got[5]["precio_usd"] == Decimal("1309600.00")
    rejects = catalog.catalog_rejects(_catalog(spark)).collect()
    assert [(r["car_id"], list(r["rules"])) for r in rejects] == [(4, ["length:modelo"])]


def test_dimensions_have_distinct_stable_ids(spark):
    cars = catalog.load_catalog(_catalog(spark))
    brands = catalog.build_brand_dimension(cars).collect()
    again = catalog.build_brand_dimension(cars.repartition(3)).collect()
    assert sorted(map(tuple, brands)) == sorted(map(tuple, again))
    assert sorted(r["nombre"] for r in brands) == ["FERROX", "MERANI", "VALCOR"]
    assert sorted(r["marca_id"] for r in brands) == [1, 2, 3]
    fuels = catalog.build_fuel_dimension(cars).collect()
    assert sorted(r["tipo"] for r in fuels) == ["Electric", "Hybrid", "Petrol"]
    dim = catalog.build_catalog(cars, catalog.build_brand_dimension(cars), catalog.build_fuel_dimension(cars))
    rows = {r["coche_id"]: r for r in dim.collect()}
    assert len(rows) == 4 and rows[2]["combustible_id"] is None


def test_sales_accept_quarantine_partition_the_feed(spark):
    cars = catalog.load_catalog(_catalog(spark))
    typed = type_sales(_feed(spark))
    accepted = sales.accepted_sales(typed, cars)
    rejected = sales.quarantine_sales(typed, cars)
    ok = {r["txn_ref"] for r in accepted.collect()}
    bad = {r["txn_ref"]: set(r["rules"]) for r in rejected.collect()}
    assert ok == {10, 11, 12}
    assert not ok & set(bad)
    assert ok | set(bad) == {r["txn_ref"] for r in typed.select("txn_ref").distinct().collect()}
    expected = {
        20: {"sale_date"},
        21: {"quantity"},
        22: {"quantity"},
        23: {"quantity"},
        24: {"unit_price"},
        25: {"total_price"},
        26: {"customer_id"},
        27: {"dealer_id"},
        28: {"payment_method"},
        29: {"payment_method"},
        30: {"car_id"},
        31: {"car_id"},
        32: {"country"},
        33: {"country"},
    }
    assert bad == expected
    resent = {r["txn_ref"]: r for r in sales.dedupe_sale_feed(typed).collect()}
    assert resent[10]["copies"] == 2 and resent[10]["received_at"] == T(2023, 1, 10, 9)
    stored = {r["txn_ref"]: r for r in accepted.collect()}
    assert stored[11]["total_price"] == Decimal("95.00")


def test_sale_ids_follow_date_then_txn_ref_whatever_the_partitioning(spark):
    cars = catalog.load_catalog(_catalog(spark))
    typed = type_sales(_feed(spark))
    one = sales.load_sales(typed, cars, start=100).select("txn_ref", "sale_id").collect()
    other = sales.load_sales(typed.repartition(5, "country"), cars, start=100).select("txn_ref", "sale_id").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, other)) == [(10, 102), (11, 103), (12, 101)]


def test_people_dimensions_come_from_accepted_sales(spark):
    cars = catalog.load_catalog(_catalog(spark))
    fact = sales.accepted_sales(type_sales(_feed(spark)), cars)
    customers = sorted(r[0] for r in sales.build_id_dimension(fact, "customer_id").collect())
    assert customers == ["CL00000001", "CL00000002"]
    assert fact.filter(F.col("country") == "México").count() == 1
