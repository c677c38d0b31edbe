"""The forecast on made-up sales with a season, and on real tables against last year's months."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F

from autoledger import jobs
from autoledger.plans import business, forecast

FIRST = datetime.date(2024, 1, 1)


def test_no_worse_than_last_year_and_blind_to_later_sales(spark, sf_medium):
    cars, sales = jobs.load(spark, sf_medium)
    rows = forecast.forecast_brand_units(cars, sales, FIRST).collect()
    units = {(r.marca, r.mes): r.unidades for r in business.monthly_brand_units(cars, sales).collect()}
    brands = {m for m, mes in units if mes < FIRST}
    assert {(r.marca, r.mes) for r in rows} == {(b, datetime.date(2024, m, 1)) for b in brands for m in range(1, 13)}
    assert all(r.unidades == units.get((r.marca, r.mes), 0) and 0 <= r.prevision < float("inf") for r in rows)
    last_year = sum(abs(units.get((r.marca, r.mes.replace(year=2023)), 0) - r.unidades) for r in rows)
    assert sum(abs(r.prevision - r.unidades) for r in rows) <= last_year
    earlier = sales.filter(F.col("sale_date") < F.lit(FIRST))
    again = {(r.marca, r.mes): r for r in forecast.forecast_brand_units(cars, earlier, FIRST).collect()}
    assert all(again[r.marca, r.mes].prevision == r.prevision and again[r.marca, r.mes].unidades == 0 for r in rows)


def test_finds_the_season_and_takes_short_histories(spark):
    rng = np.random.default_rng(5)
    season = np.array([1, 1, 2, 3, 5, 8, 8, 5, 3, 2, 1, 1.0])
    rows = [(f"b{b}", datetime.date(y, m + 1, 1), int(rng.poisson(b * season[m]))) for b in range(1, 30) for y in (2021, 2022, 2023) for m in range(12)]
    monthly = spark.createDataFrame(rows, "marca string, mes date, unidades long")
    parts = forecast.expected_units(monthly, FIRST).select("mes", "season", "growth").distinct().collect()
    found = np.array([r.season for r in sorted(parts, key=lambda r: r.mes)])
    np.testing.assert_allclose(found, season / season.mean(), rtol=0.15)
    new = monthly.filter((F.col("mes") == datetime.date(2023, 12, 1)) & (F.col("marca") == "b9"))
    assert forecast.choose_blend(new, FIRST) in [*forecast.BLENDS, (0.5, 0.0)]
    assert {(r.level > 0, r.season, r.growth) for r in forecast.expected_units(new, FIRST).collect()} == {(True, 1.0, 1.0)}
    assert forecast.expected_units(monthly.limit(0), FIRST).count() == 0
