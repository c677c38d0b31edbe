"""Months that are closed for good, and price estimates, on rows made up for the test."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

from autoledger.operators import books
from autoledger.plans.price_estimates import estimate_car_prices

D, T = datetime.date, datetime.datetime
ARRIVALS = [
    (D(2023, 1, 10), "1.00", T(2023, 1, 11)),
    (D(2023, 1, 31), "2.00", T(2023, 2, 5, 23, 59, 59)),  # just in time
    (D(2023, 1, 31), "4.00", T(2023, 2, 6)),  # just late
    (D(2023, 1, 5), "8.00", T(2023, 4, 3)),  # March is still open
    (D(2023, 4, 2), "16.00", T(2023, 4, 2)),
    (D(2023, 1, 7), "32.00", None),
]


def arrivals(spark):
    return spark.createDataFrame([(d, Decimal(p), t) for d, p, t in ARRIVALS], "sale_date date, total_price decimal(14,2), received_at timestamp_ntz")


def figures(df):
    return {r.mes.month: (float(r.ingresos_contables), float(r.ingresos_fecha), r.ventas_atrasadas) for r in df.collect()}


def test_late_sales_go_to_the_month_then_open(spark):
    assert figures(books.monthly_books(arrivals(spark))) == {1: (35.0, 47.0, 0), 2: (4.0, 0.0, 1), 3: (8.0, 0.0, 1), 4: (16.0, 16.0, 0)}
    assert books.monthly_books(arrivals(spark).limit(0)).count() == 0


def test_closed_months_stay_as_stored(spark, scratch):
    path, sales = os.path.join(scratch, "closed"), arrivals(spark)
    assert figures(books.close_books(sales, path, T(2023, 2, 5))) == {1: (33.0, 33.0, 0)}  # still open
    assert books.editions.newest(spark, path) is None
    assert figures(books.close_books(sales, path, T(2023, 2, 6))) == {1: (35.0, 35.0, 0)}
    for _ in range(2):
        assert figures(books.close_books(sales, path, T(2023, 4, 6))) == {1: (35.0, 47.0, 0), 2: (4.0, 0.0, 1), 3: (8.0, 0.0, 1), 4: (16.0, 16.0, 0)}
    # The source loses and changes sales; what was reported stays.
    changed = sales.filter("total_price <> 4").withColumn("total_price", (sales["total_price"] * 2).cast("decimal(14,2)"))
    assert figures(books.close_books(changed, path, T(2023, 4, 7))) == {1: (35.0, 86.0, 0), 2: (4.0, 0.0, 1), 3: (8.0, 0.0, 1), 4: (32.0, 32.0, 0)}


def estimates(spark, rows):
    cars = spark.createDataFrame([(i, b, m, f, None if p is None else Decimal(p)) for i, (b, m, f, p) in enumerate(rows)], "coche_id long, marca string, modelo string, combustible string, precio_usd decimal(12,2)")
    return {r.coche_id: r.precio_estimado for r in estimate_car_prices(cars).collect()}


def test_own_price_has_no_say(spark):
    rows = [("A", "x", "Petrol", 100), ("A", "X ", "Petrol", 110), ("A", "y", None, 120), ("B", None, None, 9000), ("B", "z", None, None), (None, None, None, None)]
    found = estimates(spark, rows)
    assert all(math.isfinite(v) and v > 0 for v in found.values()) and len(found) == len(rows)
    assert found[4] > found[5] > found[0]
    assert estimates(spark, [("A", "x", "Petrol", 77_000_000), *rows[1:]])[0] == found[0]
    assert estimates(spark, [*rows[:3], ("B", None, None, None), *rows[4:]])[3] == found[3]
    alone = estimates(spark, [("A", "x", None, 100), ("A", "x", None, None)])
    assert alone[0] is None and math.isclose(alone[1], 100, rel_tol=1e-6)


def test_estimates_beat_the_median(spark, data_root):
    from autoledger import jobs

    known = [r for r in jobs.estimate_car_prices(spark, os.path.join(data_root, "sf0.01")).collect() if r.precio_usd]
    median = sorted(float(r.precio_usd) for r in known)[len(known) // 2]
    off = lambda guess: sum(abs(math.log(guess(r) / float(r.precio_usd))) for r in known)
    assert off(lambda r: r.precio_estimado) < 0.9 * off(lambda r: median)
