"""A stored price history after made-up catalogue editions."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import numpy as np
import pytest

from autoledger.operators import editions, price_history

DAYS = [datetime.date(2024, m, 1) for m in (1, 3, 4, 8, 9, 12)]


def edition(spark, prices):
    return spark.createDataFrame([(c, None if p is None else Decimal(p)) for c, p in prices], "coche_id long, precio_usd decimal(14,2)")


def periods(listed):
    """Each car's stretches of editions at one price, car by car."""
    rows = []
    for car in {c for prices in listed for c in prices}:
        since, last = None, "absent"
        for day, prices in [*zip(DAYS, listed), (None, None)]:
            now = last if prices is None else prices.get(car, "absent")
            if now != last or prices is None:
                if last != "absent":
                    rows.append((car, last, since, day))
                since, last = day, now
    return sorted(rows, key=str)


def stored(spark, path):
    return sorted(((r.coche_id, None if r.precio_usd is None else int(r.precio_usd), r.valido_desde, r.valido_hasta) for r in editions.read(spark, path).collect()), key=str)


def test_history_of_changing_editions(spark, scratch):
    rng = np.random.default_rng(2)
    listed = [{int(c): [None, 10, 20][int(rng.integers(3))] for c in range(12) if rng.random() < 0.6} for _ in DAYS]
    path = os.path.join(scratch, "history")
    for i, day in enumerate(DAYS):
        price_history.store_edition(edition(spark, listed[i].items()), day, path)
        assert stored(spark, path) == periods(listed[: i + 1])
    price_history.store_edition(edition(spark, listed[-1].items()), DAYS[-1], path)
    assert stored(spark, path) == periods(listed)
    corrected = {1: 10, 3: 30}
    price_history.store_edition(edition(spark, [*corrected.items(), (3, 25)]), DAYS[-1], path)
    assert stored(spark, path) == periods([*listed[:-1], corrected])
    with pytest.raises(ValueError):
        price_history.store_edition(edition(spark, [(1, 10)]), DAYS[2], path)
    assert stored(spark, path) == periods([*listed[:-1], corrected])
