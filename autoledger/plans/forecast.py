"""Units that each brand will sell in the coming twelve months.

Two simple forecasts are blended: the brand's units of the same month one year earlier, and its
monthly mean of the last twelve months, times the season that all brands share and part of their
common growth.  How much each counts is chosen for all brands at once, by forecasting the last
known year from the ones before it and comparing the result with what was sold.

Sales are reduced to one row for each brand and month before anything else happens, so the
forecast itself works on small tables however many sales there are.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.plans.business import monthly_brand_units

__all__ = ["forecast_brand_units", "expected_units", "choose_blend", "BLENDS"]

# (share of last year's month, power of the common growth) of the blends to choose from.
BLENDS = [(share / 4, growth / 2) for share in range(5) for growth in range(3)]
_WITHOUT_HISTORY = (0.5, 0.0)


def _blended(share: float, growth: float) -> Column:
    steady = F.col("level") * F.col("season") * F.pow(F.col("growth"), F.lit(growth))
    return F.lit(share) * F.col("last_year") + F.lit(1 - share) * steady


def expected_units(monthly: DataFrame, first: datetime.date) -> DataFrame:
    """The parts of the forecast for each brand of ``monthly`` and each of the twelve months from ``first``.

    Only months before ``first`` are used.  ``season`` is a month's share of its year's sales of all
    brands, as a multiple of the mean month; years without sales in all twelve months don't count for it.
    """
    start = F.lit(first).cast("date")
    age = F.months_between(start, F.col("mes")).cast("int")  # 1 for the month before ``first``
    past = monthly.filter(F.col("mes") < start).withColumns({"step": F.pmod(-age, F.lit(12)), "year": F.floor((age - 1) / 12)})
    brands = past.groupBy("marca").agg((F.sum(F.when(F.col("year") == 0, F.col("unidades")).otherwise(0)) / 12).alias("level"))
    last = past.filter("year = 0").select("marca", "step", F.col("unidades").alias("last_year"))

    together = past.groupBy("year", "step").agg(F.sum("unidades").alias("units"))
    years = together.groupBy("year").agg(F.sum("units").alias("total"), F.count("*").alias("months")).filter("months = 12")
    each = F.array_sort(F.collect_list((12 * F.col("units") / F.col("total")).cast("double")))  # one value a year, added up in the same order always
    season = together.join(years, "year").groupBy("step").agg((F.aggregate(each, F.lit(0.0), lambda a, b: a + b) / F.count("*")).alias("season"))
    total = lambda year: F.max(F.when(F.col("year") == year, F.col("total")))
    growth = years.agg(F.coalesce(total(0) / total(1), F.lit(1.0)).alias("growth")).first()["growth"]
    months = brands.select("marca", "level", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("step"))
    return (
        months.join(last, ["marca", "step"], "left")
        .join(season, "step", "left")
        .select(
            "marca",
            F.add_months(start, F.col("step")).alias("mes"),
            F.coalesce("last_year", F.lit(0)).alias("last_year"),
            "level",
            F.coalesce("season", F.lit(1.0)).alias("season"),
            F.lit(float(growth)).alias("growth"),
        )
    )


def choose_blend(monthly: DataFrame, first: datetime.date) -> tuple[float, float]:
    """The blend that would have forecast the twelve months before ``first`` best, for all brands together."""
    tested = first.replace(year=first.year - 1)
    told = expected_units(monthly, tested).join(monthly.filter(F.col("mes") < F.lit(first).cast("date")), ["marca", "mes"], "left")
    missed = [F.sum(F.abs(_blended(*blend) - F.coalesce("unidades", F.lit(0)))) for blend in BLENDS]
    errors = told.agg(*[e.alias(str(i)) for i, e in enumerate(missed)]).first()
    if errors[0] is None:
        return _WITHOUT_HISTORY
    return BLENDS[min(range(len(BLENDS)), key=lambda i: round(float(errors[i]), 6))]


def forecast_brand_units(cars: DataFrame, sales: DataFrame, first: datetime.date = datetime.date(2024, 1, 1)) -> DataFrame:
    """Forecast (``prevision``) and real units of the twelve months from ``first``, the first day of a month.

    One row for each month and brand with a sale before ``first``.  Later sales only change
    ``unidades``; a month without sales has 0.
    """
    monthly = monthly_brand_units(cars, sales).checkpoint()
    blend = choose_blend(monthly, first)
    forecast = expected_units(monthly, first).select("marca", "mes", _blended(*blend).cast("double").alias("prevision"))
    return (
        forecast.join(monthly, ["marca", "mes"], "left")
        .select("marca", "mes", F.coalesce("unidades", F.lit(0)).cast("bigint").alias("unidades"), "prevision")
        .orderBy("marca", "mes")
    )
