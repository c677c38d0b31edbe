"""Monthly books that are closed for good.

A month stays open for some days after its end.  A sale that arrives in time is booked to the month of its
date; one that arrives later is booked to the earliest month then open.  So figures that were reported
for a closed month never change, and no sale is lost or counted twice.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.operators import editions

__all__ = ["booked_month", "monthly_books", "close_books"]

MONEY = "decimal(38,2)"
CLOSED_COLUMNS = f"mes date, ingresos_contables {MONEY}, ventas_atrasadas bigint"


def _earliest_open(moment: Column, days_open: int) -> Column:
    """First day of the earliest month that isn't closed at ``moment``."""
    return F.trunc(F.date_sub(F.to_date(moment), days_open), "month")


def booked_month(days_open: int = 5) -> Column:
    """First day of the month that a sale is booked to, from ``sale_date`` and ``received_at``.

    A sale without arrival time is booked to the month of its date.
    """
    return F.greatest(F.trunc("sale_date", "month"), _earliest_open(F.col("received_at"), days_open))


def monthly_books(sales: DataFrame, days_open: int = 5) -> DataFrame:
    """Revenue by month as booked and as dated, and the number of sales booked late.

    ``sales`` are accepted sales with ``received_at``, their first arrival.  There is a row for each month
    with sales booked to it or dated in it.
    """
    dated, booked = F.trunc("sale_date", "month"), booked_month(days_open)
    # Few pairs of months: all sums are taken before the pairs are turned to months.
    pairs = sales.groupBy(dated.alias("_dated"), booked.alias("_booked")).agg(F.sum("total_price").cast(MONEY).alias("_revenue"), F.count(F.lit(1)).alias("_n"))
    zero = F.lit(0).cast(MONEY)
    sides = F.array(
        F.struct(F.col("_booked").alias("mes"), F.col("_revenue").alias("booked"), zero.alias("dated"), F.when(F.col("_dated") < F.col("_booked"), F.col("_n")).otherwise(0).alias("late")),
        F.struct(F.col("_dated").alias("mes"), zero.alias("booked"), F.col("_revenue").alias("dated"), F.lit(0).cast("bigint").alias("late")),
    )
    return pairs.select(F.inline(sides)).groupBy("mes").agg(
        F.sum("booked").cast(MONEY).alias("ingresos_contables"),
        F.sum("dated").cast(MONEY).alias("ingresos_fecha"),
        F.sum("late").alias("ventas_atrasadas"),
    )


def close_books(sales: DataFrame, path: str, until: datetime.datetime, days_open: int = 5) -> DataFrame:
    """``monthly_books`` of all sales that arrived before ``until``; months closed by then are stored at ``path``.

    What is stored already stays as it is, whatever ``sales`` says now, and is what the result shows for those
    months.  Only months that closed since the last run are added, so a failed run can be repeated.
    """
    spark = sales.sparkSession
    moment = F.lit(until).cast("timestamp_ntz")
    figures = monthly_books(sales.filter(F.coalesce("received_at", "sale_date").cast("timestamp_ntz") < moment), days_open)
    closed = spark.createDataFrame([], CLOSED_COLUMNS) if editions.newest(spark, path) is None else editions.read(spark, path)
    last = closed.agg(F.max("mes")).first()[0]
    new = figures.filter((F.col("mes") < _earliest_open(moment, days_open)) & (F.lit(True) if last is None else F.col("mes") > F.lit(last)))
    new = new.select(*closed.columns)
    if not new.isEmpty():
        closed = editions.replace(closed.unionByName(new), path)
    stored = closed.select("mes", F.struct("ingresos_contables", "ventas_atrasadas").alias("_closed"))
    zero = F.lit(0).cast(MONEY)
    return figures.join(stored, "mes", "full").select(
        "mes",
        F.coalesce("_closed.ingresos_contables", "ingresos_contables").alias("ingresos_contables"),
        F.coalesce("ingresos_fecha", zero).alias("ingresos_fecha"),
        F.coalesce("_closed.ventas_atrasadas", "ventas_atrasadas").alias("ventas_atrasadas"),
    )
