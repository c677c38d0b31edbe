"""How customers come back: the brands they move between and the years in which they buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.measures import percent
from autoledger.plans.common import MONEY, with_car_attributes

__all__ = ["brand_switching", "customer_cohorts"]


def brand_switching(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """How often customers bought ``marca_siguiente`` right after ``marca_anterior``, by date and then txn_ref.

    ``pct`` is the share of all purchases that followed one of ``marca_anterior``.

    A customer's sales are put in order day by day, and then the days, each with its first and
    last brand.  So the sales of a customer who buys all the time are spread over as many tasks
    as there are days, and no task sees more of one customer than one day's sales or one row a day.
    """
    bought = with_car_attributes(sales.select("coche_id", "customer_id", "sale_date", "txn_ref"), cars, ["marca"])
    day = Window.partitionBy("customer_id", "sale_date").orderBy("txn_ref")
    brand = F.struct("marca")  # never null itself, so that null means the day's edge
    ordered = bought.select("customer_id", "sale_date", "marca", F.lag(brand).over(day).alias("before"), F.lead(brand).over(day).alias("after"))
    within = ordered.filter("before IS NOT NULL").select("before", "marca")
    edge = lambda side: F.max(F.when(F.col(side).isNull(), brand))
    days = ordered.filter("before IS NULL OR after IS NULL").groupBy("customer_id", "sale_date").agg(edge("before").alias("first"), edge("after").alias("last"))
    between = days.select(F.lag("last").over(Window.partitionBy("customer_id").orderBy("sale_date")).alias("before"), F.col("first.marca").alias("marca"))
    pairs = within.unionByName(between.filter("before IS NOT NULL"))
    moves = pairs.groupBy(F.col("before.marca").alias("marca_anterior"), F.col("marca").alias("marca_siguiente")).agg(F.count("*").alias("cambios"))
    left = F.sum("cambios").over(Window.partitionBy("marca_anterior"))
    return moves.select("*", percent(F.col("cambios"), left, 2, scale=0).alias("pct")).orderBy("marca_anterior", F.desc("cambios"), "marca_siguiente")


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers by the year of their first purchase (``cohorte``), and what they bought in each year (``anio``).

    ``pct_activos`` is the share of the cohort's customers who bought in that year.  Sales are first
    reduced to one row for each customer and year.
    """
    yearly = sales.groupBy("customer_id", F.year("sale_date").alias("anio")).agg(F.sum("total_price").alias("revenue"))
    first = F.min("anio").over(Window.partitionBy("customer_id"))
    grouped = yearly.withColumn("cohorte", first).groupBy("cohorte", "anio").agg(F.count("*").alias("clientes"), F.sum("revenue").cast(MONEY).alias("ingresos"))
    size = F.max(F.when(F.col("anio") == F.col("cohorte"), F.col("clientes"))).over(Window.partitionBy("cohorte"))
    return grouped.select("cohorte", "anio", "clientes", "ingresos", percent(F.col("clientes"), size, 2, scale=0).alias("pct_activos")).orderBy("cohorte", "anio")
