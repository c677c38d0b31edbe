"""Sales measures by brand, by model and by year.

These are the three standing views of the warehouse.  Each returns a lazy
DataFrame; ``register_views`` also publishes them as temporary views so they
can be queried with Spark SQL under their warehouse names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.plans.common import combine_measures, partial_measures, with_car_attributes

__all__ = ["sales_by_brand", "sales_by_model", "annual_summary", "register_views"]


def sales_by_brand(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales measures per brand with at least one sale, revenue descending."""
    per_car = with_car_attributes(partial_measures(sales, ["coche_id"]), cars, ["marca"])
    return combine_measures(per_car, ["marca"]).orderBy(
        F.desc("ingresos_totales"), F.asc("marca")
    )


def sales_by_model(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales measures per (brand, exact model text), revenue descending.

    Cars whose brand and model text are identical merge into one row; no row
    limit is applied.
    """
    per_car = with_car_attributes(partial_measures(sales, ["coche_id"]), cars, ["marca", "modelo"])
    return combine_measures(per_car, ["marca", "modelo"]).orderBy(
        F.desc("ingresos_totales"), F.asc("marca"), F.asc("modelo")
    )


def annual_summary(sales: DataFrame) -> DataFrame:
    """Sales measures per calendar year of sale_date, ascending."""
    partials = partial_measures(sales, [F.year("sale_date").alias("anio")])
    return combine_measures(partials, ["anio"]).orderBy("anio")


def register_views(cars: DataFrame, sales: DataFrame) -> None:
    """Publish the views as temporary views under their warehouse names."""
    sales_by_brand(cars, sales).createOrReplaceTempView("v_ventas_por_marca")
    sales_by_model(cars, sales).createOrReplaceTempView("v_top_modelos")
    annual_summary(sales).createOrReplaceTempView("v_resumen_anual")
