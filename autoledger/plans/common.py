"""Building blocks shared by the reports.

Reports take two lazy DataFrames:

* ``cars``  -- the loaded catalogue, one row per ``coche_id`` with the brand
  name (``marca``), model, parsed performance, price and fuel category;
* ``sales`` -- the accepted sales, one row per transaction with ``coche_id``.

Reports that split sales by a catalogue attribute first aggregate the sales by
car (and by any time or fact key they need).  The partial aggregate runs
map-side, so even a car that appears in a large share of all sales reaches
the shuffle as one row per partition, and the join to the catalogue then
touches one row per car instead of one per sale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.functions.measures import ratio

__all__ = [
    "partial_measures",
    "combine_measures",
    "with_car_attributes",
    "quotient_key",
    "MONEY",
]

MONEY = "decimal(38,2)"


def partial_measures(sales: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Additive pieces of the sales measures per ``keys``."""
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").alias("_units"),
        F.sum("total_price").alias("_revenue"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
    )


def combine_measures(partials: DataFrame, keys: list[Column | str]) -> DataFrame:
    """The four sales measures per ``keys`` from ``partial_measures`` rows.

    num_ventas = number of sales; unidades_vendidas = units; ingresos_totales
    = revenue as stored; precio_medio = exact mean unit price, not weighted by
    quantity, half away from zero to 2 dp.
    """
    return partials.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("num_ventas"),
        F.sum("_units").cast("bigint").alias("unidades_vendidas"),
        F.sum("_revenue").cast(MONEY).alias("ingresos_totales"),
        ratio(F.sum("_price_sum"), F.sum("_price_n"), 2).alias("precio_medio"),
    )


def with_car_attributes(per_car: DataFrame, cars: DataFrame, columns: list[str]) -> DataFrame:
    """Attach catalogue ``columns`` to rows keyed by ``coche_id``.

    An inner join: sales were accepted only for loaded cars, so no row is
    lost.  The catalogue side is one row per car; Spark broadcasts it when
    its measured size is under the broadcast threshold and sort-merges it
    otherwise.
    """
    return per_car.join(cars.select("coche_id", *columns), "coche_id", "inner")


def quotient_key(total: Column, count: Column, digits: int = 24) -> tuple[Column, Column]:
    """An exact sort key for the mean ``total / count`` of non-negative money.

    Returns (integer part, first ``digits`` fractional digits) of the quotient
    in cents, both computed in integer arithmetic.  Two different means of
    groups of at most 10**12 rows differ in this key, and equal means give
    equal keys, so ranking on it treats ties exactly.
    """
    cents = (total.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
    den = count.cast("decimal(38,0)")
    remainder = cents % den
    whole = ((cents - remainder) / den).cast("decimal(38,0)")
    scaled = remainder * F.lit(Decimal(10**digits))
    fraction = ((scaled - scaled % den) / den).cast("decimal(38,0)")
    return whole, fraction
