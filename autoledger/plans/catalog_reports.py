"""Data-quality and descriptive reports over the loaded catalogue.

All of them read only the car dimension (one row per car), which is about a
hundredth of the size of the sales fact.  Shares use a window over the
already aggregated rows (one per fuel category), never over raw cars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.measures import exact_mean, percent

__all__ = [
    "catalog_null_profile",
    "duplicate_models",
    "price_outliers",
    "catalog_fuel_mix",
    "brand_price_stats",
    "fuel_performance",
    "PRICE_BANDS",
    "price_segments",
]

# Price threshold above which a catalogue price is reported as an outlier.
OUTLIER_PRICE = 1000000


def catalog_null_profile(cars: DataFrame) -> DataFrame:
    """One row of missing-value counts; a zero price also counts as missing."""
    return cars.agg(
        F.count(F.lit(1)).alias("total_coches"),
        F.count_if(F.col("velocidad_max_kmh").isNull()).alias("nulos_velocidad"),
        F.count_if(F.col("aceleracion_0_100").isNull()).alias("nulos_aceleracion"),
        F.count_if(F.col("precio_usd").isNull() | (F.col("precio_usd") == 0)).alias("nulos_precio"),
        F.count_if(F.col("combustible").isNull()).alias("nulos_combustible"),
    )


def duplicate_models(cars: DataFrame, n: int = 20) -> DataFrame:
    """Brand and folded model names entered more than once, most repeated first.

    The model is upper-cased and stripped of outer spaces before grouping.
    Ties at the cut-off are broken by brand, then model, in binary order.
    """
    folded = F.upper(F.trim(F.col("modelo"))).alias("modelo")
    return (
        cars.groupBy("marca", folded)
        .agg(F.count(F.lit(1)).alias("veces"))
        .filter(F.col("veces") > 1)
        .orderBy(F.desc("veces"), F.asc("marca"), F.asc("modelo"))
        .limit(n)
    )


def price_outliers(cars: DataFrame, threshold: int = OUTLIER_PRICE) -> DataFrame:
    """Cars priced strictly above ``threshold`` dollars, most expensive first."""
    return (
        cars.filter(F.col("precio_usd") > F.lit(threshold))
        .select("coche_id", "marca", "modelo", "precio_usd")
        .orderBy(F.desc("precio_usd"), F.asc("coche_id"))
    )


def catalog_fuel_mix(cars: DataFrame) -> DataFrame:
    """Cars per fuel category and their share (1 dp) of cars with a fuel."""
    counts = cars.filter(F.col("combustible").isNotNull()).groupBy("combustible").agg(
        F.count(F.lit(1)).alias("num_modelos")
    )
    everything = Window.partitionBy()
    return counts.select(
        "combustible",
        "num_modelos",
        percent(F.col("num_modelos"), F.sum("num_modelos").over(everything), 1, scale=0).alias("pct"),
    ).orderBy(F.desc("num_modelos"), F.asc("combustible"))


def brand_price_stats(cars: DataFrame) -> DataFrame:
    """Per brand: priced cars, lowest, highest and exact mean price (0 dp)."""
    return (
        cars.filter(F.col("precio_usd") > 0)
        .groupBy("marca")
        .agg(
            F.count(F.lit(1)).alias("num_modelos"),
            F.round(F.min("precio_usd"), 0).cast("decimal(12,0)").alias("precio_min"),
            F.round(F.max("precio_usd"), 0).cast("decimal(12,0)").alias("precio_max"),
            exact_mean(F.col("precio_usd"), 0).alias("precio_medio"),
        )
        .orderBy(F.desc("precio_medio"), F.asc("marca"))
    )


def fuel_performance(cars: DataFrame) -> DataFrame:
    """Speed and acceleration per fuel category, for cars with both known."""
    return (
        cars.dropna(subset=["combustible", "velocidad_max_kmh", "aceleracion_0_100"])
        .groupBy("combustible")
        .agg(
            F.count(F.lit(1)).alias("num_modelos"),
            exact_mean(F.col("velocidad_max_kmh"), 1, scale=0).alias("velocidad_media"),
            F.max("velocidad_max_kmh").alias("velocidad_max"),
            exact_mean(F.col("aceleracion_0_100"), 2, scale=1).alias("aceleracion_media_seg"),
        )
        .orderBy(F.asc("aceleracion_media_seg"), F.asc("combustible"))
    )


# Price bands: (label, lowest price, highest price) in dollars, both bounds
# inclusive, None meaning open.  Prices are in cents, so '< 20000' is
# '<= 19999.99'.  A price between two bands (60000.01 to 60000.99) gets
# NO_BAND.
PRICE_BANDS: list[tuple[str, str | None, str | None]] = [
    ("Económico (<20k)", None, "19999.99"),
    ("Medio (20k-60k)", "20000", "60000"),
    ("Premium (60k-150k)", "60001", "150000"),
    ("Lujo (>150k)", "150000.01", None),
]
NO_BAND = "Sin precio"


def _band(price, bands):
    result = None
    for label, low, high in bands:
        test = F.lit(True)
        if low is not None:
            test = test & (price >= F.lit(low).cast("decimal(12,2)"))
        if high is not None:
            test = test & (price <= F.lit(high).cast("decimal(12,2)"))
        result = F.when(test, F.lit(label)) if result is None else result.when(test, F.lit(label))
    return result.otherwise(F.lit(NO_BAND))


def price_segments(cars: DataFrame, bands=None) -> DataFrame:
    """Priced cars per price band with mean speed (1 dp) and acceleration (2 dp).

    Means skip their own NULLs and are NULL for a band without values.  Rows
    are ordered by the lowest price in the band.
    """
    priced = cars.filter(F.col("precio_usd") > 0)
    grouped = priced.groupBy(_band(F.col("precio_usd"), bands or PRICE_BANDS).alias("segmento")).agg(
        F.count(F.lit(1)).alias("num_modelos"),
        exact_mean(F.col("velocidad_max_kmh"), 1, scale=0).alias("velocidad_media"),
        exact_mean(F.col("aceleracion_0_100"), 2, scale=1).alias("aceleracion_media"),
        F.min("precio_usd").alias("_lowest"),
    )
    return grouped.orderBy("_lowest").drop("_lowest")

