"""Cleaning and loading of the car catalogue.

The raw catalogue holds one row per entry with every field as free text and
about one percent exact repeats.  Loading it:

1. collapses repeats to one row per ``car_id`` (repeats are identical copies);
2. folds brand spelling (outer spaces, case) into one name;
3. extracts top speed, acceleration and price, and folds fuel spellings into
   six categories;
4. sets aside cars whose text breaks a column length limit, naming the rule.

All steps are narrow column expressions except the de-duplication, which is
one hash aggregate on ``car_id`` with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.functions.parsing import (
    clean_brand,
    normalize_fuel,
    parse_acceleration,
    parse_price,
    parse_speed,
)
from autoledger.operators.keys import assign_sequential_ids

__all__ = [
    "CATALOG_LENGTH_LIMITS",
    "CAR_COLUMNS",
    "clean_performance",
    "clean_price",
    "fuel_categories",
    "clean_catalog",
    "catalog_length_violations",
    "load_catalog",
    "catalog_rejects",
    "build_brand_dimension",
    "build_fuel_dimension",
    "build_catalog",
    "cars_from_dimensions",
]

# Column length limits of the car and brand dimensions, in characters.
CATALOG_LENGTH_LIMITS: dict[str, int] = {
    "marca": 100,
    "modelo": 150,
    "motor": 150,
    "cc_bateria": 50,
    "caballos_hp": 50,
    "torque_nm": 50,
    "asientos": 10,
}

CAR_COLUMNS = [
    "coche_id",
    "marca",
    "modelo",
    "motor",
    "cc_bateria",
    "caballos_hp",
    "velocidad_max_kmh",
    "aceleracion_0_100",
    "precio_usd",
    "combustible",
    "asientos",
    "torque_nm",
]


def _distinct_cars(raw: DataFrame) -> DataFrame:
    """One row per car_id.

    Rows sharing a car_id are identical copies, so a distinct over all
    columns keeps exactly one of them; unlike a de-duplication on the key
    alone it runs as a hash aggregate instead of sorting the catalogue.
    """
    return raw.distinct()


def clean_performance(raw: DataFrame) -> DataFrame:
    """Top speed (km/h) and 0-100 acceleration (s) parsed from text, per car."""
    return _distinct_cars(raw).select(
        "car_id",
        parse_speed(F.col("top_speed")).alias("velocidad_max_kmh"),
        parse_acceleration(F.col("acceleration")).alias("aceleracion_0_100"),
    )


def clean_price(raw: DataFrame) -> DataFrame:
    """Positive dollar price parsed from text, per car; NULL if unusable."""
    return _distinct_cars(raw).select("car_id", parse_price(F.col("price")).alias("precio_usd"))


def fuel_categories(raw: DataFrame) -> DataFrame:
    """Fuel category of each car, NULL when the fuel text is blank."""
    return _distinct_cars(raw).select("car_id", normalize_fuel(F.col("fuel")).alias("combustible"))


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Every distinct car with cleaned fields, before length checks."""
    return _distinct_cars(raw).select(
        F.col("car_id").alias("coche_id"),
        clean_brand(F.col("brand")).alias("marca"),
        F.col("model").alias("modelo"),
        F.col("engine").alias("motor"),
        F.col("capacity").alias("cc_bateria"),
        F.col("power").alias("caballos_hp"),
        parse_speed(F.col("top_speed")).alias("velocidad_max_kmh"),
        parse_acceleration(F.col("acceleration")).alias("aceleracion_0_100"),
        parse_price(F.col("price")).alias("precio_usd"),
        normalize_fuel(F.col("fuel")).alias("combustible"),
        F.col("seats").alias("asientos"),
        F.col("torque").alias("torque_nm"),
    )


def _broken_length_rules() -> Column:
    """Array of 'length:COL' names for each limit the row exceeds."""
    checks = [
        F.when(F.length(F.col(name)) > limit, F.lit(f"length:{name}"))
        for name, limit in CATALOG_LENGTH_LIMITS.items()
    ]
    return F.filter(F.array(*checks), lambda rule: rule.isNotNull())


def catalog_length_violations(cleaned: DataFrame) -> DataFrame:
    """(coche_id, rule) for every length limit a cleaned car exceeds."""
    return cleaned.select(
        "coche_id", F.explode(_broken_length_rules()).alias("rule")
    )


def load_catalog(raw: DataFrame) -> DataFrame:
    """The loaded cars: cleaned, one per car_id, within every length limit."""
    return clean_catalog(raw).filter(F.size(_broken_length_rules()) == 0)


def catalog_rejects(raw: DataFrame) -> DataFrame:
    """Rejected cars with their raw fields and the list of broken rules."""
    cleaned = clean_catalog(raw).withColumn("rules", _broken_length_rules())
    rejected = cleaned.filter(F.size("rules") > 0).select(
        F.col("coche_id").alias("car_id"), "rules"
    )
    return _distinct_cars(raw).join(rejected, "car_id", "inner")


def build_brand_dimension(cars: DataFrame) -> DataFrame:
    """dim_marca: one keyed row per distinct brand name of the loaded cars.

    Ids are 1..N in name order, so rebuilding from the same input gives the
    same ids.
    """
    names = cars.select(F.col("marca").alias("nombre")).distinct()
    return assign_sequential_ids(names, ["nombre"], "marca_id", start=0, id_type="int").select(
        "marca_id", "nombre"
    )


def build_fuel_dimension(cars: DataFrame) -> DataFrame:
    """dim_combustible: one keyed row per fuel category in use."""
    kinds = cars.select(F.col("combustible").alias("tipo")).dropna().distinct()
    return assign_sequential_ids(kinds, ["tipo"], "combustible_id", start=0, id_type="int").select(
        "combustible_id", "tipo"
    )


def build_catalog(cars: DataFrame, brands: DataFrame, fuels: DataFrame) -> DataFrame:
    """dim_coche: loaded cars with brand and fuel names swapped for their ids.

    Brand is an inner join (every loaded car has a brand); fuel is a left join
    so cars without a fuel keep a NULL ``combustible_id``.  Both dimensions
    are small by construction (distinct names), and Spark broadcasts them
    when their measured size is under the broadcast threshold.
    """
    return (
        cars.join(brands, cars["marca"] == brands["nombre"], "inner")
        .join(fuels, cars["combustible"] == fuels["tipo"], "left")
        .select(
            "coche_id",
            "marca_id",
            "modelo",
            "motor",
            "cc_bateria",
            "caballos_hp",
            "velocidad_max_kmh",
            "aceleracion_0_100",
            "precio_usd",
            "combustible_id",
            "asientos",
            "torque_nm",
        )
    )


def cars_from_dimensions(dim_coche: DataFrame, dim_marca: DataFrame, dim_combustible: DataFrame) -> DataFrame:
    """Loaded cars with names, rebuilt from stored dimensions."""
    return (
        dim_coche.join(dim_marca, "marca_id", "inner")
        .join(dim_combustible, "combustible_id", "left")
        .select(
            "coche_id",
            F.col("nombre").alias("marca"),
            "modelo",
            "motor",
            "cc_bateria",
            "caballos_hp",
            "velocidad_max_kmh",
            "aceleracion_0_100",
            "precio_usd",
            F.col("tipo").alias("combustible"),
            "asientos",
            "torque_nm",
        )
    )
