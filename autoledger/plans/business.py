"""Business reports over the accepted sales and the loaded catalogue.

Every report aggregates before it joins or ranks: sales are first reduced by
car (or by country, dealer, period) with map-side partial aggregation, and
windows and top-n cuts run only on those small aggregates, never on raw
sales.  Sets of leaders are bounded by their ``n`` parameter, so joining them
back is a broadcast of at most ``n`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.measures import percent, ratio
from autoledger.plans.common import (
    MONEY,
    partial_measures,
    quotient_key,
    with_car_attributes,
)
from autoledger.plans.views import sales_by_brand, sales_by_model

__all__ = [
    "payment_mix",
    "top_models",
    "revenue_by_country",
    "revenue_by_market",
    "brand_ranking",
    "fuel_market_share",
    "quarterly_sales",
    "dealer_ranking",
    "brand_units",
    "leading_brands",
    "top_brands_by_year",
    "monthly_brand_revenue",
    "monthly_brand_units",
    "dealer_discounts",
    "cumulative_brand_revenue",
    "unsold_models",
    "brand_revenue_by_name",
    "compare_brands",
    "brand_revenue_lookup",
    "register_brand_revenue_function",
    "salesperson_share",
    "customer_purchase_frequency",
    "brand_growth_by_year",
    "country_brand_mix",
]


def _revenue(column: str = "total_price"):
    return F.sum(column).cast(MONEY)


def payment_mix(sales: DataFrame) -> DataFrame:
    """Sales, revenue and share of the number of sales (1 dp) per payment method."""
    grouped = sales.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("num_ventas"), _revenue().alias("ingresos")
    )
    return grouped.select(
        "payment_method",
        "num_ventas",
        "ingresos",
        percent(F.col("num_ventas"), F.sum("num_ventas").over(Window.partitionBy()), 1, scale=0).alias(
            "pct_ventas"
        ),
    ).orderBy(F.desc("num_ventas"), F.asc("payment_method"))


def top_models(cars: DataFrame, sales: DataFrame, n: int = 10) -> DataFrame:
    """The n best-selling (brand, model) names by units, ties by name."""
    return (
        sales_by_model(cars, sales)
        .select("marca", "modelo", "unidades_vendidas", "ingresos_totales")
        .orderBy(F.desc("unidades_vendidas"), F.asc("marca"), F.asc("modelo"))
        .limit(n)
    )


def _country_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country").agg(
        F.count(F.lit(1)).alias("num_ventas"),
        F.sum("total_price").alias("_revenue"),
    )


def revenue_by_country(sales: DataFrame) -> DataFrame:
    """Sales, revenue and exact mean ticket (2 dp) per country text."""
    return (
        _country_totals(sales)
        .select(
            "country",
            "num_ventas",
            F.col("_revenue").cast(MONEY).alias("ingresos_totales"),
            ratio(F.col("_revenue"), F.col("num_ventas"), 2).alias("ticket_medio"),
        )
        .orderBy(F.desc("ingresos_totales"), F.asc("country"))
    )


def revenue_by_market(sales: DataFrame, markets: DataFrame) -> DataFrame:
    """Revenue per listed market country, zero for markets without sales.

    Sales in countries missing from ``markets`` are left out.
    """
    totals = _country_totals(sales)
    joined = markets.select("country", "market_region").join(totals, "country", "left")
    zero = F.lit(0).cast(MONEY)
    return joined.select(
        "country",
        "market_region",
        F.coalesce(F.col("num_ventas"), F.lit(0)).cast("bigint").alias("num_ventas"),
        F.coalesce(F.col("_revenue").cast(MONEY), zero).alias("ingresos_totales"),
        F.coalesce(ratio(F.col("_revenue"), F.col("num_ventas"), 2), zero).alias("ticket_medio"),
    ).orderBy(F.desc("ingresos_totales"), F.asc("country"))


def brand_ranking(cars: DataFrame, sales: DataFrame, n: int = 15) -> DataFrame:
    """Brands ranked by revenue (rank) and by sales (dense rank); first n.

    Both ranks are taken over all brands before the cut, on the brand
    aggregate (one row per brand).  Order: revenue rank, then brand.
    """
    brands = sales_by_brand(cars, sales)
    everything = Window.partitionBy()
    ranked = brands.select(
        "marca",
        "ingresos_totales",
        "num_ventas",
        F.rank().over(everything.orderBy(F.desc("ingresos_totales"))).cast("int").alias("ranking_ingresos"),
        F.dense_rank().over(everything.orderBy(F.desc("num_ventas"))).cast("int").alias("ranking_ventas"),
    )
    return ranked.orderBy("ranking_ingresos", "marca").limit(n)


def fuel_market_share(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales, revenue and share of revenue (2 dp) per fuel category.

    Sales of cars without a fuel category are left out of rows and total.
    """
    per_car = partial_measures(sales, ["coche_id"])
    fuelled = with_car_attributes(per_car, cars.filter(F.col("combustible").isNotNull()), ["combustible"])
    grouped = fuelled.groupBy("combustible").agg(
        F.sum("_n").cast("bigint").alias("num_ventas"),
        F.sum("_revenue").cast(MONEY).alias("ingresos"),
    )
    return grouped.select(
        "combustible",
        "num_ventas",
        "ingresos",
        percent(F.col("ingresos"), F.sum("ingresos").over(Window.partitionBy()), 2).alias("pct_ingresos"),
    ).orderBy(F.desc("ingresos"), F.asc("combustible"))


def quarterly_sales(sales: DataFrame) -> DataFrame:
    """Sales and revenue per (year, quarter) of sale_date, in time order."""
    return (
        sales.groupBy(F.year("sale_date").alias("anio"), F.quarter("sale_date").alias("trimestre"))
        .agg(F.count(F.lit(1)).alias("num_ventas"), _revenue().alias("ingresos"))
        .select(
            "anio",
            "trimestre",
            F.concat(F.lit("Q"), F.col("trimestre").cast("string")).alias("label_trimestre"),
            "num_ventas",
            "ingresos",
        )
        .orderBy("anio", "trimestre")
    )


def dealer_ranking(sales: DataFrame) -> DataFrame:
    """Dealers ranked within each country by exact mean ticket, descending.

    The rank uses the exact, unrounded mean; the ticket is shown at 2 dp.
    The window is partitioned by country and runs over one row per dealer.
    """
    grouped = sales.groupBy("country", "dealer_id").agg(
        F.count(F.lit(1)).alias("num_ventas"), F.sum("total_price").alias("_revenue")
    )
    whole, fraction = quotient_key(F.col("_revenue"), F.col("num_ventas"))
    keyed = grouped.select("*", whole.alias("_whole"), fraction.alias("_fraction"))
    within_country = Window.partitionBy("country").orderBy(F.desc("_whole"), F.desc("_fraction"))
    return keyed.select(
        "country",
        "dealer_id",
        "num_ventas",
        ratio(F.col("_revenue"), F.col("num_ventas"), 2).alias("ticket_medio"),
        F.rank().over(within_country).cast("int").alias("ranking_en_pais"),
    ).orderBy("country", "ranking_en_pais", "dealer_id")


def _brand_periods(cars: DataFrame, sales: DataFrame, period) -> DataFrame:
    """Sales count, units and revenue per (brand, period), via per-car partials."""
    per_car = sales.groupBy("coche_id", period.alias("_period")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").alias("_units"),
        F.sum("total_price").alias("_revenue"),
    )
    return with_car_attributes(per_car, cars, ["marca"]).groupBy("marca", "_period").agg(
        F.sum("_n").cast("bigint").alias("num_ventas"),
        F.sum("_units").cast("bigint").alias("_units"),
        F.sum("_revenue").cast(MONEY).alias("ingresos"),
    )


def brand_units(brand_periods: DataFrame) -> DataFrame:
    """All-time units per brand from a (brand, period) aggregate."""
    return brand_periods.groupBy("marca").agg(F.sum("_units").alias("_total_units"))


def leading_brands(brand_periods: DataFrame, n: int) -> DataFrame:
    """The n brands with most units over all time, ties by brand name."""
    return (
        brand_units(brand_periods)
        .orderBy(F.desc("_total_units"), F.asc("marca"))
        .limit(n)
        .select("marca")
    )


def top_brands_by_year(cars: DataFrame, sales: DataFrame, n: int = 5) -> DataFrame:
    """Yearly sales and revenue of the n brands with most units sold."""
    periods = _brand_periods(cars, sales, F.year("sale_date"))
    leaders = leading_brands(periods, n)
    return (
        periods.join(F.broadcast(leaders), "marca", "left_semi")
        .select("marca", F.col("_period").cast("int").alias("anio"), "num_ventas", "ingresos")
        .orderBy("marca", "anio")
    )


def monthly_brand_revenue(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales and revenue per brand and calendar month (month's first day)."""
    periods = _brand_periods(cars, sales, F.trunc("sale_date", "month"))
    return periods.select(
        "marca",
        F.col("_period").alias("mes"),
        "num_ventas",
        F.col("ingresos").alias("ingresos_mes"),
    ).orderBy("marca", "mes")


def monthly_brand_units(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """Units per brand and calendar month with sales (month's first day)."""
    return _brand_periods(cars, sales, F.trunc("sale_date", "month")).select("marca", F.col("_period").alias("mes"), F.col("_units").alias("unidades"))


def dealer_discounts(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """Each dealer's revenue against the catalogue prices of the cars it sold.

    ``descuento_pct`` (2 dp) is negative for a dealer that sells above them.  Cars without a
    catalogue price are left out.  Sales are reduced by dealer and car before the join.
    """
    per_car = sales.groupBy("dealer_id", "coche_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_units"), F.sum("total_price").alias("_revenue"))
    priced = with_car_attributes(per_car, cars.filter("precio_usd IS NOT NULL"), ["precio_usd"])
    totals = priced.groupBy("dealer_id").agg(
        F.sum("_n").cast("bigint").alias("num_ventas"),
        F.sum(F.col("precio_usd") * F.col("_units").cast("decimal(20,0)")).cast(MONEY).alias("valor_catalogo"),
        F.sum("_revenue").cast(MONEY).alias("ingresos"),
    )
    discount = percent(F.col("valor_catalogo") - F.col("ingresos"), F.col("valor_catalogo"), 2)
    return totals.select("*", discount.alias("descuento_pct")).orderBy(F.desc("descuento_pct"), "dealer_id")


def cumulative_brand_revenue(cars: DataFrame, sales: DataFrame, n: int = 3) -> DataFrame:
    """Monthly and running revenue of the n brands with most units sold.

    The running total never resets, so a brand's last row is its all-time
    revenue.  The window is partitioned by brand over its months.
    """
    periods = _brand_periods(cars, sales, F.trunc("sale_date", "month"))
    leaders = leading_brands(periods, n)
    running = (
        Window.partitionBy("marca")
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        periods.join(F.broadcast(leaders), "marca", "left_semi")
        .select(
            "marca",
            F.col("_period").alias("mes"),
            F.col("ingresos").alias("ingresos_mes"),
            F.sum("ingresos").over(running).cast(MONEY).alias("ingresos_acumulados"),
        )
        .orderBy("marca", "mes")
    )


def unsold_models(cars: DataFrame, sales: DataFrame, n: int = 30) -> DataFrame:
    """The first n cars (by brand, model, id) that no accepted sale names."""
    sold = sales.select("coche_id").distinct()
    return (
        cars.join(sold, "coche_id", "left_anti")
        .select("coche_id", "marca", "modelo", "precio_usd", "combustible")
        .orderBy("marca", "modelo", "coche_id")
        .limit(n)
    )


def brand_revenue_by_name(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue per upper-cased brand name: the lookup table behind the brand
    revenue function (one row per brand)."""
    per_car = sales.groupBy("coche_id").agg(F.sum("total_price").alias("_revenue"))
    return (
        with_car_attributes(per_car, cars, ["marca"])
        .groupBy(F.upper("marca").alias("_name_key"))
        .agg(F.sum("_revenue").cast(MONEY).alias("_brand_revenue"))
    )


def _lookup(names: DataFrame, name_column: str, cars: DataFrame, sales: DataFrame) -> DataFrame:
    """``names`` plus ``ingresos_totales``: revenue of the brand whose name
    equals ``name_column`` ignoring case (not trimmed); 0.00 if none."""
    revenue = brand_revenue_by_name(cars, sales)
    keyed = names.withColumn("_name_key", F.upper(F.col(name_column)))
    joined = keyed.join(revenue, "_name_key", "left")
    return joined.select(
        *names.columns,
        F.coalesce(F.col("_brand_revenue"), F.lit(0).cast(MONEY)).alias("ingresos_totales"),
    )


def compare_brands(
    cars: DataFrame, sales: DataFrame, names: Sequence[str] = ("VALCOR", "ferrox")
) -> DataFrame:
    """Total revenue of each requested brand name, echoed as given."""
    spark = sales.sparkSession
    requested = spark.createDataFrame(
        [(i, name) for i, name in enumerate(names)], "_pos int, marca string"
    )
    return _lookup(requested, "marca", cars, sales).orderBy("_pos").select("marca", "ingresos_totales")


def brand_revenue_lookup(cars: DataFrame, sales: DataFrame, probes: DataFrame) -> DataFrame:
    """The brand revenue function applied to a column of typed brand names.

    A NULL, blank or unknown name gives 0.00.  Implemented as one join of the
    names to the per-brand revenue, not one query per name.
    """
    return _lookup(probes.select("probe_id", "brand_name"), "brand_name", cars, sales).orderBy(
        "probe_id"
    )


def register_brand_revenue_function(
    cars: DataFrame, sales: DataFrame, name: str = "fn_total_ventas_marca"
) -> str:
    """Register a SQL function ``name(brand STRING)`` giving a brand's revenue.

    The function compares names ignoring case without trimming and gives
    0.00 for an unknown, unsold or NULL brand.  It reads a temporary view of
    revenue per brand (one row per brand); applied to a column of names,
    Spark turns its scalar subquery into one join of the names with that
    view, not one query per name.  Returns the function name.
    """
    spark = sales.sparkSession
    view = f"{name}_revenue"
    brand_revenue_by_name(cars, sales).createOrReplaceTempView(view)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(brand STRING)
        RETURNS DECIMAL(38,2)
        RETURN coalesce(
            (SELECT max(_brand_revenue) FROM {view} WHERE _name_key = upper(brand)),
            CAST(0 AS DECIMAL(38,2)))
        """
    )
    return name


def salesperson_share(sales: DataFrame) -> DataFrame:
    """Each salesperson's sales, revenue and share (2 dp) of the dealer's revenue."""
    grouped = sales.groupBy("dealer_id", "salesperson_id").agg(
        F.count(F.lit(1)).alias("num_ventas"), _revenue().alias("ingresos")
    )
    dealer = Window.partitionBy("dealer_id")
    return grouped.select(
        "dealer_id",
        "salesperson_id",
        "num_ventas",
        "ingresos",
        percent(F.col("ingresos"), F.sum("ingresos").over(dealer), 2).alias("pct_sobre_dealer"),
    ).orderBy("dealer_id", F.desc("ingresos"), "salesperson_id")



def customer_purchase_frequency(sales: DataFrame) -> DataFrame:
    """Customers grouped by their number of purchases: customers, revenue and
    share of all customers (1 dp), fewest purchases first.

    Shows how much revenue comes from repeat buyers.  The fact is reduced to
    one row per customer with map-side combining, then to one row per
    purchase count, so the share window sees only a handful of rows.
    """
    per_customer = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("compras"), F.sum("total_price").alias("_revenue")
    )
    grouped = per_customer.groupBy("compras").agg(
        F.count(F.lit(1)).alias("num_clientes"), F.sum("_revenue").cast(MONEY).alias("ingresos")
    )
    return grouped.select(
        "compras",
        "num_clientes",
        "ingresos",
        percent(F.col("num_clientes"), F.sum("num_clientes").over(Window.partitionBy()), 1, scale=0).alias(
            "pct_clientes"
        ),
    ).orderBy("compras")


def brand_growth_by_year(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """Per brand and sale year: sales, revenue, the brand's revenue in the
    calendar year before, and the growth over it in percent (1 dp).

    The previous year is the calendar year before, not the brand's previous
    row: a brand with no sales in that year gets NULL previous revenue and
    NULL growth, as does a previous revenue of zero.  The lag window runs
    over the brand-year aggregate (one row per brand and year), partitioned
    by brand.  Order: brand, then year.
    """
    yearly = _brand_periods(cars, sales, F.year("sale_date")).withColumnRenamed("_period", "anio")
    by_brand = Window.partitionBy("marca").orderBy("anio")
    prior_year = F.lag("anio").over(by_brand)
    prior_revenue = F.when(prior_year == F.col("anio") - 1, F.lag("ingresos").over(by_brand))
    with_prior = yearly.select("marca", "anio", "num_ventas", "ingresos", prior_revenue.alias("ingresos_anio_anterior"))
    previous = F.col("ingresos_anio_anterior")
    growth = F.when(previous != 0, percent(F.col("ingresos") - previous, previous, 1))
    return with_prior.select(
        "marca",
        F.col("anio").cast("int").alias("anio"),
        "num_ventas",
        "ingresos",
        "ingresos_anio_anterior",
        growth.alias("crecimiento_pct"),
    ).orderBy("marca", "anio")


def country_brand_mix(cars: DataFrame, sales: DataFrame, n: int = 5) -> DataFrame:
    """Per country, its n leading brands by revenue with their share (1 dp)
    of the country's revenue, ranked 1..n (ties by brand name).

    Sales are first reduced per (car, country) with map-side combining, then
    joined to one row per car and summed per (country, brand); the rank and
    share windows, partitioned by country, run over those rows only.
    """
    per_car = sales.groupBy("coche_id", "country").agg(F.sum("total_price").alias("_revenue"))
    mix = with_car_attributes(per_car, cars, ["marca"]).groupBy("country", "marca").agg(
        F.sum("_revenue").cast(MONEY).alias("ingresos")
    )
    in_country = Window.partitionBy("country")
    ranked = mix.select(
        "country",
        "marca",
        "ingresos",
        percent(F.col("ingresos"), F.sum("ingresos").over(in_country), 1).alias("pct_pais"),
        F.row_number().over(in_country.orderBy(F.desc("ingresos"), F.asc("marca"))).cast("int").alias("ranking_en_pais"),
    )
    return ranked.filter(F.col("ranking_en_pais") <= n).orderBy("country", "ranking_en_pais")
