"""Reconciliation and approximate reports for monitoring the fact table.

``revenue_reconciliation`` proves that the revenue splits used by the
reports add up to the fact total.  The approximate reports use mergeable
sketches, so their partial results combine map-side and their memory per
group is bounded whatever the size of the group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.measures import percent
from autoledger.operators.sales import SALE_RULES
from autoledger.plans.common import MONEY, with_car_attributes

__all__ = [
    "revenue_reconciliation",
    "approx_distinct_customers_by_brand",
    "approx_ticket_quantiles_by_country",
    "ARRIVAL_BANDS",
    "arrival_lag_profile",
    "batch_outcomes",
    "dealer_country_spread",
]


def revenue_reconciliation(cars: DataFrame, sales: DataFrame) -> DataFrame:
    """Per split (brand, country, year, quarter, payment method): number of
    groups, the sum of group revenues, the fact total and whether they agree.

    All splits are taken from one pre-aggregate of the fact by (car, country,
    year, quarter, payment method); Spark reuses its shuffle for every split.
    """
    base = sales.groupBy(
        "coche_id",
        "country",
        F.year("sale_date").alias("anio"),
        F.quarter("sale_date").alias("trimestre"),
        "payment_method",
    ).agg(F.sum("total_price").alias("_revenue"))
    branded = with_car_attributes(base, cars, ["marca"])
    splits = {
        "brand": (branded, ["marca"]),
        "country": (base, ["country"]),
        "year": (base, ["anio"]),
        "quarter": (base, ["anio", "trimestre"]),
        "payment_method": (base, ["payment_method"]),
    }
    total = sales.agg(F.sum("total_price").cast(MONEY).alias("total_hechos"))
    rows = []
    for name, (df, keys) in splits.items():
        groups = df.groupBy(*keys).agg(F.sum("_revenue").alias("_group_revenue"))
        rows.append(
            groups.agg(
                F.count(F.lit(1)).alias("grupos"),
                F.sum("_group_revenue").cast(MONEY).alias("ingresos_suma"),
            ).select(F.lit(name).alias("division"), "grupos", "ingresos_suma")
        )
    splits_df = reduce(DataFrame.unionByName, rows)
    # Both sides have exactly one row per split and one row in total; the
    # join on a constant key attaches the fact total to each split.
    return (
        splits_df.withColumn("_k", F.lit(1))
        .join(total.withColumn("_k", F.lit(1)), "_k")
        .select(
            "division",
            "grupos",
            "ingresos_suma",
            "total_hechos",
            F.coalesce(F.col("ingresos_suma") == F.col("total_hechos"), F.lit(False)).alias("cuadra"),
        )
    )


def approx_distinct_customers_by_brand(cars: DataFrame, sales: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct customers per brand from HyperLogLog sketches.

    One sketch per car is built map-side, the sketches of a brand's cars are
    unioned after the join to the catalogue, and the union is estimated.
    With ``lg_config_k`` = 16 the relative standard error is about 0.4%.
    """
    per_car = sales.groupBy("coche_id").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch")
    )
    return (
        with_car_attributes(per_car, cars, ["marca"])
        .groupBy("marca")
        .agg(F.hll_union_agg("_sketch", True).alias("_sketch"))
        .select("marca", F.hll_sketch_estimate("_sketch").cast("double").alias("clientes_aprox"))
        .orderBy("marca")
    )


def approx_ticket_quantiles_by_country(sales: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate median and 90th percentile of the sale value per country.

    ``percentile_approx`` keeps a bounded summary per group (its size grows
    with ``accuracy``, not with the group) and merges partial summaries, so
    a country with a large share of all sales costs no more memory.
    """
    quantiles = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9], accuracy)
    return (
        sales.groupBy("country")
        .agg(quantiles.alias("_q"))
        .select(
            "country",
            F.col("_q")[0].alias("ticket_p50"),
            F.col("_q")[1].alias("ticket_p90"),
        )
        .orderBy("country")
    )


# Bands of days between a sale's date and its first arrival: (label, lowest
# day, highest day), both inclusive, None meaning open.
ARRIVAL_BANDS: list[tuple[str, int | None, int | None]] = [
    ("same day", None, 0),
    ("1-7 days", 1, 7),
    ("8-29 days", 8, 29),
    ("30-99 days", 30, 99),
    ("100-499 days", 100, 499),
    ("500+ days", 500, None),
]


def arrival_lag_profile(accepted_with_arrival: DataFrame) -> DataFrame:
    """Accepted sales per band of days from sale date to first arrival.

    Input: accepted sales with ``sale_date`` and ``received_at`` (first
    arrival).  Shows how long totals keyed by sale date keep changing.
    Columns: banda, desde_dias, num_ventas, ingresos, pct_ventas.
    """
    lag = F.datediff(F.to_date("received_at"), F.col("sale_date"))
    band = None
    for label, low, high in ARRIVAL_BANDS:
        test = F.lit(True)
        if low is not None:
            test = test & (lag >= low)
        if high is not None:
            test = test & (lag <= high)
        band = F.when(test, F.lit(label)) if band is None else band.when(test, F.lit(label))
    lows = {label: (low if low is not None else 0) for label, low, _ in ARRIVAL_BANDS}
    order = F.create_map(*[x for label in lows for x in (F.lit(label), F.lit(lows[label]))])
    grouped = accepted_with_arrival.groupBy(band.alias("banda")).agg(
        F.count(F.lit(1)).alias("num_ventas"), F.sum("total_price").cast(MONEY).alias("ingresos")
    )
    return grouped.select(
        "banda",
        order[F.col("banda")].alias("desde_dias"),
        "num_ventas",
        "ingresos",
        percent(F.col("num_ventas"), F.sum("num_ventas").over(Window.partitionBy()), 1, scale=0).alias("pct_ventas"),
    ).orderBy("desde_dias")


def batch_outcomes(checked_batches: DataFrame) -> DataFrame:
    """Per sale batch: accepted or rejected, and the rules its bad rows break.

    Input: de-duplicated batch records with ``batch_no`` and ``rules`` (the
    array of load rules each record breaks).  A batch is accepted when no
    record breaks a rule, as the appender decides.  Columns: batch_no,
    accepted, rows, bad_rows, broken_rules (the broken rule names in load
    order, comma-separated; NULL for an accepted batch), and one
    ``bad_<rule>`` count per rule.

    Every measure is a fixed-width count, so the single aggregation combines
    map-side and a batch holding most of the rows costs no more memory.
    """
    bad = F.size("rules") > 0
    per_rule = [F.count_if(F.array_contains("rules", rule)).alias(f"bad_{rule}") for rule in SALE_RULES]
    grouped = checked_batches.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad_rows"), *per_rule
    )
    named = [F.when(F.col(f"bad_{rule}") > 0, F.lit(rule)) for rule in SALE_RULES]
    return grouped.select(
        "batch_no",
        (F.col("bad_rows") == 0).alias("accepted"),
        "rows",
        "bad_rows",
        F.when(F.col("bad_rows") > 0, F.concat_ws(", ", *named)).alias("broken_rules"),
        *[f"bad_{rule}" for rule in SALE_RULES],
    ).orderBy("batch_no")


def dealer_country_spread(sales: DataFrame) -> DataFrame:
    """Per dealer: countries and salespeople it sells with, sales and revenue.

    A dealer is not tied to one country or one staff list, so this shows how
    far each one spreads.  The fact is first reduced to one row per (dealer,
    country, salesperson) with map-side combining; the distinct counts then
    run over those few rows, so a dealer holding a large share of the sales
    adds no wide group.  Columns: dealer_id, num_paises, num_vendedores,
    num_ventas, ingresos; widest spread first.
    """
    triples = sales.groupBy("dealer_id", "country", "salesperson_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_price").alias("_revenue")
    )
    return triples.groupBy("dealer_id").agg(
        F.count_distinct("country").alias("num_paises"),
        F.count_distinct("salesperson_id").alias("num_vendedores"),
        F.sum("_n").alias("num_ventas"),
        F.sum("_revenue").cast(MONEY).alias("ingresos"),
    ).orderBy(F.desc("num_paises"), F.desc("num_vendedores"), "dealer_id")
