"""What a catalogue car should cost, judged by the prices of other cars.

The mean log price of all cars is drawn towards that of the car's brand, and this towards the cars of the
same brand, model name and fuel, each by as much as the number of priced cars there warrants.  A car's own
price is taken out of every mean, so an odd price can't vouch for itself.  Log prices are summed as
whole millionths: taking one out again is exact, and the order of rows doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

__all__ = ["estimate_car_prices"]

_MILLIONTHS = 1_000_000


def estimate_car_prices(cars: DataFrame, weight: float = 3.0) -> DataFrame:
    """``coche_id``, ``precio_usd`` and ``precio_estimado`` of each car of the loaded catalogue.

    ``weight`` is the number of priced cars from which a group counts as much as the wider one around it.
    The estimate is null only if no other car has a price.
    """
    priced = F.col("precio_usd") > 0
    rows = cars.select(
        "coche_id",
        "precio_usd",
        F.col("marca").alias("_brand"),
        F.upper(F.trim("modelo")).alias("_model"),
        F.col("combustible").alias("_fuel"),
        F.when(priced, F.round(F.log(F.col("precio_usd").cast("double")) * _MILLIONTHS).cast("long")).alias("_log"),
    )
    measures = [F.sum("_log").alias("_sum"), F.count("_log").alias("_n")]
    own_sum, own_n = F.coalesce("_log", F.lit(0)), F.col("_log").isNotNull().cast("long")
    others_sum, others_n = F.coalesce("_sum", F.lit(0)) - own_sum, F.col("_n") - own_n

    # The total is a single row.
    found = rows.join(F.broadcast(rows.agg(*measures))).withColumn("_mean", F.when(others_n > 0, others_sum / others_n)).drop("_sum", "_n")
    for keys in (["_brand"], ["_brand", "_model", "_fuel"]):
        groups = rows.groupBy(*[F.col(k).alias(f"{k}_of") for k in keys]).agg(*measures)
        same = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys]
        drawn = (others_sum + weight * F.col("_mean")) / (others_n + weight)
        found = found.join(groups, same).withColumn("_mean", drawn).drop("_sum", "_n", *[f"{k}_of" for k in keys])
    return found.select("coche_id", "precio_usd", F.exp(F.col("_mean") / _MILLIONTHS).alias("precio_estimado"))
