"""List prices over time: a stored history that takes one catalogue edition after the other.

The history has one row for each car and unbroken stretch of editions that list it at one price:
``coche_id``, ``precio_usd``, ``valido_desde`` (first day) and ``valido_hasta`` (day of the first edition
after the stretch; null while the latest edition lists the car so).  A car that an edition leaves out
isn't deleted but ends its stretch, so sales can always be matched with the price of their day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.operators import editions

__all__ = ["HISTORY_COLUMNS", "apply_edition", "store_edition"]

HISTORY_COLUMNS = "coche_id bigint, precio_usd decimal(14,2), valido_desde date, valido_hasta date"


def apply_edition(history: DataFrame, edition: DataFrame, day: datetime.date) -> DataFrame:
    """``history`` after an edition (``coche_id``, ``precio_usd``) that is in force from ``day`` on.

    Whatever the history says from ``day`` on is taken back first, so applying the latest edition
    again changes nothing, and applying a corrected one replaces it.  Of several prices for one
    car the highest counts; a car may be listed without a price.
    """
    start = F.lit(day).cast("date")
    before = history.filter(F.col("valido_desde") < start).withColumn("valido_hasta", F.when(F.col("valido_hasta") < start, F.col("valido_hasta")))
    listed = edition.groupBy("coche_id").agg(F.max("precio_usd").cast("decimal(14,2)").alias("_price"), F.lit(True).alias("_listed"))
    joined = before.filter("valido_hasta IS NULL").withColumn("_known", F.lit(True)).join(listed, "coche_id", "full")
    goes_on = F.col("_known") & F.col("_listed") & F.col("precio_usd").eqNullSafe(F.col("_price"))
    changed = ~F.coalesce(goes_on, F.lit(False))
    old = joined.filter("_known").select("coche_id", "precio_usd", "valido_desde", F.when(changed, start).alias("valido_hasta"))
    new = joined.filter(F.col("_listed") & changed).select("coche_id", F.col("_price").alias("precio_usd"), start.alias("valido_desde"), F.lit(None).cast("date").alias("valido_hasta"))
    return before.filter("valido_hasta IS NOT NULL").unionByName(old).unionByName(new)


def store_edition(edition: DataFrame, day: datetime.date, path: str) -> DataFrame:
    """Apply an edition to the history stored at ``path``, or begin one; read it back.

    Editions come in time order: one that is older than what the history already tells is refused.
    A run that fails leaves the history as it was.
    """
    spark = edition.sparkSession
    if editions.newest(spark, path) is None:
        history = spark.createDataFrame([], HISTORY_COLUMNS)
    else:
        history = editions.read(spark, path)
        latest = history.agg(F.max(F.greatest("valido_desde", "valido_hasta"))).first()[0]
        if latest is not None and latest > day:
            raise ValueError(f"the history already holds an edition of {latest}, after {day}")
    return editions.replace(apply_edition(history, edition, day), path)
