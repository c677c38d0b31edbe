"""Changes to sales and cars that the warehouse already holds.

Only loads in which something changes are rewritten, each as a new edition, and every sale keeps its id.
A run that failed half-way can be repeated, and a repeated run finds nothing left to change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.operators import editions
from autoledger.operators.keys import ensure_checkpoint_dir
from autoledger.operators.sales import FACT_COLUMNS, with_broken_rules
from autoledger.operators.warehouse import Warehouse, refresh_dependents

__all__ = ["apply_sale_corrections", "merge_duplicate_models"]

_VALUES = [c for c in FACT_COLUMNS if c not in ("txn_ref", "sale_id")]


def _rewrite(wh: Warehouse, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Apply ``change`` to each load named in the ``load`` column of ``touched``."""
    loads = wh.loads()
    for row in touched.select("load").distinct().collect():  # one for each load at most
        editions.replace(change(loads.filter(F.col("load") == row["load"]).drop("load")), wh.load_path(row["load"]))


def apply_sale_corrections(wh: Warehouse, corrections: DataFrame) -> DataFrame:
    """Cancel sales, or replace their values, by what arrived about them later.

    ``corrections`` holds one typed sale record for each ``txn_ref``, with ``cancels``: whether the sale is
    called off.  Otherwise the record's values replace the sale's, if they pass every load rule; a sale
    with a faulty correction stays as it was.  Sales that the fact doesn't hold are not added.

    People whom no sale names any more leave their dimensions, new ones join them, and the summary and the
    views follow.  Returns for each correction ``resultado`` ('cancelada', 'corregida', or 'rechazada' if it had
    no effect) with the sale's date and total in the fact now.
    """
    ensure_checkpoint_dir(wh.spark)
    before = wh.loads()
    kinds = dict(before.dtypes)
    judged = with_broken_rules(wh.with_current_cars(corrections), wh.cars()).withColumnRenamed("car_id", "coche_id")
    news = judged.select(
        "txn_ref",
        F.coalesce("cancels", F.lit(False)).alias("_cancels"),
        (F.size("rules") == 0).alias("_valid"),
        F.struct(*[F.col(c).cast(kinds[c]).alias(c) for c in _VALUES]).alias("_new"),
    ).checkpoint()
    effective = news.filter("_cancels OR _valid")
    differs = F.col("_cancels") | ~F.struct(*_VALUES).eqNullSafe(F.col("_new"))

    def corrected(sales: DataFrame) -> DataFrame:
        joined = sales.join(effective, "txn_ref", "left").filter("_cancels IS NULL OR NOT _cancels")
        values = {c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)) for c in _VALUES}
        return joined.withColumns(values).select(*sales.columns)

    _rewrite(wh, before.join(effective, "txn_ref").filter(differs), corrected)
    refresh_dependents(wh)
    held = before.select("txn_ref", F.lit(True).alias("_held"))
    outcome = F.when(F.col("_held") & F.col("_cancels"), "cancelada").when(F.col("_held") & F.col("_valid"), "corregida").otherwise("rechazada")
    return (
        news.join(held, "txn_ref", "left")
        .join(wh.sales().select("txn_ref", "sale_date", "total_price"), "txn_ref", "left")
        .select("txn_ref", outcome.alias("resultado"), "sale_date", "total_price")
    )


def merge_duplicate_models(wh: Warehouse) -> DataFrame:
    """Merge cars that the catalogue lists more than once under one brand and model name.

    Names are compared in capitals and without outer spaces.  The car with the smallest id stays as it is; the
    others leave the catalogue and their sales move to it.  The table ``merged_cars`` keeps what each
    merged id became, and sales that arrive later under such an id are loaded for the car that stayed.

    The catalogue is written last: while it lists a duplicate, a repeated run does all of its steps again.
    Returns, for each car listed before, ``coche_final`` and the number of sales that name the car itself now.
    """
    before = wh.table("dim_coche")
    name = F.upper(F.trim("modelo"))
    keep = before.groupBy("marca_id", name.alias("_name")).agg(F.min("coche_id").alias("coche_final"))
    listed = before.select("coche_id", F.col("marca_id").alias("_brand"), name.alias("_own"))
    merged = listed.join(keep, F.col("_brand").eqNullSafe(F.col("marca_id")) & F.col("_own").eqNullSafe(F.col("_name")))
    merged = merged.filter("coche_id <> coche_final").select("coche_id", "coche_final")

    if not merged.isEmpty():
        now = merged.select(F.col("coche_id").alias("coche_final"), F.col("coche_final").alias("_now"))
        earlier = wh.merged_cars().join(merged.select("coche_id"), "coche_id", "left_anti").join(now, "coche_final", "left")
        known = earlier.select("coche_id", F.coalesce("_now", "coche_final").alias("coche_final")).unionByName(merged)
        moves = editions.replace(known, wh.path("merged_cars"))

        def moved(sales: DataFrame) -> DataFrame:
            return sales.join(moves, "coche_id", "left").withColumn("coche_id", F.coalesce("coche_final", "coche_id")).select(*sales.columns)

        _rewrite(wh, wh.loads().join(moves, "coche_id", "left_semi"), moved)
        editions.replace(before.join(moves, "coche_id", "left_anti"), wh.path("dim_coche"))
    refresh_dependents(wh)
    sold = wh.sales().groupBy("coche_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        before.select("coche_id")
        .join(wh.merged_cars(), "coche_id", "left")
        .join(sold, "coche_id", "left")
        .select("coche_id", F.coalesce("coche_final", "coche_id").alias("coche_final"), F.coalesce("_n", F.lit(0)).alias("num_ventas"))
    )
