"""Attach sales that name their car by brand and model text to catalogue cars.

Some sale sources name the car sold by brand and model text instead of the
catalogue id.  Names are compared after folding case and outer spaces, as the
catalogue folds brand names.  Brand + model is not unique in the catalogue,
so each name resolves to its smallest catalogue id and reports how many cars
share the name; an unknown name keeps a NULL id.

The catalogue is first reduced to one row per folded name, so the join is
one-to-one per sale: no sale is doubled and no pairs are formed, however many
cars share a name.  A very popular name is a hot key on the sales side only;
adaptive execution splits its partition, or the reduced catalogue is
broadcast when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

__all__ = ["MATCH_UNIQUE", "MATCH_AMBIGUOUS", "MATCH_NONE", "catalog_name_index", "match_sales_to_catalog_by_name"]

MATCH_UNIQUE = "unique"
MATCH_AMBIGUOUS = "ambiguous"
MATCH_NONE = "unmatched"


def _fold(text):
    return F.upper(F.trim(text))


def catalog_name_index(cars: DataFrame) -> DataFrame:
    """One row per folded (brand, model): smallest coche_id and car count."""
    return cars.groupBy(
        _fold(F.col("marca")).alias("_brand_key"), _fold(F.col("modelo")).alias("_model_key")
    ).agg(F.min("coche_id").alias("coche_id"), F.count(F.lit(1)).alias("candidates"))


def match_sales_to_catalog_by_name(
    named_sales: DataFrame, cars: DataFrame, brand_col: str = "brand", model_col: str = "model"
) -> DataFrame:
    """``named_sales`` plus ``coche_id``, ``candidates`` and ``match``.

    ``match`` is 'unique' (one car has the name), 'ambiguous' (several do;
    the smallest id is taken) or 'unmatched' (none does).
    """
    keyed = named_sales.select(
        "*", _fold(F.col(brand_col)).alias("_brand_key"), _fold(F.col(model_col)).alias("_model_key")
    )
    joined = keyed.join(catalog_name_index(cars), ["_brand_key", "_model_key"], "left")
    match = (
        F.when(F.col("candidates").isNull(), F.lit(MATCH_NONE))
        .when(F.col("candidates") == 1, F.lit(MATCH_UNIQUE))
        .otherwise(F.lit(MATCH_AMBIGUOUS))
    )
    return joined.select(
        *named_sales.columns,
        "coche_id",
        F.coalesce(F.col("candidates"), F.lit(0)).alias("candidates"),
        match.alias("match"),
    )
