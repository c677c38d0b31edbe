"""Readers for the raw inputs.

The catalogue and the sales feed arrive as exports in which numbers and dates
are text.  They are read with a declared schema -- never ``inferSchema`` -- so
no row is lost and no type is guessed; typing is a separate, explicit step in
which unparseable values become NULL instead of failing the job.

Both Parquet exports and CSV files with a header are supported.  For CSV the
declared all-text schema is applied and the id columns are cast afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from autoledger.functions.parsing import parse_decimal, parse_iso_date, parse_smallint

__all__ = [
    "CATALOG_RAW_SCHEMA",
    "SALES_RAW_SCHEMA",
    "BATCH_RAW_SCHEMA",
    "MARKETS_SCHEMA",
    "BRAND_PROBES_SCHEMA",
    "read_table",
    "read_catalog_raw",
    "read_sales_text",
    "type_sales",
    "read_sales_raw",
    "read_sale_batches",
    "read_markets",
    "read_brand_probes",
]

CATALOG_TEXT_COLUMNS = [
    "brand",
    "model",
    "engine",
    "capacity",
    "power",
    "top_speed",
    "acceleration",
    "price",
    "fuel",
    "seats",
    "torque",
]

CATALOG_RAW_SCHEMA = StructType(
    [StructField("car_id", LongType(), False)]
    + [StructField(name, StringType(), True) for name in CATALOG_TEXT_COLUMNS]
)

SALES_TEXT_COLUMNS = [
    "sale_date",
    "customer_id",
    "dealer_id",
    "salesperson_id",
    "car_id",
    "quantity",
    "unit_price",
    "total_price",
    "payment_method",
    "country",
]

SALES_RAW_SCHEMA = StructType(
    [
        StructField("txn_ref", LongType(), False),
        StructField("sale_date", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("dealer_id", StringType(), True),
        StructField("salesperson_id", StringType(), True),
        StructField("car_id", LongType(), True),
        StructField("quantity", StringType(), True),
        StructField("unit_price", StringType(), True),
        StructField("total_price", StringType(), True),
        StructField("payment_method", StringType(), True),
        StructField("country", StringType(), True),
        StructField("received_at", TimestampNTZType(), False),
    ]
)

BATCH_RAW_SCHEMA = StructType(
    SALES_RAW_SCHEMA.fields[:1]
    + [StructField("batch_no", IntegerType(), False)]
    + SALES_RAW_SCHEMA.fields[1:]
)

MARKETS_SCHEMA = StructType(
    [
        StructField("country", StringType(), False),
        StructField("market_region", StringType(), False),
    ]
)

BRAND_PROBES_SCHEMA = StructType(
    [
        StructField("probe_id", IntegerType(), False),
        StructField("brand_name", StringType(), True),
    ]
)


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types.

    Timestamps are kept as stored: a file timestamp without time zone is
    read as ``timestamp_ntz`` and one with a zone as ``timestamp``; both are
    accepted and left alone.
    """
    columns = []
    for field in schema.fields:
        column = F.col(field.name)
        actual = df.schema[field.name].dataType
        if isinstance(field.dataType, TimestampNTZType) and isinstance(
            actual, (TimestampType, TimestampNTZType)
        ):
            columns.append(column)
        elif actual == field.dataType:
            columns.append(column)
        else:
            columns.append(column.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one raw table at ``path`` with a declared schema.

    ``fmt`` is ``parquet`` or ``csv``.  CSV files need a header row; every
    field is read as text and then cast to ``schema`` (ids, timestamps).
    """
    if fmt == "parquet":
        return _conform(spark.read.parquet(path), schema)
    if fmt == "csv":
        text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
        raw = (
            spark.read.schema(text_schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
        return raw.select(
            *[
                F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
    raise ValueError(f"unsupported format: {fmt}")


def read_catalog_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw catalogue: car_id as bigint, every other field as untouched text."""
    return read_table(spark, path, CATALOG_RAW_SCHEMA, fmt)


def read_sales_text(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw sales feed exactly as received, numbers and dates as text."""
    return read_table(spark, path, SALES_RAW_SCHEMA, fmt)


_PARSED = ["sale_date", "quantity", "unit_price", "total_price"]


def type_sales(text: DataFrame, unread_text: bool = False) -> DataFrame:
    """Type each sales field; unparseable values become NULL, no row is dropped.

    Text ids, payment method and country are kept exactly as given.  Any
    extra columns of ``text`` (such as a batch number) are kept after txn_ref.
    ``unread_text`` adds a column such as ``quantity_text`` for each typed field,
    with the text that could not be read, for whoever mends the record.
    """
    extra = [c for c in text.columns if c not in {f.name for f in SALES_RAW_SCHEMA.fields}]
    typed = text.select(
        "txn_ref",
        *extra,
        parse_iso_date(F.col("sale_date")).alias("sale_date"),
        "customer_id",
        "dealer_id",
        "salesperson_id",
        "car_id",
        parse_smallint(F.col("quantity")).alias("quantity"),
        parse_decimal(F.col("unit_price"), 12, 2).alias("unit_price"),
        parse_decimal(F.col("total_price"), 14, 2).alias("total_price"),
        "payment_method",
        "country",
        "received_at",
        *[text[c].alias(f"{c}_text") for c in _PARSED if unread_text],
    )
    return typed.withColumns({f"{c}_text": F.when(F.col(c).isNull(), F.col(f"{c}_text")) for c in _PARSED if unread_text})


def read_sales_raw(spark: SparkSession, path: str, fmt: str = "parquet", unread_text: bool = False) -> DataFrame:
    """The sales feed, typed; resent copies are still present."""
    return type_sales(read_sales_text(spark, path, fmt), unread_text)


def read_sale_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Later sales to append, typed, with their ``batch_no``."""
    return type_sales(read_table(spark, path, BATCH_RAW_SCHEMA, fmt))


def read_markets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Countries and the market region each belongs to."""
    return read_table(spark, path, MARKETS_SCHEMA, fmt)


def read_brand_probes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Brand names as users typed them, one per probe id."""
    return read_table(spark, path, BRAND_PROBES_SCHEMA, fmt)
