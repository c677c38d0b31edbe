"""Surrogate keys: dense, increasing integer ids assigned in a sort order.

``assign_ids_by_date`` numbers rows that have a date and an integer reference from running counts
of ranges of references, and moves each row once.  ``assign_sequential_ids`` takes any order.  For
it, a global ``row_number()`` window would pull every row into one task.  Instead
the rows are range-partitioned and sorted by the ordering columns (a hot key
value is split across partitions by the later columns), the sorted result is
checkpointed so that partition contents and row positions are fixed, and each
row's id is

    start + (rows in all earlier partitions) + (position within its partition) + 1.

The per-partition counts form a table with one row per partition -- a size
bound known before the job runs -- so the running offsets are computed with a
small window and broadcast back.  Every step is distributed; nothing passes
through the driver.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

__all__ = ["ensure_checkpoint_dir", "assign_sequential_ids", "assign_ids_by_date"]

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a reliable checkpoint directory and return it.

    The directory named by ``spark.checkpoint.dir`` is used when the cluster
    sets it.  Only a local-mode session without that setting gets a fresh
    temporary directory of its own; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_SETTING, None) or spark.conf.get(_CHECKPOINT_SETTING, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a shared directory to assign ids on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="autoledger-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def assign_sequential_ids(
    df: DataFrame,
    order_by: list[str],
    id_col: str,
    start: int = 0,
    id_type: str = "bigint",
) -> DataFrame:
    """Add ``id_col`` holding start+1 .. start+N in the order of ``order_by``.

    ``order_by`` must identify each row uniquely for the ids to be
    reproducible.  ``start`` is the largest id already in use (0 when none).
    The result is sorted by ``order_by``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)

    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    base = F.lit(int(start)).cast("bigint")

    # The position within a partition is the low 33 bits of the monotonic id.
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    ident = (base + F.col("_offset") + position + F.lit(1)).cast(id_type)
    return (
        positioned.join(F.broadcast(offsets), "_part", "inner")
        .select(*[F.col(c) for c in df.columns], ident.alias(id_col))
        .sortWithinPartitions(*order_by)
    )


def assign_ids_by_date(
    df: DataFrame,
    date: str,
    reference: str,
    id_col: str,
    start: int = 0,
    range_bits: int = 20,
) -> DataFrame:
    """Add ``id_col`` holding start+1 .. start+N in the order of ``date`` and then ``reference``.

    ``reference`` is an integer and unique; neither column may be null.  Each date is cut into ranges
    of 2 ** ``range_bits`` references, so a range has at most that many rows on any date,
    however busy it is.  A row's id is its position in its range, after the rows of earlier
    ranges of the date and of earlier dates.  Only the counts are summed up in order: those of the
    ranges within each date, and one row for each date over all.
    """
    ranged = df.withColumn("_range", F.shiftright(F.col(reference).cast("bigint"), range_bits))
    counts = ranged.groupBy(date, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = lambda window: F.coalesce(F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dates = counts.groupBy(date).agg(F.sum("_rows").alias("_rows"))
    dates = dates.select(date, earlier(Window.orderBy(date)).alias("_date_offset"))
    ranges = counts.select(date, "_range", earlier(Window.partitionBy(date).orderBy("_range")).alias("_offset"))
    offsets = ranges.join(dates, date).select(date, "_range", (F.col("_offset") + F.col("_date_offset")).alias("_offset"))
    position = F.row_number().over(Window.partitionBy(date, "_range").orderBy(reference))
    ident = (F.lit(int(start)).cast("bigint") + F.col("_offset") + F.col("_position")).alias(id_col)
    return ranged.withColumn("_position", position).join(offsets, [date, "_range"]).select(*[F.col(c) for c in df.columns], ident)
