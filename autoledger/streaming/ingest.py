"""Streaming ingest of sales with running totals.

A landing folder receives raw sales files as they arrive (the sales feed in
arrival order, and later sale batches, one batch per file).  One Structured
Streaming query reads it and, per micro-batch:

* drops resent transactions: ``dropDuplicates("txn_ref")`` keeps every seen
  txn_ref in the state store (checkpointed, partitioned by key), so a copy
  arriving any number of micro-batches later is still recognised, and keeps what is left under
  ``arrived_sales``, so that the state is read and changed by one job only;
* judges each record by the load rules against the loaded catalogue, and a
  record carrying a ``batch_no`` also by its batch: one bad row rejects the
  whole batch;
* appends accepted sales to the fact table and rejected ones to the
  quarantine, each under a folder named by the micro-batch id and written in
  overwrite mode, so a micro-batch replayed after a failure replaces its own
  output instead of adding it twice;
* merges the micro-batch's partial totals into small stored summaries (per
  sale date, per brand, per year).  Each summary is a versioned snapshot:
  version N = version N-1 plus the totals of micro-batch N's rows.  Only the
  new rows are aggregated; the previous snapshot is one row per key.

Progress (source offsets and dedup state) lives in the checkpoint folder, so
a stopped query resumes where it left off.  The dedup state holds one key
per transaction ever seen; unless the session names a state store provider,
the query uses the RocksDB provider, which keeps that state on executor
disk rather than in executor memory and uploads only changes at each commit.  An executor
gives its part of the state up at each commit; otherwise each run would leave a copy of the
whole state behind, on disk and in memory.  Late sales need no watermark:
totals are keyed by sale date, not by arrival time, and are never closed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.operators.keys import ensure_checkpoint_dir
from autoledger.operators.sales import FACT_COLUMNS, assign_sale_ids, with_broken_rules
from autoledger.plans.common import MONEY
from autoledger.functions.measures import ratio
from autoledger.sources.raw import BATCH_RAW_SCHEMA, type_sales

__all__ = [
    "StreamTables",
    "sales_stream",
    "process_micro_batch",
    "run_sales_stream",
    "read_snapshot",
    "read_fact",
    "daily_revenue",
    "brand_revenue",
    "annual_summary_from_partials",
]

# Ids of one micro-batch start at (batch id + 1) << ID_SHIFT, so ids from
# different micro-batches never collide and grow with arrival.
ID_SHIFT = 40

# State store settings used when the session sets none: RocksDB-backed state
# with changelog checkpointing, kept by executors only while they work on it.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


@dataclass(frozen=True)
class StreamTables:
    """Where the streaming job keeps its tables and progress.

    ``summaries`` names the running totals to maintain: any of ``daily``
    (per sale date), ``brand`` and ``annual`` (per year).
    """

    root: str
    summaries: tuple[str, ...] = field(default=())

    @property
    def fact(self) -> str:
        return os.path.join(self.root, "fact_sales")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine_sales")

    @property
    def arrived(self) -> str:
        return os.path.join(self.root, "arrived_sales")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_progress")

    def summary(self, name: str) -> str:
        return os.path.join(self.root, f"summary_{name}")


def sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed stream of raw sale records from the landing folder.

    Files without a ``batch_no`` column (the regular feed) give NULL there.
    """
    reader = spark.readStream.schema(BATCH_RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return type_sales(reader.parquet(landing), unread_text=True)


def _judge(checked: DataFrame) -> DataFrame:
    """Checked records (with ``rules``) plus ``accepted``: no broken rule,
    and for a batch record, no broken rule in any record of its batch.

    Regular feed records (no ``batch_no``) are judged alone.  A batch's
    verdict is a grouped count of its bad records (combined map-side, one
    row per batch) joined back to the batch records, so a batch of any size
    is judged across many tasks and never gathered into one.
    """
    clean = F.size("rules") == 0
    feed = checked.filter(F.col("batch_no").isNull()).withColumn("accepted", clean)
    batch_rows = checked.filter(F.col("batch_no").isNotNull())
    verdicts = batch_rows.groupBy("batch_no").agg((F.count_if(~clean) == 0).alias("_batch_clean"))
    batches = (
        batch_rows.join(verdicts, "batch_no", "inner")
        .withColumn("accepted", clean & F.col("_batch_clean"))
        .drop("_batch_clean")
    )
    return feed.unionByName(batches)


def _write_batch_folder(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store a micro-batch's rows in its own folder and read them back."""
    folder = os.path.join(path, f"micro_batch={batch_id}")
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers of the fully written snapshots under ``path``.

    Lists the ``version=N`` folders one level down (names only, no file is
    opened), keeping those whose write committed its success marker, so the
    cost does not grow with the number of files in older versions.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[len("version="):]))
    return versions


def read_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Latest version of a versioned summary (below ``before`` if given).

    Only the chosen version's folder is read.
    """
    versions = [v for v in _complete_versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(os.path.join(path, f"version={max(versions)}"))


def _merge_into_snapshot(spark, path: str, delta: DataFrame, keys: list[str], version: int) -> None:
    previous = read_snapshot(spark, path, before=version)
    sums = [c for c in delta.columns if c not in keys]
    combined = delta if previous is None else previous.select(*delta.columns).unionByName(delta)
    merged = combined.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    merged.write.mode("overwrite").parquet(os.path.join(path, f"version={version}"))


def _partials(sales: DataFrame, keys) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_ventas"),
        F.sum("quantity").cast("bigint").alias("unidades_vendidas"),
        F.sum("total_price").cast(MONEY).alias("ingresos"),
        F.sum("unit_price").cast(MONEY).alias("precio_suma"),
        F.count("unit_price").alias("precio_n"),
    )


def process_micro_batch(batch: DataFrame, batch_id: int, cars: DataFrame, tables: StreamTables) -> None:
    """Write one de-duplicated micro-batch: fact, quarantine and summaries."""
    spark = batch.sparkSession
    # The de-duplicated rows are read several times (feed, batch records, batch verdicts).  Were they
    # only cached, two executors could work out the same part at once and both write its state.
    arrived = _write_batch_folder(batch, tables.arrived, batch_id)
    judged = _judge(with_broken_rules(arrived, cars)).persist()

    accepted = judged.filter("accepted").withColumnRenamed("car_id", "coche_id").drop("rules", "accepted")
    if accepted.count() > 1 << ID_SHIFT:
        raise ValueError(f"micro-batch {batch_id} has more than {1 << ID_SHIFT} sales; take fewer files per trigger")
    with_ids = assign_sale_ids(accepted, start=(batch_id + 1) << ID_SHIFT)
    stored = _write_batch_folder(with_ids.select(*FACT_COLUMNS), tables.fact, batch_id)
    _write_batch_folder(judged.filter(~F.col("accepted")).drop("accepted"), tables.quarantine, batch_id)
    judged.unpersist()

    if "daily" in tables.summaries:
        _merge_into_snapshot(spark, tables.summary("daily"), _partials(stored, ["sale_date"]), ["sale_date"], batch_id)
    if "annual" in tables.summaries:
        by_year = _partials(stored, [F.year("sale_date").alias("anio")])
        _merge_into_snapshot(spark, tables.summary("annual"), by_year, ["anio"], batch_id)
    if "brand" in tables.summaries:
        branded = stored.join(cars.select("coche_id", "marca"), "coche_id", "inner")
        _merge_into_snapshot(spark, tables.summary("brand"), _partials(branded, ["marca"]), ["marca"], batch_id)


def run_sales_stream(
    spark: SparkSession,
    landing: str,
    cars: DataFrame,
    tables: StreamTables,
    max_files_per_trigger: int | None = 1,
    timeout_seconds: int | None = None,
) -> None:
    """Process everything that has landed so far, then stop.

    Uses the ``availableNow`` trigger: all files present at the start are
    processed in micro-batches of ``max_files_per_trigger`` files (None: all in
    one), and the query stops.  Calling it again with the same ``tables`` resumes from the
    saved progress and processes only files that landed since.  It runs for as
    long as that takes, unless ``timeout_seconds`` is given.
    """
    ensure_checkpoint_dir(spark)
    cars = cars.select("coche_id", "marca").checkpoint()  # cleaned once, not for every micro-batch
    for key, value in STATE_STORE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    stream = sales_stream(spark, landing, max_files_per_trigger).dropDuplicates(["txn_ref"])
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: process_micro_batch(df, bid, cars, tables))
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError("sales stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()


def read_fact(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The streamed fact table (all micro-batches)."""
    return spark.read.parquet(tables.fact).select(*FACT_COLUMNS)


def _summary(spark, tables: StreamTables, name: str) -> DataFrame:
    snapshot = read_snapshot(spark, tables.summary(name))
    if snapshot is None:
        raise ValueError(f"no {name} summary has been written yet")
    return snapshot


def daily_revenue(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Current sales count and revenue per sale date."""
    return _summary(spark, tables, "daily").select("sale_date", "num_ventas", "ingresos").orderBy("sale_date")


def brand_revenue(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Current sales count, units and revenue per brand."""
    return _summary(spark, tables, "brand").select(
        "marca", "num_ventas", "unidades_vendidas", F.col("ingresos").alias("ingresos_totales")
    ).orderBy(F.desc("ingresos_totales"), "marca")


def annual_summary_from_partials(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The annual summary from the stored yearly partial totals."""
    return _summary(spark, tables, "annual").select(
        F.col("anio").cast("int").alias("anio"),
        "num_ventas",
        "unidades_vendidas",
        F.col("ingresos").alias("ingresos_totales"),
        ratio(F.col("precio_suma"), F.col("precio_n"), 2).alias("precio_medio"),
    ).orderBy("anio")
