"""The stored warehouse: rebuild, append, refresh, preview and fact layouts.

Tables are Parquet directories under one root folder:

    dim_marca, dim_combustible, dim_coche, dim_customer, dim_dealer,
    dim_salesperson, fact_sales      -- the seven warehouse tables
    annual_summary                   -- the stored yearly summary
    quarantine_catalog, quarantine_sales -- rejected input with broken rules
    checked_sales                    -- the feed as last loaded, each sale with its broken rules
    batch_log                        -- outcome of each batch of the last append
    merged_cars                      -- what each car became that was merged with another

The fact has one folder for each load: the first for the feed, then one for each
append run or reload of repaired sales.  What was appended, and the largest id, are
read from the fact itself, so a write either shows up everywhere or nowhere.

Loads, cars and the sales quarantine are stored in editions (``operators/editions.py``):
taking rows out writes the others as a new edition, and a failed run can be repeated.
Everything else that depends on the fact is worked out from it again afterwards.

Writes use Spark's overwrite and append modes; the library never deletes a
folder itself.  A DataFrame read from a table is not a snapshot, so every
function that changes a table reads it again afterwards.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.operators import editions
from autoledger.operators.catalog import (
    build_brand_dimension,
    build_catalog,
    build_fuel_dimension,
    catalog_rejects,
    cars_from_dimensions,
    load_catalog,
)
from autoledger.operators.constraints import check_foreign_keys, check_rules, check_unique
from autoledger.operators.keys import assign_sequential_ids, ensure_checkpoint_dir
from autoledger.operators.sales import (
    FACT_COLUMNS,
    accepted_from_checked,
    accepted_sales,
    assign_sale_ids,
    build_id_dimension,
    checked_sales,
    dedupe_sale_feed,
    rejected_from_checked,
    repaired_payment,
    with_broken_rules,
)
from autoledger.plans.views import annual_summary

__all__ = [
    "WAREHOUSE_TABLES",
    "Warehouse",
    "LoadError",
    "store_catalog",
    "store_sales",
    "rebuild_warehouse",
    "table_row_counts",
    "append_sale_batches",
    "withdraw_sale_batch",
    "stored_batches",
    "reload_repaired_sales",
    "refresh_annual_summary",
    "refresh_dependents",
    "preview_sales",
    "write_fact_by_date",
    "read_fact_in_date_range",
    "write_fact_by_car",
    "join_by_car",
    "write_fact_by_country",
]

WAREHOUSE_TABLES = [
    "dim_marca",
    "dim_combustible",
    "dim_coche",
    "dim_customer",
    "dim_dealer",
    "dim_salesperson",
    "fact_sales",
]

PEOPLE_DIMENSIONS = {
    "dim_customer": "customer_id",
    "dim_dealer": "dealer_id",
    "dim_salesperson": "salesperson_id",
}


class LoadError(RuntimeError):
    """A constraint check failed; the fact was not written."""


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored under ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def table(self, name: str) -> DataFrame:
        if name == "fact_sales":
            return self.loads().select(*FACT_COLUMNS)
        if name in ("dim_coche", "quarantine_sales"):
            return editions.read(self.spark, self.path(name))
        return self.spark.read.parquet(self.path(name))

    def load_path(self, load: int) -> str:
        return os.path.join(self.path("fact_sales"), f"load={load}")

    def loads(self) -> DataFrame:
        """The fact with the ``load`` that brought each sale and its ``batch_no``, null for the feed."""
        numbers = sorted(editions.numbered_folders(self.spark, self.path("fact_sales"), "load"))
        current = [(load, editions.newest(self.spark, self.load_path(load))) for load in numbers]
        folders = [editions.folder(self.load_path(load), edition) for load, edition in current if edition is not None]
        return self.spark.read.option("basePath", self.path("fact_sales")).parquet(*folders).drop("edition")

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}

    def cars(self) -> DataFrame:
        """Loaded cars with brand and fuel names, from the stored dimensions."""
        return cars_from_dimensions(
            self.table("dim_coche"), self.table("dim_marca"), self.table("dim_combustible")
        )

    def merged_cars(self) -> DataFrame:
        """``coche_id`` of each car merged with another since the last rebuild, and ``coche_final``, the car that stayed."""
        if editions.newest(self.spark, self.path("merged_cars")) is None:
            return self.spark.createDataFrame([], "coche_id bigint, coche_final bigint")
        return editions.read(self.spark, self.path("merged_cars"))

    def with_current_cars(self, records: DataFrame) -> DataFrame:
        """Sale records whose ``car_id`` names the car that a merged one became."""
        if editions.newest(self.spark, self.path("merged_cars")) is None:
            return records
        merged = self.merged_cars().withColumnRenamed("coche_id", "car_id")
        return records.join(merged, "car_id", "left").withColumn("car_id", F.coalesce("coche_final", "car_id")).select(*records.columns)

    def sales(self) -> DataFrame:
        """The fact: the loaded sales plus every appended batch."""
        return self.table("fact_sales")

    def register_views(self) -> None:
        """Expose the tables, the two sales views and the brand revenue function."""
        from autoledger.plans.business import register_brand_revenue_function
        from autoledger.plans.views import sales_by_brand, sales_by_model

        for name in WAREHOUSE_TABLES + ["annual_summary"]:
            self.table(name).createOrReplaceTempView(name)
        cars, sales = self.cars(), self.sales()
        sales_by_brand(cars, sales).createOrReplaceTempView("v_ventas_por_marca")
        sales_by_model(cars, sales).createOrReplaceTempView("v_top_modelos")
        register_brand_revenue_function(cars, sales)


def _write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def _write_all(writes: list[tuple[DataFrame, str]], parallel: int = 4) -> None:
    """Write independent tables as concurrent Spark jobs.

    Each write is a separate job; submitting them from a few threads lets the
    scheduler run their tasks side by side instead of leaving executors idle
    between small jobs.  The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(_write, df, path) for df, path in writes]:
            future.result()


def _fail_on(violations: DataFrame, what: str) -> None:
    found = violations.limit(5).collect()
    if found:
        raise LoadError(f"{what} failed: {[tuple(r) for r in found]}")


def store_catalog(wh: Warehouse, raw_catalog: DataFrame) -> DataFrame:
    """Load the catalogue into the brand, fuel and car dimensions of ``wh``.

    Brand and fuel ids are assigned in name order, so a rerun writes the
    same tables.  Cars breaking a length rule go to ``quarantine_catalog``
    with their raw fields and rules.  Returns the stored cars with names.
    """
    cars = load_catalog(raw_catalog)
    _write_all(
        [
            (build_brand_dimension(cars), wh.path("dim_marca")),
            (build_fuel_dimension(cars), wh.path("dim_combustible")),
        ]
    )
    brands, fuels = wh.table("dim_marca"), wh.table("dim_combustible")
    dim_coche = build_catalog(cars, brands, fuels)
    _fail_on(check_unique({"dim_marca": brands, "dim_combustible": fuels}), "key check")
    if editions.newest(wh.spark, wh.path("merged_cars")) is not None:
        editions.replace(wh.merged_cars().limit(0), wh.path("merged_cars"))
    editions.replace(dim_coche, wh.path("dim_coche"))
    _fail_on(check_unique({"dim_coche": wh.table("dim_coche")}), "key check")
    _write(catalog_rejects(raw_catalog), wh.path("quarantine_catalog"))
    return wh.cars()


def store_sales(wh: Warehouse, typed_sales: DataFrame) -> DataFrame:
    """Load the sales feed into the fact table and people dimensions of ``wh``.

    Keys, business rules and foreign keys of the new fact are checked before
    it is written; rejected records go to ``quarantine_sales`` with their
    raw fields and every rule they break.  Needs the stored catalogue.
    Returns the stored fact.
    """
    cars = wh.cars()
    # Validate once; the fact and the quarantine both come from this result.  Parquet takes a fraction
    # of the space of a checkpoint.
    _write(checked_sales(typed_sales, cars), wh.path("checked_sales"))
    checked = wh.table("checked_sales")
    accepted = accepted_from_checked(checked)
    fact = assign_sale_ids(accepted).select(*FACT_COLUMNS)
    _fail_on(check_unique({"fact_sales": fact}), "key check")
    _fail_on(check_rules(accepted), "rule check")
    _fail_on(
        check_foreign_keys(
            accepted.select("txn_ref", F.col("coche_id").alias("car_id")),
            wh.table("dim_coche"),
            wh.table("dim_marca"),
            wh.table("dim_combustible"),
        ),
        "foreign key check",
    )
    # Replaces every load of the old fact, whatever the session's overwrite mode is.
    first_load = fact.withColumns({"batch_no": F.lit(None).cast("int"), "load": F.lit(0), "edition": F.lit(0)})
    first_load.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("load", "edition").parquet(wh.path("fact_sales"))
    stored_fact = wh.table("fact_sales")
    editions.replace(rejected_from_checked(checked), wh.path("quarantine_sales"))
    _write_all(
        [(build_id_dimension(stored_fact, column), wh.path(table)) for table, column in PEOPLE_DIMENSIONS.items()]
    )
    _fail_on(check_unique({t: wh.table(t) for t in PEOPLE_DIMENSIONS}), "key check")
    return wh.sales()


def rebuild_warehouse(
    spark: SparkSession, raw_catalog: DataFrame, typed_sales: DataFrame, root: str
) -> Warehouse:
    """Rebuild every table under ``root`` from the raw inputs.

    Existing tables, views and the summary are replaced; running it twice
    on the same input gives the same tables.  Keys, rules and foreign keys
    are checked before the fact is written.
    """
    spark.sql("DROP TEMPORARY FUNCTION IF EXISTS fn_total_ventas_marca")
    for view in WAREHOUSE_TABLES + ["annual_summary", "v_ventas_por_marca", "v_top_modelos"]:
        spark.catalog.dropTempView(view)
    wh = Warehouse(spark, root)
    store_catalog(wh, raw_catalog)
    store_sales(wh, typed_sales)
    refresh_annual_summary(wh)
    wh.register_views()
    return wh


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per warehouse table with its row count (0 when empty)."""
    from functools import reduce

    parts = [
        df.agg(F.count(F.lit(1)).alias("registros")).select(F.lit(name).alias("tabla"), "registros")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_annual_summary(wh: Warehouse) -> DataFrame:
    """Recompute the stored yearly summary from the stored fact; read it back."""
    _write(annual_summary(wh.sales()), wh.path("annual_summary"))
    return wh.table("annual_summary").orderBy("anio")


def _batch_status(checked: DataFrame) -> DataFrame:
    return checked.groupBy("batch_no").agg(
        (F.count_if(F.size("rules") > 0) == 0).alias("accepted"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("rules") > 0).alias("bad_rows"),
    )


def _highest_id(wh: Warehouse) -> int:
    """Largest sale id handed out so far (0 for an empty fact)."""
    return wh.sales().agg(F.max("sale_id")).first()[0] or 0


def append_sale_batches(wh: Warehouse, typed_batches: DataFrame) -> DataFrame:
    """Append each sale batch whose rows all pass the load rules.

    A batch with any bad row adds nothing.  New sales get ids above every id
    handed out before, in (batch_no, txn_ref) order; unknown customers,
    dealers and salespeople are added to their dimensions; the summary and
    the views are refreshed.  Returns the stored per-batch outcome.

    All accepted batches of a run go to one new folder of ``fact_sales``.  A
    rerun skips batches that the fact holds, so none is appended twice.
    """
    cars = wh.cars()
    checked = with_broken_rules(wh.with_current_cars(dedupe_sale_feed(typed_batches)), cars)
    _write(_batch_status(checked).orderBy("batch_no"), wh.path("batch_log"))
    status = wh.table("batch_log")

    applied = wh.loads().filter("load > 0").select("batch_no").distinct()
    todo = status.filter("accepted").select("batch_no").join(applied, "batch_no", "left_anti")
    fresh = checked.join(todo, "batch_no", "left_semi").select(*[c for c in checked.columns if c != "rules"])
    new_rows = assign_sequential_ids(
        fresh.withColumnRenamed("car_id", "coche_id"), ["batch_no", "txn_ref"], "sale_id", start=_highest_id(wh)
    )
    _add_load(wh, new_rows)
    _refresh_readers(wh)
    return status.orderBy("batch_no")


def _add_load(wh: Warehouse, new_rows: DataFrame) -> None:
    """Add numbered sales as one more load, after the people that they name."""
    if new_rows.isEmpty():
        return
    for table, column in PEOPLE_DIMENSIONS.items():
        unseen = new_rows.select(column).distinct().join(wh.table(table), column, "left_anti")
        _write(unseen, wh.path(table), mode="append")
    load = max(editions.numbered_folders(wh.spark, wh.path("fact_sales"), "load")) + 1
    editions.replace(new_rows.select(*FACT_COLUMNS, "batch_no"), wh.load_path(load))


def _refresh_readers(wh: Warehouse) -> None:
    refresh_annual_summary(wh)
    wh.register_views()


def refresh_dependents(wh: Warehouse) -> None:
    """Work out the people dimensions, the summary and the views again after sales have changed or gone."""
    sales = wh.sales()
    _write_all([(build_id_dimension(sales, column), wh.path(table)) for table, column in PEOPLE_DIMENSIONS.items()])
    _refresh_readers(wh)


def withdraw_sale_batch(wh: Warehouse, batch_no: int) -> bool:
    """Take an appended batch out of the warehouse again; whether it was there.

    Only the load that holds the batch is rewritten, and every other sale keeps its values, ids
    included.  People whom no remaining sale names leave their dimensions, and the summary and the
    views follow.  A batch that the fact doesn't hold changes nothing, so a run that failed
    half-way can simply be repeated.  Appending the same batch later brings it back.
    """
    own = F.col("batch_no").eqNullSafe(F.lit(batch_no).cast("int"))
    loads = wh.loads()
    holding = [r["load"] for r in loads.filter((F.col("load") > 0) & own).select("load").distinct().collect()]
    for load in holding:  # an append run adds each batch once, so there is one
        editions.replace(loads.filter((F.col("load") == load) & ~own).drop("load"), wh.load_path(load))
    refresh_dependents(wh)
    return bool(holding)


def stored_batches(wh: Warehouse) -> DataFrame:
    """Each batch of the last append: whether it was accepted, and what of it the fact holds now."""
    held = wh.loads().filter("load > 0").groupBy("batch_no").agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("revenue"))
    return wh.table("batch_log").join(held, "batch_no", "left").select(
        "batch_no",
        "accepted",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("ingresos"),
    )


def reload_repaired_sales(wh: Warehouse) -> DataFrame:
    """Load quarantined sales whose payment method is merely misspelled.

    Each repaired sale is judged again by every load rule.  Those that pass join the fact in one
    new load, in (sale_date, txn_ref) order above every id handed out before, and leave the
    quarantine; the others stay there as they were received.  The fact is written first and
    the quarantine after it, and sales that the fact has already are not loaded again, so a
    run that failed in between is completed by the next.

    Returns each txn_ref that was in quarantine, ``recovered`` and ``broken_rules``, the number of
    rules that it breaks after the repair.
    """
    rejected = wh.table("quarantine_sales")
    repaired = rejected.withColumn("payment_method", repaired_payment(F.col("payment_method"))).drop("rules")
    judged = with_broken_rules(wh.with_current_cars(repaired), wh.cars())
    passed = accepted_from_checked(judged)
    fresh = passed.join(wh.sales().select("txn_ref"), "txn_ref", "left_anti")
    _add_load(wh, assign_sale_ids(fresh, start=_highest_id(wh)).withColumn("batch_no", F.lit(None).cast("int")))
    editions.replace(rejected.join(passed.select("txn_ref"), "txn_ref", "left_anti"), wh.path("quarantine_sales"))
    _refresh_readers(wh)
    broken = F.size("rules").cast("bigint")
    return judged.select("txn_ref", (broken == 0).alias("recovered"), broken.alias("broken_rules"))


def preview_sales(wh: Warehouse, trial: DataFrame) -> DataFrame:
    """Trial sales as the fact would hold them, without writing anything.

    Invalid trial rows are dropped.  The others get ids above every id handed
    out, in txn_ref order.  For a report over all sales, union them with
    ``wh.sales()``; discarding the result is the rollback.
    """
    valid = accepted_sales(wh.with_current_cars(trial), wh.cars())
    return assign_sequential_ids(valid, ["txn_ref"], "sale_id", start=_highest_id(wh)).select(*FACT_COLUMNS)


# Fact layouts -------------------------------------------------------------


def write_fact_by_date(fact: DataFrame, path: str) -> None:
    """Store the fact split into one folder per sale year.

    A reader filtering on ``sale_year`` skips other years' folders entirely.
    Rows are range-partitioned by (date, txn_ref) before the write, so each
    task writes a contiguous date range (few files per folder, sorted for
    min/max skipping) and a busy date is still split across tasks.
    """
    (
        fact.withColumn("sale_year", F.year("sale_date"))
        .repartitionByRange("sale_date", "txn_ref")
        .sortWithinPartitions("sale_date", "txn_ref")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("sale_year")
        .parquet(path)
    )


def read_fact_in_date_range(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Sales of a fact stored by ``write_fact_by_date`` with start <= date <= end.

    Filters both the partition column (folder pruning) and the date (row
    group skipping).
    """
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    return (
        spark.read.parquet(path)
        .filter(F.col("sale_year").between(int(start[:4]), int(end[:4])))
        .filter(F.col("sale_date").between(first, last))
        .drop("sale_year")
    )


def write_fact_by_car(fact: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store the fact in ``buckets`` buckets by car as table ``table``, with its files at ``path``.

    A car with more than a quarter of a bucket's share of the sales is cut into slices by a hash of
    txn_ref, so that no bucket gets far more rows than the others.  The table ``<table>_slices`` has the
    number of slices of each such car; it holds at most four cars for every bucket.  ``join_by_car`` joins the
    stored fact with the catalogue, and only the catalogue is shuffled.

    A good number of buckets gives files of some hundred megabytes.
    """
    spark = fact.sparkSession
    for name in (table, f"{table}_slices"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    ensure_checkpoint_dir(spark)
    per_car = fact.groupBy("coche_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    share = (per_car.agg(F.sum("_n")).first()[0] or 0) / buckets / 4
    slices = per_car.filter(F.col("_n") > share).select("coche_id", F.ceil(F.col("_n") / share).cast("int").alias("slices"))
    slices.write.mode("overwrite").option("path", f"{path}_slices").format("parquet").saveAsTable(f"{table}_slices")

    of = F.pmod(F.xxhash64("txn_ref"), F.coalesce("slices", F.lit(1))).cast("int")
    sliced = fact.join(F.broadcast(spark.table(f"{table}_slices")), "coche_id", "left").withColumn("slice", of).drop("slices")
    (
        sliced.repartition(buckets, "coche_id", "slice")  # each task writes one bucket
        .write.mode("overwrite")
        .bucketBy(buckets, "coche_id", "slice")
        .sortBy("coche_id", "slice")
        .option("path", path)
        .format("parquet")
        .saveAsTable(table)
    )
    return spark.table(table).select(*fact.columns)


def join_by_car(table: str, cars: DataFrame) -> DataFrame:
    """Each sale of a fact stored by ``write_fact_by_car`` with the columns of its car in ``cars``.

    Cars that were sliced are repeated for each slice, so that every bucket finds its own.
    """
    spark = cars.sparkSession
    every = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))
    repeated = cars.join(F.broadcast(spark.table(f"{table}_slices")), "coche_id", "left").withColumn("slice", every).drop("slices")
    return spark.table(table).join(repeated, ["coche_id", "slice"]).drop("slice")


def write_fact_by_country(fact: DataFrame, path: str) -> None:
    """Store the fact range-partitioned and sorted by (sale year, country), so
    Parquet min/max statistics let year and country filters skip row groups.

    txn_ref is the last range key, so a country holding a large share of the
    sales is still split across several files.
    """
    (
        fact.withColumn("_year", F.year("sale_date"))
        .repartitionByRange("_year", "country", "txn_ref")
        .sortWithinPartitions("_year", "country", "txn_ref")
        .drop("_year")
        .write.mode("overwrite")
        .parquet(path)
    )
