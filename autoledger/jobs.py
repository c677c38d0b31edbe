"""Ready-to-run jobs over a folder of raw input tables.

Each job takes a ``SparkSession`` and the folder holding the raw Parquet
tables (``car_catalog``, ``sale_feed``, ``sale_batches``, ``markets``,
``brand_probes``) and returns a lazy DataFrame with the job's result.  Jobs
that store tables write under a fresh folder inside the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster is
shared storage.

Reports run on the warehouse as the loaders define it: the loaded catalogue
(``load_catalog``) and the accepted sales (``load_sales``), built lazily from
the raw tables so that Catalyst optimizes loading and reporting as one plan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from autoledger.operators import catalog as catalog_ops
from autoledger.operators import books, constraints, revisions
from autoledger.operators import sales as sales_ops
from autoledger.operators import warehouse as wh_ops
from autoledger.operators.keys import ensure_checkpoint_dir
from autoledger.plans import business, catalog_reports, customers, forecast, monitoring, price_estimates, selections, views
from autoledger.sources import raw

__all__ = ["table_path", "work_dir", "load"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of one raw input table inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the stored tables of one job run."""
    return os.path.join(ensure_checkpoint_dir(spark), "autoledger-work", f"{name}-{uuid.uuid4().hex}")


def _raw_catalog(spark, tables_dir):
    return raw.read_catalog_raw(spark, table_path(tables_dir, "car_catalog"))


def _typed_sales(spark, tables_dir, unread_text=False):
    return raw.read_sales_raw(spark, table_path(tables_dir, "sale_feed"), unread_text=unread_text)


def load(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The loaded cars and the accepted sales (without ids), lazily."""
    cars = catalog_ops.load_catalog(_raw_catalog(spark, tables_dir))
    sales = sales_ops.accepted_sales(_typed_sales(spark, tables_dir), cars)
    return cars, sales


def load_for_cars(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The loaded cars and all sales that break no rule of their own, for reports that join the two.

    Such a report aggregates the sales by car before the join, which leaves out unknown cars.
    """
    cars = catalog_ops.load_catalog(_raw_catalog(spark, tables_dir))
    return cars, sales_ops.well_formed_sales(_typed_sales(spark, tables_dir))


def _cars(spark, tables_dir):
    return catalog_ops.load_catalog(_raw_catalog(spark, tables_dir))


# Loading ---------------------------------------------------------------------


def read_catalog_raw(spark, tables_dir):
    return _raw_catalog(spark, tables_dir)


def read_sales_raw(spark, tables_dir):
    return _typed_sales(spark, tables_dir)


def clean_performance(spark, tables_dir):
    return catalog_ops.clean_performance(_raw_catalog(spark, tables_dir))


def clean_price(spark, tables_dir):
    return catalog_ops.clean_price(_raw_catalog(spark, tables_dir))


def normalize_fuel(spark, tables_dir):
    return catalog_ops.fuel_categories(_raw_catalog(spark, tables_dir))


def load_catalog(spark, tables_dir):
    """Stores the brand, fuel and car dimensions and reads the cars back."""
    wh = wh_ops.Warehouse(spark, work_dir(spark, "catalog"))
    return wh_ops.store_catalog(wh, _raw_catalog(spark, tables_dir)).select(*catalog_ops.CAR_COLUMNS)


def build_brand_dimension(spark, tables_dir):
    return catalog_ops.build_brand_dimension(_cars(spark, tables_dir))


def build_fuel_dimension(spark, tables_dir):
    return catalog_ops.build_fuel_dimension(_cars(spark, tables_dir))


def build_catalog(spark, tables_dir):
    """Writes the brand, fuel and car dimensions and reads the cars back."""
    root = work_dir(spark, "catalog")
    cars = _cars(spark, tables_dir)
    brands_path, fuels_path, cars_path = (os.path.join(root, t) for t in ("dim_marca", "dim_combustible", "dim_coche"))
    catalog_ops.build_brand_dimension(cars).write.mode("overwrite").parquet(brands_path)
    catalog_ops.build_fuel_dimension(cars).write.mode("overwrite").parquet(fuels_path)
    brands, fuels = spark.read.parquet(brands_path), spark.read.parquet(fuels_path)
    catalog_ops.build_catalog(cars, brands, fuels).write.mode("overwrite").parquet(cars_path)
    return spark.read.parquet(cars_path).select(
        "coche_id",
        "marca_id",
        "modelo",
        "velocidad_max_kmh",
        "aceleracion_0_100",
        "precio_usd",
        "combustible_id",
    )


def dedupe_sale_feed(spark, tables_dir):
    return sales_ops.dedupe_sale_feed(_typed_sales(spark, tables_dir)).select(
        "txn_ref", "received_at", "copies"
    )


def load_sales(spark, tables_dir):
    """Stores the catalogue, the fact table and the people dimensions, and
    reads the fact back."""
    wh = wh_ops.Warehouse(spark, work_dir(spark, "sales"))
    wh_ops.store_catalog(wh, _raw_catalog(spark, tables_dir))
    return wh_ops.store_sales(wh, _typed_sales(spark, tables_dir, unread_text=True)).select(*sales_ops.FACT_COLUMNS)


def assign_sale_ids(spark, tables_dir):
    _, sales = load(spark, tables_dir)
    return sales_ops.assign_sale_ids(sales, start=0).select("txn_ref", "sale_id")


def quarantine_sales(spark, tables_dir):
    """Stores the rejected records with their raw fields and broken rules,
    and lists one row per record and rule."""
    from pyspark.sql import functions as F

    cars = _cars(spark, tables_dir)
    path = os.path.join(work_dir(spark, "quarantine"), "quarantine_sales")
    sales_ops.quarantine_sales(_typed_sales(spark, tables_dir, unread_text=True), cars).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("txn_ref", F.explode("rules").alias("rule"))


def _people_dimension(spark, tables_dir, column):
    _, sales = load(spark, tables_dir)
    return sales_ops.build_id_dimension(sales, column)


def build_customer_dimension(spark, tables_dir):
    return _people_dimension(spark, tables_dir, "customer_id")


def build_dealer_dimension(spark, tables_dir):
    return _people_dimension(spark, tables_dir, "dealer_id")


def build_salesperson_dimension(spark, tables_dir):
    return _people_dimension(spark, tables_dir, "salesperson_id")


# Checks ----------------------------------------------------------------------


def _deduped_text(spark, tables_dir):
    return sales_ops.dedupe_sale_feed(raw.read_sales_text(spark, table_path(tables_dir, "sale_feed")))


def _deduped_typed(spark, tables_dir):
    # Typing is a narrow projection, so typing the de-duplicated text gives
    # the same rows and lets a plan that needs both share one shuffle.
    return raw.type_sales(_deduped_text(spark, tables_dir))


def check_columns(spark, tables_dir):
    cleaned = catalog_ops.clean_catalog(_raw_catalog(spark, tables_dir))
    return constraints.check_columns(_deduped_text(spark, tables_dir), cleaned)


def check_rules(spark, tables_dir):
    # Copies are equal in every field, so those that the rules read tell them apart as well as all.
    ruled = _typed_sales(spark, tables_dir).select("txn_ref", *constraints.RULE_FIELDS, "received_at")
    return constraints.check_rules(sales_ops.dedupe_sale_feed(ruled))


def _staged_catalog(spark, tables_dir):
    cars = _cars(spark, tables_dir)
    brands = catalog_ops.build_brand_dimension(cars)
    fuels = catalog_ops.build_fuel_dimension(cars)
    return cars, {"dim_marca": brands, "dim_combustible": fuels, "dim_coche": catalog_ops.build_catalog(cars, brands, fuels)}


def _staged_tables(spark, tables_dir):
    cars, tables = _staged_catalog(spark, tables_dir)
    # From the de-duplicated text, so that one plan moves the feed once for all tables.
    sales = sales_ops.accepted_from_checked(sales_ops.with_broken_rules(_deduped_typed(spark, tables_dir), cars))
    tables["fact_sales"] = sales_ops.assign_sale_ids(sales).select(*sales_ops.FACT_COLUMNS)
    for table, column in wh_ops.PEOPLE_DIMENSIONS.items():
        tables[table] = sales_ops.build_id_dimension(sales, column)
    return tables


def check_unique(spark, tables_dir):
    return constraints.check_unique(_staged_tables(spark, tables_dir))


def _foreign_key_violations(spark, tables_dir, tables=None):
    tables = tables or _staged_catalog(spark, tables_dir)[1]
    references = raw.read_sales_text(spark, table_path(tables_dir, "sale_feed")).select("txn_ref", "car_id", "received_at")
    return constraints.check_foreign_keys(
        sales_ops.dedupe_sale_feed(references), tables["dim_coche"], tables["dim_marca"], tables["dim_combustible"]
    )


def check_foreign_keys(spark, tables_dir):
    return _foreign_key_violations(spark, tables_dir)


def violation_summary(spark, tables_dir):
    tables = _staged_tables(spark, tables_dir)
    cleaned = catalog_ops.clean_catalog(_raw_catalog(spark, tables_dir))
    return constraints.violation_summary(
        constraints.check_columns(_deduped_text(spark, tables_dir), cleaned),
        check_rules(spark, tables_dir),
        constraints.check_unique(tables),
        _foreign_key_violations(spark, tables_dir, tables),
    )


# Warehouse -------------------------------------------------------------------


def _rebuilt(spark, tables_dir, name):
    return wh_ops.rebuild_warehouse(
        spark, _raw_catalog(spark, tables_dir), _typed_sales(spark, tables_dir, unread_text=True), work_dir(spark, name)
    )


def rebuild_warehouse(spark, tables_dir):
    wh = _rebuilt(spark, tables_dir, "warehouse")
    return wh_ops.table_row_counts(wh.tables())


def table_row_counts(spark, tables_dir):
    """Row counts of the seven tables of a load, without storing them.

    Counts do not depend on surrogate ids, so the dimensions are counted as
    distinct names and ids of the lazily loaded data.
    """
    cars, sales = load(spark, tables_dir)
    tables = {
        "dim_marca": cars.select("marca").distinct(),
        "dim_combustible": cars.select("combustible").dropna().distinct(),
        "dim_coche": cars,
        "dim_customer": sales.select("customer_id").distinct(),
        "dim_dealer": sales.select("dealer_id").distinct(),
        "dim_salesperson": sales.select("salesperson_id").distinct(),
        "fact_sales": sales,
    }
    return wh_ops.table_row_counts(tables)


def _batches(spark, tables_dir):
    return raw.read_sale_batches(spark, table_path(tables_dir, "sale_batches"))


def append_sale_batches(spark, tables_dir):
    wh = _rebuilt(spark, tables_dir, "append")
    return wh_ops.append_sale_batches(wh, _batches(spark, tables_dir))


def withdraw_sale_batch(spark, tables_dir):
    """Appends the batches, takes the last accepted one out again and lists what the fact holds of each."""
    from pyspark.sql import functions as F

    wh = _rebuilt(spark, tables_dir, "withdraw")
    last = wh_ops.append_sale_batches(wh, _batches(spark, tables_dir)).filter("accepted").agg(F.max("batch_no")).first()[0]
    gone = last is not None and wh_ops.withdraw_sale_batch(wh, last)
    withdrawn = (F.col("batch_no") == last) if gone else F.lit(False)
    return wh_ops.stored_batches(wh).select("batch_no", "accepted", withdrawn.alias("withdrawn"), "stored_rows", "ingresos")


def reload_repaired_sales(spark, tables_dir):
    """Loads the quarantined sales that only misspell their payment method."""
    from pyspark.sql import functions as F

    outcome = wh_ops.reload_repaired_sales(_rebuilt(spark, tables_dir, "repair"))
    return outcome.select("txn_ref", F.col("recovered").alias("recuperada"), F.col("broken_rules").alias("reglas_rotas"))


def merge_duplicate_models(spark, tables_dir):
    """Merges cars listed twice and lists what each car became, with its sales."""
    return revisions.merge_duplicate_models(_rebuilt(spark, tables_dir, "merge"))


def _sales_with_arrival(spark, tables_dir):
    from pyspark.sql import functions as F

    deduped = sales_ops.dedupe_sale_feed(_typed_sales(spark, tables_dir))
    return sales_ops.with_broken_rules(deduped, _cars(spark, tables_dir)).filter(F.size("rules") == 0)


def close_monthly_books(spark, tables_dir):
    """Closes all months that have ended by the latest arrival and lists each month's revenue."""
    import datetime

    from pyspark.sql import functions as F

    latest = raw.read_sales_text(spark, table_path(tables_dir, "sale_feed")).agg(F.max("received_at")).first()[0]
    until = (latest or datetime.datetime.min) + datetime.timedelta(microseconds=1)
    return books.close_books(_sales_with_arrival(spark, tables_dir), os.path.join(work_dir(spark, "books"), "closed"), until)


def current_brand_sales(spark, tables_dir):
    """Appends the batches and reads each brand's sales from the warehouse's view and function."""
    wh_ops.append_sale_batches(_rebuilt(spark, tables_dir, "current"), _batches(spark, tables_dir))
    return spark.sql("SELECT *, fn_total_ventas_marca(marca) AS ingresos_funcion FROM v_ventas_por_marca")


def refresh_annual_summary(spark, tables_dir):
    wh = _rebuilt(spark, tables_dir, "refresh")
    wh_ops.append_sale_batches(wh, _batches(spark, tables_dir))
    return wh_ops.refresh_annual_summary(wh)


def preview_sales(spark, tables_dir):
    from pyspark.sql import functions as F

    wh = _rebuilt(spark, tables_dir, "preview")
    batches = _batches(spark, tables_dir)
    first = batches.agg(F.min("batch_no")).first()[0]
    trial = batches.filter(F.col("batch_no") == F.lit(first)).drop("batch_no")
    staged = wh_ops.preview_sales(wh, trial)
    return staged.orderBy(F.desc("sale_id")).limit(1).select("txn_ref", "sale_date", "total_price")


def _stored_fact(spark, tables_dir, name):
    cars = _cars(spark, tables_dir)
    return sales_ops.load_sales(_typed_sales(spark, tables_dir), cars), work_dir(spark, name)


_LAYOUT_COLUMNS = ["txn_ref", "sale_id", "sale_date", "coche_id", "total_price", "country"]


def layout_sales_by_date(spark, tables_dir):
    fact, root = _stored_fact(spark, tables_dir, "by-date")
    path = os.path.join(root, "fact_sales")
    wh_ops.write_fact_by_date(fact, path)
    return spark.read.parquet(path).select(*_LAYOUT_COLUMNS)


def layout_sales_by_car(spark, tables_dir, buckets=16):
    """Stores the accepted sales and numbers and clusters them from there, as they are read more than once."""
    root = work_dir(spark, "by-car")
    accepted = os.path.join(root, "accepted_sales")
    load(spark, tables_dir)[1].write.parquet(accepted)
    fact = sales_ops.assign_sale_ids(spark.read.parquet(accepted)).select(*sales_ops.FACT_COLUMNS)
    table = f"fact_sales_by_car_{uuid.uuid4().hex[:12]}"
    return wh_ops.write_fact_by_car(fact, table, os.path.join(root, "fact_sales"), buckets).select(*_LAYOUT_COLUMNS)


def layout_sales_by_country(spark, tables_dir):
    fact, root = _stored_fact(spark, tables_dir, "by-country")
    path = os.path.join(root, "fact_sales")
    wh_ops.write_fact_by_country(fact, path)
    return spark.read.parquet(path).select(*_LAYOUT_COLUMNS)


# Selections ------------------------------------------------------------------


def _accepted_from_text(spark, tables_dir, text_filter):
    cars = _cars(spark, tables_dir)
    text = text_filter(raw.read_sales_text(spark, table_path(tables_dir, "sale_feed")))
    return sales_ops.accepted_sales(raw.type_sales(text), cars)


def sales_in_date_range(spark, tables_dir, start="2023-03-01", end="2023-05-31"):
    sales = _accepted_from_text(spark, tables_dir, lambda t: selections.text_date_range(t, start, end))
    return selections.sales_in_date_range(sales, start, end)


def sales_for_country(spark, tables_dir, country="México", year=2022):
    from pyspark.sql import functions as F

    def prefilter(text):
        return selections.text_year(text, year).filter(F.col("country") == F.lit(country))

    sales = _accepted_from_text(spark, tables_dir, prefilter)
    return selections.sales_for_country(sales, country, year)


# Views and reports -----------------------------------------------------------


def sales_by_brand(spark, tables_dir):
    return views.sales_by_brand(*load_for_cars(spark, tables_dir))


def sales_by_model(spark, tables_dir):
    return views.sales_by_model(*load_for_cars(spark, tables_dir))


def annual_summary(spark, tables_dir):
    return views.annual_summary(load(spark, tables_dir)[1])


def catalog_null_profile(spark, tables_dir):
    return catalog_reports.catalog_null_profile(_cars(spark, tables_dir))


def duplicate_models(spark, tables_dir):
    return catalog_reports.duplicate_models(_cars(spark, tables_dir))


def price_outliers(spark, tables_dir):
    return catalog_reports.price_outliers(_cars(spark, tables_dir))


def catalog_fuel_mix(spark, tables_dir):
    return catalog_reports.catalog_fuel_mix(_cars(spark, tables_dir))


def brand_price_stats(spark, tables_dir):
    return catalog_reports.brand_price_stats(_cars(spark, tables_dir))


def fuel_performance(spark, tables_dir):
    return catalog_reports.fuel_performance(_cars(spark, tables_dir))


def price_segments(spark, tables_dir):
    return catalog_reports.price_segments(_cars(spark, tables_dir))


def payment_mix(spark, tables_dir):
    return business.payment_mix(load(spark, tables_dir)[1])


def top_models(spark, tables_dir):
    return business.top_models(*load_for_cars(spark, tables_dir))


def revenue_by_country(spark, tables_dir):
    return business.revenue_by_country(load(spark, tables_dir)[1])


def revenue_by_market(spark, tables_dir):
    markets = raw.read_markets(spark, table_path(tables_dir, "markets"))
    return business.revenue_by_market(load(spark, tables_dir)[1], markets)


def brand_ranking(spark, tables_dir):
    return business.brand_ranking(*load_for_cars(spark, tables_dir))


def fuel_market_share(spark, tables_dir):
    return business.fuel_market_share(*load_for_cars(spark, tables_dir))


def quarterly_sales(spark, tables_dir):
    return business.quarterly_sales(load(spark, tables_dir)[1])


def dealer_ranking(spark, tables_dir):
    return business.dealer_ranking(load(spark, tables_dir)[1])


def top_brands_by_year(spark, tables_dir):
    return business.top_brands_by_year(*load_for_cars(spark, tables_dir))


def cumulative_brand_revenue(spark, tables_dir):
    return business.cumulative_brand_revenue(*load_for_cars(spark, tables_dir))


def monthly_brand_revenue(spark, tables_dir):
    return business.monthly_brand_revenue(*load_for_cars(spark, tables_dir))


def unsold_models(spark, tables_dir):
    return business.unsold_models(*load_for_cars(spark, tables_dir))


def compare_brands(spark, tables_dir):
    return business.compare_brands(*load_for_cars(spark, tables_dir))


def brand_revenue_lookup(spark, tables_dir):
    probes = raw.read_brand_probes(spark, table_path(tables_dir, "brand_probes"))
    cars, sales = load_for_cars(spark, tables_dir)
    return business.brand_revenue_lookup(cars, sales, probes)


def salesperson_share(spark, tables_dir):
    return business.salesperson_share(load(spark, tables_dir)[1])


def revenue_reconciliation(spark, tables_dir):
    return monitoring.revenue_reconciliation(*load(spark, tables_dir))


def approx_distinct_customers_by_brand(spark, tables_dir):
    return monitoring.approx_distinct_customers_by_brand(*load_for_cars(spark, tables_dir))


def approx_ticket_quantiles_by_country(spark, tables_dir):
    return monitoring.approx_ticket_quantiles_by_country(load(spark, tables_dir)[1])


def quarantine_catalog(spark, tables_dir):
    """Rejected catalogue rows with their raw fields, one row per broken rule."""
    from pyspark.sql import functions as F

    rejected = catalog_ops.catalog_rejects(_raw_catalog(spark, tables_dir))
    return rejected.select("car_id", "brand", "model", F.explode("rules").alias("rule"))


def arrival_lag_profile(spark, tables_dir):
    """Accepted sales per band of days between sale date and first arrival."""
    return monitoring.arrival_lag_profile(_sales_with_arrival(spark, tables_dir))


def batch_outcomes(spark, tables_dir):
    """Per sale batch, whether it would be appended and which rules its bad rows break."""
    checked = sales_ops.checked_sales(_batches(spark, tables_dir), _cars(spark, tables_dir))
    return monitoring.batch_outcomes(checked)


def dealer_country_spread(spark, tables_dir):
    """Per dealer, the countries and salespeople it sells with."""
    return monitoring.dealer_country_spread(load(spark, tables_dir)[1])


def customer_purchase_frequency(spark, tables_dir):
    """Customers per number of purchases, with their revenue and share."""
    return business.customer_purchase_frequency(load(spark, tables_dir)[1])


def brand_growth_by_year(spark, tables_dir):
    """Yearly revenue per brand and its growth over the calendar year before."""
    return business.brand_growth_by_year(*load_for_cars(spark, tables_dir))


def country_brand_mix(spark, tables_dir):
    """Each country's five leading brands by revenue and their share of it."""
    return business.country_brand_mix(*load_for_cars(spark, tables_dir))


def dealer_discounts(spark, tables_dir):
    """Each dealer's revenue against catalogue prices."""
    return business.dealer_discounts(*load_for_cars(spark, tables_dir))


def forecast_brand_units(spark, tables_dir):
    """Forecast and real units per brand and month of 2024."""
    ensure_checkpoint_dir(spark)
    return forecast.forecast_brand_units(*load_for_cars(spark, tables_dir))


def brand_switching(spark, tables_dir):
    """Which brand customers buy next after each brand."""
    return customers.brand_switching(*load_for_cars(spark, tables_dir))


def customer_cohorts(spark, tables_dir):
    """Customers by the year of their first purchase, followed over later years."""
    return customers.customer_cohorts(load(spark, tables_dir)[1])


def estimate_car_prices(spark, tables_dir):
    """Each car's price and what it should cost by the prices of other cars."""
    return price_estimates.estimate_car_prices(_cars(spark, tables_dir))
