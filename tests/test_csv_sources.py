"""Raw CSV exports load to the same warehouse as the Parquet tables."""

from __future__ import annotations

import os

from autoledger import jobs
from autoledger.operators import catalog, sales
from autoledger.sources import raw


def test_csv_round_trip_gives_the_same_accepted_sales(spark, sf_small, scratch):
    catalog_csv = os.path.join(scratch, "car_catalog_csv")
    feed_csv = os.path.join(scratch, "sale_feed_csv")
    raw.read_catalog_raw(spark, jobs.table_path(sf_small, "car_catalog")).write.option("header", True).csv(catalog_csv)
    raw.read_sales_text(spark, jobs.table_path(sf_small, "sale_feed")).write.option("header", True).csv(feed_csv)

    cars_csv = catalog.load_catalog(raw.read_catalog_raw(spark, catalog_csv, fmt="csv"))
    sales_csv = sales.accepted_sales(raw.read_sales_raw(spark, feed_csv, fmt="csv"), cars_csv)
    cars, accepted = jobs.load(spark, sf_small)

    assert sorted(r[0] for r in cars_csv.select("coche_id").collect()) == sorted(
        r[0] for r in cars.select("coche_id").collect()
    )
    assert sorted(map(tuple, sales_csv.collect())) == sorted(map(tuple, accepted.collect()))
    assert raw.read_sales_raw(spark, feed_csv, fmt="csv").count() == raw.read_sales_raw(
        spark, jobs.table_path(sf_small, "sale_feed")
    ).count()
