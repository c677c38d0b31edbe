"""Report ordering, invariants and plan shape on the smallest tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from autoledger import jobs
from autoledger.plans import business, monitoring, views


@pytest.fixture(scope="module")
def loaded(spark, sf_small):
    cars, sales = jobs.load(spark, sf_small)
    return cars.cache(), sales.cache()


def _sorted_by(rows, key):
    return rows == sorted(rows, key=key)


def test_report_row_order(spark, loaded):
    cars, sales = loaded
    top = business.top_models(cars, sales).collect()
    assert _sorted_by(top, lambda r: (-r["unidades_vendidas"], r["marca"], r["modelo"]))
    ranking = business.brand_ranking(cars, sales).collect()
    assert _sorted_by(ranking, lambda r: (r["ranking_ingresos"], r["marca"]))
    quarters = business.quarterly_sales(sales).collect()
    assert _sorted_by(quarters, lambda r: (r["anio"], r["trimestre"]))
    unsold = business.unsold_models(cars, sales).collect()
    assert _sorted_by(unsold, lambda r: (r["marca"], r["modelo"], r["coche_id"]))
    running = business.cumulative_brand_revenue(cars, sales).collect()
    assert _sorted_by(running, lambda r: (r["marca"], r["mes"]))


def test_revenue_splits_add_up_to_the_fact_total(spark, loaded):
    cars, sales = loaded
    total = sales.agg(F.sum("total_price")).first()[0]
    assert sum(r["ingresos_totales"] for r in views.sales_by_brand(cars, sales).collect()) == total
    assert sum(r["ingresos_totales"] for r in business.revenue_by_country(sales).collect()) == total
    assert sum(r["ingresos"] for r in business.quarterly_sales(sales).collect()) == total
    assert all(r["cuadra"] for r in monitoring.revenue_reconciliation(cars, sales).collect())


def test_running_total_ends_at_brand_total(spark, loaded):
    cars, sales = loaded
    brand_totals = {r["marca"]: r["ingresos_totales"] for r in views.sales_by_brand(cars, sales).collect()}
    last = {}
    for row in business.cumulative_brand_revenue(cars, sales).collect():
        last[row["marca"]] = row["ingresos_acumulados"]
    assert last and all(brand_totals[m] == v for m, v in last.items())


def test_results_do_not_depend_on_input_partitioning(spark, loaded):
    cars, sales = loaded
    one = sorted(map(tuple, business.dealer_ranking(sales).collect()))
    other = sorted(map(tuple, business.dealer_ranking(sales.repartition(7, "txn_ref")).collect()))
    assert one == other


def test_approximate_reports_stay_within_five_percent(spark, loaded):
    cars, sales = loaded
    exact = {
        r["marca"]: r["n"]
        for r in sales.join(cars, "coche_id").groupBy("marca").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    for row in monitoring.approx_distinct_customers_by_brand(cars, sales).collect():
        assert abs(row["clientes_aprox"] - exact[row["marca"]]) <= 0.05 * exact[row["marca"]]
    prices = {}
    for r in sales.select("country", "total_price").collect():
        prices.setdefault(r["country"], []).append(r["total_price"])
    for row in monitoring.approx_ticket_quantiles_by_country(sales).collect():
        values = sorted(prices[row["country"]])
        for q, got in ((0.5, row["ticket_p50"]), (0.9, row["ticket_p90"])):
            need = q * len(values)
            truth = next(v for i, v in enumerate(values, start=1) if i >= need)
            assert abs(Decimal(str(got)) - truth) <= Decimal("0.05") * truth


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_form_no_cartesian_product(spark, loaded):
    cars, sales = loaded
    for df in (
        business.brand_ranking(cars, sales),
        business.dealer_ranking(sales),
        business.cumulative_brand_revenue(cars, sales),
        business.brand_revenue_lookup(cars, sales, spark.createDataFrame([(1, "x")], "probe_id int, brand_name string")),
        monitoring.revenue_reconciliation(cars, sales),
    ):
        plan = _plan(df)
        assert "Python" not in plan
        assert "CartesianProduct" not in plan


def test_country_selection_pushes_filters_to_the_scan(spark, sf_small):
    df = jobs.sales_for_country(spark, sf_small)
    plan = _plan(df)
    assert "PushedFilters" in plan and "country" in plan.split("PushedFilters")[1][:400]


def test_brand_revenue_sql_function_matches_the_join_form(spark, loaded, sf_small):
    cars, sales = loaded
    from autoledger.sources import raw

    probes = raw.read_brand_probes(spark, jobs.table_path(sf_small, "brand_probes"))
    name = business.register_brand_revenue_function(cars, sales)
    probes.createOrReplaceTempView("probes_for_function")
    via_sql = spark.sql(f"SELECT probe_id, brand_name, {name}(brand_name) AS ingresos_totales FROM probes_for_function")
    via_join = business.brand_revenue_lookup(cars, sales, probes)
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, via_join.collect()))
    assert spark.sql(f"SELECT {name}(NULL)").first()[0] == Decimal("0.00")


def test_arrival_bands_cover_every_accepted_sale(spark, sf_small):
    profile = jobs.arrival_lag_profile(spark, sf_small).collect()
    accepted = jobs.load(spark, sf_small)[1].count()
    assert sum(r["num_ventas"] for r in profile) == accepted
    assert [r["desde_dias"] for r in profile] == sorted(r["desde_dias"] for r in profile)


def test_catalogue_quarantine_lists_exactly_the_cars_not_loaded(spark, sf_small):
    from autoledger.sources import raw

    raw_catalog = raw.read_catalog_raw(spark, jobs.table_path(sf_small, "car_catalog"))
    loaded = {r[0] for r in jobs.load(spark, sf_small)[0].select("coche_id").collect()}
    rejected = {r[0] for r in jobs.quarantine_catalog(spark, sf_small).select("car_id").collect()}
    every = {r[0] for r in raw_catalog.select("car_id").distinct().collect()}
    assert not loaded & rejected and loaded | rejected == every


def test_dealer_country_spread_matches_brute_force(spark):
    from collections import defaultdict

    rows = [
        # Made-up sales: one dealer holds most rows, a salesperson sells for two dealers.
        *[("DL1", "Chile", f"SP{i % 3}", Decimal("10.50")) for i in range(30)],
        ("DL1", "Perú", "SP9", Decimal("1.00")),
        ("DL2", "Perú", "SP9", Decimal("2.25")),
        ("DL2", "Perú", "SP9", Decimal("2.25")),
        ("DL3", "España", "SP4", Decimal("0.01")),
    ]
    sales = spark.createDataFrame(rows, "dealer_id string, country string, salesperson_id string, total_price decimal(14,2)")
    got = [tuple(r) for r in monitoring.dealer_country_spread(sales).collect()]
    groups = defaultdict(list)
    for dealer, country, person, price in rows:
        groups[dealer].append((country, person, price))
    expected = sorted(
        (
            (d, len({c for c, _, _ in g}), len({p for _, p, _ in g}), len(g), sum(x for _, _, x in g))
            for d, g in groups.items()
        ),
        key=lambda r: (-r[1], -r[2], r[0]),
    )
    assert got == expected


def test_customer_purchase_frequency_matches_brute_force(spark):
    from collections import Counter, defaultdict

    rows = [
        # Made-up sales: one customer with many purchases, several with one or two.
        *[("C1", Decimal("100.00")) for _ in range(25)],
        ("C2", Decimal("5.50")),
        ("C2", Decimal("4.50")),
        ("C3", Decimal("0.01")),
        ("C4", Decimal("7.00")),
        ("C5", Decimal("1.00")),
        ("C5", Decimal("2.00")),
    ]
    sales = spark.createDataFrame(rows, "customer_id string, total_price decimal(14,2)")
    got = [tuple(r) for r in business.customer_purchase_frequency(sales).collect()]
    purchases = Counter(c for c, _ in rows)
    revenue = defaultdict(Decimal)
    for c, price in rows:
        revenue[c] += price
    by_count = defaultdict(list)
    for c, n in purchases.items():
        by_count[n].append(c)
    total = len(purchases)
    expected = [
        (n, len(cs), sum(revenue[c] for c in cs), (Decimal(100 * len(cs)) / total).quantize(Decimal("0.1"), "ROUND_HALF_UP"))
        for n, cs in sorted(by_count.items())
    ]
    assert got == expected


def test_brand_growth_compares_with_the_calendar_year_before(spark):
    import datetime

    cars = spark.createDataFrame([(1, "ALFA"), (2, "ALFA"), (3, "BETA")], "coche_id long, marca string")
    rows = [
        # Made-up sales: ALFA sells in 2020, 2021 and 2023 (a gap year), BETA falls in 2021.
        (1, datetime.date(2020, 3, 1), 1, Decimal("100.00")),
        (2, datetime.date(2020, 7, 1), 1, Decimal("100.00")),
        (1, datetime.date(2021, 1, 5), 2, Decimal("250.00")),
        (2, datetime.date(2023, 5, 5), 1, Decimal("80.00")),
        (3, datetime.date(2020, 1, 1), 1, Decimal("300.00")),
        (3, datetime.date(2021, 1, 1), 1, Decimal("100.00")),
    ]
    sales = spark.createDataFrame(rows, "coche_id long, sale_date date, quantity int, total_price decimal(14,2)")
    got = [tuple(r) for r in business.brand_growth_by_year(cars, sales).collect()]
    assert got == [
        ("ALFA", 2020, 2, Decimal("200.00"), None, None),
        ("ALFA", 2021, 1, Decimal("250.00"), Decimal("200.00"), Decimal("25.0")),
        ("ALFA", 2023, 1, Decimal("80.00"), None, None),
        ("BETA", 2020, 1, Decimal("300.00"), None, None),
        ("BETA", 2021, 1, Decimal("100.00"), Decimal("300.00"), Decimal("-66.7")),
    ]


def test_country_brand_mix_keeps_the_leaders_of_each_country(spark):
    cars = spark.createDataFrame([(i, f"B{i}") for i in range(1, 8)], "coche_id long, marca string")
    rows = [
        # Made-up sales: seven brands in Chile (two tie), one brand in Perú.
        *[(i, "Chile", Decimal(10 * i)) for i in range(1, 8)],
        (7, "Chile", Decimal("-10.00")),
        (3, "Perú", Decimal("5.00")),
    ]
    sales = spark.createDataFrame(rows, "coche_id long, country string, total_price decimal(14,2)")
    got = [tuple(r) for r in business.country_brand_mix(cars, sales).collect()]
    chile_total = Decimal(sum(10 * i for i in range(1, 8)) - 10)
    leaders = [("B6", 60), ("B7", 60), ("B5", 50), ("B4", 40), ("B3", 30)]
    expected = [
        ("Chile", b, Decimal(v).quantize(Decimal("0.01")), (Decimal(100 * v) / chile_total).quantize(Decimal("0.1"), "ROUND_HALF_UP"), k)
        for k, (b, v) in enumerate(leaders, start=1)
    ] + [("Perú", "B3", Decimal("5.00"), Decimal("100.0"), 1)]
    assert got == expected
