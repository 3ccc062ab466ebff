"""Jobs whose result has no single SQL statement: approximate counts, writes, reruns, the model."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.plans.bank import jobs as bank
from quarry.plans.census import jobs as census
from quarry.plans.orders import jobs as orders
from quarry.plans.web import jobs as web
from quarry.session import warehouse_root
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_daily_visitors_within_ten_percent(spark, scale):
    got = {(r["day"], r["country"]): r["approx_visitors"]
           for r in web.approx_daily_visitors(spark, data_dir(scale)).collect()}
    exact = duckdb.sql(
        f"SELECT CAST(hit_ts AT TIME ZONE 'UTC' AS DATE), country, COUNT(DISTINCT visitor_id) "
        f"FROM read_parquet('{data_dir(scale)}/web_hits.parquet') GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for day, country, n in exact:
        est = got[(day, country)]
        assert abs(est - n) <= 0.1 * n, (day, country, est, n)
        if n == 1:
            assert est == 1


def test_order_load_is_repeatable_and_quarantines(spark):
    first = {r["table_name"]: tuple(r) for r in orders.order_tables_load(spark, data_dir("odd")).collect()}
    again = {r["table_name"]: tuple(r) for r in orders.order_tables_load(spark, data_dir("odd")).collect()}
    assert first == again
    loaded = spark.table("staging.shop_orders")
    assert loaded.count() == first["shop_orders"][2]
    reasons = spark.table("raw.shop_orders_quarantine").groupBy("reject_reason").count().collect()
    assert sum(r["count"] for r in reasons) == first["shop_orders"][3]
    per_user = spark.table("staging.shop_orders").groupBy("user_id").count()
    plan = per_user._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "hashpartitioning" not in plan


def test_generated_tables_are_deterministic(spark):
    a = orders.generate_order_tables(spark, data_dir("sf0.001")).collect()
    users = spark.table("bench.users").count()
    items = spark.table("bench.order_items")
    snapshot = items.orderBy("item_id").limit(20).collect()
    b = orders.generate_order_tables(spark, data_dir("sf0.001")).collect()
    spark.catalog.refreshTable("bench.order_items")
    items = spark.table("bench.order_items")
    assert a == b and items.orderBy("item_id").limit(20).collect() == snapshot
    n_users = spark.read.parquet(f"{data_dir('sf0.001')}/shop_users.parquet").count()
    counts = {r["table_name"]: r["rows"] for r in a}
    assert counts == {"users": n_users, "orders": 2 * n_users, "order_items": 5 * n_users} and users == n_users
    bad = items.where((F.col("quantity") < 1) | (F.col("quantity") > 5) | (F.col("price_per_item") < 5)
                      | (F.col("price_per_item") > 205) | (F.col("order_id") != F.floor((F.col("item_id") - 1) / 3) + 1))
    assert bad.count() == 0


def test_warehouse_build_reruns_replace(spark):
    first = sorted(tuple(r) for r in bank.bank_warehouse_build(spark, data_dir("sf0.001")).collect())
    second = sorted(tuple(r) for r in bank.bank_warehouse_build(spark, data_dir("sf0.001")).collect())
    assert first == second
    assert dict(first)["dim_date"] == 4018
    assert {d.name for d in spark.catalog.listDatabases()} >= {"raw", "staging", "warehouse", "mart"}


def test_scd2_apply_load_rerun_adds_nothing(spark):
    first = sorted(tuple(r) for r in bank.scd2_apply_load(spark, data_dir("sf0.001")).collect())
    second = sorted(tuple(r) for r in bank.scd2_apply_load(spark, data_dir("sf0.001")).collect())
    assert first == second


def test_dashboard_export_writes_each_panel(spark):
    counts = {r["panel"]: r["rows"] for r in census.census_dashboard_export(spark, data_dir("sf0.01")).collect()}
    expected = {
        "share_map": census.choropleth_table(spark, data_dir("sf0.01")).where("measure = 'cossack_share'").count(),
        "share_ranking": census.share_ranking(spark, data_dir("sf0.01")).count(),
        "land_trend": census.share_land_trend(spark, data_dir("sf0.01")).count(),
        "reproduction": census.highlight_series(spark, data_dir("sf0.01")).count(),
    }
    assert counts == expected
    root = f"{warehouse_root(spark)}/exports/census_dashboard"
    assert spark.read.parquet(f"{root}/share_ranking").columns == ["path", "district_ua", "cossack_share", "share_rank"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quartiles_within_rank_error(spark, scale):
    from quarry.plans.listings import jobs as listings

    got = {r["neighbourhood"]: r for r in listings.price_quartiles(spark, data_dir(scale)).collect()}
    exact = duckdb.sql(f"""
        WITH latest AS (
            SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY scrape_date DESC) rn
                           FROM read_parquet('{data_dir(scale)}/listing_scrapes.parquet')) WHERE rn = 1)
        SELECT neighbourhood, list_sort(list(CAST(price AS DOUBLE)) FILTER (WHERE price IS NOT NULL))
        FROM latest GROUP BY neighbourhood""").fetchall()
    assert len(got) == len(exact)
    for name, prices in exact:
        row = got[name]
        assert row["priced_listings"] == len(prices)
        if not prices:
            assert row["median_price"] is None
            continue
        for q, col in ((0.25, "p25_price"), (0.5, "median_price"), (0.75, "p75_price")):
            # the approximate quantile is a value whose rank is within 1/accuracy of q
            rank = prices.index(row[col])
            assert abs(rank - q * len(prices)) <= 1 + len(prices) / 10000, (name, q, rank, len(prices))
        assert row["min_price"] == prices[0] and row["max_price"] == prices[-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hit_delivery_latency(spark, scale):
    got = {r["day"]: r for r in web.hit_delivery_latency(spark, data_dir(scale)).collect()}
    exact = duckdb.sql(f"""
        WITH h AS (SELECT DISTINCT ON (session_id, hit_number) * FROM read_parquet('{data_dir(scale)}/web_hits.parquet'))
        SELECT CAST(hit_ts AT TIME ZONE 'UTC' AS DATE),
               list_sort(list((epoch_us(received_at) - epoch_us(hit_ts)) / 1e6))
        FROM h GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for day, lat in exact:
        row = got[day]
        n = len(lat)
        assert row["hits"] == n and row["late_hits"] == sum(x > 3600 for x in lat)
        assert row["max_latency_s"] == lat[-1]
        for q, col in ((0.5, "median_latency_s"), (0.95, "p95_latency_s")):
            lo = lat.index(row[col])
            hi = n - 1 - lat[::-1].index(row[col])  # value may repeat: accept any of its ranks
            assert lo - 1 - n / 10000 <= q * n <= hi + 1 + n / 10000, (day, q, lo, hi, n)
