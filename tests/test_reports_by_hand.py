"""Small inputs whose expected rows follow from what each report promises. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from quarry.plans.bank import jobs as bank
from quarry.plans.bank import warehouse
from quarry.plans.census import workbook
from quarry.plans.games import jobs as games
from quarry.plans.listings import market
from quarry.plans.orders.baskets import products_bought_together
from quarry.plans.web import sessions as web
from tests.conftest import data_dir


def test_loads_that_arrive_together_are_all_applied(spark, tmp_path):
    loads = [dt.datetime(2025, 1, day) for day in range(1, 6)]
    rows = [(1, "A", city, "Retail", load) for city, load in zip(["x", "x", "y", "z", "z"], loads)] + [(2, "B", "x", "SME", loads[3])]
    table = spark.createDataFrame(rows, "customer_id bigint, full_name string, city string, segment string, loaded_at timestamp")
    state = lambda df: sorted(map(str, df.collect()))
    for known in (2, 5):
        table.where(table.loaded_at <= loads[known - 1]).write.mode("overwrite").parquet(f"{tmp_path}/bank_customers.parquet")
        applied = bank.scd2_apply_load(spark, str(tmp_path))
    assert state(applied) == state(warehouse.dim_customer_scd2(table).select(*applied.columns))
    assert applied.where("customer_id = 1").count() == 3 and applied.where("customer_id = 2").count() == 1


def test_first_and_later_sessions(spark):
    at = lambda hour: dt.datetime(2025, 9, 1, hour)
    rows = [(1, "a", at(1), True, Decimal("5.00")), (1, "b", at(2), False, None), (1, "c", at(3), True, Decimal("2.50")),
            (2, "d", at(1), False, None), (3, "f", at(4), False, None), (3, "e", at(4), True, Decimal("1.00"))]
    sessions = spark.createDataFrame(rows, "visitor_id bigint, session_id string, started_at timestamp, converted boolean, revenue decimal(28,2)")
    found = {tuple(r) for r in web.new_vs_returning(sessions).collect()}
    assert found == {("new", 3, 2, Decimal("6.00")), ("returning", 3, 1, Decimal("2.50"))}


def test_reports_come_sorted(spark):
    years = [r.release_year for r in games.games_by_release_year(spark, data_dir("sf0.01")).collect()]
    assert len(years) > 3 and years == sorted(years, reverse=True)
    counts = [r.reviews_language_count for r in games.review_languages(spark, data_dir("sf0.01")).collect()]
    assert len(counts) > 3 and counts == sorted(counts, reverse=True)


def test_date_dimension_columns(spark):
    day = warehouse.dim_date(spark).where("full_date = DATE'2024-02-29'").first().asDict()
    assert day["date_key"] == 20240229
    assert {str(v) for v in day.values()} >= {"2024", "2", "29", "Thursday", "February"}


def test_statement_carries_the_balance_over_quiet_months(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    txns = spark.createDataFrame(
        [(1, at(1, 5), Decimal("100.00"), Decimal("1.00")), (1, at(1, 9), Decimal("-30.50"), None),
         (1, at(4, 1), None, Decimal("2.00")), (1, None, Decimal("7.00"), None), (2, at(1, 1), Decimal("5.00"), None)],
        "account_number bigint, txn_timestamp timestamp, amount decimal(18,2), fee_amount decimal(18,2)")
    accounts = spark.createDataFrame([(1, "UAH"), (3, "EUR")], "account_number bigint, currency string")
    rows = warehouse.account_monthly_statement(txns, accounts).orderBy("month").collect()
    assert [(r.month.month, r.transactions, r.opening_balance, r.money_in, r.money_out, r.fees, r.closing_balance) for r in rows] == [
        (1, 2, 0, 100, Decimal("-30.50"), 1, Decimal("69.50")), (2, 0, Decimal("69.50"), 0, 0, 0, Decimal("69.50")),
        (3, 0, Decimal("69.50"), 0, 0, 0, Decimal("69.50")), (4, 1, Decimal("69.50"), 0, 0, 2, Decimal("69.50"))]


def test_transactions_keep_the_customer_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    txns = spark.createDataFrame(
        [(1, 10, day(1)), (2, 10, day(2)), (3, 10, day(5)), (4, 99, day(5)), (5, 10, None)],
        "transaction_id bigint, account_number bigint, txn_timestamp timestamp").selectExpr("*", "1.00BD AS amount")
    accounts = spark.createDataFrame([(10, 7)], "account_number bigint, customer_id bigint")
    versions = spark.createDataFrame(
        [(7, "A", "Lviv", "x", day(2), day(5)), (7, "A", "Kyiv", "x", day(5), dt.datetime(9999, 12, 31))],
        "customer_id bigint, full_name string, city string, segment string, valid_from timestamp, valid_to timestamp")
    found = warehouse.transaction_customer_at_time(txns, accounts, versions).orderBy("transaction_id").collect()
    assert [(r.transaction_id, r.customer_id, r.city) for r in found] == [
        (1, 7, None), (2, 7, "Lviv"), (3, 7, "Kyiv"), (4, None, None), (5, 7, None)]


def test_products_bought_together_counts_orders_once(spark):
    lines = spark.createDataFrame(
        [(1, "tea"), (1, "cup"), (1, "tea"), (2, "tea"), (2, "cup"), (3, "tea"), (4, "pot"), (None, "pot"), (3, None)],
        "order_id bigint, product_name string")
    assert [tuple(r) for r in products_bought_together(lines).collect()] == [("cup", "tea", 2, 2, 3, 2 * 4 / (2 * 3))]


def test_population_map_measures_the_sphere(spark):
    """One square degree at the equator has 12,363.7 square kilometres; a district without a border is left out."""
    square = lambda x, size: [[[[x, 0.0], [x + size, 0.0], [x + size, size], [x, size], [x, 0.0]]]]
    bow_tie = [[[[0.0, 0.0], [1.0, 1.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]]
    features = spark.createDataFrame(
        [("borders/a.geojson", 0, "North", square(0.0, 1.0)), ("borders/a.geojson", 1, "North", square(0.0, 2.0)),
         ("borders/a.geojson", 2, "South", square(5.0, 1.0)), ("borders/a.geojson", 3, "West", bow_tie)],
        "path string, feature_idx int, name string, geometry array<array<array<array<double>>>>")
    shares = spark.createDataFrame(
        [("census/a.xlsx", "North", 10, 100), ("census/a.xlsx", "South", 30, 300), ("census/a.xlsx", "West", 20, 200),
         ("census/a.xlsx", "East", 1, 1)], "path string, district_ua string, cossacks bigint, total bigint")
    found = {r.district_ua: r for r in workbook.population_map(shares, features).collect()}
    assert set(found) == {"North", "South", "West"}
    assert abs(found["North"].area_km2 - 12363.7) < 0.1 and abs(found["South"].density - 300 / 12363.7) < 1e-6
    assert found["West"].area_km2 is None and found["West"].density_position is None
    assert [found[n].total_position for n in ("North", "West", "South")] == [0, 0.5, 1]


def test_supply_map_places_areas_between_least_and_most(spark):
    latest = spark.createDataFrame([("A",), ("B",), ("B",), ("C",), ("C",), ("C",), ("D",)], "neighbourhood string")
    latest = latest.selectExpr("*", "monotonically_increasing_id() AS listing_id", "1 AS host_id")
    features = spark.createDataFrame([("A", 0, "a"), ("B", 1, "b"), ("C", 2, "c"), ("C", 3, "other")],
                                     "name string, feature_idx int, geometry string")
    found = sorted(tuple(r) for r in market.supply_choropleth(latest, features).collect())
    assert found == [("A", 1, 0.0, "a"), ("B", 2, 0.5, "b"), ("C", 3, 1.0, "c")]
