"""Hand-derived results on small made-up inputs, including output order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from quarry.plans.bank import warehouse as wh
from quarry.plans.orders import report

T = dt.datetime


def _order_tables(spark):
    # Made-up shop rows for the test.
    users = spark.createDataFrame([
        (1, "user_1", "u1@example.com", dt.date(2024, 2, 1)),
        (10, "user_10", "u10@example.com", dt.date(2024, 3, 1)),
        (2, "user_2", "u2@example.com", dt.date(2024, 2, 1)),
        (4, "user_4", "u4@example.com", dt.date(2024, 1, 1)),   # registered on the cut-off: excluded
    ], "user_id bigint, username string, email string, registration_date date")
    orders = spark.createDataFrame([
        (100, 1, T(2024, 3, 5, 10), "delivered"),
        (101, 1, T(2024, 3, 5, 10), "cancelled"),     # same instant as 100
        (200, 2, T(2024, 4, 1, 9), "created"),        # no lines
        (201, 2, T(2024, 5, 1, 9), "delivered"),
        (400, 4, T(2024, 5, 1, 9), "delivered"),
    ], "order_id bigint, user_id bigint, order_date timestamp, status string")
    lines = spark.createDataFrame([
        (1, 100, "pen", 2, D("10.00")), (2, 100, "ink", 1, D("5.50")), (3, 101, "pad", 4, D("2.00")),
        (4, 201, "cap", 3, D("7.00")), (5, 400, "cup", 1, D("1.00")),
    ], "item_id bigint, order_id bigint, product_name string, quantity int, price_per_item decimal(10,2)")
    return users, orders, lines


def test_recent_user_report_golden(spark):
    rows = [tuple(r) for r in report.user_order_summary(*_order_tables(spark)).collect()]
    assert rows == [
        ("user_1", "u1@example.com", D("25.50"), D("8.00"), 7),
        ("user_10", "u10@example.com", None, None, None),
        ("user_2", "u2@example.com", D("21.00"), None, 3),
    ]


def test_older_report_form_golden(spark):
    rows = [tuple(r) for r in report.user_order_summary_all_orders(*_order_tables(spark)).collect()]
    assert rows == [
        ("user_1", "u1@example.com", D("25.50"), D("8.00"), 7),
        ("user_10", "u10@example.com", None, None, None),
        ("user_2", "u2@example.com", D("21.00"), None, None),   # earliest order has no lines
    ]


def test_bank_golden(spark):
    # Made-up landing rows: NULL keys, repeats, a conflicting repeat and wrong statuses.
    load = T(2025, 1, 1)
    customers = spark.createDataFrame([
        (1, "Ann", "Kyiv", "Retail", load), (1, "Ann", "Kyiv", "Retail", load),
        (2, "Bo", "Lviv", "SME", load), (2, "Bob", "Lviv", "SME", load),
        (None, "Nobody", None, None, load),
    ], "customer_id bigint, full_name string, city string, segment string, loaded_at timestamp")
    accounts = spark.createDataFrame([
        (10, 1, "UAH", dt.date(2020, 1, 1), "Active"), (10, 1, "UAH", dt.date(2020, 1, 1), "Active"),
        (11, 2, "USD", dt.date(2021, 1, 1), "Frozen"),
        (12, 9, "EUR", dt.date(2021, 1, 1), "Active"),          # customer does not exist
        (None, 1, "UAH", dt.date(2020, 1, 1), "Active"),
    ], "account_number bigint, customer_id bigint, currency string, open_date date, status string")
    txns = spark.createDataFrame([
        (100, 10, T(2024, 5, 6, 12), "Deposit", "Completed", D("100.00"), None),
        (100, 10, T(2024, 5, 6, 12), "Deposit", "Pending", D("100.00"), None),   # repeat, other status
        (101, 11, T(2024, 5, 7), "Payment", "Completed", D("-20.00"), D("1.00")),
        (102, 99, T(2019, 12, 31), "Fee", "Completed", D("-1.00"), D("1.00")),   # unknown account, old date
        (103, 12, T(2024, 5, 8), "Deposit", "Failed", D("5.00"), None),
        (None, 10, T(2024, 5, 9), "Deposit", "Completed", D("9.00"), None),
    ], "transaction_id bigint, account_number bigint, txn_timestamp timestamp, type string, status string, "
       "amount decimal(18,2), fee_amount decimal(18,2)")
    staged_c = sorted(tuple(r) for r in wh.stage_customers(customers).collect())
    assert staged_c == [(1, "Ann", "Kyiv", "Retail", load), (2, "Bo", "Lviv", "SME", load)]
    assert sorted(r["account_number"] for r in wh.stage_accounts(accounts).collect()) == [10, 12]
    staged_t = wh.stage_transactions(txns)
    assert sorted(r["transaction_id"] for r in staged_t.collect()) == [100, 101, 102]
    fact = {r["transaction_id"]: r for r in wh.fact_transactions(
        staged_t, wh.dim_account(wh.stage_accounts(accounts)), wh.dim_customer_scd2(customers)).collect()}
    assert fact[100]["account_key"] and fact[100]["customer_key"] and fact[100]["date_key"] == 20240506
    assert fact[101]["account_key"] is None and fact[101]["customer_key"] is None  # frozen account not staged
    assert fact[102]["account_key"] is None and fact[102]["date_key"] is None
    assert sum(r["amount"] for r in fact.values()) == D("79.00")
