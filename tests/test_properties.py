"""Property checks: keyed selection against brute force, order independence, report agreement."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.keyed import first_per_key, rows_at_group_min
from quarry.plans.bank import warehouse as wh
from quarry.plans.orders import generate, report
from tests.conftest import data_dir
from tests.oracle import spark_rows

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(st.none(), st.sampled_from(["a", "B", "b", " a", ""])),
        st.one_of(st.none(), st.integers(-3, 3)),
        st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2024, 1, 5))),
    ),
    max_size=40,
)


def _sort_key(v, asc):
    # NULLs last; descending values compare negated
    if v is None:
        return (1, 0)
    if asc:
        return (0, v)
    return (0, -v.toordinal() if isinstance(v, dt.date) else -v)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_first_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string, n int, d date")
    got = spark_rows(first_per_key(df, ["k"], ["s", ("n", "desc"), ("d", "desc")]))
    best = {}
    for r in rows:
        key = (_sort_key(r[1], True), _sort_key(r[2], False), _sort_key(r[3], False))
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    want = sorted([v[1] for v in best.values()], key=lambda r: tuple((x is None, str(x)) for x in r))
    assert [tuple(r) for r in got] == [tuple(r) for r in spark_rows(spark.createDataFrame(want, df.schema))]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_rows_at_group_min_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string, n int, d date")
    got = spark_rows(rows_at_group_min(df, "k", "n"))
    mins = {}
    for r in rows:
        if r[0] is not None and r[2] is not None:
            mins[r[0]] = min(mins.get(r[0], r[2]), r[2])
    want = [r for r in rows if r[0] is not None and r[2] is not None and r[2] == mins[r[0]]]
    assert got == spark_rows(spark.createDataFrame(want, df.schema))


def test_staging_ignores_row_order_and_repeats(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/bank_txns.parquet")
    shuffled = raw.unionByName(raw.limit(500)).repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert spark_rows(wh.stage_transactions(raw)) == spark_rows(wh.stage_transactions(shuffled))
    twice = wh.stage_transactions(wh.stage_transactions(raw))
    assert spark_rows(twice) == spark_rows(wh.stage_transactions(raw))


def test_fact_has_one_row_per_staged_transaction(spark):
    d = data_dir("odd")
    txns = wh.stage_transactions(spark.read.parquet(f"{d}/bank_txns.parquet"))
    fact = wh.fact_transactions(
        txns,
        wh.dim_account(wh.stage_accounts(spark.read.parquet(f"{d}/bank_accounts.parquet"))),
        wh.dim_customer_scd2(spark.read.parquet(f"{d}/bank_customers.parquet")),
    )
    assert spark_rows(fact.select("transaction_id")) == spark_rows(txns.select("transaction_id"))
    assert fact.where(F.col("account_key").isNull() & F.col("customer_key").isNotNull()).count() == 0


def test_report_forms_agree_when_every_order_has_lines(spark):
    d = data_dir("sf0.01")
    users = spark.read.parquet(f"{d}/shop_users.parquet")
    lines = spark.read.parquet(f"{d}/order_lines.parquet")
    orders = spark.read.parquet(f"{d}/shop_orders.parquet").where(F.col("order_date").isNotNull())
    with_lines = orders.join(lines.select("order_id").distinct(), "order_id", "left_semi")
    a = report.user_order_summary(users, with_lines, lines, k=10**6)
    b = report.user_order_summary_all_orders(users, with_lines, lines, k=10**6)
    assert spark_rows(a) == spark_rows(b)


def test_generated_rows_do_not_depend_on_partitioning(spark):
    one = generate.gen_orders(spark, 5000, 700).coalesce(1)
    many = generate.gen_orders(spark, 5000, 700).repartition(13)
    assert spark_rows(one) == spark_rows(many)
