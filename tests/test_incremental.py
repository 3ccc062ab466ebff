"""Stored tables that grow by batches equal those built at once; replays change nothing."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.plans.bank.history import apply_loads, read_history
from quarry.plans.bank.warehouse import dim_customer_scd2
from quarry.plans.web import daily_load
from quarry.plans.web.daily_load import apply_hits, sessions_now, stored
from quarry.plans.web.sessions import web_sessions
from quarry.sources import sinks
from quarry.sources.manifest import read_manifest
from quarry.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir
from tests.oracle import spark_rows


def new_name() -> str:
    return f"store_{uuid.uuid4().hex[:8]}"


def test_hits_in_three_batches_one_of_them_twice(spark):
    hits, name = read_table(spark, data_dir("odd"), "web_hits"), new_name()
    day = F.to_date("received_at")
    batches = [hits.where(day < "2025-09-20"), hits.where(day.between("2025-09-20", "2025-11-01")), hits.where(day > "2025-11-01")]
    for batch in batches[:2]:
        apply_hits(batch, "staging", name)
    before = read_manifest(spark, "staging", name), spark_rows(sessions_now(spark, "staging", name))
    again = apply_hits(batches[1], "staging", name)
    assert again.agg(F.sum("new_hits"), F.sum("sessions_opened")).first()[:] == (0, 0)
    assert (read_manifest(spark, "staging", name), spark_rows(sessions_now(spark, "staging", name))) == before
    assert before[1] == spark_rows(web_sessions(batches[0].union(batches[1])))
    apply_hits(batches[2], "staging", name)
    assert spark_rows(sessions_now(spark, "staging", name)) == spark_rows(web_sessions(hits))


def test_a_load_rewrites_only_the_buckets_it_changes(spark):
    raw, name = read_table(spark, data_dir("odd"), "bank_customers"), new_name()
    assert len(apply_loads(raw, "warehouse", name, buckets=16)) == 16
    assert apply_loads(raw, "warehouse", name) == []
    folders = read_manifest(spark, "warehouse", name)["folders"]
    newest = raw.agg(F.max("loaded_at")).first()[0]
    active = read_history(spark, "warehouse", name).where("is_active").orderBy("customer_id").limit(20)
    load = active.select("customer_id", "full_name", F.when(F.col("customer_id") == active.first().customer_id, "Moved").otherwise(
        F.col("city")).alias("city"), "segment", (F.lit(newest) + F.expr("INTERVAL 1 DAY")).alias("loaded_at"))
    load = spark.createDataFrame(load.collect(), load.schema)
    rewritten = apply_loads(load, "warehouse", name)
    after = read_manifest(spark, "warehouse", name)["folders"]
    assert len(rewritten) == 1 and {b for b in after if after[b] != folders.get(b)} == {str(rewritten[0])}
    assert spark_rows(read_history(spark, "warehouse", name)) == spark_rows(dim_customer_scd2(raw.unionByName(load)))
    assert apply_loads(load, "warehouse", name) == []


def test_replaced_versions_go_and_readers_finish(spark):
    name = new_name()
    sinks.save_table(spark.range(3), "staging", name)
    with sinks.reading(spark, "staging", name) as old:
        sinks.save_table(spark.range(5), "staging", name)
        assert sinks.clear_replaced(spark, "staging", name) == [] and old.count() == 3
    versions = lambda: [t.name for t in spark.catalog.listTables("staging") if t.name.startswith(f"{name}__")]
    assert len(versions()) == 2
    assert len(sinks.clear_replaced(spark, "staging", name)) == 1 and len(versions()) == 1
    assert spark.table(f"staging.{name}").count() == 5


def test_unchanged_inputs_build_nothing(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "a", None)]
    table = lambda values: spark.createDataFrame(values, "a int, b string, c string")
    same = sinks.fingerprint(table(rows))
    assert sinks.fingerprint(table(rows[::-1]).repartition(3)) == same
    others = [rows[1:], [*rows[:2], (2, None, "a")], [*rows, rows[2]], []]
    assert same not in {sinks.fingerprint(table(values)) for values in others}
    name = new_name()
    assert sinks.save_if_changed(spark, "staging", name, "x", lambda: table(rows)) == (True, 3)
    assert sinks.save_if_changed(spark, "staging", name, "x", lambda: table([])) == (False, 3)
    assert sinks.save_if_changed(spark, "staging", name, "y", lambda: table(rows[:1])) == (True, 1)


def test_each_step_of_a_load_reads_only_its_own_hits(spark, monkeypatch):
    hits, name, plans = read_table(spark, data_dir("odd"), "web_hits"), new_name(), []

    def apply_and_note(part, *store):
        plans.append(part._jdf.queryExecution().executedPlan().toString())
        return apply_hits(part, *store)

    monkeypatch.setattr(daily_load, "apply_hits", apply_and_note)
    daily_load.load_by_date(hits, "staging", name, days_at_once=60)
    assert len(plans) > 1 and all(re.search(rf"PartitionFilters: \[[^]]*load_step#\d+ = {i}\)", plan) for i, plan in enumerate(plans, 1))
    assert spark_rows(sessions_now(spark, "staging", name)) == spark_rows(web_sessions(hits))


def test_late_hits_add_to_the_rows_of_their_sessions(spark, monkeypatch):
    def batch(*rows):
        """Hits made up for the test: (session, number, hour of the hit, day of arrival, action, channel, revenue)."""
        return spark.createDataFrame([
            (session, 7, number, dt.datetime(2025, 1, 1, hour), dt.datetime(2025, 1, day, 12), action, channel, None, revenue and Decimal(revenue))
            for session, number, hour, day, action, channel, revenue in rows], SCHEMAS["web_hits"])

    name, built_from = new_name(), []
    monkeypatch.setattr(daily_load, "web_sessions", lambda hits: built_from.append(hits.count()) or web_sessions(hits))
    batches = [
        batch(("a", 2, 5, 1, "page_view", "Mail", None), ("a", 3, 6, 1, "purchase", None, "9.50"), ("b", 1, 5, 1, None, None, None),
              ("c", None, 5, 1, "page_view", None, "1"), ("c", None, 5, 1, "page_view", None, "1"), (None, 1, 5, 1, "page_view", None, "1")),
        batch(("a", 1, 4, 2, "page_view", "Ads", "-2.25"), ("a", 3, 6, 2, "purchase", None, "9.50"), ("b", 1, 5, 2, None, None, None),
              ("c", None, 5, 2, "page_view", None, "1"), ("c", 1, 7, 2, "purchase", None, "3"), (None, 1, 5, 2, "page_view", None, "1")),
        batch(("a", 4, 9, 3, "page_view", None, None), ("c", None, 5, 3, "page_view", None, "1"), ("d", 1, 8, 3, "purchase", "Ads", None)),
    ]
    reports = [spark_rows(apply_hits(hits, "staging", name).select(
        "deliveries", "new_hits", "sessions_opened", "sessions_reopened", F.col("revenue_added").cast("double"))) for hits in batches]
    # Hits without a number or a session are stored at each arrival, but count once in their session.
    assert [tuple(rows[0]) for rows in reports] == [(6, 5, 4, 0, 11.5), (6, 4, 1, 3, 2.75), (3, 3, 1, 2, 1.0)]
    assert built_from == [5, 3, 2]  # stored hits are not read again
    assert stored(spark, "staging", name, "sessions").where("session_id = 'b'").count() == 1
    found = sessions_now(spark, "staging", name).select(
        "session_id", F.hour("started_at"), F.hour("ended_at"), "hits", "channel", F.col("revenue").cast("double"), "converted")
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", 4, 9, 4, "Ads", 7.25, True), ("b", 5, 5, 1, None, None, None), ("c", 5, 7, 2, None, 4.0, True),
        ("d", 8, 8, 1, "Ads", None, True), (None, 5, 5, 1, None, 1.0, False)]
