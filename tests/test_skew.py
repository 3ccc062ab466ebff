"""Results stay exact when one key holds a third of all rows.

Inputs are made up for the test. Adaptive execution is tuned so that the hot
key's partition counts as skewed and is split; broadcasts are off so joins
shuffle as they would on large tables.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators.keyed import first_per_key
from quarry.plans.web import sessions as web

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hits(n_sessions: int):
    """Made-up hits: visitor 1 owns a third of all sessions, others one session each."""
    base = dt.datetime(2025, 9, 1)
    rows = []
    for s in range(n_sessions):
        visitor = 1 if s % 3 == 0 else 1000 + s
        for h in range(1, 4):
            action = "purchase" if h == 3 and s % 2 == 0 else "page_view"
            revenue = Decimal("10.50") if action == "purchase" else None
            ts = base + dt.timedelta(minutes=s, seconds=h)
            rows.append((f"s{s}", visitor, h, ts, ts, action, "web", "UA", revenue))
    return rows


def test_visitor_totals_with_a_hot_visitor(spark, skew_conf):
    schema = ("session_id string, visitor_id bigint, hit_number int, hit_ts timestamp, "
              "received_at timestamp, action string, channel string, country string, revenue decimal(18,2)")
    rows = _hits(3000)
    hits = spark.createDataFrame(rows + rows[:300], schema)  # some repeated deliveries
    df = web.session_visitor_totals(web.sessionize(hits))
    got = {r["session_id"]: (r["visitor_id"], r["revenue"], r["visitor_sessions"], r["visitor_revenue"])
           for r in df.collect()}
    per_session = {}
    for sid, visitor, _, _, _, action, _, _, rev in rows:
        v, total = per_session.get(sid, (visitor, None))
        if rev is not None:
            total = (total or Decimal(0)) + rev
        per_session[sid] = (visitor, total)
    visitors = defaultdict(lambda: [0, None])
    for visitor, total in per_session.values():
        visitors[visitor][0] += 1
        if total is not None:
            visitors[visitor][1] = (visitors[visitor][1] or Decimal(0)) + total
    want = {sid: (v, t, visitors[v][0], visitors[v][1]) for sid, (v, t) in per_session.items()}
    assert got == want
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan


def test_first_per_key_with_a_hot_key(spark):
    rows = [(1 if i % 3 == 0 else i, f"n{i % 97:02d}", i % 5) for i in range(30000)]
    df = spark.createDataFrame(rows, "k bigint, name string, grade int")
    got = {r["k"]: (r["name"], r["grade"]) for r in first_per_key(df, ["k"], ["name", ("grade", "desc")]).collect()}
    want = {}
    for k, name, grade in rows:
        cand = (name, -grade)
        if k not in want or cand < want[k]:
            want[k] = cand
    assert got == {k: (n, -g) for k, (n, g) in want.items()}


def test_hot_keys_take_the_salted_path(spark):
    from pyspark.sql import functions as F

    from quarry.operators import lod
    from quarry.operators.keyed import attach_per_key

    # Made-up rows: key 1 holds a third of them, key NULL a few.
    rows = spark.createDataFrame(
        [(1 if i % 3 == 0 else (None if i % 97 == 0 else i), i) for i in range(6000)], "k bigint, v bigint"
    )
    per_key = rows.groupBy("k").agg(F.sum("v").alias("total"))
    counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("_n"))
    got = attach_per_key(rows, per_key, ["k"], salt_by=F.col("v"), counts=counts, hot_share=0.1)
    want = {}
    for r in rows.collect():
        want.setdefault(r["k"], 0)
        want[r["k"]] += r["v"]
    out = got.collect()
    assert len(out) == 6000
    assert all(r["total"] == (want[r["k"]] if r["k"] is not None else None) for r in out)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan

    plain = attach_per_key(rows, per_key, ["k"], salt_by=F.col("v")).collect()
    assert sorted(tuple(r) for r in plain if r["k"] is not None) == sorted(
        tuple(r) for r in out if r["k"] is not None)

    fixed = lod.fixed(rows, ["k"], [F.sum("v").alias("total")], salt_by=F.col("v"), hot_share=0.1).collect()
    assert len(fixed) == 6000 and all(r["total"] == want[r["k"]] for r in fixed)


def test_a_larger_hot_key_gets_more_parts(spark):
    from quarry.operators.keyed import hot_keys

    counts = spark.createDataFrame([(1, 50_000), (2, 5_000), (3, 60)] + [(k, 10) for k in range(4, 4500)], "k int, _n bigint")
    parts = {row.k: row._parts for row in hot_keys(counts, ["k"], 0.005).collect()}
    assert set(parts) == {1, 2} and parts[1] > 9 * parts[2] and all(n / parts[k] <= 501 for k, n in ((1, 50_000), (2, 5_000)))


@pytest.mark.parametrize("n_sessions", [3000, 9000])
def test_tasks_that_build_sessions_stay_small_as_hits_grow(spark, monkeypatch, n_sessions):
    monkeypatch.setattr(web, "HITS_PER_TASK", 1000, raising=False)
    hits = spark.createDataFrame(_hits(n_sessions), "session_id string, visitor_id bigint, hit_number int, hit_ts timestamp, "
                                 "received_at timestamp, action string, channel string, country string, revenue decimal(18,2)")
    in_task = [row["count"] for row in web.unique_hits(hits).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 3 * n_sessions and max(in_task) < 1500
