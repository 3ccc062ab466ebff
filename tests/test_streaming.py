"""Streaming jobs survive restarts and repeated deliveries.

Input files are landed by the test itself (in arrival order) into a fresh
temporary folder; the stream is stopped between deliveries and restarted from
its checkpoint.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans.bank import warehouse as wh
from quarry.plans.web.sessions import unique_hits
from quarry.streaming import channel_revenue, customer_scd2
from tests.conftest import data_dir
from tests.oracle import spark_rows


def _run_dir() -> str:
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_customer_dimension_survives_restart_and_replay(spark):
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "bank_customers.parquet"))
    loads = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    run = _run_dir()
    landing, checkpoint = f"{run}/landing", f"{run}/checkpoint"
    name = f"dim_{uuid.uuid4().hex[:8]}"
    half = len(loads) // 2

    def deliver(ts):
        _land(raw.where(F.col("loaded_at") == F.lit(ts)), landing)

    def run_stream():
        stream = customer_scd2.customer_loads_stream(spark, landing, files_per_batch=3)
        customer_scd2.start(stream, checkpoint, name=name).awaitTermination()

    for ts in loads[:half]:
        deliver(ts)
    run_stream()
    partial = customer_scd2.current_dimension(spark, "warehouse", name)
    assert spark_rows(partial) == spark_rows(wh.dim_customer_scd2(raw.where(F.col("loaded_at") <= loads[half - 1])))

    for ts in loads[half:]:
        deliver(ts)
    deliver(loads[half])  # a load delivered twice
    deliver(loads[0])  # an old load replayed late
    run_stream()
    final = customer_scd2.current_dimension(spark, "warehouse", name)
    assert spark_rows(final) == spark_rows(wh.dim_customer_scd2(raw))

    run_stream()  # restart with nothing new
    assert spark_rows(customer_scd2.current_dimension(spark, "warehouse", name)) == spark_rows(final)


def _expected_daily(hits):
    u = unique_hits(hits)
    return u.groupBy(F.to_date("hit_ts").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("action") == "purchase").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )


def test_daily_channel_revenue_survives_restart_and_repeats(spark):
    hits = spark.read.parquet(os.path.join(data_dir("sf0.001"), "web_hits.parquet"))
    # Arrival slices of the small test table, in received_at order.
    ordered = hits.withColumn(
        "_slice", F.ntile(4).over(Window.orderBy("received_at", "session_id", "hit_number"))
    )
    run = _run_dir()
    landing, checkpoint = f"{run}/landing", f"{run}/checkpoint"
    name = f"rev_{uuid.uuid4().hex[:8]}"

    def run_stream():
        stream = channel_revenue.hits_stream(spark, landing, files_per_batch=1)
        channel_revenue.start(stream, checkpoint, name=name).awaitTermination()

    for s in (1, 2):
        _land(ordered.where(F.col("_slice") == s).drop("_slice"), landing)
    run_stream()
    for s in (3, 4):
        _land(ordered.where(F.col("_slice") == s).drop("_slice"), landing)
    _land(ordered.where(F.col("_slice") == 4).drop("_slice").limit(50), landing)  # repeated deliveries
    run_stream()
    run_stream()
    got = spark.table(f"mart.{name}")
    assert spark_rows(got) == spark_rows(_expected_daily(hits))
