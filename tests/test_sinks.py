"""Table sinks: replace, create-if-absent, typed creation, append, versioned publish."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from quarry.plans.orders import jobs as orders
from quarry.sources import sinks
from tests.conftest import data_dir


def test_table_lifecycle(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    empty = sinks.create_typed_table(spark, "staging", name, "id BIGINT, label STRING")
    assert empty.count() == 0 and empty.columns == ["id", "label"]
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "label string, id bigint")
    assert sinks.append_rows(rows, "staging", name).count() == 2
    assert sinks.append_rows(rows, "staging", name).count() == 4
    replaced = sinks.save_table(rows.limit(1), "staging", name)
    assert replaced.count() == 1


def test_create_if_absent_keeps_existing(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(1,)], "id bigint")
    second = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert sinks.create_table_if_absent(first, "staging", name).count() == 1
    assert sinks.create_table_if_absent(second, "staging", name).count() == 1


def test_counted_save_and_versions(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.range(7)
    table, n = sinks.save_table_counted(df, "mart", name)
    assert n == 7 and table.count() == 7
    assert sinks.current_version(spark, "mart", name + "_v") is None
    sinks.publish_version(spark.range(3), "mart", name + "_v", "0001")
    sinks.publish_version(spark.range(5), "mart", name + "_v", "0002")
    assert sinks.current_version(spark, "mart", name + "_v") == "0002"
    assert spark.table(f"mart.{name}_v").count() == 5
    assert sinks.publish_version(spark.range(9), "mart", name + "_v", "0002").count() == 5


def test_failed_write_keeps_the_old_table(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    sinks.save_table(spark.range(4), "staging", name)
    with pytest.raises(Exception):
        sinks.save_table(spark.range(9).selectExpr("raise_error('stopped') AS id"), "staging", name)
    assert spark.table(f"staging.{name}").count() == 4


def test_readers_keep_the_version_they_opened(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    first = sinks.save_table(spark.range(4), "staging", name)
    sinks.save_table(spark.range(9), "staging", name)
    assert (first.count(), spark.table(f"staging.{name}").count()) == (4, 9)


def test_stop_between_write_and_switch_keeps_the_old_version(spark, monkeypatch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    sinks.publish_version(spark.range(3), "mart", name, "0001")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_point_to", stop)
        with pytest.raises(RuntimeError):
            sinks.publish_version(spark.range(5), "mart", name, "0002")
    assert sinks.current_version(spark, "mart", name) == "0001"
    assert spark.table(f"mart.{name}").count() == 3


def test_one_file_per_bucket(spark):
    rows = spark.range(5000).repartition(7).selectExpr("id % 97 AS k", "id")
    table = sinks.save_table(rows, "staging", f"t_{uuid.uuid4().hex[:8]}", bucket_by=["k"], buckets=5)
    assert len(table.inputFiles()) == 5 and table.count() == 5000


def test_jobs_that_write_the_same_tables_run_together(spark):
    """The load and the report over it replace the same three tables."""
    folder = data_dir("sf0.001")
    with ThreadPoolExecutor(4) as pool:
        runs = [pool.submit(lambda job=job: job(spark, folder).count())
                for job in (orders.order_tables_load, orders.user_order_summary_loaded) * 2]
        counts = [run.result() for run in runs]
    assert counts[0] == counts[2] == 3 and counts[1] == counts[3] > 0


def test_a_stop_between_two_tables_keeps_all_earlier_ones(spark, tmp_path):
    path, bad = str(tmp_path / "panels"), spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id"))
    assert sinks.publish_files({"a": spark.range(2), "b": spark.range(3)}, path) == {"a": 2, "b": 3}
    with pytest.raises(Exception, match="stopped"):
        sinks.publish_files({"a": spark.range(9), "b": bad}, path)
    assert [spark.read.parquet(f"{path}/{name}").count() for name in "ab"] == [2, 3]
    sinks.publish_files({"a": spark.range(4), "b": spark.range(5)}, path)
    assert [spark.read.parquet(f"{path}/{name}").count() for name in "ab"] == [4, 5]
