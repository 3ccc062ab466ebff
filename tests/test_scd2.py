"""Type 2 customer dimension: incremental application equals the full build; replays are no-ops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans.bank import warehouse as wh
from quarry.streaming.customer_scd2 import DIMENSION_SCHEMA
from tests.conftest import data_dir
from tests.oracle import spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(spark, request):
    return spark.read.parquet(f"{data_dir(request.param)}/bank_customers.parquet")


def _loads(raw):
    return [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]


def test_one_load_at_a_time_equals_full_build(spark, raw):
    dim = spark.createDataFrame([], DIMENSION_SCHEMA)
    for ts in _loads(raw):
        # Materialise each state (small test data) so the plan does not nest once per load.
        applied = wh.scd2_apply(dim, raw.where(F.col("loaded_at") == F.lit(ts)))
        dim = spark.createDataFrame(applied.collect(), DIMENSION_SCHEMA)
    assert spark_rows(dim) == spark_rows(wh.dim_customer_scd2(raw))


def test_all_loads_in_one_batch_equals_full_build(spark, raw):
    dim = wh.scd2_apply(spark.createDataFrame([], DIMENSION_SCHEMA), raw)
    assert spark_rows(dim) == spark_rows(wh.dim_customer_scd2(raw))


def test_replayed_loads_change_nothing(spark, raw):
    full = spark.createDataFrame(wh.dim_customer_scd2(raw).collect(), DIMENSION_SCHEMA)
    loads = _loads(raw)
    for ts in (loads[-1], loads[len(loads) // 2], loads[0]):
        again = wh.scd2_apply(full, raw.where(F.col("loaded_at") == F.lit(ts)))
        assert spark_rows(again) == spark_rows(full)


def test_versions_are_contiguous_with_one_active(spark, raw):
    rows = wh.dim_customer_scd2(raw).collect()
    by_customer: dict[int, list] = {}
    for r in rows:
        by_customer.setdefault(r["customer_id"], []).append(r)
    keys = [r["customer_key"] for r in rows]
    assert len(keys) == len(set(keys)) and all(keys)
    for versions in by_customer.values():
        versions.sort(key=lambda r: r["valid_from"])
        assert sum(r["is_active"] for r in versions) == 1
        assert versions[-1]["is_active"]
        assert versions[-1]["valid_to"] == dt.datetime(9999, 12, 31, 23, 59, 59)
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]
            assert (a["full_name"], a["city"], a["segment"]) != (b["full_name"], b["city"], b["segment"])


def test_change_to_and_from_null_and_new_key(spark):
    # Made-up customers for the test.
    rows = [
        (1, "Ann", "Kyiv", "Retail", dt.datetime(2025, 1, 1)),
        (2, "Bo", None, "SME", dt.datetime(2025, 1, 1)),
        (1, "Ann", None, "Retail", dt.datetime(2025, 1, 2)),     # city to NULL
        (2, "Bo", "Lviv", "SME", dt.datetime(2025, 1, 2)),       # city from NULL
        (3, "Cy", "Odesa", "Corporate", dt.datetime(2025, 1, 2)),  # new key
        (2, "Bo", "Lviv", "SME", dt.datetime(2025, 1, 3)),       # unchanged repeat
    ]
    raw = spark.createDataFrame(
        rows, "customer_id bigint, full_name string, city string, segment string, loaded_at timestamp"
    )
    dim = {(r["customer_id"], r["valid_from"].day): r for r in wh.dim_customer_scd2(raw).collect()}
    assert sorted(dim) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 2)]
    assert dim[(1, 1)]["valid_to"] == dt.datetime(2025, 1, 2) and not dim[(1, 1)]["is_active"]
    assert dim[(2, 2)]["is_active"] and dim[(2, 2)]["city"] == "Lviv"


def test_apply_job_on_an_empty_table(spark, tmp_path):
    from quarry.plans.bank import jobs as bank

    folder = tmp_path / "empty"
    folder.mkdir()
    spark.createDataFrame([], "customer_id bigint, full_name string, city string, segment string, "
                              "loaded_at timestamp").write.parquet(str(folder / "bank_customers.parquet"))
    assert bank.scd2_apply_load(spark, str(folder)).count() == 0
