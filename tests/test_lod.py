"""Level-of-detail aggregates and table calculations on small made-up rows with NULL dimensions."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import lod
from quarry.plans.web import sessions as web

ROWS = [("a", "x", 1), ("a", "y", 2), ("a", None, 4), (None, "x", 8), (None, None, 16), ("b", "y", 32)]


def test_fixed_keeps_null_groups(spark):
    df = spark.createDataFrame(ROWS, "c string, k string, v int")
    def key(r):
        return tuple(str(x) for x in r)

    got = sorted((tuple(r) for r in lod.fixed(df, ["c"], [F.sum("v").alias("c_total")]).collect()), key=key)
    assert got == sorted([
        ("a", "x", 1, 7), ("a", "y", 2, 7), ("a", None, 4, 7),
        (None, "x", 8, 24), (None, None, 16, 24), ("b", "y", 32, 32),
    ], key=key)


def test_exclude_drops_dimension_from_grain(spark):
    df = spark.createDataFrame(ROWS, "c string, k string, v int")
    got = {(r["c"], r["k"]): r["rest"] for r in
           lod.exclude(df, ["c", "k"], ["c"], [F.sum("v").alias("rest")]).collect()}
    assert got[("a", "x")] == 9 and got[(None, "x")] == 9 and got[("a", None)] == 20 and got[("b", "y")] == 34


def test_table_calcs_per_partition(spark):
    df = spark.createDataFrame([("p", 1, 10), ("p", 2, 30), ("q", 1, 5), ("q", 2, 0)], "g string, t int, m int")
    got = {(r["g"], r["t"]): (r["pct_of_total"], r["running_total"], r["change_from_prior"])
           for r in lod.table_calcs(df, "m", ["t"], ["g"]).collect()}
    assert got == {("p", 1): (0.25, 10, None), ("p", 2): (0.75, 40, 20),
                   ("q", 1): (1.0, 5, None), ("q", 2): (0.0, 5, -5)}


def test_conversion_without_one_country(spark):
    # Made-up sessions for the test.
    s = spark.createDataFrame(
        [("w", "UA", True, None), ("w", "PL", False, None), ("w", None, True, None)],
        "channel string, country string, converted boolean, revenue decimal(18,2)",
    )
    got = {r["country"] for r in web.channel_country_conversion(s, exclude_country="PL").collect()}
    assert got == {"UA", None}
