"""Polygon repair checked against a plain-Python brute-force version, on the border
tables and on hand-made shapes (open, reversed, repeated vertices, hole, bow-tie)."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.geometry import mercator, parse_geometry, repair
from quarry.plans.geo import jobs as geo
from tests.conftest import data_dir


def _area(ring):
    return sum(ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1] for i in range(len(ring) - 1)) / 2


def _orient(a, b, c):
    v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (v > 0) - (v < 0)


def _on_box(a, b, p):
    return min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def _touch(a, b, c, d):
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return ((o1 == 0 and _on_box(a, b, c)) or (o2 == 0 and _on_box(a, b, d))
            or (o3 == 0 and _on_box(c, d, a)) or (o4 == 0 and _on_box(c, d, b)))


def _simple(ring):
    m = len(ring) - 1
    for i in range(m):
        for j in range(i + 2, m):
            if i == 0 and j == m - 1:
                continue
            if _touch(ring[i], ring[i + 1], ring[j], ring[j + 1]):
                return False
    return True


def brute_repair(geometry):
    out = []
    for poly in geometry:
        rings = []
        for k, ring in enumerate(poly):
            r = list(ring)
            if r and r[-1] != r[0]:
                r.append(r[0])
            r = [p for i, p in enumerate(r) if i == 0 or p != r[i - 1]]
            if len(r) < 4:
                if k == 0:
                    rings = None
                    break
                continue
            rings.append(r)
        if rings is None:
            continue
        oriented = []
        for k, r in enumerate(rings):
            a = _area(r)
            oriented.append(list(reversed(r)) if (k == 0 and a < 0) or (k > 0 and a > 0) else r)
        out.append(oriented)
    valid = all(_simple(r) for poly in out for r in poly)
    return (out if valid else geometry), valid


def _as_lists(g):
    return [[[list(p) for p in ring] for ring in poly] for poly in g]


SHAPES = [
    ("Polygon", [[[0, 0], [1, 0], [1, 1], [0, 1]]]),                      # open ring
    ("Polygon", [[[0, 0], [0, 1], [1, 1], [1, 0], [0, 0]]]),              # clockwise outer ring
    ("Polygon", [[[0, 0], [1, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]),      # repeated vertex
    ("Polygon", [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]],
                 [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]]),              # hole wound the wrong way
    ("Polygon", [[[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]]),              # bow-tie
    ("Polygon", [[[0, 0], [1, 0], [0, 0]]]),                              # degenerate outer ring
    ("MultiPolygon", [[[[0, 0], [1, 0], [1, 1], [0, 0]]],
                      [[[5, 5], [5, 6], [6, 6], [5, 5]], [[0, 0], [1, 1]]]]),
    ("Polygon", [[[0, 0], [2, 0], [2, 2], [1, 0], [0, 2], [0, 0]]]),      # vertex touching an edge
]


def test_repair_hand_made_shapes(spark):
    rows = [(i, t, json.dumps(c)) for i, (t, c) in enumerate(SHAPES)]
    df = spark.createDataFrame(rows, "i int, geom_type string, coordinates string")
    parsed = df.select("i", parse_geometry(F.col("coordinates"), F.col("geom_type")).alias("g"))
    fixed, valid = repair(F.col("g"))
    got = {r["i"]: (r["fixed"], r["valid"], r["g"]) for r in
           parsed.select("i", "g", F.when(valid, fixed).otherwise(F.col("g")).alias("fixed"),
                         valid.alias("valid")).collect()}
    for i, (t, c) in enumerate(SHAPES):
        geometry = [c] if t == "Polygon" else c
        geometry = [[[[float(x) for x in p] for p in ring] for ring in poly] for poly in geometry]
        want_g, want_valid = brute_repair(geometry)
        g, v, _ = got[i]
        assert v == want_valid, (i, v, want_valid)
        assert _as_lists(g) == want_g, (i, g, want_g)
    assert got[4][1] is False  # bow-tie
    assert got[0][1] is True


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.1"])
def test_repair_matches_brute_force_on_borders(spark, scale):
    rows = geo.repair_polygons(spark, data_dir(scale)).collect()
    parsed = {(r["path"], r["feature_idx"]): r["geometry"] for r in
              geo.parsed_features(spark.read.parquet(f"{data_dir(scale)}/area_borders.parquet")).collect()}
    assert len(rows) == len(parsed)
    invalid = 0
    for r in rows:
        want_g, want_valid = brute_repair(_as_lists(parsed[(r["path"], r["feature_idx"])]))
        assert r["valid"] == want_valid
        assert _as_lists(r["geometry"]) == want_g
        invalid += not want_valid
    assert invalid < len(rows)


def test_mercator_origin_and_equator(spark):
    df = spark.createDataFrame([("[[[0.0, 0.0], [180.0, 0.0]]]",)], "c string")
    g = df.select(mercator(parse_geometry(F.col("c"), F.lit("Polygon"))).alias("g")).first()["g"]
    assert g[0][0][0][0] == 0.0 and abs(g[0][0][0][1]) < 1e-12
    assert abs(g[0][0][1][0] - 3.141592653589793) < 1e-12


POINT = st.tuples(st.integers(0, 3), st.integers(0, 3))
RING = st.lists(POINT, min_size=0, max_size=7)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(polys=st.lists(st.lists(RING, min_size=1, max_size=3), min_size=1, max_size=3))
def test_repair_random_shapes_match_brute_force(spark, polys):
    geometry = [[[[float(x), float(y)] for x, y in ring] for ring in poly] for poly in polys]
    df = spark.createDataFrame([(json.dumps(geometry),)], "c string")
    parsed = df.select(parse_geometry(F.col("c"), F.lit("MultiPolygon")).alias("g"))
    fixed, valid = repair(F.col("g"))
    row = parsed.select(F.when(valid, fixed).otherwise(F.col("g")).alias("out"), valid.alias("ok")).first()
    want_g, want_valid = brute_repair(geometry)
    assert row["ok"] == want_valid
    assert _as_lists(row["out"]) == want_g


def test_large_rings_match_brute_force(spark):
    import math

    n = 1200
    circle = [[round(math.cos(2 * math.pi * i / n), 9), round(math.sin(2 * math.pi * i / n), 9)]
              for i in range(n)]
    crossing = list(circle)
    crossing[n // 2] = [1.5, 0.0]  # pulled across the far side: edges now cross
    cases = [[[circle]], [[crossing]]]
    df = spark.createDataFrame([(i, json.dumps(g)) for i, g in enumerate(cases)], "i int, c string")
    fixed, valid = repair(parse_geometry(F.col("c"), F.lit("MultiPolygon")))
    got = {r["i"]: r["ok"] for r in df.select("i", valid.alias("ok")).collect()}
    for i, g in enumerate(cases):
        assert got[i] == brute_repair(g)[1]
    assert got == {0: True, 1: False}
