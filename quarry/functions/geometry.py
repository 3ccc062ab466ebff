"""Polygon geometry as nested arrays, processed with Spark higher-order functions.

A geometry is ``array<array<array<array<double>>>>``: polygons -> rings ->
positions -> ``[lon, lat]``. Every operation here is a column expression
(``transform``/``filter``/``aggregate``/``exists``), so it runs inside the JVM
per row, with no Python and no shuffle; work grows linearly with the number
of features.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOMETRY = "array<array<array<array<double>>>>"
POLYGON = "array<array<array<double>>>"


def parse_geometry(coordinates: Column, geom_type: Column) -> Column:
    """GeoJSON coordinates text -> uniform MultiPolygon nesting (a Polygon gains one level)."""
    return F.when(
        geom_type == "Polygon", F.array(F.from_json(coordinates, POLYGON))
    ).otherwise(F.from_json(coordinates, GEOMETRY))


def mercator(geometry: Column) -> Column:
    """Spherical Mercator: x = lon·π/180, y = ln(tan(π/4 + lat·π/360)), per position."""
    def project(p: Column) -> Column:
        x = p[0] * F.lit(math.pi / 180.0)
        y = F.ln(F.tan(F.lit(math.pi / 4.0) + p[1] * F.lit(math.pi / 360.0)))
        return F.array(x, y)

    return F.transform(
        geometry, lambda poly: F.transform(poly, lambda ring: F.transform(ring, project))
    )


def _close(ring: Column) -> Column:
    """Append the first position when the last one differs."""
    first = F.try_element_at(ring, F.lit(1))
    last = F.try_element_at(ring, F.size(ring))
    return F.when(
        (F.size(ring) > 0) & (last != first), F.concat(ring, F.array(first))
    ).otherwise(ring)


def _drop_repeats(ring: Column) -> Column:
    """Drop every position equal to its predecessor."""
    return F.filter(
        ring, lambda p, i: F.when(i == 0, F.lit(True)).otherwise(p != ring[F.greatest(i - 1, F.lit(0))])
    )


def signed_area(ring: Column) -> Column:
    """Shoelace signed area of a closed ring over (lon, lat); positive when counter-clockwise."""
    idx = F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(
        F.array().cast("array<int>")
    )
    twice = F.aggregate(
        idx,
        F.lit(0.0),
        lambda acc, i: acc + ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1],
    )
    return F.when(F.size(ring) >= 2, twice / 2.0).otherwise(F.lit(0.0))


def area_km2(geometry: Column, radius_km: float = 6371.0088) -> Column:
    """Area on the sphere of a repaired geometry: each polygon's first ring minus its other rings.

    Positions are mapped to x = lon, y = sin(lat), a projection that keeps areas.
    """
    flat = lambda p: F.array(F.radians(F.get(p, F.lit(0))), F.sin(F.radians(F.get(p, F.lit(1)))))
    ring_area = lambda ring: F.abs(signed_area(F.transform(ring, flat)))
    zero = F.lit(0.0)
    polygon_area = lambda rings: F.aggregate(
        rings, zero, lambda total, ring: total - ring_area(ring), lambda total: total + 2 * ring_area(F.get(rings, F.lit(0))))
    return F.aggregate(geometry, zero, lambda total, rings: total + polygon_area(rings)) * (radius_km * radius_km)


def _orient(a: Column, b: Column, c: Column) -> Column:
    """Sign of the cross product (b - a) x (c - a): 1 left turn, -1 right turn, 0 collinear."""
    v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return F.signum(v)


def _within_box(a: Column, b: Column, p: Column) -> Column:
    return (
        (p[0] >= F.least(a[0], b[0])) & (p[0] <= F.greatest(a[0], b[0]))
        & (p[1] >= F.least(a[1], b[1])) & (p[1] <= F.greatest(a[1], b[1]))
    )


def segments_touch(a: Column, b: Column, c: Column, d: Column) -> Column:
    """True when segment a-b and segment c-d cross or touch (endpoints and overlaps included)."""
    o1, o2 = _orient(a, b, c), _orient(a, b, d)
    o3, o4 = _orient(c, d, a), _orient(c, d, b)
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    return (
        proper
        | ((o1 == 0) & _within_box(a, b, c))
        | ((o2 == 0) & _within_box(a, b, d))
        | ((o3 == 0) & _within_box(c, d, a))
        | ((o4 == 0) & _within_box(c, d, b))
    )


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    Expressions referenced inside a lambda are evaluated again at each use;
    binding them through a one-element ``transform`` evaluates them once.
    """
    return F.transform(F.array(value), body)[0]


def ring_is_simple(ring: Column) -> Column:
    """No two non-adjacent edges of a closed ring touch or cross.

    Edge i joins positions i and i+1. Edges i and j are adjacent when
    |i - j| = 1, and the first and last edges are adjacent through the closing
    position. Edges are sorted by the start of their x-range; for each edge a
    binary search finds the later edges whose x-range starts before its own
    ends, and only those candidates get the exact touch/cross test (edges that
    touch always overlap in x). Work is O(n log n) plus the overlapping pairs,
    instead of testing all n^2 pairs.
    """
    m = F.size(ring) - 1
    edges = F.transform(
        F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0))),
        lambda i: F.struct(
            F.least(ring[i][0], ring[i + 1][0]).alias("xmin"),
            F.greatest(ring[i][0], ring[i + 1][0]).alias("xmax"),
            i.alias("i"),
        ),
    )

    def conflicts(e: Column, f: Column) -> Column:
        i, j = e["i"], f["i"]
        adjacent = (F.abs(i - j) == 1) | ((F.least(i, j) == 0) & (F.greatest(i, j) == m - 1))
        return ~adjacent & segments_touch(ring[i], ring[i + 1], ring[j], ring[j + 1])

    def sweep(by_x: Column, starts: Column) -> Column:
        def candidates_end(p: Column, xmax: Column) -> Column:
            """First sorted position after p whose x-range starts beyond ``xmax``."""
            def step(acc: Column, _: Column) -> Column:
                mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
                go_right = F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))
                go_left = F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
                return F.when(acc["lo"] < acc["hi"], F.when(starts[mid] <= xmax, go_right).otherwise(go_left)) \
                    .otherwise(acc)

            start = F.struct((p + 1).alias("lo"), m.alias("hi"))
            return F.aggregate(F.sequence(F.lit(1), F.lit(32)), start, step)["lo"]

        def edge_conflicts(p: Column) -> Column:
            e = by_x[p]
            end = candidates_end(p, e["xmax"])
            later = F.slice(by_x, p + 2, F.greatest(end - p - 1, F.lit(0)))
            return F.exists(later, lambda f: conflicts(e, f))

        positions = F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0)))
        return ~F.exists(positions, edge_conflicts)

    checked = _let(
        F.array_sort(edges),
        lambda by_x: _let(F.transform(by_x, lambda e: e["xmin"]), lambda starts: sweep(by_x, starts)),
    )
    return F.when(m < 4, F.lit(True)).otherwise(checked)


def repair(geometry: Column) -> tuple[Column, Column]:
    """Repair a parsed geometry; returns (repaired geometry, valid flag).

    Per ring: close it, drop positions equal to their predecessor, drop rings
    with fewer than 4 positions (and polygons whose outer ring was dropped),
    then orient outer rings counter-clockwise and holes clockwise by signed
    area. ``valid`` is false when any kept ring has two non-adjacent edges that
    touch or cross; the caller keeps the parsed geometry for those.
    """
    cleaned = F.transform(
        geometry, lambda poly: F.transform(poly, lambda ring: _drop_repeats(_close(ring)))
    )
    kept = F.transform(
        F.filter(cleaned, lambda poly: (F.size(poly) > 0) & (F.size(poly[0]) >= 4)),
        lambda poly: F.filter(poly, lambda ring: F.size(ring) >= 4),
    )
    oriented = F.transform(
        kept,
        lambda poly: F.transform(
            poly,
            lambda ring, k: F.when(
                ((k == 0) & (signed_area(ring) < 0)) | ((k > 0) & (signed_area(ring) > 0)),
                F.reverse(ring),
            ).otherwise(ring),
        ),
    )
    valid = ~F.exists(oriented, lambda poly: F.exists(poly, lambda ring: ~ring_is_simple(ring)))
    return oriented, valid
