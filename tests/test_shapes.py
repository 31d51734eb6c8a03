"""Points in shapes against a test of one point and one geometry at a time."""

import json
import random
from fractions import Fraction

import pytest

from quarry.operators.shapes import containing_shapes
from quarry.plans.harvest import HARVEST_CONTEXT, harvest


def on_line(p, line):
    (x, y), near = map(Fraction, p), False
    for a, b in zip(line, line[1:] or line):
        x1, y1, x2, y2 = map(Fraction, (*a[:2], *b[:2]))
        flat = (x2 - x1) * (y - y1) == (x - x1) * (y2 - y1)
        near |= flat and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
    return near


def in_ring(p, ring):
    (x, y), odd = map(Fraction, p), False
    for a, b in zip(ring, [*ring[1:], ring[0]]):
        x1, y1, x2, y2 = map(Fraction, (*a[:2], *b[:2]))
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def contains(g, p):
    kind, at = g["type"], g.get("coordinates")
    if kind == "GeometryCollection":
        return any(contains(m, p) for m in g["geometries"])
    if kind == "MultiPolygon":
        return any(contains({"type": "Polygon", "coordinates": c}, p) for c in at)
    if kind == "Polygon":
        return any(on_line(p, [*r, r[0]]) for r in at) or in_ring(p, at[0]) and not any(in_ring(p, r) for r in at[1:])
    return on_line(p, [at] if kind == "Point" else at)


def square(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size, 7], [x, y + size], [x, y]]


SHAPES = {
    "hole": {"type": "Polygon", "coordinates": [square(0, 0, 8), square(2, 2, 4)]},
    "open": {"type": "Polygon", "coordinates": [[[1, 1], [9, 1], [5, 9]]]},
    "crossed": {"type": "Polygon", "coordinates": [[[0, 0], [6, 6], [6, 0], [0, 6], [0, 0]]]},
    "two": {"type": "MultiPolygon", "coordinates": [[square(-3, -3, 2)], [square(7, 7, 3), square(8, 8, 1)]]},
    "mixed": {"type": "GeometryCollection", "geometries": [{"type": "Point", "coordinates": [4, 4]}, {"type": "LineString", "coordinates": [[0, 8], [8, 0]]}, {"type": "Polygon", "coordinates": [square(-2, 5, 1)]}]},
}


@pytest.mark.parametrize("cell", [None, 0.7, 50.0])
def test_every_kind_of_shape(spark, cell):
    points = [(i, x / 2, y / 2) for i, (x, y) in enumerate((x, y) for x in range(-8, 22) for y in range(-8, 22))] + [(-1, None, 1.0)]
    rows = [(n, json.dumps(g)) for n, g in SHAPES.items()] + [("hole", json.dumps(SHAPES["hole"])), ("none", None), (None, json.dumps(SHAPES["two"])), ("bad", '{"type": "Polygon", "coordinates": [[1]]}')]
    found = containing_shapes(spark.createDataFrame(points, "id long, x double, y double"), spark.createDataFrame(rows, "name string, geometry_json string"), cell)
    want = {(i, n) for i, x, y in points if x is not None for n, g in SHAPES.items() if contains(g, (x, y))}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_no_shapes(spark):
    points = spark.createDataFrame([(1, 1.0, 1.0)], "id long, x double, y double")
    assert containing_shapes(points, spark.createDataFrame([], "name string, geometry_json string")).count() == 0
