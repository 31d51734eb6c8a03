"""Which shapes contain which points: a join of points with the shapes of GeoJSON geometries.

Shapes are cut into their edges. A grid finds the shapes whose bounding box may hold a point, and the
point then meets only those edges of them that reach into its row of the grid. Crossings are counted
for each ring, so neither a shape with very many corners nor one that holds very many points has to
fit into one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORNERS = ("x1", "y1", "x2", "y2")
EDGE = T.StructType([T.StructField(n, T.IntegerType()) for n in ("part", "ring")] + [T.StructField(n, T.DoubleType()) for n in CORNERS])
#: The ring number of edges that enclose nothing: lines and single points.
OPEN = -1


def _parts(geometry: dict) -> Iterator[list[tuple[int, list]]]:
    """The polygons, lines and points of a geometry: ring numbers and positions."""
    kind, at = geometry["type"], geometry.get("coordinates")
    if kind == "GeometryCollection":
        for member in geometry["geometries"]:
            yield from _parts(member)
    elif kind in ("Polygon", "MultiPolygon"):
        for polygon in [at] if kind == "Polygon" else at:
            yield [(k, [*ring, ring[0]]) for k, ring in enumerate(polygon) if ring]
    else:
        for line in {"Point": lambda: [[at]], "MultiPoint": lambda: [[p] for p in at], "LineString": lambda: [at], "MultiLineString": lambda: at}[kind]():
            yield [(OPEN, [*line, line[-1]])] if line else []


def geojson_edges(text: str) -> list[tuple]:
    """``part, ring, x1, y1, x2, y2`` of every edge of a geometry; none if it can't be read.

    Ring 0 is the outer ring of a polygon, the others are its holes. Rings are closed where they aren't.
    """
    try:
        return [
            (part, ring, *map(float, a[:2]), *map(float, b[:2]))
            for part, rings in enumerate(_parts(json.loads(text)))
            for ring, positions in rings
            for a, b in zip(positions, positions[1:])
        ]
    except (ValueError, TypeError, KeyError, IndexError, AttributeError):
        return []


@F.pandas_udf(T.ArrayType(EDGE))
def edges_of(text: pd.Series) -> pd.Series:
    """Arrow-batched ``geojson_edges``; NULL gives none."""
    return text.map(lambda t: [] if t is None else [dict(zip(EDGE.names, e)) for e in geojson_edges(t)])


def _rows(low: Column, high: Column, cell: float) -> Column:
    return F.explode(F.sequence(F.floor(low / cell), F.floor(high / cell)))


def containing_shapes(points: DataFrame, shapes: DataFrame, cell: float | None = None) -> DataFrame:
    """``id, name`` for each of ``points`` (``id, x, y``) and each name of ``shapes`` (``name, geometry_json``) that contains it.

    A polygon contains what lies inside its outer ring by the even-odd rule and in none of its holes;
    points on a ring or a line belong to it, and a point contains itself. Multipolygons and collections
    contain what a member contains. NULL names, geometries and coordinates match nothing, and repeated
    shapes change nothing. ``cell`` is the width of the grid in degrees; by default most shapes touch
    at most four cells.
    """
    known = shapes.select("name", "geometry_json").dropna().distinct()
    edges = known.select("name", "geometry_json", F.inline(edges_of("geometry_json"))).select(
        "name", F.xxhash64("name", "geometry_json", "part").alias("shape"), "ring", *CORNERS).checkpoint()
    boxes = edges.groupBy("shape", "name").agg(
        F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east"),
        F.min(F.least("y1", "y2")).alias("south"), F.max(F.greatest("y1", "y2")).alias("north"))
    if cell is None:
        size = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
        cell = max(boxes.agg(F.percentile_approx(size, 0.9)).first()[0] or 0.0, 0.01)
    covered = boxes.withColumn("column", _rows(F.col("west"), F.col("east"), cell)).withColumn("row", _rows(F.col("south"), F.col("north"), cell))
    placed = points.select("id", "x", "y", F.floor(F.col("x") / cell).alias("column"), F.floor(F.col("y") / cell).alias("row"))
    near = placed.join(covered, ["column", "row"]).filter("x between west and east and y between south and north")

    reaching = edges.select("shape", "ring", *CORNERS, _rows(F.least("y1", "y2"), F.greatest("y1", "y2"), cell).alias("row"))
    x, y, x1, y1, x2, y2 = (F.col(c) for c in ("x", "y", *CORNERS))
    side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
    touches = (side == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2)) & y.between(F.least(y1, y2), F.greatest(y1, y2))
    crosses = ((y1 > y) != (y2 > y)) & ((side > 0) == (y2 > y1))  # a line from the point to the east
    met = near.select("id", "x", "y", "name", "shape", "row").join(reaching, ["shape", "row"])
    rings = met.groupBy("id", "name", "shape", "ring").agg(F.max(touches).alias("touched"), (F.count_if(crosses) % 2 == 1).alias("inside"))
    inside = F.max(F.col("inside") & (F.col("ring") == 0)) & ~F.max(F.col("inside") & (F.col("ring") > 0))
    found = rings.groupBy("id", "name", "shape").agg((F.max("touched") | inside).alias("contained"))
    return found.filter("contained").select("id", "name").distinct()
