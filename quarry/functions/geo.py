"""GeoJSON bounds and well-known binary (WKB) geometry columns.

Bounds are computed inside the JVM from the coordinate text. WKB encoding needs byte packing
that Spark SQL has no function for, so it runs as Arrow-batched pandas UDFs: one call per
batch of rows, with a small per-geometry helper.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUM = r"-?[0-9][0-9.eE+-]*"
# A position is an innermost array: '[' directly followed by a number. Its first two numbers are x, y.
_X_OF_POSITION = r"\[\s*(" + _NUM + r")\s*,"
_Y_OF_POSITION = r"\[\s*" + _NUM + r"\s*,\s*(" + _NUM + r")"


def _coords(text: Column, pattern: str) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), lambda s: s.cast("double"))


def bounds(geojson_text: Column) -> dict[str, Column]:
    """min_lon, min_lat, max_lon, max_lat over every position of a GeoJSON geometry at any depth.

    Covers polygon holes, multipolygon parts and geometry-collection members; the third number
    of a 3-D position is ignored. NULL or empty geometry gives NULL bounds.
    """
    xs = _coords(geojson_text, _X_OF_POSITION)
    ys = _coords(geojson_text, _Y_OF_POSITION)
    return {
        "min_lon": F.array_min(xs),
        "min_lat": F.array_min(ys),
        "max_lon": F.array_max(xs),
        "max_lat": F.array_max(ys),
    }


# ISO WKB geometry type codes; the Z variant adds 1000.
WKB_TYPES = {
    "Point": 1,
    "LineString": 2,
    "Polygon": 3,
    "MultiPoint": 4,
    "MultiLineString": 5,
    "MultiPolygon": 6,
    "GeometryCollection": 7,
}


def _has_z(geom: dict) -> bool:
    """True when the geometry's first position carries a third number."""
    def first(c):
        while isinstance(c, list) and c and isinstance(c[0], list):
            c = c[0]
        return c
    if geom.get("type") == "GeometryCollection":
        return any(_has_z(g) for g in geom.get("geometries") or [] if isinstance(g, dict))
    pos = first(geom.get("coordinates"))
    return isinstance(pos, list) and len(pos) >= 3


def _pos(p, z: bool) -> bytes:
    x, y = float(p[0]), float(p[1])
    if z:
        return struct.pack("<ddd", x, y, float(p[2]) if len(p) > 2 and p[2] is not None else 0.0)
    return struct.pack("<dd", x, y)


def _header(kind: str, z: bool) -> bytes:
    return struct.pack("<BI", 1, WKB_TYPES[kind] + (1000 if z else 0))


def _encode(geom: dict, z: bool) -> bytes:
    kind = geom.get("type")
    c = geom.get("coordinates")
    if kind == "Point":
        return _header(kind, z) + _pos(c, z)
    if kind == "LineString":
        return _header(kind, z) + struct.pack("<I", len(c)) + b"".join(_pos(p, z) for p in c)
    if kind == "Polygon":
        out = [_header(kind, z), struct.pack("<I", len(c))]
        for ring in c:
            out.append(struct.pack("<I", len(ring)))
            out.extend(_pos(p, z) for p in ring)
        return b"".join(out)
    if kind == "MultiPoint":
        return _header(kind, z) + struct.pack("<I", len(c)) + b"".join(
            _encode({"type": "Point", "coordinates": p}, z) for p in c)
    if kind == "MultiLineString":
        return _header(kind, z) + struct.pack("<I", len(c)) + b"".join(
            _encode({"type": "LineString", "coordinates": p}, z) for p in c)
    if kind == "MultiPolygon":
        return _header(kind, z) + struct.pack("<I", len(c)) + b"".join(
            _encode({"type": "Polygon", "coordinates": p}, z) for p in c)
    if kind == "GeometryCollection":
        parts = [g for g in geom.get("geometries") or [] if isinstance(g, dict)]
        return _header(kind, z) + struct.pack("<I", len(parts)) + b"".join(_encode(g, z) for g in parts)
    raise ValueError(f"unsupported geometry type {kind!r}")


def geojson_to_wkb(text: str | None) -> bytes | None:
    """Little-endian ISO WKB of a GeoJSON geometry object; NULL for NULL, JSON null or non-objects."""
    if text is None:
        return None
    try:
        geom = json.loads(text)
        if not isinstance(geom, dict) or geom.get("type") not in WKB_TYPES:
            return None
        return _encode(geom, _has_z(geom))
    except (ValueError, TypeError, IndexError, struct.error):
        return None


def points_to_wkb(lon: pd.Series, lat: pd.Series) -> pd.Series:
    """Vectorised 21-byte little-endian WKB points (x = lon, y = lat); NULL when either is NULL."""
    n = len(lon)
    rec = np.zeros(n, dtype=[("order", "u1"), ("kind", "<u4"), ("x", "<f8"), ("y", "<f8")])
    rec["order"] = 1
    rec["kind"] = 1
    rec["x"] = lon.to_numpy(dtype="float64", na_value=np.nan)
    rec["y"] = lat.to_numpy(dtype="float64", na_value=np.nan)
    raw = rec.tobytes()
    valid = (lon.notna() & lat.notna()).to_numpy()
    return pd.Series([raw[i * 21:(i + 1) * 21] if valid[i] else None for i in range(n)], dtype=object)


@F.pandas_udf(T.BinaryType())
def wkb_from_geojson(text: pd.Series) -> pd.Series:
    """Arrow-batched GeoJSON → WKB."""
    return text.map(geojson_to_wkb, na_action="ignore").astype(object).where(text.notna(), None)


@F.pandas_udf(T.BinaryType())
def wkb_point(lon: pd.Series, lat: pd.Series) -> pd.Series:
    """Arrow-batched point construction, longitude first."""
    return points_to_wkb(lon, lat)


@F.pandas_udf(T.BinaryType())
def wkb_geometry_or_point(text: pd.Series, lon: pd.Series, lat: pd.Series) -> pd.Series:
    """The feature's own geometry when present, else its point; NULL when neither exists."""
    own = text.map(geojson_to_wkb, na_action="ignore")
    pts = points_to_wkb(lon, lat)
    use_own = text.notna().to_numpy()
    return pd.Series([own.iat[i] if use_own[i] else pts.iat[i] for i in range(len(text))], dtype=object)


def geometry_type(geojson_text: Column) -> Column:
    """The GeoJSON ``type`` member."""
    return F.get_json_object(geojson_text, "$.type")


def position_count(geojson_text: Column) -> Column:
    """Number of positions at any depth, ring-closing positions included."""
    return F.size(F.regexp_extract_all(geojson_text, F.lit(_X_OF_POSITION), 1)).cast("int")
