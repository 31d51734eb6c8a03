"""Bounds, tiles, WKB, overlap components and coverage against brute-force versions."""

import json
import struct

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.functions.geo import bounds, geojson_to_wkb, position_count
from quarry.operators.components import connected_components
from quarry.plans import harvest as H
from quarry.sources.geoparquet import write_geoparquet
from tests.conftest import rows_of


def test_bounds_cover_every_position(spark):
    geoms = [
        {"type": "Polygon", "coordinates": [[[1, 2], [3, 2], [3, 5], [1, 2]], [[1.5, 2.5], [2, 2.5], [1.5, 3], [1.5, 2.5]]]},
        {"type": "MultiPolygon", "coordinates": [[[[-1, -2, 9], [0, 0, 9], [-1, -2, 9]]], [[[4, 4], [5, 6], [4, 4]]]]},
        {"type": "GeometryCollection", "geometries": [{"type": "Point", "coordinates": [7, -8]},
                                                     {"type": "LineString", "coordinates": [[1e-3, 2.5e1], [0, 0]]}]},
        None,
    ]
    df = spark.createDataFrame([(json.dumps(g) if g else None,) for g in geoms], "g string")
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in bounds(F.col("g")).items()]).collect()]
    assert got == [(1.0, 2.0, 3.0, 5.0), (-1.0, -2.0, 5.0, 6.0), (0.0, -8.0, 7.0, 25.0), (None, None, None, None)]
    counts = [r[0] for r in df.select(position_count(F.col("g"))).collect()]
    assert counts[:3] == [8, 6, 3]


def test_wkb_known_bytes():
    point = geojson_to_wkb('{"type": "Point", "coordinates": [1.0, 2.0]}')
    assert point == bytes.fromhex("0101000000" "000000000000f03f" "0000000000000040")
    poly = geojson_to_wkb('{"type": "Polygon", "coordinates": [[[0,0,1],[1,0,1],[0,0,1]]]}')
    assert poly[:9] == bytes.fromhex("01" "eb030000" "01000000")  # Polygon Z, one ring
    assert struct.unpack("<I", poly[9:13])[0] == 3 and len(poly) == 13 + 3 * 24
    assert geojson_to_wkb("null") is None and geojson_to_wkb('"text"') is None and geojson_to_wkb(None) is None


def _boxes(spark, rows):
    return spark.createDataFrame(rows, "area_id string, area_name string, min_lon double, min_lat double, "
                                       "max_lon double, max_lat double")


def test_connected_components_chain(spark):
    v = spark.createDataFrame([(str(i),) for i in range(30)], "v string")
    e = spark.createDataFrame([(str(i), str(i + 1)) for i in range(0, 20)], "a string, b string")
    got = {r[0]: r[1] for r in connected_components(v, e).collect()}
    assert {got[str(i)] for i in range(21)} == {"0"}
    assert all(got[str(i)] == str(i) for i in range(21, 30))


def test_geoparquet_footer(spark, sf0001, tmp_root):
    rows = H.harvest(H._tiles(spark, sf0001), H.HARVEST_CONTEXT)
    write_geoparquet(rows, f"{tmp_root}/geo")
    back = spark.read.parquet(f"{tmp_root}/geo")
    assert rows_of(back.select(*H.COMPOUND_COLUMNS)) == rows_of(rows)
    import glob

    files = glob.glob(f"{tmp_root}/geo/*.parquet")
    assert files and not glob.glob(f"{tmp_root}/geo/_pending*")
    meta = json.loads(pq.read_schema(files[0]).metadata[b"geo"])
    assert meta["primary_column"] == "geometry"
    col = meta["columns"]["geometry"]
    assert col["encoding"] == "WKB" and set(col["geometry_types"]) <= {"Point", "Polygon", "Polygon Z"}


def _read_wkb(buf: bytes, at: int = 0):
    """Decode little-endian ISO WKB into (type name, nested position lists); returns (value, next offset)."""
    assert buf[at] == 1
    code = struct.unpack_from("<I", buf, at + 1)[0]
    at += 5
    dims = 3 if code // 1000 == 1 else 2
    kind = code % 1000

    def pos(o):
        return list(struct.unpack_from("<" + "d" * dims, buf, o)), o + 8 * dims

    def seq(o):
        n = struct.unpack_from("<I", buf, o)[0]
        o += 4
        out = []
        for _ in range(n):
            p, o = pos(o)
            out.append(p)
        return out, o
    if kind == 1:
        p, at = pos(at)
        return ("Point", p), at
    if kind == 2:
        s, at = seq(at)
        return ("LineString", s), at
    if kind == 3:
        n = struct.unpack_from("<I", buf, at)[0]
        at += 4
        rings = []
        for _ in range(n):
            r, at = seq(at)
            rings.append(r)
        return ("Polygon", rings), at
    n = struct.unpack_from("<I", buf, at)[0]
    at += 4
    parts = []
    for _ in range(n):
        g, at = _read_wkb(buf, at)
        parts.append(g)
    names = {4: "MultiPoint", 5: "MultiLineString", 6: "MultiPolygon", 7: "GeometryCollection"}
    return (names[kind], parts), at


def _positions(geo):
    """Positions of a GeoJSON geometry, padded to the dimension the WKB uses."""
    if geo["type"] == "GeometryCollection":
        return ("GeometryCollection", [_positions(g) for g in geo["geometries"]])
    kind = geo["type"]
    c = geo["coordinates"]
    if kind.startswith("Multi"):
        inner = kind[5:]
        return (kind, [_positions({"type": inner, "coordinates": x}) for x in c])
    return (kind, c)


def _same(a, b):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def test_harvest_matches_sql_and_points_round_trip(spark, sf001):
    from tests.conftest import duck_rows

    cols = [c for c in H.COMPOUND_COLUMNS if c != "geometry"]
    got = H.harvest(H._tiles(spark, sf001), H.HARVEST_CONTEXT)
    want = duck_rows(sf001, H.COMPOUNDS_WITHOUT_GEOMETRY_SQL)
    assert rows_of(got.filter("id is not null").select(*cols)) == [w for w in want if w[4] is not None]
    for r in got.filter("id is not null").collect():
        if r["geometry"] is None:
            assert r["latitude"] is None or r["longitude"] is None
            continue
        kind, coords = _read_wkb(bytes(r["geometry"]))[0]
        if kind == "Point":
            assert coords == [r["longitude"], r["latitude"]]
