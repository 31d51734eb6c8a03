from pyspark.sql import functions as F

from quarry.context import RunContext
from quarry.plans import harvest as H
from tests.conftest import assert_same, rows_of


def test_listings_per_area_developer_matches_sql(spark, sf001):
    assert_same(H.listings_per_area_developer(spark, sf001), sf001, H.LISTINGS_PER_AREA_DEVELOPER_SQL)


def _bodies(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, area_name string, requested_at timestamp, attempt int, status int, body string"
    )


def test_harvest_edge_cases(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    bodies = _bodies(spark, [
        (1, "B", t, 1, 200, '[{"id": 5, "name": "x", "lat": 1.0, "long": 2.0}, {"id": "5", "name": "y"}]'),
        (2, "A", t, 1, 200, '[{"id": 5, "name": "z", "lat": null, "long": 2.0}, {"name": "no id"}]'),
        (3, None, t, 1, 200, '[{"id": 7, "geometry": {"type": "Point", "coordinates": [3, 4]}}]'),
        (4, "A", t, 1, 500, "upstream error"),
        (5, "A", t, 1, None, None),
        (6, "A", t, 1, 200, '[{"id": 8'),
        (7, "A", t, 1, 200, "[]"),
        (8, "C", t, 1, 200, '{"data": [{"id": 9}], "total": 1}'),
    ])
    out = H.harvest(bodies, RunContext(country="NRV"))
    got = {r["id"]: r for r in out.collect()}
    assert got[5]["area_name"] == "A" and got[5]["name"] == "z"
    assert got[5]["geometry"] is None  # null latitude and no geometry
    assert bytes(got[7]["geometry"]).hex() == "0101000000" + "0000000000000840" + "0000000000001040"
    assert None in got  # id-less elements collapse into one row
    assert len(got) == 3
    tri = {r["request_id"]: r["outcome"] for r in H.triage(bodies).collect()}
    assert tri == {1: "accepted", 2: "accepted", 3: "accepted", 4: "http_error", 5: "no_response",
                   6: "malformed", 7: "accepted", 8: "not_array"}


def test_publish_resume_publishes_once(spark, tmp_root, sf0001):
    bodies = spark.read.parquet(f"{sf0001}/tile_bodies.parquet")
    ctx = H.HARVEST_CONTEXT
    for stop in ("responses", "typed", "write"):
        try:
            H.publish_harvest(bodies, ctx, tmp_root, stop_after=stop)
        except H.HarvestStopped:
            pass
    run = H.publish_harvest(bodies, ctx, tmp_root)
    again = H.publish_harvest(bodies, ctx, tmp_root)
    assert len(run.table.entries()) == 1 and again.snapshot_id == run.snapshot_id
    expected = rows_of(H.harvest(bodies, ctx))
    assert rows_of(run.published) == expected
    assert run.summary.first()["total_records"] == len(expected)
    assert run.metadata.first()["total_records"] == len(expected)
    assert run.rejects.filter(F.col("reason").isNull()).count() == 0


def test_listing_points_brute_force(spark, sf0001):
    import json
    import struct

    want = set()
    for b in spark.read.parquet(f"{sf0001}/tile_bodies.parquet").collect():
        if b["status"] != 200 or b["body"] is None:
            continue
        try:
            arr = json.loads(b["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for e in arr:
            if not isinstance(e, dict):
                continue
            raw = e.get("id")
            try:
                i = int(str(raw)) if raw is not None and not isinstance(raw, bool) else None
            except ValueError:
                i = None
            lat, lon = e.get("lat"), e.get("long")
            numeric = all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in (lat, lon))
            if i is not None and numeric:
                want.add((i, float(lat), float(lon), struct.pack("<BIdd", 1, 1, float(lon), float(lat)).hex()))
    got = {(r["id"], r["latitude"], r["longitude"], bytes(r["wkb"]).hex())
           for r in H.listing_points(spark, sf0001).collect()}
    assert got == want
