"""Harvests from a source with short answers: nothing is lost, nothing is asked twice."""

import datetime as dt
import json
import random

import pytest

from quarry.context import RunContext
from quarry.plans.shared_harvest import UnreadSpots, harvest_shared, shared_requests

RUN = RunContext(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "NRV", "compounds", "Compound Listings")
WORLD = (90.0, -180.0, -90.0, 180.0)
BOXES = {"A": (30.0, 25.0, 30.1, 25.1), "B": (30.05, 25.03, 30.12, 25.2), "C": (30.05, 25.03, 30.05, 25.2), "D": (-0.01, -0.02, 0.04, 0.01)}


class Source:
    """Made up for the test: listings at fixed points, of which an answer holds the first few."""

    def __init__(self, points, limit, broken=False):
        self.points, self.limit, self.broken = points, limit, broken

    def __call__(self, url, headers, params, timeout):
        if url.endswith("/areas"):
            ring = lambda w, s, e, n: [[[w, s], [e, s], [e, n], [w, n], [w, s]]]
            return 200, json.dumps([{"id": k, "name": k, "geometry": {"type": "Polygon", "coordinates": ring(*b)}} for k, b in BOXES.items()])
        if self.broken:
            return 500, "no"
        north, west, south, east = (float(params[k]) for k in ("topLeft[lat]", "topLeft[long]", "bottomRight[lat]", "bottomRight[long]"))
        found = [{"id": i, "long": x, "lat": y} for i, x, y in self.points if west <= x <= east and south <= y <= north]
        return 200, json.dumps(found[: self.limit])


def harvest(spark, root, source):
    return harvest_shared(spark, WORLD, "https://x.invalid/areas", "https://x.invalid/all", RUN, root, source.limit, transport=source, backoff=0.0)


@pytest.fixture(scope="module")
def points():
    rnd = random.Random(6)
    spread = [(rnd.uniform(29.98, 30.14), rnd.uniform(24.98, 25.22)) for _ in range(150)] + [(rnd.gauss(30.07, 1e-4), rnd.gauss(25.06, 1e-4)) for _ in range(60)]
    edges = [(30.0, 25.0), (30.1, 25.1), (30.05, 25.03), (30.06, 25.05), (0.03, 0.0), (0.0, 0.0), (-0.01, 0.01), (0.1 + 0.2 - 0.27, 0.0)]
    return [(i, x, y) for i, (x, y) in enumerate(spread + edges)]


@pytest.mark.parametrize("limit", [3, 1_000])
def test_no_listing_is_lost(spark, tmp_root, points, limit):
    run = harvest(spark, tmp_root, Source(points, limit))
    want = {(k, i) for i, x, y in points for k, (w, s, e, n) in BOXES.items() if k != "C" and w <= x <= e and s <= y <= n}
    assert {tuple(r) for r in run.listings_by_area.collect()} == want
    assert {(r.area_name, r.id) for r in run.published.collect()} == {(min(k for k, j in want if j == i), i) for _, i in want}
    assert run.unread.count() == 0
    # a finished run asks nothing again and publishes nothing new
    again = harvest(spark, tmp_root, Source([], limit, broken=True))
    assert len(again.table.entries()) == 1 and again.published.count() == run.published.count()


def test_requests_of_overlapping_areas_share_no_spot(spark):
    boxes = spark.createDataFrame([(k, *b) for k, b in BOXES.items()], "area_name string, min_lon double, min_lat double, max_lon double, max_lat double")
    asked = [tuple(r) for r in shared_requests(boxes).collect()]
    for i, (n, w, s, e) in enumerate(asked):
        for north, west, south, east in asked[:i]:
            assert min(e, east) - max(w, west) < 1e-12 or min(n, north) - max(s, south) < 1e-12


def test_crowded_spots_are_reported_and_failures_stop_the_run(spark, tmp_root):
    same = [(i, 30.07, 25.06) for i in range(9)] + [(20, 30.01, 25.01)]
    run = harvest(spark, tmp_root, Source(same, 4))
    spot = run.unread.collect()
    assert spot and all(r.tl_long <= 30.07 <= r.br_long and r.br_lat <= 25.06 <= r.tl_lat for r in spot)
    assert 20 in {r.id for r in run.published.collect()}
    with pytest.raises(UnreadSpots):
        harvest(spark, f"{tmp_root}/broken", Source(same, 4, broken=True))


def test_answers_are_staged_as_read(spark, tmp_root, points):
    run = harvest(spark, tmp_root, Source(points, 3))
    plan = run.responses.select("outcome", "full", "listings")._jdf.queryExecution().executedPlan().toString()
    assert "parse_json" not in plan.lower() and "body" not in plan
    assert {len(r.listings) for r in run.responses.filter("full").collect()} == {3}
