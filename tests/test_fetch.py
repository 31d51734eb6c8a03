"""HTTP fetching through an in-process transport (no server, no network)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from quarry.context import RunContext
from quarry.plans.countries import refresh_from_api
from quarry.plans.fetch import boxes_from_queries, fetch_tiles, harvest_region
from quarry.sources.http import box_params, http_fetch


class Scripted:
    """Made up for the test: answers by the tile's top-left latitude."""

    def __call__(self, url, headers, params, timeout):
        assert headers["Accept"] == "application/json" and headers["X-Client"] == "test"
        lat = params["topLeft[lat]"]
        if lat == "1":
            raise TimeoutError("no answer")
        if lat == "2":
            return 503, "busy"
        if lat == "3":
            return 404, "missing"
        return 200, '[{"id": 1}]'


def _tiles(spark):
    return spark.createDataFrame([(float(i), 30.0001, i - 0.03, 30.0301) for i in range(5)],
                                 "tl_lat double, tl_long double, br_lat double, br_long double")


def test_fetch_records_every_outcome(spark, tmp_root):
    out = fetch_tiles(_tiles(spark), "https://api.invalid/x", f"{tmp_root}/stage", {"X-Client": "test"},
                      Scripted(), retries=3, backoff=0.0)
    got = {r["tl_lat"]: (r["status"], r["attempts"], r["error"] is not None) for r in out.collect()}
    assert got == {0.0: (200, 1, False), 1.0: (None, 3, True), 2.0: (503, 3, False), 3.0: (404, 1, False),
                   4.0: (200, 1, False)}
    # The returned frame reads the staged files: no Python step is left in its plan.
    assert "MapInPandas" not in out._jdf.queryExecution().executedPlan().toString()
    again = fetch_tiles(_tiles(spark), "https://api.invalid/x", f"{tmp_root}/stage", {"X-Client": "test"},
                        lambda *a: (_ for _ in ()).throw(AssertionError("re-requested")), backoff=0.0)
    assert again.count() == 5


def test_box_params_are_plain_decimals(spark):
    df = spark.createDataFrame([(0.0001, 25.0, -3.5, 31.123456789)], "a double, b double, c double, d double")
    m = df.select(box_params(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).first()["m"]
    assert m == {"topLeft[lat]": "0.0001", "topLeft[long]": "25", "bottomRight[lat]": "-3.5",
                 "bottomRight[long]": "31.123456789"}


def test_http_fetch_caps_concurrency(spark):
    df = spark.range(20).select(F.create_map(F.lit("k"), F.col("id").cast("string")).alias("p"))
    out = http_fetch(df, "https://api.invalid/y", F.col("p"), transport=lambda u, h, p, t: (200, p["k"]),
                     partitions=3, backoff=0.0)
    assert out.rdd.getNumPartitions() == 3
    assert sorted(int(r["body"]) for r in out.collect()) == list(range(20))


def test_boxes_from_recorded_queries(spark):
    rows = [(1, dt.datetime(2024, 1, 1), "topLeft[lat]=30.4&topLeft[long]=28.05&bottomRight[lat]=22.9&bottomRight[long]=35.6",
             200, "[]")]
    df = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, query string, status int, body string")
    assert boxes_from_queries(df).first() == (30.4, 28.05, 22.9, 35.6)


class StandInApi:
    """Made up for the test: a square area, one without width, and one listing per tile, at the tile's centre."""

    def __call__(self, url, headers, params, timeout):
        if url.endswith("/areas"):
            return 200, ('[{"id": "7", "name": "Square", "geometry": {"type": "Polygon", "coordinates": '
                         '[[[30.0, 29.0], [30.06, 29.0], [30.06, 29.06], [30.0, 29.06], [30.0, 29.0]]]}}, '
                         '{"id": "8", "name": "Line", "geometry": {"type": "LineString", "coordinates": [[30.0, 29.0], [30.0, 29.06]]}}]')
        top, left = float(params["topLeft[lat]"]), float(params["topLeft[long]"])
        bottom, right = float(params["bottomRight[lat]"]), float(params["bottomRight[long]"])
        lid = int(round(left * 1000)) * 100000 + int(round(top * 1000))
        return 200, (f'[{{"id": {lid}, "name": "L{lid}", "lat": {(top + bottom) / 2}, "long": {(left + right) / 2}, '
                     f'"developer": {{"name": "Dev"}}}}]')


def test_harvest_region_end_to_end(spark, tmp_root):
    from quarry.plans.fetch import harvest_region
    from quarry.plans.harvest import HARVEST_CONTEXT

    run = harvest_region(spark, (29.5, 29.5, 28.5, 30.5), "https://api.invalid/areas", "https://api.invalid/compounds",
                         HARVEST_CONTEXT, tmp_root, transport=StandInApi())
    rows = run.published.collect()
    assert len(rows) == 4  # a 0.06-degree square is covered by 2 x 2 tiles
    assert {r["area_name"] for r in rows} == {"Square"} and all(r["geometry"] is not None for r in rows)
    assert run.summary.first()["total_records"] == 4
    again = harvest_region(spark, (29.5, 29.5, 28.5, 30.5), "https://api.invalid/areas",
                           "https://api.invalid/compounds", HARVEST_CONTEXT, tmp_root,
                           transport=lambda *a: (_ for _ in ()).throw(AssertionError("re-requested")))
    assert again.snapshot_id == run.snapshot_id


class MonthlySource:
    """Made up for the test: one area, and one listing whose id tells the month."""

    def __init__(self, month: int):
        self.month = month

    def __call__(self, url, headers, params, timeout):
        if url.endswith("areas"):
            ring = [[30.0, 25.0], [30.02, 25.0], [30.02, 25.02], [30.0, 25.02], [30.0, 25.0]]
            return 200, json.dumps([{"id": "a", "name": "North", "geometry": {"type": "Polygon", "coordinates": [ring]}}])
        return 200, f'[{{"id": {self.month}, "id": {self.month}, "lat": 25.01, "long": 30.01}}]'


def refuse(url, headers, params, timeout):
    raise AssertionError("requested again")


def test_each_month_publishes_its_own_responses(spark, tmp_root):
    region = (26.0, 29.0, 24.0, 31.0)
    for month in (9, 10):
        ctx = RunContext(dt.datetime(2025, month, 1, 2, tzinfo=dt.timezone.utc), "XX")
        for transport in (MonthlySource(month), refuse):  # a finished run asks nothing and succeeds
            run = harvest_region(spark, region, "https://api.invalid/areas", "https://api.invalid/tiles", ctx, tmp_root, transport=transport)
            assert [r["id"] for r in run.published.collect()] == [month]
            assert run.metadata.first()["total_records"] == 1
    assert run.table.snapshots().count() == 2


def test_each_countries_refresh_asks_anew(spark, tmp_root):
    for month, population in ((9, 5), (10, 6)):
        ctx = RunContext(dt.datetime(2025, month, 1, 2, tzinfo=dt.timezone.utc))
        body = json.dumps([{"cca3": "AAA", "population": population}])
        for transport in (lambda u, h, p, t, body=body: (200, body), refuse):
            run = refresh_from_api(spark, "https://api.invalid/all", ctx, tmp_root, transport)
            assert [r["population"] for r in run.published.collect()] == [population]


class Neighbours:
    """Made up for the test: an answer tells how many requests its client has sent, and how far the last one was."""

    def __init__(self):
        self.sent, self.last = 0, None

    def __call__(self, url, headers, params, timeout):
        here = float(params["topLeft[lat]"])
        far, self.sent, self.last = abs(here - (here if self.last is None else self.last)), self.sent + 1, here
        return 200, json.dumps([self.sent, far])


def test_each_client_asks_for_neighbouring_tiles_in_turn(spark, tmp_root):
    tiles = spark.range(400).selectExpr("id * 37 % 400 as i").selectExpr("double(i) as tl_lat", "0d as tl_long", "i - 1d as br_lat", "1d as br_long")
    answers = [json.loads(r.body) for r in fetch_tiles(tiles, "https://api.invalid/x", tmp_root, transport=Neighbours(), concurrency=4).collect()]
    assert len(answers) == 400 and max(far for _, far in answers) == 1
    assert max(sent for sent, _ in answers) < 200  # still dealt over the clients
