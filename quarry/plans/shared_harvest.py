"""Harvests from a source that cuts off long answers: each spot is asked once for all areas around it.

The areas' boxes are laid over one grid, and each cell that they touch is one request, however many
areas share it. An answer as long as the source's limit may lack listings, so its box is asked again
in quarters, round by round, until no answer is full. Each listing then goes to every area whose box
holds its point.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import RunContext
from quarry.functions import json as J
from quarry.operators.history import VersionedTable
from quarry.operators.tiles import STEP
from quarry.plans.areas import area_elements, boxes_of
from quarry.plans.fetch import fetch_areas, fetch_tiles, region_requests, request_key
from quarry.plans.harvest import PARTITION_KEYS, dedup_listings, finish, typed_elements
from quarry.sources import files
from quarry.sources.http import Transport

#: Degrees below which a box is not split: what lies so close together can't be told apart by asking.
SMALLEST = 5e-7
CORNERS = ("tl_lat", "tl_long", "br_lat", "br_long")


class UnreadSpots(RuntimeError):
    """Raised when requests failed for good, so that an incomplete harvest is never published."""


@dataclass
class SharedHarvest:
    """What a completed run produced."""

    table: VersionedTable
    published: DataFrame
    listings_by_area: DataFrame  # area_name, id: every area of each listing
    responses: DataFrame
    unread: DataFrame  # boxes too small to split whose answers were still full
    metadata: DataFrame


def box_cells(boxes: DataFrame, step: float = STEP) -> DataFrame:
    """``boxes`` once for each grid cell (``column, row``) that they touch, with their part of it.

    Parts of one box meet at their edges without a gap. Boxes with NULL corners or without width or height have none.
    """
    cells = boxes.filter("min_lon < max_lon and min_lat < max_lat")
    for low, high, cell in (("min_lon", "max_lon", "column"), ("min_lat", "max_lat", "row")):
        first, last = F.floor(F.col(low) / step), F.floor(F.col(high) / step)
        cells = cells.withColumn(cell, F.explode(F.sequence(first, last)))
        own = F.col(cell)
        cells = cells.withColumn(f"{cell}_low", F.when(own == first, F.col(low)).otherwise(own * step))
        cells = cells.withColumn(f"{cell}_high", F.when(own == last, F.col(high)).otherwise((own + 1) * step))
    return cells


def shared_requests(boxes: DataFrame, step: float = STEP) -> DataFrame:
    """One request box for each grid cell that any of ``boxes`` touches, no larger than their parts of it need."""
    found = box_cells(boxes, step).groupBy("column", "row").agg(
        F.max("row_high").alias("tl_lat"), F.min("column_low").alias("tl_long"), F.min("row_low").alias("br_lat"), F.max("column_high").alias("br_long"))
    return found.select(*CORNERS)


def quarters(boxes: DataFrame, smallest: float = SMALLEST) -> DataFrame:
    """The halves of each side that is longer than ``smallest``, combined: up to four boxes that meet at their edges."""

    def halves(low: str, high: str):
        a, b = F.col(low), F.col(high)
        middle = a + (b - a) / 2
        part = lambda x, y: F.struct(x.alias("low"), y.alias("high"))
        return F.explode(F.when(b - a > smallest, F.array(part(a, middle), part(middle, b))).otherwise(F.array(part(a, b))))

    cut = boxes.withColumn("x", halves("tl_long", "br_long")).withColumn("y", halves("br_lat", "tl_lat"))
    return cut.select(F.col("y.high").alias("tl_lat"), F.col("x.low").alias("tl_long"), F.col("y.low").alias("br_lat"), F.col("x.high").alias("br_long"))


def read_answers(got: DataFrame) -> DataFrame:
    """Responses with their ``outcome`` and their ``listings``, typed."""
    parsed = got.withColumn("v", F.when(F.col("status") == 200, J.parse_body("body")))
    return parsed.withColumns({"outcome": J.outcome(F.col("status"), F.col("v"), F.col("body")), "listings": typed_elements(F.col("v"))}).drop("v")


def fetch_limited(requests: DataFrame, url: str, stage_path: str, limit: int, smallest: float = SMALLEST, **fetching) -> DataFrame:
    """The responses to ``requests`` and to all smaller ones that full answers call for, with ``full``, ``outcome`` and ``listings``.

    An answer of ``limit`` listings or more counts as full. Each round is staged below ``stage_path``, so
    a resumed run repeats none that has completed, and no body is parsed twice. Every split halves a
    side, which bounds the rounds.
    """
    rounds = []
    while True:
        got = fetch_tiles(requests, url, f"{stage_path}/round={len(rounds)}", read=read_answers, **fetching)
        got = got.withColumn("full", F.coalesce(F.size("listings") >= limit, F.lit(False)))
        rounds.append(got)
        again = got.filter("full").filter((F.col("br_long") - F.col("tl_long") > smallest) | (F.col("tl_lat") - F.col("br_lat") > smallest))
        if again.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        requests = quarters(again.select(*CORNERS), smallest)


def in_areas(listings: DataFrame, boxes: DataFrame, step: float = STEP) -> DataFrame:
    """``listings`` once for each of the ``boxes`` that holds their point, edges included, with its ``area_name``."""
    cells = box_cells(boxes, step).select("column", "row", "area_name", "min_lon", "max_lon", "min_lat", "max_lat")
    placed = listings.drop("area_name").withColumns({"column": F.floor(F.col("longitude") / step), "row": F.floor(F.col("latitude") / step)})
    inside = "longitude between min_lon and max_lon and latitude between min_lat and max_lat"
    return placed.join(cells, ["column", "row"]).filter(inside).select("area_name", *[c for c in listings.columns if c != "area_name"])


def harvest_shared(spark: SparkSession, region: tuple[float, float, float, float], areas_url: str, tiles_url: str, ctx: RunContext, root: str,
                   limit: int, headers: Mapping[str, str] | None = None, transport: Transport | None = None, backoff: float = 0.5) -> SharedHarvest:
    """Harvest a region box ``(top_lat, top_long, bottom_lat, bottom_long)`` whose source returns at most ``limit`` listings at a time.

    All responses are staged below ``root``, failures included. Requests that still fail after their
    retries stop the run before it publishes. The published table has one row for each listing id, from
    the area whose name comes first; a run that has published before publishes nothing new.
    """
    key = f"{ctx.key}|{request_key(*region, areas_url, tiles_url, limit)}"
    stages = f"{root}/stages/{ctx.folder}-{request_key(key)}"
    areas = fetch_areas(region_requests(*region, spark), areas_url, f"{stages}/areas", headers, transport, backoff=backoff)
    boxes = files.stage(boxes_of(area_elements(areas.select("status", "body"))), f"{stages}/boxes")
    got = fetch_limited(shared_requests(boxes), tiles_url, f"{stages}/tiles", limit, headers=headers, transport=transport, backoff=backoff)
    failed = got.filter(F.col("outcome").isin(*J.UNUSABLE)).select(*CORNERS, "outcome").limit(20).collect()
    if failed or areas.filter("status is distinct from 200").count():
        raise UnreadSpots("requests that failed for good: " + (", ".join(str(tuple(r)) for r in failed) or "areas"))

    hits = got.select(F.xxhash64(*CORNERS).alias("request_id"), F.posexplode("listings").alias("pos", "l"))
    hits = hits.select("request_id", (F.col("pos") + 1).cast("int").alias("position"), "l.*")
    placed = files.stage(in_areas(hits, boxes), f"{stages}/placed")
    table = VersionedTable(spark, f"{root}/table", PARTITION_KEYS)
    entry = table.find_run(key) or table.refresh(finish(dedup_listings(placed), ctx), ctx.utc_time, run_key=key)
    published = table.read_after(entry)
    metadata = files.export_metadata(published, f"{root}/metadata/snapshot={entry.snapshot_id}", ctx.dataset_id, ctx.dataset_name, ctx.base_path, ctx.catalog_file, ctx.utc_time, ctx.note)
    small = (F.col("br_long") - F.col("tl_long") <= SMALLEST) & (F.col("tl_lat") - F.col("br_lat") <= SMALLEST)
    unread = files.stage(got.filter(F.col("full") & small).select(*CORNERS), f"{stages}/unread")
    return SharedHarvest(table, published, placed.filter("id is not null").select("area_name", "id").distinct(), got, unread, metadata)
