"""Fetching the raw responses: the areas request for a region box and one request per tile.

Both jobs send their requests from executor tasks (``http_fetch``) and stage the responses, so
every later step, and every rerun of a stopped job, reads the stored responses instead of
requesting them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.files import stage
from quarry.sources.http import Transport, box_params, http_fetch

DEFAULT_HEADERS = {"Accept": "application/json"}


def fetch_tiles(tiles: DataFrame, url: str, stage_path: str, headers: Mapping[str, str] | None = None,
                transport: Transport | None = None, retries: int = 3, backoff: float = 0.5,
                concurrency: int | None = None, read: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One GET per tile with the tile's corners as parameters; every response (failures included)
    is staged under ``stage_path`` with the tile it answers, and with what ``read`` adds to it."""
    params = box_params(F.col("tl_lat"), F.col("tl_long"), F.col("br_lat"), F.col("br_long"))
    fetched = http_fetch(tiles, url, params, {**DEFAULT_HEADERS, **(headers or {})}, transport, retries, backoff,
                         partitions=concurrency, near=["tl_lat", "tl_long"])
    return stage(read(fetched) if read else fetched, stage_path)


def region_requests(top_lat: float, top_long: float, bottom_lat: float, bottom_long: float, spark) -> DataFrame:
    """A one-row request for the areas endpoint covering a region box."""
    return spark.createDataFrame([(top_lat, top_long, bottom_lat, bottom_long)],
                                 "top_lat double, top_long double, bottom_lat double, bottom_long double")


def fetch_areas(requests: DataFrame, url: str, stage_path: str, headers: Mapping[str, str] | None = None,
                transport: Transport | None = None, retries: int = 3, backoff: float = 0.5) -> DataFrame:
    """Request the areas endpoint once per region box row and stage status and body per request."""
    params = box_params(F.col("top_lat"), F.col("top_long"), F.col("bottom_lat"), F.col("bottom_long"))
    fetched = http_fetch(requests, url, params, {**DEFAULT_HEADERS, **(headers or {})}, transport, retries, backoff)
    return stage(fetched, stage_path)


def boxes_from_queries(area_bodies: DataFrame) -> DataFrame:
    """The region boxes of recorded area requests, read back from their query strings."""
    q = F.str_to_map(F.col("query"), F.lit("&"), F.lit("="))
    return area_bodies.select(
        q["topLeft[lat]"].cast("double").alias("top_lat"), q["topLeft[long]"].cast("double").alias("top_long"),
        q["bottomRight[lat]"].cast("double").alias("bottom_lat"), q["bottomRight[long]"].cast("double").alias("bottom_long"),
    ).distinct()


def as_staged_tiles(fetched: DataFrame) -> DataFrame:
    """Tile fetch results in the layout of staged tile responses (one row per request)."""
    return fetched.select(
        F.xxhash64("area_id", "area_name", "col_idx", "row_idx").alias("request_id"),
        "area_name", "requested_at", F.col("attempts").alias("attempt"), "status", "body",
    )


def request_key(*parts) -> str:
    """A short name for a request by its parameters."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:12]


def harvest_region(spark, region: tuple[float, float, float, float], areas_url: str, tiles_url: str,
                   ctx, root: str, headers: Mapping[str, str] | None = None, transport: Transport | None = None,
                   require_complete: bool = True, concurrency: int | None = None, backoff: float = 0.5):
    """The whole listing harvest for one region box ``(top_lat, top_long, bottom_lat, bottom_long)``:
    request the areas, compute their boxes and 0.03-degree tiles, request every tile, then harvest
    and publish (refusing to publish while any area's tiles are not all answered).

    Every request result is staged under ``root`` before it is used, so a rerun after a stop sends
    no request again for a stage that completed. Responses belong to one run and one request: the next
    month, another region and another address ask anew.
    """
    from quarry.operators.tiles import tile_grid
    from quarry.plans.areas import area_elements, boxes_of, completeness
    from quarry.plans.harvest import publish_harvest

    request = request_key(*region, areas_url, tiles_url)
    stages = f"{root}/stages/{ctx.folder}-{request}"
    areas_resp = fetch_areas(region_requests(*region, spark), areas_url, f"{stages}/areas", headers, transport)
    boxes = stage(boxes_of(area_elements(areas_resp.select("status", "body"))), f"{stages}/boxes")
    tiles = tile_grid(boxes.dropna(subset=["min_lon", "min_lat", "max_lon", "max_lat"]))
    staged = as_staged_tiles(fetch_tiles(tiles, tiles_url, f"{stages}/tiles", headers, transport,
                                         backoff=backoff, concurrency=concurrency))
    # an area whose box has no width or height needs no tiles, so none of its can be missing
    asked = boxes.filter((F.col("min_lon") < F.col("max_lon")) & (F.col("min_lat") < F.col("max_lat")))
    gate = completeness(asked, staged) if require_complete else None
    return publish_harvest(staged, ctx, root, completeness=gate, run_key=f"{ctx.key}|{request}")
