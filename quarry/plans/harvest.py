"""Listing harvest: staged tile responses → one typed, deduplicated row per listing → published table.

Stages (each a lazy DataFrame; only the publish step and the staged copies are materialised):

1. ``responses``     parse each body once into a VARIANT and classify it (``triage``)
2. ``listing_hits``  one row per element of an accepted body, with its parent's area and request
3. ``typed``         members read into typed columns (JSON null or missing → NULL)
4. ``dedup``         one row per listing id: the element from the smallest area name (NULL last)
5. ``harvest``       run stamp + WKB geometry (own geometry, else the point)
6. ``publish``       full refresh of a versioned table, export metadata, read-back summary

The dedup is a grouped ``min`` of a struct, partially aggregated before the shuffle, so a hot
listing id or the group of id-less elements never gathers in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import DEFAULT_RUN_TIME, RunContext, folder_name
from quarry.functions import json as J
from quarry.functions.geo import wkb_geometry_or_point
from quarry.operators.dedup import first_per_key
from quarry.operators.history import VersionedTable
from quarry.operators.parallel import spread
from quarry.operators.shaping import run_stamp
from quarry.session import new_work_dir
from quarry.sources import files
from quarry.sources.tables import read_table

# Published column order of the compounds table.
COMPOUND_COLUMNS = [
    "extracted_at", "year", "month", "country", "id", "name", "name_ar", "latitude", "longitude",
    "geometry", "area_name", "developer_name", "min_price", "max_price", "currency", "status",
]
PARTITION_KEYS = ["country", "year", "month"]


def responses(tile_bodies: DataFrame) -> DataFrame:
    """Every staged response with its parsed body ``v`` and its ``outcome``."""
    v = J.parse_body(F.col("body"))
    return tile_bodies.withColumn("v", F.when(F.col("status") == 200, v)).withColumn(
        "outcome", J.outcome(F.col("status"), F.col("v"), F.col("body"))
    )


def triage(tile_bodies: DataFrame) -> DataFrame:
    """One row per response: accepted, not_array, malformed, http_error or no_response, and the array length."""
    r = responses(tile_bodies)
    n = F.when(F.col("outcome") == J.ACCEPTED, F.size(J.as_array(F.col("v"))).cast("int"))
    return r.select("request_id", "area_name", "attempt", "outcome", n.alias("n_elements"))


def rejects(tile_bodies: DataFrame) -> DataFrame:
    """Responses the harvest does not use (not status 200, or a body that is not valid JSON), with the reason."""
    r = responses(tile_bodies)
    return r.filter(F.col("outcome").isin(*J.UNUSABLE)).select(
        "request_id", "area_name", "requested_at", "attempt", "status", F.col("outcome").alias("reason")
    )


def listing_hits(tile_bodies: DataFrame, object_members: bool = False) -> DataFrame:
    """One row per element of an accepted body: ``request_id, area_name, requested_at, position (1-based), element``.

    With ``object_members`` the member values of an object body count as elements too
    (the harvest's rule); otherwise only array bodies contribute.
    """
    # No filter on the parsed body: exploding a NULL array yields no rows, and a filter would be
    # pushed below any repartition, parsing every body twice.
    r = responses(tile_bodies)
    elems = J.elements(F.col("v"), object_members)
    return r.select("request_id", "area_name", "requested_at", F.posexplode(elems).alias("pos", "element")).select(
        "request_id", "area_name", "requested_at", (F.col("pos") + 1).cast("int").alias("position"), "element"
    )


def listing_fields(e: Column) -> dict[str, Column]:
    """Typed members of a listing element; JSON null or a missing member gives NULL."""
    geometry = F.when(~J.is_missing(e, "$.geometry"), F.to_json(J.member(e, "$.geometry")))
    return {
        "id": J.integer_id(e),
        "name": J.text(e, "$.name"),
        "name_ar": J.text(e, "$.nameAr"),
        "latitude": J.number(e, "$.lat"),
        "longitude": J.number(e, "$.long"),
        "geometry_json": geometry,
        "developer_name": J.text(e, "$.developer.name"),
        "min_price": J.number(e, "$.min_price.value"),
        "max_price": J.number(e, "$.max_price.value"),
        "currency": J.text(e, "$.currency.code"),
        "status": J.text(e, "$.status"),
    }


def typed_elements(v: Column) -> Column:
    """Every element of a body as a typed struct (array order kept), computed inside the JVM with a
    higher-order ``transform``; the raw body is not needed afterwards."""
    return F.transform(J.elements(v, True), lambda e: F.struct(*[c.alias(n) for n, c in listing_fields(e).items()]))


def typed_hits(hits: DataFrame) -> DataFrame:
    """Typed listing columns for every returned element, with its request, area and position."""
    fields = listing_fields(F.col("element"))
    return hits.select("request_id", "area_name", "position", *[c.alias(n) for n, c in fields.items()])


def dedup_listings(typed: DataFrame) -> DataFrame:
    """One row per listing id, from the smallest area name (binary order, NULL last); ties go to
    the earliest request and position. All id-less elements collapse into one NULL-id row."""
    return first_per_key(typed, ["id"], ["area_name", "request_id", "position"])


def finish(unique: DataFrame, ctx: RunContext) -> DataFrame:
    """Stamp the run and encode geometry; returns the published column order."""
    stamp = run_stamp(ctx)
    geometry = wkb_geometry_or_point(F.col("geometry_json"), F.col("longitude"), F.col("latitude"))
    cols = {**stamp, "geometry": geometry}
    return unique.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in COMPOUND_COLUMNS])


def harvest(tile_bodies: DataFrame, ctx: RunContext) -> DataFrame:
    """The compounds table of one run, lazily: one typed row per listing id."""
    return finish(dedup_listings(typed_hits(listing_hits(tile_bodies, object_members=True))), ctx)


def count_by_area_developer(compounds: DataFrame) -> DataFrame:
    """Listings per (area, developer), NULL its own group, largest first (the flagship consumer question)."""
    return (
        compounds.filter(F.col("id").isNotNull())
        .groupBy("area_name", "developer_name")
        .agg(F.count(F.lit(1)).alias("listings"))
        .orderBy(F.desc("listings"), F.asc_nulls_last("area_name"), F.asc_nulls_last("developer_name"))
    )


LISTINGS_PER_AREA_DEVELOPER_SQL = """
WITH ok AS (
  SELECT request_id, area_name, CAST(body AS JSON) AS j
  FROM tile_bodies WHERE status = 200 AND json_valid(body)
), elems AS (
  SELECT ok.request_id, ok.area_name, e.key AS pos, e.value AS v
  FROM ok, json_each(ok.j) AS e
), typed AS (
  SELECT TRY_CAST(v->>'id' AS BIGINT) AS id, area_name, request_id, pos, v->'developer'->>'name' AS developer_name
  FROM elems
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY area_name ASC NULLS LAST, request_id, TRY_CAST(pos AS BIGINT)) AS rn
  FROM typed
)
SELECT area_name, developer_name, count(*) AS listings
FROM ranked WHERE rn = 1 AND id IS NOT NULL
GROUP BY area_name, developer_name
ORDER BY listings DESC, area_name, developer_name
"""


@dataclass
class HarvestRun:
    """What a completed harvest run produced."""

    table: VersionedTable
    snapshot_id: int
    published: DataFrame
    rejects: DataFrame
    metadata: DataFrame
    summary: DataFrame


class HarvestStopped(RuntimeError):
    """Raised by ``publish_harvest(stop_after=...)`` to stop a run at a stage boundary (drills, tests)."""


STAGES = ("responses", "typed", "write")


def publish_harvest(
    tile_bodies: DataFrame,
    ctx: RunContext,
    root: str,
    stop_after: str | None = None,
    completeness: DataFrame | None = None,
    run_key: str | None = None,
) -> HarvestRun:
    """Run the harvest end to end over staged responses and publish it; rerunning resumes.

    * ``tile_bodies`` are the responses as staged by the fetch step; they are never requested
      again. The harvest stages its own small results under ``root/stages/<run>/``: the outcome
      of every response (``responses``) and the typed, deduplicated rows (``typed``). A rerun
      reuses any stage that completed.
    * Responses the harvest cannot use are written with their reason to ``root/rejects/``.
    * The table is published as one full-refresh snapshot tagged with the run key; a rerun of a run
      that already logged its snapshot publishes nothing new. Data written by a stopped attempt
      are never logged, so readers never see them.
    * The export metadata row is written beside the table, and the summary counts the published
      table read back from storage.
    * With a ``completeness`` report (``quarry.plans.areas.completeness``), publishing is refused
      while any area is incomplete, so an outage never replaces the table with a partial one.
    * ``run_key`` tells runs with the same context apart, such as those of two regions.
    """
    spark = tile_bodies.sparkSession
    run_key = run_key or ctx.key
    run = folder_name(run_key)
    stage_root = f"{root}/stages/{run}"
    # One parse per body: its outcome and its elements, already typed, are staged together.
    parsed = responses(tile_bodies).select("request_id", "area_name", "requested_at", "attempt", "status", "outcome",
                                           typed_elements(F.col("v")).alias("listings"))
    staged = files.stage(parsed, f"{stage_root}/responses")
    if stop_after == "responses":
        raise HarvestStopped("stopped after staging parsed responses")
    hits = staged.select("request_id", "area_name", F.posexplode("listings").alias("pos", "l")).select(
        "request_id", "area_name", (F.col("pos") + 1).cast("int").alias("position"), "l.*")
    typed = files.stage(dedup_listings(hits), f"{stage_root}/typed")
    if stop_after == "typed":
        raise HarvestStopped("stopped after typing rows")
    reject_rows = staged.filter(F.col("outcome").isin(*J.UNUSABLE)).select(
        "request_id", "area_name", "requested_at", "attempt", "status", F.col("outcome").alias("reason")
    )
    rejects_out = files.stage(reject_rows, f"{root}/rejects/{run}")

    table = VersionedTable(spark, f"{root}/table", PARTITION_KEYS)
    entry = table.find_run(run_key)
    if entry is None:
        if completeness is not None:
            from quarry.plans.areas import require_complete

            require_complete(completeness)
        rows = finish(typed, ctx)
        if stop_after == "write":
            # Write the data as a real attempt would, then stop before the log entry.
            table._write_rows(rows, F.lit(-1).cast("bigint"), "stopped-" + run)
            raise HarvestStopped("stopped while writing")
        entry = table.refresh(rows, ctx.utc_time, run_key=run_key)
    published = table.read_after(entry)
    metadata = files.export_metadata(published, f"{root}/metadata/snapshot={entry.snapshot_id}", ctx.dataset_id,
                                     ctx.dataset_name, ctx.base_path, ctx.catalog_file, ctx.utc_time, ctx.note)
    summary = run_summary(table, ctx)
    return HarvestRun(table, entry.snapshot_id, published, rejects_out, metadata, summary)


def run_summary(table: VersionedTable, ctx: RunContext) -> DataFrame:
    """One-row completion report counted from the published table read back from storage."""
    return table.read().agg(F.count(F.lit(1)).alias("total_records")).select(
        F.lit("Export Complete").alias("status"),
        F.lit(ctx.dataset_id).alias("dataset_id"),
        F.lit(ctx.dataset_name).alias("dataset_name"),
        F.lit(ctx.base_path).alias("s3_location"),
        F.col("total_records").cast("bigint"),
        F.lit(ctx.utc_time).cast("timestamp").alias("extracted_at"),
    )


# ----------------------------------------------------------------------------- table-level jobs
# Each takes the session and the folder holding the input tables.

HARVEST_CONTEXT = RunContext(
    run_time=DEFAULT_RUN_TIME,
    country="NRV",
    dataset_id="compounds",
    dataset_name="Compound Listings",
    base_path="s3://datasets/compounds/",
    catalog_file="catalog.parquet",
    note="Snapshot log stored beside the data",
)


def _tiles(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "tile_bodies"))


def compounds_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Publish the harvest of the staged tile responses and return the published table read back."""
    run = publish_harvest(_tiles(spark, root), HARVEST_CONTEXT, new_work_dir(spark, "compounds-harvest"))
    return run.published


def listings_per_area_developer(spark: SparkSession, root: str) -> DataFrame:
    """Listings per area and developer over the harvested compounds (NULL-id row left out)."""
    return count_by_area_developer(harvest(_tiles(spark, root), HARVEST_CONTEXT))


def tile_listing_hits(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of accepted array bodies, before deduplication."""
    hits = listing_hits(_tiles(spark, root))
    return hits.select("request_id", "area_name", "position", J.integer_id(F.col("element")).alias("listing_id"))


def response_triage(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every staged tile response."""
    return triage(_tiles(spark, root))


def dense_tiles(spark: SparkSession, root: str, min_listings: int = 8) -> DataFrame:
    """Accepted array responses with at least ``min_listings`` elements (tiles near the API's result limit)."""
    r = responses(_tiles(spark, root)).filter(F.col("outcome") == J.ACCEPTED)
    n = F.size(J.as_array(F.col("v"))).cast("int")
    return r.select("request_id", "area_name", "requested_at", n.alias("n_listings")).filter(
        F.col("n_listings") >= min_listings
    )


def multi_area_listings(hits: DataFrame) -> DataFrame:
    """Listing ids returned for two or more distinct (non-NULL) area names."""
    with_id = hits.select(J.integer_id(F.col("element")).alias("id"), "area_name").filter(F.col("id").isNotNull())
    return (
        with_id.groupBy("id")
        .agg(
            F.countDistinct("area_name").alias("n_areas"),
            F.count(F.lit(1)).alias("n_hits"),
            F.min("area_name").alias("first_area"),
        )
        .filter(F.col("n_areas") >= 2)
    )


def listing_multi_area(spark: SparkSession, root: str) -> DataFrame:
    """Listings that deduplication must resolve because several areas returned them."""
    return multi_area_listings(listing_hits(_tiles(spark, root)))


def listing_points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (id, lat, long) of returned listings with both coordinates as JSON numbers, with a WKB point."""
    from quarry.functions.geo import wkb_point

    e = F.col("element")
    hits = listing_hits(_tiles(spark, root)).select(
        J.integer_id(e).alias("id"),
        F.when(J.kind(e, "$.lat").isin(*J.NUMERIC_KINDS), J.number(e, "$.lat")).alias("latitude"),
        F.when(J.kind(e, "$.long").isin(*J.NUMERIC_KINDS), J.number(e, "$.long")).alias("longitude"),
    )
    pts = hits.dropna(subset=["id", "latitude", "longitude"]).distinct()
    return pts.withColumn("wkb", wkb_point(F.col("longitude"), F.col("latitude")))


# Declared listing members and the type each must convert to (the compounds table's inputs).
LISTING_SCHEMA = [
    ("id", "bigint"),
    ("name", "string"),
    ("nameAr", "string"),
    ("lat", "double"),
    ("long", "double"),
    ("geometry", "object"),
    ("developer.name", "string"),
    ("min_price.value", "double"),
    ("max_price.value", "double"),
    ("currency.code", "string"),
    ("status", "string"),
]


def check_listing_schema(hits: DataFrame) -> DataFrame:
    """Per declared member: elements, how many lack it (absent or JSON null), how many hold a value
    that does not convert to its declared type. One aggregation pass, then an unpivot."""
    e = F.col("element")
    aggs = [F.count(F.lit(1)).alias("elements")]
    for i, (path, kind) in enumerate(LISTING_SCHEMA):
        jp = "$." + path
        missing = J.is_missing(e, jp)
        k = J.kind(e, jp)
        if kind == "bigint":
            bad = J.integer_id(e, jp).isNull()
        elif kind == "double":
            bad = J.number(e, jp).isNull()
        elif kind == "string":
            bad = k.isin("OBJECT", "ARRAY")
        else:
            bad = k != "OBJECT"
        aggs.append(F.count_if(missing).alias(f"m{i}"))
        aggs.append(F.count_if(~missing & bad).alias(f"u{i}"))
    wide = hits.agg(*aggs)
    stack = ", ".join(f"'{p}', m{i}, u{i}" for i, (p, _) in enumerate(LISTING_SCHEMA))
    return wide.selectExpr(
        "elements", f"stack({len(LISTING_SCHEMA)}, {stack}) as (field, missing, uncastable)"
    ).select("field", F.col("elements").cast("bigint"), F.col("missing").cast("bigint"),
             F.col("uncastable").cast("bigint"))


def listing_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Per declared listing member: elements, missing values and values that do not convert."""
    return check_listing_schema(listing_hits(_tiles(spark, root)))


def compounds_export_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Publish the harvest and return the one-row export metadata file read back."""
    return publish_harvest(_tiles(spark, root), HARVEST_CONTEXT, new_work_dir(spark, "compounds-metadata")).metadata


def compounds_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Publish the harvest and report the completion summary counted from the table read back."""
    return publish_harvest(_tiles(spark, root), HARVEST_CONTEXT, new_work_dir(spark, "compounds-summary")).summary


def compounds_geoparquet_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the harvested compounds as GeoParquet and return the files read back as plain Parquet."""
    from quarry.sources.geoparquet import write_geoparquet

    path = new_work_dir(spark, "compounds-geoparquet")
    write_geoparquet(harvest(_tiles(spark, root), HARVEST_CONTEXT), path)
    return spark.read.parquet(path).select(*COMPOUND_COLUMNS)


def harvest_restart(spark: SparkSession, root: str) -> DataFrame:
    """Stop the harvest after staging, after typing and while writing, restart it each time, and
    return what the completed run published (equal to one uninterrupted run)."""
    work = new_work_dir(spark, "harvest-restart")
    bodies = _tiles(spark, root)
    for stop in STAGES:
        try:
            publish_harvest(bodies, HARVEST_CONTEXT, work, stop_after=stop)
        except HarvestStopped:
            pass
    return publish_harvest(bodies, HARVEST_CONTEXT, work).published


def approx_distinct_listings_per_area(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog sketch estimate of distinct listing ids per area (~0.8% error, exact for small counts)."""
    from quarry.operators.aggregates import approx_distinct

    hits = listing_hits(_tiles(spark, root)).select("area_name", J.integer_id(F.col("element")).alias("id"))
    return hits.groupBy("area_name").agg(approx_distinct("id").cast("bigint").alias("approx_listings"))


def hot_areas(tile_bodies: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Areas holding at least ``min_share`` of all responses, in one pass over the responses:
    per-area counts are combined map-side, and the total is a scalar subquery over those counts
    (no join), so the only shuffle carries one partial count per area and task."""
    counts = tile_bodies.groupBy("area_name").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    shares = counts.select("area_name", (F.col("n") / total).alias("approx_share"))
    return shares.filter(F.col("approx_share") >= min_share)


def approx_hot_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas holding at least 5% of all tile responses, with their share."""
    return hot_areas(_tiles(spark, root))


DENSE_TILES_SQL = """
SELECT request_id, area_name, requested_at, CAST(json_array_length(body) AS INTEGER) AS n_listings
FROM tile_bodies
WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) >= 8
"""

TILE_LISTING_HITS_SQL = """
SELECT t.request_id, t.area_name, CAST(e.key AS INTEGER) + 1 AS position,
       TRY_CAST(e.value->>'id' AS BIGINT) AS listing_id
FROM tile_bodies t, json_each(CAST(t.body AS JSON)) e
WHERE t.status = 200 AND json_valid(t.body) AND json_type(t.body) = 'ARRAY'
"""

RESPONSE_TRIAGE_SQL = """
SELECT request_id, area_name, attempt,
  CASE WHEN status IS NULL THEN 'no_response'
       WHEN status <> 200 THEN 'http_error'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
       WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
       ELSE 'accepted' END AS outcome,
  CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
       THEN CAST(json_array_length(body) AS INTEGER) END AS n_elements
FROM tile_bodies
"""

LISTING_MULTI_AREA_SQL = """
WITH hits AS (
  SELECT TRY_CAST(e.value->>'id' AS BIGINT) AS id, t.area_name
  FROM tile_bodies t, json_each(CAST(t.body AS JSON)) e
  WHERE t.status = 200 AND json_valid(t.body) AND json_type(t.body) = 'ARRAY'
)
SELECT id, count(DISTINCT area_name) AS n_areas, count(*) AS n_hits, min(area_name) AS first_area
FROM hits WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT area_name) >= 2
"""


def harvest_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Per area and reason, how many staged tile responses the harvest cannot use, and their share
    of the area's responses: shows which areas lose data to API errors or broken bodies."""
    from pyspark.sql import Window

    t = triage(_tiles(spark, root))
    per = t.groupBy("area_name", "outcome").agg(F.count(F.lit(1)).alias("responses"))
    # At most five outcome rows per area after the aggregation, so the per-area window is tiny.
    area_total = F.sum("responses").over(Window.partitionBy("area_name"))
    out = per.withColumn("share", F.col("responses") / area_total).filter(F.col("outcome") != J.ACCEPTED)
    return out.select("area_name", F.col("outcome").alias("reason"), "responses", "share")


HARVEST_REJECTS_REPORT_SQL = f"""
WITH t AS ({RESPONSE_TRIAGE_SQL}),
tot AS (SELECT area_name, count(*) AS n FROM t GROUP BY area_name)
SELECT t.area_name, t.outcome AS reason, count(*) AS responses, count(*) / any_value(tot.n) AS share
FROM t JOIN tot ON t.area_name IS NOT DISTINCT FROM tot.area_name
WHERE t.outcome <> 'accepted' GROUP BY t.area_name, t.outcome
"""

COMPOUNDS_WITHOUT_GEOMETRY_SQL = """
WITH ok AS (
  SELECT request_id, area_name, CAST(body AS JSON) AS j FROM tile_bodies WHERE status = 200 AND json_valid(body)
), elems AS (
  SELECT ok.request_id, ok.area_name, TRY_CAST(e.key AS BIGINT) AS pos, e.value AS v FROM ok, json_each(ok.j) AS e
), ranked AS (
  SELECT *, TRY_CAST(v->>'id' AS BIGINT) AS id,
         row_number() OVER (PARTITION BY TRY_CAST(v->>'id' AS BIGINT) ORDER BY area_name ASC NULLS LAST, request_id, pos) AS rn
  FROM elems
)
SELECT TIMESTAMPTZ '2025-11-01 02:00:00+00' AS extracted_at, 2025 AS year, 11 AS month, 'NRV' AS country, id,
  v->>'name' AS name, v->>'nameAr' AS name_ar, TRY_CAST(v->>'lat' AS DOUBLE) AS latitude,
  TRY_CAST(v->>'long' AS DOUBLE) AS longitude, area_name, v->'developer'->>'name' AS developer_name,
  TRY_CAST(v->'min_price'->>'value' AS DOUBLE) AS min_price, TRY_CAST(v->'max_price'->>'value' AS DOUBLE) AS max_price,
  v->'currency'->>'code' AS currency, v->>'status' AS status
FROM ranked WHERE rn = 1
"""
