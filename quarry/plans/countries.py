"""Country records: nested pulls → typed countries table with defaults, published as full refreshes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import storage
from quarry.context import DEFAULT_RUN_TIME, RunContext
from quarry.operators.aggregates import top_k
from quarry.operators.dedup import first_per_key
from quarry.operators.history import VersionedTable
from quarry.operators.shaping import require_keys, run_stamp
from quarry.session import new_work_dir
from quarry.sources import files
from quarry.sources.tables import read_table

COUNTRY_COLUMNS = [
    "extracted_at", "year", "month", "country_code", "country_name", "official_name", "population",
    "area_km2", "region", "subregion", "capital", "latitude", "longitude",
]
UNKNOWN = "Unknown"

COUNTRIES_CONTEXT = RunContext(
    run_time=DEFAULT_RUN_TIME,
    dataset_id="countries",
    dataset_name="World Population Data",
    base_path="s3://datasets/countries/",
    catalog_file="catalog.parquet",
    note="Snapshot log stored beside the data",
)


def _first(arr: str) -> Column:
    return F.try_element_at(F.col(arr), F.lit(1))


def _second(arr: str) -> Column:
    return F.try_element_at(F.col(arr), F.lit(2))


# The members a country record carries, as requested from the countries endpoint.
RECORD_SCHEMA = (
    "cca3 string, name struct<common:string, official:string>, population bigint, area double, "
    "region string, subregion string, capital array<string>, latlng array<double>"
)


def records_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Country records from a JSON document holding an array of records (one row per record)."""
    return files.read_json(spark, path, RECORD_SCHEMA)


def records_from_responses(responses: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Country records from staged HTTP responses: each status-200 body is a JSON array of records.

    Bodies are parsed with the declared record schema inside the JVM; other responses give no rows.
    """
    record = T.StructType.fromDDL(RECORD_SCHEMA)
    arr = F.from_json(F.when(F.col(status) == 200, F.col(body)), T.ArrayType(record))
    return responses.select(F.explode(arr).alias("r")).select("r.*")


def shape_countries(records: DataFrame, ctx: RunContext | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nested records → the 13 typed columns. Rows without a code are dropped; NULL members take
    'Unknown', 0 or 0.0 (empty strings stay); capital and coordinates come from 1-based list items.
    Without a context, the records bring the columns ``extracted_at``, ``year`` and ``month`` themselves. ``keep`` names further columns that stay."""
    stamp = run_stamp(ctx, with_country=False) if ctx else {n: F.col(n) for n in ("extracted_at", "year", "month")}
    out = require_keys(records, ["cca3"]).select(
        *keep,
        *[c.alias(n) for n, c in stamp.items()],
        F.col("cca3").alias("country_code"),
        F.coalesce(F.col("name.common"), F.lit(UNKNOWN)).alias("country_name"),
        F.coalesce(F.col("name.official"), F.lit(UNKNOWN)).alias("official_name"),
        F.coalesce(F.col("population"), F.lit(0)).cast("int").alias("population"),
        F.coalesce(F.col("area"), F.lit(0.0)).cast("double").alias("area_km2"),
        F.coalesce(F.col("region"), F.lit(UNKNOWN)).alias("region"),
        F.coalesce(F.col("subregion"), F.lit(UNKNOWN)).alias("subregion"),
        F.coalesce(_first("capital"), F.lit(UNKNOWN)).alias("capital"),
        F.coalesce(_first("latlng").try_cast("double"), F.lit(0.0)).alias("latitude"),
        F.coalesce(_second("latlng").try_cast("double"), F.lit(0.0)).alias("longitude"),
    )
    return out.select(*COUNTRY_COLUMNS, *keep)


def latest_pull(pulls: DataFrame) -> DataFrame:
    """Rows of the pull with the latest fetch time (ties: the larger pull id).

    The winning id is a one-row aggregate read on the driver, so the filter on it is pushed into the scan.
    """
    best = pulls.agg(F.max(F.struct("fetched_at", "pull_id")).alias("b")).first()["b"]
    if best is None:
        return pulls.limit(0)
    return pulls.filter(F.col("pull_id") == F.lit(best["pull_id"]))


@dataclass
class CountriesRun:
    table: VersionedTable
    published: DataFrame
    metadata: DataFrame
    summary: DataFrame


def publish_countries(pulls: DataFrame, ctx: RunContext, root: str) -> CountriesRun:
    """Shape the latest pull and publish it as a full refresh (Hive-partitioned by year and month,
    rows sorted by population, largest first, within each file); write the export metadata and
    report the row count read back."""
    from quarry.plans.harvest import run_summary

    spark = pulls.sparkSession
    table = VersionedTable(spark, f"{root}/table", ["year", "month"])
    entry = table.find_run(ctx.key)
    if entry is None:
        rows = shape_countries(latest_pull(pulls), ctx)
        entry = table.refresh(rows, ctx.utc_time, run_key=ctx.key, sort_within=[F.desc("population")])
    published = table.read_after(entry)
    metadata = files.export_metadata(published, f"{root}/metadata/snapshot={entry.snapshot_id}", ctx.dataset_id,
                                     ctx.dataset_name, ctx.base_path, ctx.catalog_file, ctx.utc_time, ctx.note)
    return CountriesRun(table, published, metadata, run_summary(table, ctx))


def backfill_countries(pulls: DataFrame, root: str, ctx: RunContext = COUNTRIES_CONTEXT) -> VersionedTable:
    """Publish every pull as if each had been a scheduled run at its latest fetch time, oldest first.

    A run replaces the published rows of its own month (UTC) and leaves other months alone, even if it
    has no rows to put there. All runs are written in one pass, each as one snapshot; the export
    metadata of each lies in ``root/metadata/snapshot=<id>``. Pulls published before are not repeated.
    """
    spark = pulls.sparkSession
    table = VersionedTable(spark, f"{root}/table", ["year", "month"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))
    runs = pulls.groupBy("pull_id").agg(F.max("fetched_at").alias("extracted_at")).withColumns({"year": F.year(day), "month": F.month(day)})
    stamped = pulls.drop("extracted_at", "year", "month").join(runs, "pull_id")
    table.load_each(shape_countries(stamped, keep=("pull_id",)), "pull_id", runs.select("pull_id", F.col("extracted_at").alias("created"), F.format_string("%d-%02d", "year", "month").alias("slot")))
    done = storage.list_dirs(spark, f"{root}/metadata")
    counts, created = table.row_counts(), {e.snapshot_id: e.created_at for e in table.entries()}
    missing = [(k, n, created[k]) for k, n in counts.items() if f"snapshot={k}" not in done]
    if missing:
        rows = spark.createDataFrame(missing, "snapshot bigint, total_records bigint, last_updated timestamp")
        columns = files.metadata_columns(ctx.dataset_id, ctx.dataset_name, ctx.base_path, ctx.catalog_file, F.col("last_updated"), ctx.note)
        rows.select("snapshot", *columns).write.mode("append").partitionBy("snapshot").parquet(f"{root}/metadata")
    return table


def countries_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The countries dataset after one refresh for every pull: each month holds its last pull."""
    return backfill_countries(_pulls(spark, root), new_work_dir(spark, "countries-backfill")).read().select(*COUNTRY_COLUMNS)


def _pulls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_pulls")


def current_countries(spark: SparkSession, root: str) -> DataFrame:
    """The countries table of the latest pull, lazily (no publish)."""
    return shape_countries(latest_pull(_pulls(spark, root)), COUNTRIES_CONTEXT)


def countries_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the latest pull as the countries table and return it read back."""
    return publish_countries(_pulls(spark, root), COUNTRIES_CONTEXT, new_work_dir(spark, "countries")).published


def population_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Countries and total population per region of the current countries table."""
    c = current_countries(spark, root)
    return (
        c.groupBy("region")
        .agg(F.count(F.lit(1)).alias("countries"), F.sum(F.col("population").cast("bigint")).alias("total_population"))
        .orderBy(F.desc("total_population"), F.asc("region"))
    )


def largest_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most populous countries of the current countries table, ranked."""
    c = current_countries(spark, root)
    order = [F.desc("population"), F.asc("country_code"), F.asc("country_name")]
    return top_k(c, k, order).select("rank", "country_code", "country_name", "population")


def countries_latest_record(spark: SparkSession, root: str) -> DataFrame:
    """Newest record per country code over all pulls (ties: larger pull id)."""
    p = _pulls(spark, root).filter(F.col("cca3").isNotNull()).select(
        F.col("cca3").alias("country_code"), "pull_id", "fetched_at",
        F.col("name.common").alias("country_name"), "population")
    return first_per_key(p, ["country_code"], ["fetched_at", "pull_id", "country_name", "population"], descending=True)


def countries_population_change(pulls: DataFrame) -> DataFrame:
    """Per code: population at its earliest and latest pull with a known population, in one aggregation."""
    p = pulls.filter(F.col("cca3").isNotNull() & F.col("population").isNotNull())
    first = F.min(F.struct("fetched_at", "pull_id", "population"))
    last = F.max(F.struct("fetched_at", "pull_id", "population"))
    g = p.groupBy(F.col("cca3").alias("country_code")).agg(first.alias("f"), last.alias("l"))
    return g.select(
        "country_code",
        F.col("f.fetched_at").alias("first_at"), F.col("f.population").alias("first_population"),
        F.col("l.fetched_at").alias("last_at"), F.col("l.population").alias("last_population"),
        (F.col("l.population") - F.col("f.population")).alias("change"),
    )


def country_population_change(spark: SparkSession, root: str) -> DataFrame:
    """Population change of each country between its earliest and latest known pull."""
    return countries_population_change(_pulls(spark, root))


def defaults_report(pulls: DataFrame) -> DataFrame:
    """Per pull: records, rows dropped for a missing code, and how often each default was applied."""
    kept = F.col("cca3").isNotNull()
    first_capital = _first("capital")
    lat, lon = _first("latlng").try_cast("double"), _second("latlng").try_cast("double")
    return pulls.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~kept).alias("dropped"),
        F.count_if(kept & F.col("name.common").isNull()).alias("name_default"),
        F.count_if(kept & F.col("population").isNull()).alias("population_default"),
        F.count_if(kept & F.col("area").isNull()).alias("area_default"),
        F.count_if(kept & F.col("region").isNull()).alias("region_default"),
        F.count_if(kept & F.col("subregion").isNull()).alias("subregion_default"),
        F.count_if(kept & first_capital.isNull()).alias("capital_default"),
        F.count_if(kept & (lat.isNull() | lon.isNull())).alias("coords_default"),
    )


def countries_defaults_report(spark: SparkSession, root: str) -> DataFrame:
    """Per pull: records, rows dropped for a missing code, and how often each default applied."""
    return defaults_report(_pulls(spark, root))


_LATEST_PULL = """(SELECT * FROM country_pulls WHERE pull_id = (
    SELECT pull_id FROM country_pulls ORDER BY fetched_at DESC, pull_id DESC LIMIT 1))"""

_SHAPED = f"""(SELECT TIMESTAMPTZ '2025-11-01 02:00:00+00' AS extracted_at, 2025 AS year, 11 AS month,
    cca3 AS country_code, coalesce(name.common, 'Unknown') AS country_name,
    coalesce(name.official, 'Unknown') AS official_name, CAST(coalesce(population, 0) AS INTEGER) AS population,
    CAST(coalesce(area, 0.0) AS DOUBLE) AS area_km2, coalesce(region, 'Unknown') AS region,
    coalesce(subregion, 'Unknown') AS subregion, coalesce(capital[1], 'Unknown') AS capital,
    coalesce(TRY_CAST(latlng[1] AS DOUBLE), 0.0) AS latitude, coalesce(TRY_CAST(latlng[2] AS DOUBLE), 0.0) AS longitude
  FROM {_LATEST_PULL} WHERE cca3 IS NOT NULL)"""

COUNTRIES_REFRESH_SQL = f"SELECT * FROM {_SHAPED}"

POPULATION_BY_REGION_SQL = f"""
SELECT region, count(*) AS countries, sum(CAST(population AS BIGINT)) AS total_population
FROM {_SHAPED} GROUP BY region ORDER BY total_population DESC, region
"""

LARGEST_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY population DESC, country_code, country_name) AS INTEGER) AS rank,
       country_code, country_name, population
FROM {_SHAPED} ORDER BY rank LIMIT 10
"""

COUNTRIES_LATEST_RECORD_SQL = """
SELECT country_code, pull_id, fetched_at, country_name, population FROM (
  SELECT cca3 AS country_code, pull_id, fetched_at, name.common AS country_name, population,
         row_number() OVER (PARTITION BY cca3 ORDER BY fetched_at DESC, pull_id DESC) AS rn
  FROM country_pulls WHERE cca3 IS NOT NULL) WHERE rn = 1
"""

COUNTRY_POPULATION_CHANGE_SQL = """
WITH p AS (SELECT * FROM country_pulls WHERE cca3 IS NOT NULL AND population IS NOT NULL),
f AS (SELECT cca3, fetched_at, population, row_number() OVER (PARTITION BY cca3 ORDER BY fetched_at, pull_id) AS rn FROM p),
l AS (SELECT cca3, fetched_at, population, row_number() OVER (PARTITION BY cca3 ORDER BY fetched_at DESC, pull_id DESC) AS rn FROM p)
SELECT f.cca3 AS country_code, f.fetched_at AS first_at, f.population AS first_population,
       l.fetched_at AS last_at, l.population AS last_population, l.population - f.population AS change
FROM f JOIN l ON f.cca3 = l.cca3 AND f.rn = 1 AND l.rn = 1
"""

COUNTRIES_DEFAULTS_REPORT_SQL = """
SELECT pull_id, count(*) AS records, count(*) FILTER (WHERE cca3 IS NULL) AS dropped,
  count(*) FILTER (WHERE cca3 IS NOT NULL AND name.common IS NULL) AS name_default,
  count(*) FILTER (WHERE cca3 IS NOT NULL AND population IS NULL) AS population_default,
  count(*) FILTER (WHERE cca3 IS NOT NULL AND area IS NULL) AS area_default,
  count(*) FILTER (WHERE cca3 IS NOT NULL AND region IS NULL) AS region_default,
  count(*) FILTER (WHERE cca3 IS NOT NULL AND subregion IS NULL) AS subregion_default,
  count(*) FILTER (WHERE cca3 IS NOT NULL AND capital[1] IS NULL) AS capital_default,
  count(*) FILTER (WHERE cca3 IS NOT NULL AND (TRY_CAST(latlng[1] AS DOUBLE) IS NULL OR TRY_CAST(latlng[2] AS DOUBLE) IS NULL)) AS coords_default
FROM country_pulls GROUP BY pull_id
"""


COUNTRIES_BACKFILL_SQL = """
WITH runs AS (
  SELECT pull_id, max(fetched_at) AS extracted_at, date_trunc('month', max(fetched_at) AT TIME ZONE 'UTC') AS month_start
  FROM country_pulls GROUP BY pull_id
  QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY extracted_at DESC, pull_id DESC) = 1)
SELECT runs.extracted_at, CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
  cca3 AS country_code, coalesce(name.common, 'Unknown') AS country_name, coalesce(name.official, 'Unknown') AS official_name,
  CAST(coalesce(population, 0) AS INTEGER) AS population, coalesce(area, 0.0) AS area_km2, coalesce(region, 'Unknown') AS region,
  coalesce(subregion, 'Unknown') AS subregion, coalesce(capital[1], 'Unknown') AS capital,
  coalesce(latlng[1], 0.0) AS latitude, coalesce(latlng[2], 0.0) AS longitude
FROM country_pulls JOIN runs USING (pull_id) WHERE cca3 IS NOT NULL
"""


def refresh_from_api(spark: SparkSession, url: str, ctx: RunContext, root: str, transport=None,
                     fields: str = "cca3,name,population,area,region,subregion,capital,latlng") -> CountriesRun:
    """Request the countries endpoint (asking only for the needed fields), stage the response,
    parse its records with the declared schema and publish them as a full refresh."""
    from quarry.plans.fetch import request_key
    from quarry.sources.http import http_fetch

    request = spark.createDataFrame([(fields,)], "fields string")
    fetched = files.stage(http_fetch(request, url, F.create_map(F.lit("fields"), F.col("fields")),
                                     {"Accept": "application/json"}, transport), f"{root}/stages/{ctx.folder}-{request_key(url, fields)}")
    records = records_from_responses(fetched)
    pull = records.withColumn("pull_id", F.lit(1).cast("bigint")).withColumn(
        "fetched_at", F.lit(ctx.utc_time).cast("timestamp"))
    return publish_countries(pull, ctx, root)
