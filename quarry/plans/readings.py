"""Station measurements: tolerant cleaning, newest-row dedup, incremental loads and climate summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import decimal_or_null
from quarry.operators.aggregates import approx_distinct, high_water_mark, top_k
from quarry.operators.checks import check_freshness
from quarry.operators.dedup import distinct_rows, latest_per_key
from quarry.operators.history import LogEntry, VersionedTable, changes, utc
from quarry.session import new_work_dir
from quarry.sources.clustered import may_match, row_groups, write_clustered
from quarry.sources.tables import read_table

KEY = ["station_id", "date"]
SERIES_COLUMNS = ["station_id", "station_name", "country", "date", "extracted_at", "temperature_c", "precipitation_mm"]
LATEST_COLUMNS = ["station_id", "date", "extracted_at", "station_name", "country", "temperature_c", "precipitation_mm"]
DEFAULT_MARK = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
CUT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
FRESHNESS_NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
FRESHNESS_HOURS = 720


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_readings")


def clean(readings: DataFrame, default_name: str | None = None) -> DataFrame:
    """Successful readings (status exactly 200) with a tolerant ``temperature_c``; optionally a default station name."""
    name = F.col("station_name") if default_name is None else F.coalesce(F.col("station_name"), F.lit(default_name))
    return readings.filter(F.col("status_code") == 200).select(
        "station_id", name.alias("station_name"), "country", "date", "extracted_at",
        decimal_or_null("temperature").alias("temperature_c"), "precipitation_mm",
    )


def newest_per_day(cleaned: DataFrame) -> DataFrame:
    """One row per (station, date): the latest extraction. Partially aggregated, so a hot station is fine."""
    return latest_per_key(cleaned, KEY, "extracted_at")


def latest_series(readings: DataFrame) -> DataFrame:
    """The newest successful reading per station and day, with a tolerant temperature."""
    return newest_per_day(clean(readings)).select(*LATEST_COLUMNS)


def readings_latest_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated measurement series over the whole raw readings table."""
    return latest_series(_readings(spark, root))


def readings_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The raw readings without exact duplicate rows."""
    return distinct_rows(_readings(spark, root))


def readings_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest extraction time of successful readings, or a default when there is none."""
    ok = _readings(spark, root).filter(F.col("status_code") == 200)
    return high_water_mark(ok, "extracted_at", DEFAULT_MARK)


def hot_readings(series: DataFrame, threshold: float, start: dt.date, end: dt.date) -> DataFrame:
    """Readings above a temperature threshold within an inclusive date range."""
    return series.filter((F.col("temperature_c") > threshold) & F.col("date").between(F.lit(start), F.lit(end))).select(
        "station_id", "date", "temperature_c")


def hot_readings_range(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated readings above 30 degrees between June and August 2024."""
    return hot_readings(readings_latest_per_day(spark, root), 30.0, dt.date(2024, 6, 1), dt.date(2024, 8, 31))


def filter_costs(series: DataFrame, path: str, threshold: float, start: dt.date, end: dt.date) -> DataFrame:
    """Publish ``series`` clustered by date and temperature to the new folder ``path``, and report what filters read of it.

    One row for a filter on the days from ``start`` to ``end``, one for temperatures above ``threshold``, and one
    for both: the rows that match, and those of all row groups that their recorded values don't rule out.
    """
    write_clustered(series, path, {"date": F.unix_date("date"), "temperature_c": F.col("temperature_c")})
    published, groups = series.sparkSession.read.parquet(path), row_groups(series.sparkSession, path, ["date", "temperature_c"])
    days, warm = F.col("date").between(F.lit(start), F.lit(end)), F.coalesce(F.col("temperature_c") > threshold, F.lit(False))
    near_days, near_warm = may_match("date", start, end), may_match("temperature_c", above=threshold)
    names = ("date", "temperature", "both")
    matches = published.agg(F.count("*").alias("total_rows"), *[F.count_if(c).alias(f"m_{n}") for n, c in zip(names, (days, warm, days & warm))])
    read = groups.agg(*[F.coalesce(F.sum(F.when(c, F.col("rows"))), F.lit(0)).alias(f"r_{n}") for n, c in zip(names, (near_days, near_warm, near_days & near_warm))])
    rows = ", ".join(f"'{n}', m_{n}, r_{n}" for n in names)
    return matches.join(F.broadcast(read)).selectExpr("total_rows", f"stack(3, {rows}) as (filter, matches, rows_read)").select("filter", "total_rows", "matches", "rows_read")


def series_clustered_publish(spark: SparkSession, root: str) -> DataFrame:
    """What three typical filters read of the measurement series when it is published for them."""
    return filter_costs(readings_latest_per_day(spark, root), f"{new_work_dir(spark, 'series-clustered')}/series", 30.0, dt.date(2024, 6, 1), dt.date(2024, 8, 31))


def monthly_climate(series: DataFrame) -> DataFrame:
    """Per station and month: days, temperature statistics and total precipitation."""
    return series.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count("temperature_c").alias("temp_days"),
        F.avg("temperature_c").alias("mean_temp"),
        F.min("temperature_c").alias("min_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.sum("precipitation_mm").alias("precip_total"),
    )


def station_monthly_climate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly climate summary per station from the deduplicated series."""
    return monthly_climate(readings_latest_per_day(spark, root))


def freshness(readings: DataFrame, now: dt.datetime, limit_hours: int = FRESHNESS_HOURS) -> DataFrame:
    """Per station: newest successful extraction, its age in whole hours at ``now``, and whether it is stale."""
    ok = readings.filter(F.col("status_code") == 200)
    return check_freshness(ok, "extracted_at", utc(now), limit_hours, by=["station_id"])


def station_freshness_check(spark: SparkSession, root: str) -> DataFrame:
    """Age of each station's newest successful reading against the 720-hour limit."""
    return freshness(_readings(spark, root), FRESHNESS_NOW)


def key_check(readings: DataFrame) -> DataFrame:
    """(station, date) keys with two or more rows: how many rows, how many distinct rows, repeat or conflict.

    Two aggregations: exact rows are counted first, then folded per key (no join, no window)."""
    per_row = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*KEY).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.filter(F.col("n_rows") >= 2).select(
        *KEY, F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"),
        F.when(F.col("n_distinct") == 1, "repeat").otherwise("conflict").alias("problem"))


def readings_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Station and date pairs held by several raw rows: exact repeats or conflicts."""
    return key_check(_readings(spark, root))


def top_wet_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The stations with the most precipitation in the deduplicated series, ranked."""
    s = readings_latest_per_day(spark, root)
    totals = s.groupBy("station_id").agg(F.sum("precipitation_mm").alias("total_precip_mm")).filter(
        F.col("total_precip_mm").isNotNull())
    return top_k(totals, k, [F.desc("total_precip_mm"), F.asc("station_id")]).select(
        "rank", "station_id", "total_precip_mm")


# ------------------------------------------------------------------------ incremental series
def series_rows(readings: DataFrame) -> DataFrame:
    """Clean (status 200, tolerant temperature, station name defaulted to 'Unknown') and keep the newest row per key."""
    return newest_per_day(clean(readings, default_name="Unknown")).select(*SERIES_COLUMNS)


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date")).withColumn("month", F.month("date"))


def series_table(spark: SparkSession, root: str) -> VersionedTable:
    """The measurement series as a versioned table, Hive-partitioned by year and month of ``date``."""
    return VersionedTable(spark, root, ["year", "month"])


def incremental_load(table: VersionedTable, batch: DataFrame, ts: str = "extracted_at",
                     default_mark: dt.datetime = DEFAULT_MARK, created_at: dt.datetime | None = None) -> DataFrame:
    """Append the batch rows strictly newer than the table's high-water mark (or ``default_mark`` for an
    empty table) as one snapshot; returns the appended rows. Late and equal rows are dropped."""
    mark = default_mark
    if table.latest() is not None:
        got = table.read().agg(F.max(ts)).first()[0]
        mark = got if got is not None else default_mark
    fresh = batch.filter(F.col(ts) > F.lit(utc(mark)).cast("timestamp"))
    return _appended(table, table.append(_with_partition(fresh), created_at))


def series_incremental_load(spark: SparkSession, root: str, cut: dt.datetime = CUT) -> DataFrame:
    """Build the target from rows extracted before ``cut``, then load the whole table incrementally into it."""
    readings = _readings(spark, root)
    table = series_table(spark, new_work_dir(spark, "series"))
    table.refresh(_with_partition(series_rows(readings.filter(F.col("extracted_at") < F.lit(utc(cut)).cast("timestamp")))),
                  cut)
    return incremental_load(table, series_rows(readings), created_at=cut)


def monthly_loads(table: VersionedTable, readings: DataFrame, default_mark: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Catch up on all months of ``readings`` as one incremental load at each month's end would have,
    and return the series with the ``load_month`` of each row.

    A load appends what is newer than the table, and the table holds the newest reading of every month
    before. So each load appends the newest reading of its own month for each station and day, which
    one aggregation finds for all months. Every load that has rows is one snapshot; a repeated call
    appends nothing.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int")), "month")
    fresh = clean(readings, default_name="Unknown").filter(F.col("extracted_at") > F.lit(default_mark).cast("timestamp"))
    newest = latest_per_key(fresh.withColumn("load_month", month), ["load_month", *KEY], "extracted_at")
    rows = _with_partition(newest.select("load_month", *SERIES_COLUMNS)).withColumn("load", F.col("load_month").cast("string"))
    loads = rows.groupBy("load").agg(F.max("extracted_at").alias("created")).withColumn("slot", F.col("load"))
    table.load_each(rows, "load", loads)
    found = table.read() if table.latest() else rows
    return found.select("load_month", *SERIES_COLUMNS)


def series_monthly_loads(spark: SparkSession, root: str) -> DataFrame:
    """The measurement series built from nothing by one incremental load a month."""
    return monthly_loads(series_table(spark, new_work_dir(spark, "series-monthly")), _readings(spark, root))


def _appended(table: VersionedTable, last: LogEntry) -> DataFrame:
    """Rows that one snapshot added (its own insert group), read back from storage."""
    own = [g for g in last.inserts if g.endswith(f"snapshot_id={last.snapshot_id}")]
    if not own:
        return table.read().limit(0).select(*SERIES_COLUMNS)
    schema = table._schema(last)
    return table._read_groups(table.data_root, own, schema, []).select(*SERIES_COLUMNS)


def replace_month(table: VersionedTable, batch: DataFrame, year: int, month: int,
                  created_at: dt.datetime | None = None) -> None:
    """Restate one month: delete the table's rows of that month and insert the batch's rows of that
    month under one snapshot, so readers see either the old month or the new one, never a gap."""
    in_month = (F.col("year") == year) & (F.col("month") == month)
    rows = _with_partition(batch).filter(in_month)
    table.replace_where(in_month, rows, created_at)


def readings_replace_month(spark: SparkSession, root: str, cut: dt.datetime = CUT, year: int = 2024,
                           month: int = 12) -> DataFrame:
    """Restate one month of the series (delete and insert under one snapshot) and return the new state."""
    readings = _readings(spark, root)
    table = series_table(spark, new_work_dir(spark, "series-restate"))
    table.refresh(_with_partition(series_rows(readings.filter(F.col("extracted_at") < F.lit(utc(cut)).cast("timestamp")))),
                  cut)
    replace_month(table, series_rows(readings), year, month, cut)
    return table.read().select(*SERIES_COLUMNS)


_NUM = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
_CLEAN = f"""(SELECT station_id, station_name, country, date, extracted_at,
  CASE WHEN regexp_matches(temperature, '{_NUM}') THEN CAST(trim(temperature) AS DOUBLE) END AS temperature_c,
  precipitation_mm FROM station_readings WHERE status_code = 200)"""
_LATEST = f"""(SELECT station_id, date, extracted_at, station_name, country, temperature_c, precipitation_mm FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY extracted_at DESC) AS rn FROM {_CLEAN}) WHERE rn = 1)"""

READINGS_LATEST_PER_DAY_SQL = f"SELECT * FROM {_LATEST}"
READINGS_DISTINCT_SQL = "SELECT DISTINCT * FROM station_readings"
READINGS_HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(extracted_at), TIMESTAMPTZ '2020-01-01 00:00:00+00') AS mark, count(*) AS rows_considered
FROM station_readings WHERE status_code = 200
"""
HOT_READINGS_RANGE_SQL = f"""
SELECT station_id, date, temperature_c FROM {_LATEST}
WHERE temperature_c > 30.0 AND date BETWEEN DATE '2024-06-01' AND DATE '2024-08-31'
"""
STATION_MONTHLY_CLIMATE_SQL = f"""
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS days,
  count(temperature_c) AS temp_days, avg(temperature_c) AS mean_temp, min(temperature_c) AS min_temp,
  max(temperature_c) AS max_temp, sum(precipitation_mm) AS precip_total
FROM {_LATEST} GROUP BY ALL
"""
STATION_FRESHNESS_CHECK_SQL = """
SELECT station_id, max(extracted_at) AS newest,
  CAST(floor(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00' - max(extracted_at)) / 3600000000) AS BIGINT) AS age_hours,
  floor(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00' - max(extracted_at)) / 3600000000) > 720 AS stale
FROM station_readings WHERE status_code = 200 GROUP BY station_id
"""
READINGS_KEY_CHECK_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY station_id, date) AS n FROM station_readings)
SELECT station_id, date, count(*) AS n_rows, count(DISTINCT (station_id, station_name, country, date, extracted_at,
  temperature, precipitation_mm, status_code)) AS n_distinct,
  CASE WHEN count(DISTINCT (station_id, station_name, country, date, extracted_at, temperature, precipitation_mm,
  status_code)) = 1 THEN 'repeat' ELSE 'conflict' END AS problem
FROM r WHERE n >= 2 GROUP BY station_id, date
"""
TOP_WET_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_precip_mm DESC, station_id) AS INTEGER) AS rank, station_id, total_precip_mm
FROM (SELECT station_id, sum(precipitation_mm) AS total_precip_mm FROM {_LATEST} GROUP BY station_id
      HAVING sum(precipitation_mm) IS NOT NULL) ORDER BY rank LIMIT 10
"""
_SERIES = f"""(SELECT station_id, coalesce(station_name, 'Unknown') AS station_name, country, date, extracted_at,
  temperature_c, precipitation_mm FROM {_LATEST})"""
_TARGET_LATEST = _LATEST.replace("WHERE status_code = 200", "WHERE status_code = 200 AND extracted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'")
_TARGET = f"""(SELECT station_id, coalesce(station_name, 'Unknown') AS station_name, country, date, extracted_at,
  temperature_c, precipitation_mm FROM {_TARGET_LATEST})"""
SERIES_INCREMENTAL_LOAD_SQL = f"""
SELECT * FROM {_SERIES} WHERE extracted_at > (SELECT coalesce(max(extracted_at), TIMESTAMPTZ '2020-01-01 00:00:00+00') FROM {_TARGET})
"""
READINGS_REPLACE_MONTH_SQL = f"""
SELECT * FROM {_TARGET} WHERE NOT (year(date) = 2024 AND month(date) = 12)
UNION ALL
SELECT * FROM {_SERIES} WHERE year(date) = 2024 AND month(date) = 12
"""


def profile(df: DataFrame) -> DataFrame:
    """Per column: table rows, exact NULL count and a HyperLogLog sketch distinct estimate, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        aggs += [F.count_if(F.col(f.name).isNull()).alias(f"n{i}"), approx_distinct(f.name, f.dataType).alias(f"d{i}")]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}, d{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr("rows", f"stack({len(df.columns)}, {pairs}) as (column_name, null_count, approx_distinct)") \
        .select("column_name", F.col("rows").cast("bigint"), F.col("null_count").cast("bigint"),
                F.col("approx_distinct").cast("bigint"))


def approx_readings_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the raw readings: rows, NULL count and estimated distinct values."""
    return profile(_readings(spark, root))


STREAM_READINGS_UPSERT_SQL = READINGS_LATEST_PER_DAY_SQL

STREAM_STATION_DAILY_SQL = f"""
SELECT station_id, date, count(*) AS readings, avg(temperature_c) AS mean_temp, sum(precipitation_mm) AS precip_total
FROM {_CLEAN}
WHERE CAST(date AS TIMESTAMPTZ) >= extracted_at - INTERVAL 7 DAYS
GROUP BY station_id, date
"""


CHANGE_WINDOWS = ((dt.datetime(2024, 1, 1), dt.datetime(2025, 7, 1)), (dt.datetime(2024, 7, 1), dt.datetime(2026, 1, 1)))


def series_changes(spark: SparkSession, root: str) -> DataFrame:
    """Measurements that differ between two snapshots of the series, by station and date.

    Each snapshot is a full refresh from the rows extracted in its window; the time of extraction is
    not compared.
    """
    readings = _readings(spark, root)
    table = series_table(spark, new_work_dir(spark, "series-changes"))
    ids = []
    for start, end in CHANGE_WINDOWS:
        inside = (F.col("extracted_at") >= F.lit(utc(start)).cast("timestamp")) & (F.col("extracted_at") < F.lit(utc(end)).cast("timestamp"))
        ids.append(table.refresh(_with_partition(series_rows(readings.filter(inside))), end).snapshot_id)
    columns = [*KEY, "station_name", "country", "temperature_c", "precipitation_mm"]
    return changes(table.read(ids[0]), table.read(ids[1]), KEY, columns)

SERIES_MONTHLY_LOADS_SQL = f"""
SELECT CAST(date_trunc('month', extracted_at AT TIME ZONE 'UTC') AS DATE) AS load_month, station_id,
  coalesce(station_name, 'Unknown') AS station_name, country, date, extracted_at, temperature_c, precipitation_mm
FROM {_CLEAN} WHERE extracted_at > TIMESTAMPTZ '2020-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY load_month, station_id, date ORDER BY extracted_at DESC) = 1
"""
