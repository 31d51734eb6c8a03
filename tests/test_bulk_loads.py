"""Bulk loads of many runs: their results on whole tables, their snapshots, and repeated calls."""

import datetime as dt

import pytest

from quarry.context import RunContext
from quarry.plans import compounds, countries, harvest, readings
from tests.conftest import assert_same, rows_of

JOBS = {
    "validity": (compounds.compounds_validity_history, compounds.COMPOUNDS_VALIDITY_HISTORY_SQL),
    "backfill": (countries.countries_backfill, countries.COUNTRIES_BACKFILL_SQL),
    "monthly": (readings.series_monthly_loads, readings.SERIES_MONTHLY_LOADS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_matches_sql(spark, data_dir, job, folder):
    run, sql = JOBS[job]
    found = run(spark, f"{data_dir}/{folder}")
    if (job, folder) == ("monthly", "odd"):  # readings tied on their extraction time differ there: either may stay
        keys = "load_month, station_id, date, extracted_at"
        found, sql = found.select(*keys.split(", ")), f"SELECT {keys} FROM ({sql})"
    assert_same(found, f"{data_dir}/{folder}", sql)


def test_monthly_loads_append_only_their_own_rows(spark, tmp_root):
    rows = [("a", "A", "X", "2024-01-01", f"{at} 00:00:00", "1.5", 0.0, 200) for at in ("2024-01-05", "2024-02-01", "2024-02-09")]
    source = spark.createDataFrame(rows, "station_id string, station_name string, country string, date string, extracted_at string, temperature string, precipitation_mm double, status_code int")
    source = source.withColumns({"date": source.date.cast("date"), "extracted_at": source.extracted_at.cast("timestamp")})
    table = readings.series_table(spark, tmp_root)
    readings.monthly_loads(table, source.filter("extracted_at < '2024-02-01'"))
    first = rows_of(table.read())
    assert readings.monthly_loads(table, source).count() == 2
    assert readings.monthly_loads(table, source).count() == 2
    assert table.snapshots().count() == 2
    assert rows_of(table.read(1)) == first


def test_backfill_replaces_months_and_can_be_repeated(spark, tmp_root):
    pulls = spark.sql("""
        select pull_id, cast(at as timestamp) as fetched_at, cca3, named_struct('common', 'N', 'official', 'O') as name, 5L as population,
            1.0d as area, 'R' as region, 'S' as subregion, array('C') as capital, array(1.0d, 2.0d) as latlng
        from values (1L, '2024-01-01 02:00', 'AAA'), (2L, '2024-01-09 02:00', 'BBB'), (3L, '2024-02-01 02:00', 'CCC'), (4L, '2024-02-02 02:00', null) as t(pull_id, at, cca3)""")
    table = countries.backfill_countries(pulls, tmp_root)
    held = [sorted(r.country_code for r in table.read(k).collect()) for k in (1, 2, 3, 4)]
    assert held == [["AAA"], ["BBB"], ["BBB", "CCC"], ["BBB"]]
    assert countries.backfill_countries(pulls, tmp_root).snapshots().count() == 4
    records = spark.read.parquet(f"{tmp_root}/metadata").orderBy("snapshot").collect()
    assert [r.total_records for r in records] == [1, 1, 2, 1]


def test_repeated_loads_change_nothing_after_retention(spark, tmp_root):
    pulls = spark.sql("""
        select pull_id, cast(at as timestamp) as fetched_at, cca3, named_struct('common', 'N', 'official', 'O') as name, 5L as population,
            1.0d as area, 'R' as region, 'S' as subregion, array('C') as capital, array(1.0d, 2.0d) as latlng
        from values (1L, '2024-01-01 02:00', 'AAA'), (2L, '2024-01-09 02:00', 'BBB'), (3L, '2024-02-01 02:00', 'CCC'), (4L, '2024-03-02 02:00', 'DDD') as t(pull_id, at, cca3)""")
    table = countries.backfill_countries(pulls, tmp_root)
    before = rows_of(table.read())
    assert table.retain_last(2) == [1, 2] and table.retain_last(1) == [3]
    countries.backfill_countries(pulls, tmp_root)
    assert rows_of(table.read()) == before and len(before) == 3
    # a later pull still replaces the month that a removed run has filled
    late = pulls.filter("pull_id = 1").selectExpr("9L as pull_id", "cast('2024-01-20 02:00' as timestamp) as fetched_at", "'EEE' as cca3", "name", "population", "area", "region", "subregion", "capital", "latlng")
    countries.backfill_countries(pulls.unionByName(late), tmp_root)
    assert sorted(r.country_code for r in table.read().collect()) == ["CCC", "DDD", "EEE"]


def test_old_harvest_runs_leave_the_current_table_alone(spark, tmp_root):
    def run(month: int, listing: int) -> harvest.HarvestRun:
        bodies = spark.createDataFrame([(1, "A", None, 1, 200, f'[{{"id": {listing}}}]')], "request_id long, area_name string, requested_at timestamp, attempt int, status int, body string")
        context = RunContext(dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc), "NRV", "compounds", "Compound Listings")
        return harvest.publish_harvest(bodies, context, tmp_root)

    for month in (1, 2, 3):
        last = run(month, month)
    last.table.retain_last(1)
    again = run(1, 1)
    assert [r.id for r in again.published.collect()] == [r.id for r in again.table.read().collect()] == [3]
    assert again.metadata.count() == 1 and len(again.table.entries()) == 1
