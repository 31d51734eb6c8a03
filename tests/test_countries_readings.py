import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.context import RunContext
from quarry.plans import countries as K
from quarry.plans import readings as R
from tests.conftest import assert_same, duck_rows, rows_of

WITH_SQL = [
    (K.countries_refresh, K.COUNTRIES_REFRESH_SQL),
    (K.population_by_region, K.POPULATION_BY_REGION_SQL),
    (K.largest_countries, K.LARGEST_COUNTRIES_SQL),
    (K.countries_latest_record, K.COUNTRIES_LATEST_RECORD_SQL),
    (K.country_population_change, K.COUNTRY_POPULATION_CHANGE_SQL),
    (K.countries_defaults_report, K.COUNTRIES_DEFAULTS_REPORT_SQL),
    (R.readings_latest_per_day, R.READINGS_LATEST_PER_DAY_SQL),
    (R.readings_distinct, R.READINGS_DISTINCT_SQL),
    (R.readings_high_water_mark, R.READINGS_HIGH_WATER_MARK_SQL),
    (R.hot_readings_range, R.HOT_READINGS_RANGE_SQL),
    (R.station_monthly_climate, R.STATION_MONTHLY_CLIMATE_SQL),
    (R.station_freshness_check, R.STATION_FRESHNESS_CHECK_SQL),
    (R.readings_key_check, R.READINGS_KEY_CHECK_SQL),
    (R.top_wet_stations, R.TOP_WET_STATIONS_SQL),
    (R.series_incremental_load, R.SERIES_INCREMENTAL_LOAD_SQL),
    (R.readings_replace_month, R.READINGS_REPLACE_MONTH_SQL),
]
IDS = [q.__name__ for q, _ in WITH_SQL]


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


# Key columns of queries whose winner among tied rows is left open; on odd rows (ties whose rows
# differ) only the keys are compared for them.
OPEN_TIES = {
    "countries_latest_record": (0,), "country_population_change": (0,), "readings_latest_per_day": (0, 1),
    "hot_readings_range": None, "station_monthly_climate": (0, 1, 2), "top_wet_stations": None,
    "series_incremental_load": (0, 3), "readings_replace_month": (0, 3),
}


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_dir, query, sql):
    odd = f"{data_dir}/odd"
    if query.__name__ not in OPEN_TIES:
        assert_same(query(spark, odd), odd, sql)
        return
    idx = OPEN_TIES[query.__name__]
    if idx is None:
        # The picked tied row decides whether a row qualifies at all; check the result's key is unique.
        rows = rows_of(query(spark, odd))
        assert len({r[:2] for r in rows}) == len(rows)
        return
    got = sorted({tuple(r[i] for i in idx) for r in rows_of(query(spark, odd))}, key=repr)
    want = sorted({tuple(r[i] for i in idx) for r in duck_rows(odd, sql)}, key=repr)
    assert got == want


def test_country_edge_cases(spark):
    rows = [
        (1, None, "AAA", None, None, None, None, None, [], [1.5]),
        (1, None, None, ("n", "o"), 5, 1.0, "r", "s", ["c"], [1.0, 2.0]),
        (1, None, "BBB", ("n", None), 7, 2.0, "", None, [None, "x"], None),
    ]
    schema = ("pull_id bigint, fetched_at timestamp, cca3 string, name struct<common:string, official:string>, "
              "population bigint, area double, region string, subregion string, capital array<string>, "
              "latlng array<double>")
    out = K.shape_countries(spark.createDataFrame(rows, schema), RunContext())
    got = {r["country_code"]: r for r in out.collect()}
    assert set(got) == {"AAA", "BBB"}
    a, b = got["AAA"], got["BBB"]
    assert (a["country_name"], a["population"], a["capital"], a["latitude"], a["longitude"]) == (
        "Unknown", 0, "Unknown", 1.5, 0.0)
    assert (b["official_name"], b["region"], b["subregion"], b["capital"]) == ("Unknown", "", "Unknown", "Unknown")


def test_tolerant_temperature(spark):
    from quarry.functions.text import decimal_or_null

    vals = [" 21.4 ", "21,4", "N/A", "", None, "-3", ".5", "1e3", "7."]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(decimal_or_null("t")).collect()]
    assert got == [21.4, None, None, None, None, -3.0, 0.5, None, 7.0]


def test_incremental_load_drops_late_and_equal_rows(spark, tmp_root):
    t = R.series_table(spark, tmp_root)
    ts = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    cols = "station_id string, station_name string, country string, date date, extracted_at timestamp, " \
           "temperature_c double, precipitation_mm double"
    first = spark.createDataFrame([("s", "S", "X", dt.date(2024, 4, 30), ts, 1.0, 0.0)], cols)
    appended = R.incremental_load(t, first)
    assert appended.count() == 1  # empty target: default mark
    batch = spark.createDataFrame([
        ("s", "S", "X", dt.date(2024, 4, 29), ts, 2.0, 0.0),  # equal to the mark
        ("s", "S", "X", dt.date(2024, 4, 28), ts - dt.timedelta(days=1), 2.0, 0.0),  # late
        ("s", "S", "X", dt.date(2024, 5, 1), ts + dt.timedelta(hours=1), 3.0, 0.0),
    ], cols)
    appended = R.incremental_load(t, batch)
    assert [r["temperature_c"] for r in appended.collect()] == [3.0]
    assert t.read().count() == 2
    empty = R.incremental_load(t, batch.limit(0))
    assert empty.count() == 0 and len(t.entries()) == 3


def test_publish_countries_writes_metadata_and_summary(spark, tmp_root, sf0001):
    run = K.publish_countries(spark.read.parquet(f"{sf0001}/country_pulls.parquet"), K.COUNTRIES_CONTEXT, tmp_root)
    n = run.published.count()
    assert run.metadata.first()["total_records"] == n
    assert run.summary.first()["total_records"] == n
    assert run.published.filter(F.col("country_code").isNull()).count() == 0


# Made up for the test: two country records as the countries endpoint would return them.
COUNTRY_JSON = """[
 {"cca3": "NRV", "name": {"common": "Norvania", "official": "Republic of Norvania"}, "population": 120,
  "area": 5.5, "region": "Osterra", "subregion": null, "capital": ["Vel"], "latlng": [10.5, 20.25]},
 {"cca3": null, "name": {"common": "Nowhere"}, "population": 1},
 {"cca3": "qel", "population": null, "capital": [], "latlng": [3.0]}
]"""


def test_country_records_from_file_and_responses(spark, tmp_root):
    path = f"{tmp_root}/countries.json"
    with open(path, "w") as fh:
        fh.write(COUNTRY_JSON)
    from_file = K.shape_countries(K.records_from_file(spark, path), RunContext())
    responses = spark.createDataFrame([(200, COUNTRY_JSON), (500, "oops"), (200, "[")], "status int, body string")
    from_bodies = K.shape_countries(K.records_from_responses(responses), RunContext())
    assert rows_of(from_file) == rows_of(from_bodies)
    got = {r["country_code"]: r for r in from_file.collect()}
    assert set(got) == {"NRV", "qel"}
    assert (got["NRV"]["subregion"], got["NRV"]["longitude"]) == ("Unknown", 20.25)
    assert (got["qel"]["country_name"], got["qel"]["population"], got["qel"]["capital"], got["qel"]["longitude"]) == (
        "Unknown", 0, "Unknown", 0.0)


def test_refresh_from_api(spark, tmp_root):
    def stand_in(url, headers, params, timeout):
        # Made up for the test: the endpoint answers with the records above.
        assert params["fields"].startswith("cca3")
        return 200, COUNTRY_JSON

    run = K.refresh_from_api(spark, "https://countries.invalid/all", K.COUNTRIES_CONTEXT, tmp_root, stand_in)
    assert sorted(r["country_code"] for r in run.published.collect()) == ["NRV", "qel"]
    assert run.summary.first()["total_records"] == 2 and run.metadata.first()["total_records"] == 2
