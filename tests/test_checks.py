import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import checks as Q


def test_check_schema_reports_missing_extra_and_uncastable(spark):
    df = spark.createDataFrame([("1", "x", 2.0), ("a", None, 3.0)], "id string, name string, extra double")
    schema = Q.declared_schema([("id", "BIGINT"), ("name", "varchar"), ("price", "DOUBLE")])
    got = {r["field"]: r for r in Q.check_schema(df, schema).collect()}
    assert got["id"]["uncastable"] == 1 and not got["id"]["type_matches"]
    assert got["name"]["type_matches"] and got["name"]["uncastable"] == 0
    assert not got["price"]["present"]
    assert got["extra"]["declared"] is None


def test_manifest_schema_from_field_list(spark, sf001):
    specs = spark.read.parquet(f"{sf001}/field_specs.parquet")
    ok = specs.groupBy("dataset_id").agg(F.count_if(~F.upper("type").isin(*Q.DECLARED_TYPES) | F.col("type").isNull()).alias("bad")) \
        .filter("bad = 0").first()["dataset_id"]
    schema = Q.manifest_schema(specs, ok)
    assert len(schema.fields) > 0


def test_primary_key_volume_freshness_coverage(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (1, 2.0, 2.0), (None, None, 0.5), (3, 9.0, 9.0)], "id int, lon double, lat double")
    pk = {(r["id"], r["problem"]): r["n_rows"] for r in Q.check_primary_key(df, ["id"]).collect()}
    assert pk == {(1, "duplicate"): 2, (None, "null"): 1}
    vol = Q.check_volume(df, expected_rows=5, tolerance=0.2).first()
    assert vol["row_count"] == 4 and vol["rows_ok"]
    cov = Q.check_coverage(df, "lon", "lat", {"min_lon": 0, "max_lon": 2, "min_lat": 0, "max_lat": 2}).first()
    assert (cov["outside"], cov["no_coordinates"]) == (1, 1)
    ts = spark.createDataFrame([(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),)], "t timestamp")
    fr = Q.check_freshness(ts, "t", dt.datetime(2025, 1, 31, 1, 30, tzinfo=dt.timezone.utc)).first()
    assert fr["age_hours"] == 721 and fr["stale"]
