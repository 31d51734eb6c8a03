"""Approximate answers stay within their error bounds against exact brute-force counts."""

from pyspark.sql import functions as F

from quarry.plans import harvest as H
from quarry.plans import readings as R


def _within(est, exact):
    return abs(est - exact) <= 2 if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_readings_profile(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        root = f"{data_dir}/{sf}"
        df = spark.read.parquet(f"{root}/station_readings.parquet")
        rows = {r["column_name"]: r for r in R.approx_readings_profile(spark, root).collect()}
        total = df.count()
        assert set(rows) == set(df.columns)
        for c in df.columns:
            r = rows[c]
            assert r["rows"] == total
            assert r["null_count"] == df.filter(F.col(c).isNull()).count()
            assert _within(r["approx_distinct"], df.select(c).dropna().distinct().count())


def test_distinct_listings_per_area(spark, sf001):
    est = {r[0]: r[1] for r in H.approx_distinct_listings_per_area(spark, sf001).collect()}
    hits = H.listing_hits(H._tiles(spark, sf001)).select("area_name", H.J.integer_id(F.col("element")).alias("id"))
    exact = {r[0]: r[1] for r in hits.groupBy("area_name").agg(F.countDistinct("id")).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert _within(est[k], v), (k, est[k], v)


def test_hot_areas(spark, sf001):
    bodies = spark.read.parquet(f"{sf001}/tile_bodies.parquet")
    total = bodies.count()
    shares = {r[0]: r[1] / total for r in bodies.groupBy("area_name").count().collect()}
    got = {r[0]: r[1] for r in H.approx_hot_areas(spark, sf001).collect()}
    assert {k for k, v in shares.items() if v >= 0.05} <= set(got)
    assert all(shares[k] >= 0.04 and abs(shares[k] - v) <= 0.01 for k, v in got.items())
