"""Partitioned Parquet publishing, export metadata and the listing schema report."""

import glob
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.plans import compounds as C
from quarry.plans import harvest as H
from quarry.sources.files import read_partitioned, write_partitioned
from tests.conftest import rows_of


def test_partitioned_write_layout_and_month_replace(spark, sf001, tmp_root):
    runs = spark.read.parquet(f"{sf001}/compound_runs.parquet")
    path = f"{tmp_root}/pub"
    write_partitioned(runs, path, C.PARTITION_KEYS, rows_per_group=1000)
    files = glob.glob(f"{path}/country=*/year=*/month=*/*.parquet")
    assert files
    for f in files[:10]:
        meta = pq.ParquetFile(f).metadata
        assert all(meta.row_group(i).num_rows <= 1000 for i in range(meta.num_row_groups))
        assert meta.row_group(0).column(0).compression == "ZSTD"
    schema = runs.select(*[c for c in runs.columns if c not in C.PARTITION_KEYS], *C.PARTITION_KEYS).schema
    back = read_partitioned(spark, path, schema).select(*runs.columns)
    assert rows_of(back) == rows_of(runs)
    # Rewriting one month leaves every other month's folder untouched.
    one = runs.filter((F.col("year") == 2025) & (F.col("month") == 3)).limit(5)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/country=*/year=2024/month=*/*.parquet")}
    write_partitioned(one, path, C.PARTITION_KEYS)
    again = read_partitioned(spark, path, schema)
    assert again.filter("year = 2025 and month = 3").count() == 5
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{path}/country=*/year=2024/month=*/*.parquet")} == before


def test_null_partition_values_round_trip(spark, tmp_root):
    df = spark.createDataFrame([(1, None, 2025, 1), (2, "X", None, 2)], "id int, country string, year int, month int")
    write_partitioned(df, f"{tmp_root}/p", ["country", "year", "month"])
    back = read_partitioned(spark, f"{tmp_root}/p", df.select("id", "country", "year", "month").schema)
    assert rows_of(back.select(*df.columns)) == rows_of(df)


def test_listing_schema_check_brute_force(spark, sf0001):
    bodies = spark.read.parquet(f"{sf0001}/tile_bodies.parquet").collect()
    elements = []
    for b in bodies:
        if b["status"] != 200 or b["body"] is None:
            continue
        try:
            v = json.loads(b["body"])
        except ValueError:
            continue
        if isinstance(v, list):
            elements.extend(v)

    def get(e, path):
        for part in path.split("."):
            if not isinstance(e, dict) or part not in e:
                return None
            e = e[part]
        return e

    def bad(value, kind):
        if kind == "bigint":
            try:
                return int(str(value)) != float(str(value)) if not isinstance(value, bool) else True
            except ValueError:
                return True
        if kind == "double":
            if isinstance(value, (int, float)) and not isinstance(value, bool):
                return False
            try:
                float(value)
                return not isinstance(value, str)
            except (TypeError, ValueError):
                return True
        if kind == "string":
            return isinstance(value, (dict, list))
        return not isinstance(value, dict)

    got = {r["field"]: r for r in H.listing_schema_check(spark, sf0001).collect()}
    for path, kind in H.LISTING_SCHEMA:
        vals = [get(e, path) for e in elements]
        assert got[path]["elements"] == len(elements)
        assert got[path]["missing"] == sum(v is None for v in vals), path
        assert got[path]["uncastable"] == sum(v is not None and bad(v, kind) for v in vals), path
