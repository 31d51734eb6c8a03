import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.history import VersionedTable
from quarry.plans import countries as K
from quarry.plans import dataset as D
from quarry.plans import harvest as H

T0 = dt.datetime(2025, 11, 1, 2, tzinfo=dt.timezone.utc)


def test_compounds_publish_checked(spark, sf001, tmp_root):
    rows = H.harvest(H._tiles(spark, sf001), H.HARVEST_CONTEXT)
    spec = D.DatasetSpec(**{**D.COMPOUNDS.__dict__, "expected_rows": rows.count()})
    table = VersionedTable(spark, tmp_root, spec.partition_by)
    entry = D.publish_checked(rows, spec, table, T0)
    assert table.read(entry.snapshot_id).count() == rows.count()
    assert [f.name for f in table.read().schema.fields] == [n for n, _ in spec.fields]


def test_publish_refuses_bad_batches(spark, tmp_root):
    spec = D.DatasetSpec("t", "T", key=("id",), partition_by=(), fields=(("id", "BIGINT"), ("v", "DOUBLE")),
                         expected_rows=4, volume_tolerance=0.5)
    table = VersionedTable(spark, tmp_root)
    dup = spark.createDataFrame([(1, "1.0"), (1, "2.0"), (2, "3.0")], "id bigint, v string")
    with pytest.raises(D.PublishRefused, match="duplicate"):
        D.publish_checked(dup, spec, table, T0)
    bad = spark.createDataFrame([(1, "x"), (2, "2.0"), (3, "3.0")], "id bigint, v string")
    with pytest.raises(D.PublishRefused, match="convert"):
        D.publish_checked(bad, spec, table, T0)
    few = spark.createDataFrame([(1, "1.0")], "id bigint, v string")
    with pytest.raises(D.PublishRefused, match="expected"):
        D.publish_checked(few, spec, table, T0)
    assert table.entries() == []
    ok = spark.createDataFrame([(1, "1.0"), (2, "2.5"), (3, None)], "id bigint, v string")
    D.publish_checked(ok, spec, table, T0)
    assert dict(table.read().dtypes) == {"id": "bigint", "v": "double"}


def test_repeated_country_records_are_refused(spark, sf0001, tmp_root):
    pulls = spark.read.parquet(f"{sf0001}/country_pulls.parquet")
    rows = K.shape_countries(K.latest_pull(pulls), K.COUNTRIES_CONTEXT)
    if rows.count() > rows.dropDuplicates(["country_code"]).count():
        with pytest.raises(D.PublishRefused, match="duplicate"):
            D.publish_checked(rows, D.COUNTRIES, VersionedTable(spark, tmp_root, ["year", "month"]), T0)


def test_retention_follows_spec(spark, sf0001, tmp_root):
    pulls = spark.read.parquet(f"{sf0001}/country_pulls.parquet")
    # The pull repeats some records; the declared key needs one row per code.
    rows = K.shape_countries(K.latest_pull(pulls), K.COUNTRIES_CONTEXT).dropDuplicates(["country_code"])
    spec = D.DatasetSpec(**{**D.COUNTRIES.__dict__, "expected_rows": None, "retain": 2})
    table = VersionedTable(spark, tmp_root, spec.partition_by)
    for i in range(3):
        D.publish_checked(rows.withColumn("population", F.col("population") + i), spec, table, T0)
    assert [e.snapshot_id for e in table.entries()] == [2, 3]
