"""Laws checked on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.history import VersionedTable
from tests.conftest import rows_of

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

coord = st.floats(min_value=-50, max_value=50, allow_nan=False, allow_infinity=False)
size = st.floats(min_value=0, max_value=0.2, allow_nan=False, allow_infinity=False)


keyed = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", "c"])), max_size=12)
# Repeating an upsert changes nothing only when the batch has no NULL key: a NULL key never
# matches, so a NULL-key batch row is inserted again by every repeat.
keyed_batch = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", "c"])), max_size=12)


@SETTINGS
@given(keyed, keyed_batch)
def test_upsert_is_idempotent_and_keeps_history(spark, tmp_path_factory, target, batch):
    root = str(tmp_path_factory.mktemp("upsert"))
    t = VersionedTable(spark, root)
    schema = "id int, v string"
    first = spark.createDataFrame(target, schema)
    b = spark.createDataFrame(batch, schema)
    t.refresh(first, T0)
    t.upsert(b, ["id"], T0)
    once = rows_of(t.read())
    t.upsert(b, ["id"], T0)
    assert rows_of(t.read()) == once
    keys = {k for k, _ in batch if k is not None}
    expected = [r for r in target if r[0] is None or r[0] not in keys] + list(batch)
    assert once == rows_of(spark.createDataFrame(expected, schema))
    assert rows_of(t.read(1)) == rows_of(first)


@SETTINGS
@given(keyed, keyed)
def test_upsert_never_matches_null_keys(spark, tmp_path_factory, target, batch):
    root = str(tmp_path_factory.mktemp("upsert-null"))
    t = VersionedTable(spark, root)
    schema = "id int, v string"
    t.refresh(spark.createDataFrame(target, schema), T0)
    t.upsert(spark.createDataFrame(batch, schema), ["id"], T0)
    keys = {k for k, _ in batch if k is not None}
    expected = [r for r in target if r[0] is None or r[0] not in keys] + list(batch)
    assert rows_of(t.read()) == rows_of(spark.createDataFrame(expected, schema))


@SETTINGS
@given(keyed, st.integers(0, 5))
def test_delete_where_keeps_unknown_and_false(spark, tmp_path_factory, target, cut):
    root = str(tmp_path_factory.mktemp("delete"))
    t = VersionedTable(spark, root)
    df = spark.createDataFrame(target, "id int, v string")
    t.refresh(df, T0)
    t.delete_where(F.col("id") > cut, T0)
    assert rows_of(t.read()) == rows_of(df.filter(~F.coalesce(F.col("id") > cut, F.lit(False))))
    assert rows_of(t.read(1)) == rows_of(df)
