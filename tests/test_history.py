import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import history as H
from tests.conftest import rows_of

SCHEMA = "id bigint, v string, country string, year int, month int"
T0 = dt.datetime(2025, 1, 1, 2, tzinfo=dt.timezone.utc)


def _t(spark, root):
    return H.VersionedTable(spark, root, ["country", "year", "month"])


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_snapshots_read_back_unchanged(spark, tmp_root):
    t = _t(spark, tmp_root)
    a = _df(spark, [(1, "a", "X", 2025, 1), (1, "a", "X", 2025, 1), (None, "n", None, None, None)])
    t.refresh(a, T0)
    t.append(_df(spark, [(2, "b", "Y", 2025, 2)]), T0 + dt.timedelta(days=31))
    t.upsert(_df(spark, [(1, "a2", "X", 2025, 1), (None, "m", "X", 2025, 1)]), ["id"], T0 + dt.timedelta(days=62))
    t.delete_where(F.col("v") == F.lit(None), T0 + dt.timedelta(days=90))
    t.delete_where(F.col("id") == 2, T0 + dt.timedelta(days=120))
    assert rows_of(t.read(1)) == rows_of(a)
    assert len(rows_of(t.read(2))) == 4
    # Upsert removes every row of id 1 and keeps the NULL-id row (NULL never matches).
    assert rows_of(t.read(3)) == rows_of(_df(spark, [(2, "b", "Y", 2025, 2), (None, "n", None, None, None),
                                                     (1, "a2", "X", 2025, 1), (None, "m", "X", 2025, 1)]))
    assert t.read(4).count() == 4  # a NULL predicate keeps every row
    assert t.read(5).filter("id = 2").count() == 0
    assert t.row_counts() == {1: 3, 2: 4, 3: 4, 4: 4, 5: 3}
    assert rows_of(t.read(1)) == rows_of(a)


def test_time_travel_and_errors(spark, tmp_root):
    t = _t(spark, tmp_root)
    t.refresh(_df(spark, [(1, "a", "X", 2025, 1)]), T0)
    t.refresh(_df(spark, [(2, "b", "X", 2025, 2)]), T0 + dt.timedelta(days=40))
    assert t.resolve("@20250101") == 1
    assert t.resolve(dt.date(2025, 2, 10)) == 2
    with pytest.raises(H.SnapshotNotFound):
        t.resolve("@20241231")
    with pytest.raises(H.SnapshotNotFound):
        t.read(7)


def test_unlogged_write_is_invisible(spark, tmp_root):
    t = _t(spark, tmp_root)
    t.refresh(_df(spark, [(1, "a", "X", 2025, 1)]), T0)
    t._write_rows(_df(spark, [(9, "z", "X", 2025, 1)]), F.lit(2).cast("bigint"), "abandoned")
    assert rows_of(t.read()) == [(1, "a", "X", 2025, 1)]
    e = t.refresh(_df(spark, [(3, "c", "X", 2025, 1)]), T0)
    assert e.snapshot_id == 2 and rows_of(t.read()) == [(3, "c", "X", 2025, 1)]


def test_rollback_and_retention(spark, tmp_root):
    t = _t(spark, tmp_root)
    for i in range(1, 14):
        t.refresh(_df(spark, [(i, str(i), "X", 2025, 1)]), T0 + dt.timedelta(days=i))
    t.rollback(3)
    assert rows_of(t.read()) == [(3, "3", "X", 2025, 1)]
    assert t.latest().parent_snapshot_id == 13
    removed = t.retain_last(12)
    assert removed == [1, 2]
    assert [e.snapshot_id for e in t.entries()] == list(range(3, 15))
    assert rows_of(t.read(14)) == [(3, "3", "X", 2025, 1)]
    with pytest.raises(H.SnapshotNotFound):
        t.read(2)


def test_replace_where_one_snapshot(spark, tmp_root):
    t = _t(spark, tmp_root)
    t.refresh(_df(spark, [(1, "a", "X", 2025, 1), (2, "b", "X", 2025, 2)]), T0)
    e = t.replace_where(F.col("month") == 1, _df(spark, [(1, "a2", "X", 2025, 1)]), T0)
    assert e.snapshot_id == 2 and len(t.entries()) == 2
    assert rows_of(t.read()) == [(1, "a2", "X", 2025, 1), (2, "b", "X", 2025, 2)]


def test_changes_rules(spark):
    cols = ["id", "v"]
    old = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "n1")], "id bigint, v string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (None, "n2")], "id bigint, v string")
    got = rows_of(H.changes(old, new, "id", cols))
    assert got == sorted([("UPDATE", 2, "B"), ("DELETE", 3, "c"), ("INSERT", 4, "d"),
                          ("INSERT", None, "n2"), ("DELETE", None, "n1")], key=repr)


def test_every_write_of_a_long_chain_is_one_snapshot(spark, tmp_root):
    t = H.VersionedTable(spark, tmp_root, ["country", "year", "month"])
    t.refresh(_df(spark, [(0, "a", "X", 2025, 1)]), T0, run_key="batch:0")
    for i in range(1, 36):
        entry = t.append(_df(spark, [(i, "a", "X", 2025, 1)]), T0, run_key=f"batch:{i}")
        assert entry.snapshot_id == i + 1
    assert [e.operation for e in t.entries()] == ["refresh"] + ["append"] * 35
    assert sorted(r["id"] for r in t.read().collect()) == list(range(36))


def test_changes_over_a_key_of_two_columns(spark):
    old = spark.createDataFrame([("s", 1, 1.0), ("s", 2, 2.0), ("r", None, 3.0)], "station string, day int, v double")
    new = spark.createDataFrame([("s", 1, 1.5), ("s", 3, 2.0), ("r", None, 3.0)], "station string, day int, v double")
    got = rows_of(H.changes(old, new, ["station", "day"], ["station", "day", "v"]))
    assert got == sorted([("UPDATE", "s", 1, 1.5), ("DELETE", "s", 2, 2.0), ("INSERT", "s", 3, 2.0)], key=repr)


def test_query_binds_a_past_state(spark, tmp_root):
    t = _t(spark, tmp_root)
    t.refresh(_df(spark, [(1, "a", "X", 2025, 1), (2, "b", "X", 2025, 1)]), T0)
    t.refresh(_df(spark, [(3, "c", "Y", 2025, 2)]), T0 + dt.timedelta(days=40))
    sql = "SELECT country, count(*) AS n FROM data GROUP BY country"
    assert rows_of(t.query(sql)) == [("Y", 1)]
    assert rows_of(t.query(sql, as_of="@20250101")) == [("X", 2)]
    assert rows_of(t.query(sql, snapshot_id=1)) == [("X", 2)]
