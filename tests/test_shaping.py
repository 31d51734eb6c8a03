import math

from pyspark.sql import functions as F

from quarry.context import RunContext
from quarry.operators.dedup import distinct_rows, first_per_key, latest_per_key
from quarry.operators.shaping import expand_series, fill_default, project_typed, require_keys, stamp_run


def test_shaping_operators(spark):
    df = spark.createDataFrame([(1, "2.5", None), (None, "x", float("nan")), (3, None, 1.0)], "k int, s string, d double")
    typed = project_typed(df, {"key": ("k", "bigint"), "value": (F.col("s").try_cast("double"), "double")})
    assert typed.dtypes == [("key", "bigint"), ("value", "double")]
    assert [r[0] for r in require_keys(df, ["k"]).collect()] == [1, 3]
    filled = [r[0] for r in df.select(fill_default("d", 0.0)).collect()]
    assert filled[0] == 0.0 and math.isnan(filled[1]) and filled[2] == 1.0  # NaN is not NULL
    ranges = spark.createDataFrame([(0, 2), (5, 4), (3, 3)], "a int, b int")
    got = sorted((r["a"], r["i"]) for r in expand_series(ranges, F.col("a"), F.col("b"), "i").collect())
    assert got == [(0, 0), (0, 1), (0, 2), (3, 3)]  # an empty range gives no rows
    stamped = stamp_run(df, RunContext(country="NRV")).first()
    assert (stamped["year"], stamped["month"], stamped["country"]) == (2025, 11, "NRV")


def test_dedup_operators(spark):
    rows = [(1, "b", 1), (1, None, 0), (1, "a", 2), (None, "z", 5), (None, "y", 6), (2, "c", 1), (2, "c", 1)]
    df = spark.createDataFrame(rows, "id int, area string, t int")
    first = {r["id"]: r["area"] for r in first_per_key(df, ["id"], ["area", "t"]).collect()}
    assert first == {1: "a", None: "y", 2: "c"}  # NULL sorts last; NULL keys form one group
    latest = {r["id"]: r["t"] for r in latest_per_key(df, ["id"], "t").collect()}
    assert latest == {1: 2, None: 6, 2: 1}
    assert distinct_rows(df).count() == 6


def test_aggregate_helpers(spark):
    import datetime as dt

    from quarry.operators.aggregates import count_by, high_water_mark, query, top_k

    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "k string, v int")
    assert {r["k"]: r["count"] for r in count_by(df, "k").collect()} == {"a": 2, None: 1, "b": 1}
    assert [r["n"] for r in query(df, "SELECT count(*) AS n FROM data WHERE v > 1").collect()] == [3]
    ranked = top_k(df, 2, [F.desc("v")]).collect()
    assert [(r["rank"], r["v"]) for r in ranked] == [(1, 4), (2, 3)]
    default = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    empty = spark.createDataFrame([], "t timestamp")
    row = high_water_mark(empty, "t", default).first()
    assert row["rows_considered"] == 0 and row["mark"].replace(tzinfo=None) == dt.datetime(2020, 1, 1)
