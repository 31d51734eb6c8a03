"""Connected components of chains, hubs and odd edges."""

from pyspark.sql import functions as F

from quarry.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    n = 1000
    vertices = spark.range(n + 2).select(F.col("id").alias("v"))
    edges = spark.range(n - 1).repartition(7).select(F.col("id").alias("b"), (F.col("id") + 1).alias("a"))
    got = {r["vertex"]: r["component"] for r in connected_components(vertices, edges).collect()}
    assert got == {v: 0 if v < n else v for v in range(n + 2)}


def test_nulls_loops_and_repeats_link_nothing(spark):
    vertices = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "v string")
    edges = spark.createDataFrame([("a", None), ("b", "b"), ("c", "b"), ("b", "c")], "a string, b string")
    got = sorted((r["vertex"], r["component"]) for r in connected_components(vertices, edges).collect())
    assert got == [("a", "a"), ("b", "b"), ("c", "b")]


def test_no_edges(spark):
    vertices = spark.createDataFrame([(1,), (2,)], "v long")
    edges = spark.createDataFrame([], "a long, b long")
    assert connected_components(vertices, edges).filter("vertex = component").count() == 2
