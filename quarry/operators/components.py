"""Connected components of an edge list, as iterative DataFrame jobs.

Alternating star contractions: every vertex first hands its larger neighbours to the smallest vertex
it sees, then hands its smaller neighbours and itself to the smallest of them. The edges turn into
one star per component, centred on its smallest vertex, in a number of rounds that grows with the
logarithm of the longest chain. Edges are first contracted within each partition, which settles
most components at once. The loop ends only when nothing changes, so labels are always final.

Each round checkpoints its edges to the session's shared checkpoint folder: lineage stays short and
a lost executor costs one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of one partition as stars around the smallest vertex of each local component."""
    parent: dict = {}

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    stars = [(x, top) for x in list(parent) if (top := root(x)) != x]
    if stars:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*stars)], names=["u", "v"])


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    handed = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
    return handed.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex, component`` where ``component`` is the smallest vertex id of its component.

    ``vertices`` has one column ``v``; ``edges`` has columns ``a`` and ``b`` (undirected) of the same
    type, whole numbers or text. Edges with a null end and self-loops link nothing.
    """
    checkpoint_root(vertices.sparkSession)
    kind = vertices.schema["v"].dataType.simpleString()
    linked = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).filter("u != v")
    stars = linked.mapInArrow(_contract, f"u {kind}, v {kind}").distinct().checkpoint()

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    before = state(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = state(stars)
        if after == before:
            break
        before = after
    found = vertices.distinct().join(stars.withColumnRenamed("u", "vertex"), F.col("vertex") == vertices["v"], "left")
    return found.select(vertices["v"].alias("vertex"), F.coalesce(stars["v"], vertices["v"]).alias("component"))
