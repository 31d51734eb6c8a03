"""Nearest vectors by inner product, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then belongs to a leaf. A query opens the
branches of the tree in the order of what they promise, kept in a priority queue, and visits the
leaves it meets first. How many it has to visit is measured: some queries are compared with all
vectors, and the visits widen until enough of their true neighbours lie in visited leaves.

Vectors stay where they are. Queries travel to them in blocks of bounded size, and only what beats a
query's neighbours in the sample is sent on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.samples import about
from quarry.sources.tables import read_table

SAMPLE_VECTORS = 8_000
LEAF_VECTORS = 64
BRANCHES = 8
QUERY_BLOCK = 20_000
CALIBRATION_QUERIES = 300


class Tree:
    """Nodes with their centres; ``leaf`` numbers those without branches."""

    def __init__(self, vectors: np.ndarray):
        self.centres, self.spread, self.branches, self.leaf, self.leaves = [], [], [], [], 0
        self._grow(vectors, np.random.default_rng(0))
        self.centres, self.spread = np.array(self.centres), np.array(self.spread)

    def _grow(self, vectors: np.ndarray, rng: np.random.Generator) -> int:
        node, centre = len(self.branches), vectors.mean(axis=0)
        self.centres.append(centre)
        self.spread.append(np.linalg.norm(vectors - centre, axis=1).mean())
        self.branches.append([])
        self.leaf.append(-1)
        parts = _parts(vectors, rng) if len(vectors) > LEAF_VECTORS else []
        if len(parts) > 1:
            self.branches[node] = [self._grow(part, rng) for part in parts]
        else:
            self.leaf[node] = self.leaves
            self.leaves += 1
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centre at every fork."""
        found = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.branches[node]:
                found[rows] = self.leaf[node]
            elif len(rows):
                near = _nearest(vectors[rows], self.centres[self.branches[node]])
                waiting += [(b, rows[near == k]) for k, b in enumerate(self.branches[node])]
        return found

    def order(self, query: np.ndarray) -> list[int]:
        """All leaves, best first: the most promising open branch is always followed next."""
        promise = self.centres @ query + self.spread * np.linalg.norm(query)
        waiting, found = [(-promise[0], 0)], []
        while waiting:
            _, node = heapq.heappop(waiting)
            if self.branches[node]:
                for b in self.branches[node]:
                    heapq.heappush(waiting, (-promise[b], b))
            else:
                found.append(self.leaf[node])
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)


def _parts(vectors: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    centres = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
    for _ in range(12):
        near = _nearest(vectors, centres)
        centres = np.array([vectors[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(len(centres))])
    near = _nearest(vectors, centres)
    return [part for k in range(len(centres)) if len(part := vectors[near == k])]


class Queries(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    visits: np.ndarray  # query by leaf: whether it goes there
    least: np.ndarray  # score of its last neighbour in the sample


def _usable(column: str, size: int | None = None) -> Column:
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))
    return usable if size is None else usable & (F.size(column) == size)


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _found(vectors: DataFrame, tree: Tree, queries: Queries, k: int) -> DataFrame:
    """``query_id, vec_id, score, leaf``: for each query and batch of vectors, the best ``k`` at most."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1))
            leaf = tree.leaf_of(rows)
            hits = []
            for number in np.unique(leaf):
                here, asked = np.flatnonzero(leaf == number), np.flatnonzero(queries.visits[:, number])
                for part in np.array_split(asked, 1 + len(asked) * len(here) // 2_000_000):
                    score = queries.vectors[part] @ rows[here].T
                    q, v = np.nonzero(score >= queries.least[part][:, None] - 1e-9)
                    hits.append(np.stack([part[q], here[v]]))
            q, v = np.concatenate(hits, axis=1) if hits else np.zeros((2, 0), np.int64)
            other = queries.ids[q] != ids[v]
            q, v = q[other], v[other]
            score = np.concatenate([np.zeros(0)] + [(queries.vectors[q[a : a + 100_000]] * rows[v[a : a + 100_000]]).sum(axis=1) for a in range(0, len(q), 100_000)])
            order = np.lexsort((ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            columns = [queries.ids[q[best]], ids[v[best]], score[best], leaf[v[best]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score", "leaf"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score double, leaf long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 20, recall: float = 0.97) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors`` (``vec_id``, ``embedding``) where
    ``asked`` holds, its ``k`` nearest others by inner product, nearest first, then by smaller id.

    ``recall`` is the share of true neighbours that the calibration has to reach. Scores are exact.
    Rows with a null id take no part, nor do vectors that are null, empty, zero, of another length than
    most, or hold null or non-finite numbers. An id that repeats is asked once, with its smallest
    vector, and never finds itself. With fewer than ``k`` other vectors all are returned.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & _usable("embedding"))
    lengths = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.filter(_usable("embedding", lengths["size"]))
    sample = about(vectors, SAMPLE_VECTORS, "vec_id").toArrow()
    sample_ids, sample = sample["vec_id"].to_numpy(), _matrix(sample["embedding"])
    tree = Tree(sample)
    leaf_of_sample = tree.leaf_of(sample)
    queries = vectors.filter(asked).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def prepared(rows: DataFrame, visits: int) -> Queries:
        table = rows.toArrow()
        ids, own = table["vec_id"].to_numpy(), _matrix(table["embedding"])
        least, goes = np.full(len(ids), -np.inf), np.zeros((len(ids), tree.leaves), bool)
        for a in range(0, len(ids), 1000):
            score = own[a : a + 1000] @ sample.T
            score[ids[a : a + 1000, None] == sample_ids[None, :]] = -np.inf
            if score.shape[1] >= k:
                top = np.argpartition(score, -k, axis=1)[:, -k:]
                least[a : a + 1000] = np.take_along_axis(score, top, 1).min(axis=1)
                np.put_along_axis(goes[a : a + 1000], leaf_of_sample[top], True, 1)  # so that k are found
        for i, query in enumerate(own):
            goes[i, tree.order(query)[:visits]] = True
        return Queries(ids, own, goes, least)

    trial = prepared(about(queries, CALIBRATION_QUERIES, "vec_id"), tree.leaves)
    true = _best(_found(vectors, tree, trial, k), k).toArrow()
    places = {int(q): np.argsort(tree.order(v)) for q, v in zip(trial.ids, trial.vectors)}
    needed = np.sort([places[q][leaf] + 1 for q, leaf in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist())])
    visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else tree.leaves

    blocks = -(-queries.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], "query_id long, vec_id long, score double, leaf long")
    for block in range(blocks):
        part = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        found = found.unionByName(_found(vectors, tree, prepared(part, visits), k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
