"""Documents ranked for stated texts by the words they share, over an index stratified by length.

The weight of a word in a document depends on how often it occurs there and on the document's length,
which enters as a whole number. Documents with the same number form a stratum. Within it only the
occurrences count, so the worth of each different number of occurrences is computed once. The best
that any document of a stratum could reach for a text gives the order of the visits, and strata that
can't reach the ranks found so far are left out for that text. Strata are sorted over range
partitions, which split a length that many documents share; only the ranks of each partition meet.

The searched texts go to the tasks in blocks of bounded size, one search for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import gathered, plain_words, text_slices, with_text_columns, words_of
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

BLOCK_ITEMS = 1_000
BLOCK_TERMS = 200_000
SCORES_AT_ONCE = 1 << 21
NO_ID = np.iinfo(np.int64).max


def _item_terms(column: pa.Array) -> list[pa.Array]:
    found = []
    for _, _, data, offsets in text_slices(column):
        words = words_of(data, offsets, plain_words())
        found += [np.unique(own).view(np.int64) for own in np.split(words.hashes, words.bounds[1:-1])]
    return [pa.array(found, pa.list_(pa.int64()))]


def term_occurrences(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, times`` of every document with a word: the number of its words, which of
    ``terms`` (hashes, ascending) it holds, by their places there, and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                words = words_of(data, offsets, plain_words())
                at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                known = terms[at] == words.hashes
                pairs, times = np.unique(words.texts[known] << 32 | at[known], return_counts=True)
                bounds = pa.array(np.searchsorted(pairs >> 32, np.arange(last - first + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v, pa.int32())) for v in (pairs & 0xFFFFFFFF, times)]
                made = pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(words.counts, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])
                yield made.filter(pa.array(words.counts > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class Ranks:
    """The best documents for each of ``items`` texts so far; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        item, score, doc = (np.concatenate(x) for x in ((self.item, item), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        best = order[place < self.k]
        self.item, self.score, self.doc = item[place < self.k], score[best], doc[best]
        full = place == self.k - 1
        self.least[item[full]] = score[order[full]]


def _visit(ranks: Ranks, m: np.ndarray, docs: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray, weights: np.ndarray, owners: tuple[np.ndarray, np.ndarray]) -> None:
    """Rank ``docs``, whose ``m`` ascend, by their occurrences: ``times`` of ``term`` in the ``doc``-th of them."""
    items = len(ranks.least)

    def worth(times: np.ndarray, m: np.ndarray | int) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + 8 * m)

    def shared_out(term: np.ndarray, row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """The sum of ``value`` for each row and text that has the term."""
        item, bounds = gathered(*owners, term)
        total, sizes = np.zeros(rows * items, np.int64), np.diff(bounds)
        np.add.at(total, np.repeat(row * items, sizes) + item, np.repeat(weights[term] * value, sizes))
        return total.reshape(rows, items)

    # a stratum of very many documents is visited in parts
    at_once = max(1, SCORES_AT_ONCE // items)
    opens = np.flatnonzero(np.append(True, (m[1:] != m[:-1]) | (np.arange(1, len(m)) % at_once == 0)))
    stratum = np.searchsorted(opens, doc, "right") - 1
    order = np.lexsort((times, term, stratum))
    last = order[np.append((np.diff(stratum[order]) != 0) | (np.diff(term[order]) != 0), True)]
    bound = shared_out(term[last], stratum[last], worth(times[last], m[doc[last]]), len(opens))
    inside = np.searchsorted(doc, np.append(opens, len(docs)))
    for s in np.argsort(-bound.max(axis=1), kind="stable"):
        open_to = bound[s] >= ranks.least
        if not open_to.any():
            continue
        here, first = slice(inside[s], inside[s + 1]), opens[s]
        different, which = np.unique(times[here], return_inverse=True)
        size = (opens[s + 1] if s + 1 < len(opens) else len(docs)) - first
        scores = shared_out(term[here], doc[here] - first, worth(different, m[first])[which], size)
        row, item = np.nonzero((scores >= ranks.least) & open_to)
        ranks.add(item, scores[row, item], docs[first + row])


def _search(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """``item, rank, doc_id, score`` for the texts with the ``terms`` of ``rows``, by their places there."""
    spark = docs.sparkSession
    sizes = [len(r["terms"]) for r in rows]
    terms, term = np.unique(np.concatenate([np.array(r["terms"], np.int64) for r in rows]).view(np.uint64), return_inverse=True)
    order = np.argsort(term, kind="stable")
    owners = np.repeat(np.arange(len(rows)), sizes)[order], np.searchsorted(term[order], np.arange(len(terms) + 1))
    path = new_work_dir(spark, "term-occurrences")
    term_occurrences(docs, terms).write.parquet(path)
    index = spark.read.parquet(path)
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(terms), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = Ranks(len(rows), k)
        for batch in batches:
            m, ids, lists, times = batch.columns
            if len(m):
                doc = np.repeat(np.arange(len(m)), np.diff(lists.offsets.to_numpy()))
                _visit(ranks, m.to_numpy(), ids.fill_null(NO_ID).to_numpy(), doc, lists.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64), weights, owners)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ranks.item, ranks.doc, ranks.score)], names=["item", "doc", "score"])

    strata = index.filter(F.size("terms") > 0).select(F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms}L").alias("m"), "doc_id", "terms", "times")
    found = strata.repartitionByRange("m", "doc_id").sortWithinPartitions("m").mapInArrow(rank, "item long, doc long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("item", "rank", F.expr(f"nullif(doc, {NO_ID}L)").alias("doc_id"), "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents (``doc_id``, ``text``) that score highest for each item.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. A term weighs the
    more the fewer documents hold it, and its occurrences count for less in longer documents. Equal
    scores go to the smaller ``doc_id``; documents without one come last among them. Documents that
    share no term with an item, or only one that all documents hold, are never listed, so null and
    empty texts on either side give no rows.
    Each row of ``items`` (``item_id``, ``text``) is searched on its own, exact repeats once.
    """
    cut = with_text_columns(items.select("item_id", "text"), _item_terms, "terms array<long>", keep=["item_id"])
    cut = cut.filter(F.size("terms") > 0).distinct()
    n, size = cut.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = 1 + max(n // BLOCK_ITEMS, size // BLOCK_TERMS)
    spark, schema, parts = docs.sparkSession, items.select("item_id").schema, []
    for block in range(blocks):
        rows = cut.filter(F.pmod(F.xxhash64("terms"), F.lit(blocks)) == block).collect()
        if rows:
            names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item long, item_id {schema[0].dataType.simpleString()}")
            parts.append(_search(docs, rows, k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    none = spark.createDataFrame([], f"item_id {schema[0].dataType.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, parts) if parts else none


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


_TERMS = r"regexp_extract_all(translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
BENCHMARK_MATCHES_SQL = f"""
WITH words AS (SELECT doc_id, unnest({_TERMS.format("text")}) AS term FROM documents),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS n_terms FROM sizes),
times AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM times, totals GROUP BY term, n_docs),
wanted AS (SELECT DISTINCT item_id, unnest({_TERMS.format("text")}) AS term FROM benchmark),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms)))) AS BIGINT) AS score
  FROM wanted JOIN times USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
