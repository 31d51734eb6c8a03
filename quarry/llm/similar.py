"""Documents linked by the Jaccard similarity of their word shingles.

Two documents link when their sets of shingles overlap by at least the threshold. The join is exact
and never lists all pairs of a group:

1. Each text becomes a set of 64-bit shingle hashes; equal sets collapse into one class.
2. A class can only link if enough of the first shingles of its set, in hash order, occur in another
   class. Counting that takes part of each set and leaves few classes.
3. The shingles of these are ordered by rarity. Classes that share one of the shingles a linked pair
   must have in common fall into the same block.
4. In each block a T-occurrence search finds the links: for every set it merges the short inverted
   lists, then probes the long ones by binary search (DivideSkip), and keeps those that reach the
   required overlap. A large block is cut into tiles of bounded size.
5. The links found, at most one per set and tile besides their number, join classes into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import distinct_sets, mixed, shingles_of, spaced_words, sums_by, text_slices, with_text_columns, words_of
from quarry.operators.components import connected_components
from quarry.operators.parallel import broadcast_if_small
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

LEAST_BUCKETS = 256
BUCKET_SHINGLES = 2_000_000
TILE_SETS = 2_000


def _sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``shingles, bounds, class`` of consecutive texts; the class identifies the set."""
    for _, _, data, offsets in text_slices(column):
        words = words_of(data, offsets, spaced_words())
        values, first = shingles_of(words, width)
        values, bounds = distinct_sets(values, words.texts[first], len(offsets) - 1)
        yield values, bounds, mixed(sums_by(mixed(values), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _joined(parts: list[np.ndarray], kind: str) -> np.ndarray:
    return np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)


def _ragged(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _picked(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``values`` that ``chosen`` marks, and their bounds."""
    sizes = np.diff(bounds)
    return values[np.repeat(chosen, sizes)], np.concatenate([[0], np.cumsum(sizes[chosen])])


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def compute(column: pa.Array) -> list[pa.Array]:
        made = [(np.diff(bounds), group) for _, bounds, group in _sets(column, width)]
        n = _joined([m[0] for m in made], "int64")
        return [pa.array(n), pa.array(_joined([m[1] for m in made], "int64"), mask=n == 0)]

    return with_text_columns(docs, compute, "n_shingles long, class long", keep=["doc_id"])


def _spare(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its ``n`` shingles a set can lack in a partner."""
    return n * (100 - percent) // 100


def _maybe_linked(docs: DataFrame, classes: DataFrame, shingles: int, width: int, percent: int) -> DataFrame:
    """Classes that share enough of their first shingles, in hash order, with other classes.

    Of any two linked sets, the first ``spare + k`` shingles in a common order have ``k`` in common.
    ``k`` is a tenth of the set; the partner may be smaller, and its ``k`` too.
    """
    buckets = max(LEAST_BUCKETS, shingles * 3 // 10 // BUCKET_SHINGLES)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for values, bounds, group in _sets(batch.column(0), width):
                sizes = np.diff(bounds)
                take = np.minimum(sizes, _spare(sizes, percent) + (sizes + 9) // 10)
                first = np.arange(len(values)) - np.repeat(bounds[:-1], sizes) < np.repeat(take, sizes)
                parts.append((values[first], np.repeat(group, take)))
            values, owner = _joined([p[0] for p in parts], "uint64"), _joined([p[1] for p in parts], "int64")
            order = np.lexsort((owner, values))
            values, owner = values[order], owner[order]
            new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[: len(values)]
            values, owner = values[new], owner[new]
            head = np.append(True, values[1:] != values[:-1])[: len(values)]
            runs = np.diff(np.append(np.flatnonzero(head), len(values)))
            here = np.repeat(runs > 1, runs)  # shared within these texts: counted now, sent once
            known, times = np.unique(owner[here], return_counts=True)
            bucket = (mixed(values[head]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            sent, by, counted = values[head][order], owner[head][order], here[head][order]
            rows = [(int(b), sent[x:y].tobytes(), by[x:y].tobytes(), np.packbits(counted[x:y]).tobytes()) for b in np.flatnonzero(np.diff(cuts)) for x, y in [cuts[b : b + 2]]]
            if len(known):
                rows.append((int(known[0] % buckets), b"", known.tobytes(), times.astype(np.int32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "shingles", "owners", "counted"])

    def shared(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sent = [r for r in rows if r["shingles"]]
        known = [r for r in rows if not r["shingles"]]
        values = _joined([np.frombuffer(r["shingles"], np.uint64) for r in sent], "uint64")
        owner = _joined([np.frombuffer(r["owners"], np.int64) for r in sent], "int64")
        counted = _joined([np.unpackbits(np.frombuffer(r["counted"], np.uint8))[: len(r["shingles"]) // 8] for r in sent], "bool")
        order = np.lexsort((owner, values))
        values, owner, counted = values[order], owner[order], counted[order]
        same = values[1:] == values[:-1]
        differ = same & (owner[1:] != owner[:-1])
        head = np.flatnonzero(np.concatenate([[True], ~same])) if len(values) else np.zeros(0, int)
        runs = np.diff(np.append(head, len(values)))
        several = np.repeat(np.add.reduceat(np.concatenate([[0], differ]), head) > 0, runs) if len(head) else np.zeros(0, bool)
        once = np.concatenate([[True], ~(same & ~differ)])[: len(values)]
        more, times = np.unique(owner[several & once & ~counted], return_counts=True)
        owners = [more, *(np.frombuffer(r["owners"], np.int64) for r in known)]
        counts = [times, *(np.frombuffer(r["counted"], np.int32) for r in known)]
        return pa.table({"class": _joined(owners, "int64"), "times": _joined(counts, "int64")})

    packed = docs.select("text").mapInArrow(emit, "bucket long, shingles binary, owners binary, counted binary")
    times = packed.groupBy("bucket").applyInArrow(shared, "class long, times long").groupBy("class").agg(F.sum("times").alias("times"))
    least = F.ceil(F.ceil(F.col("n_shingles") * percent / 100) / 10)
    return classes.join(times, "class").filter(F.col("times") >= least).select("class", "doc_id")


def _full_sets(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """``class, shingles`` of the chosen classes, each read from one of its documents."""
    rows = docs.join(broadcast_if_small(chosen, 1_000_000), "doc_id")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, at = batch.column(1).to_numpy(), 0
            for values, bounds, group in _sets(batch.column(0), width):
                right = group == wanted[at : at + len(group)]  # else another text with the same id
                at += len(group)
                values, bounds = _picked(values.view(np.int64), bounds, right)
                yield pa.RecordBatch.from_arrays([pa.array(group[right]), _ragged(values, bounds)], names=["class", "shingles"])

    return rows.select("text", "class").mapInArrow(emit, "class long, shingles array<long>").dropDuplicates(["class"])


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``class, n, shingles, block``: only shingles that several sets have; linked sets share a block."""
    rows = sets.select("class", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = rows.groupBy("shingle").agg(F.count("*").alias("df")).filter("df > 1")
    ordered = rows.join(often, "shingle").groupBy("class", "n").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("by_rarity"))
    must = F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - F.size("by_rarity"))  # the rest of the prefix has no partner
    shared = ordered.filter(must > 0).select("class", "n", F.col("by_rarity.shingle").alias("shingles"), must.cast("int").alias("must")).checkpoint()
    prefix = shared.select("class", F.explode(F.slice("shingles", F.lit(1), F.col("must"))).alias("shingle"))
    hubs = prefix.groupBy("shingle").agg(F.min("class").alias("hub"), F.count("*").alias("df")).filter("df > 1")
    edges = prefix.join(hubs, "shingle").select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct()
    blocks = connected_components(shared.select(F.col("class").alias("v")), edges)
    return shared.join(blocks.select(F.col("vertex").alias("class"), F.col("component").alias("block")), "class").drop("must")


def divide_skip(query: np.ndarray, lists: dict[int, np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Members of at least ``least`` of the query's inverted lists, and of how many.

    All but the ``least - 1`` longest lists are merged: a result must be on one of them. The sort of
    their concatenation does the work of the heap for all elements at once. What can still reach
    ``least`` is looked up in the long lists by binary search, the shortest first.
    """
    own = sorted((lists[s] for s in query.tolist() if s in lists), key=len)
    if len(own) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    short, long = own[: len(own) - least + 1], own[len(own) - least + 1 :]
    found, times = np.unique(np.concatenate(short), return_counts=True)
    for k, members in enumerate(long):
        alive = times + (len(long) - k) >= least
        found, times = found[alive], times[alive]
        if not len(found):
            break
        at = np.minimum(np.searchsorted(members, found), len(members) - 1)
        times = times + (members[at] == found)
    return found[times >= least], times[times >= least]


def _tile_links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        name, size = table["class"].to_numpy(), table["n"].to_numpy().astype(np.int64)
        copies, side = table["copies"].to_numpy(), table["side"].to_numpy()
        column = table["shingles"].combine_chunks()
        bounds, values = column.offsets.to_numpy(), column.values.to_numpy()
        owner = np.repeat(np.arange(len(name)), np.diff(bounds))
        values = values[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        indexed = side[owner] != 1
        order = np.lexsort((owner[indexed], values[indexed]))
        keys, members = values[indexed][order], owner[indexed][order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        lists = dict(zip(keys[heads].tolist(), np.split(members, heads[1:])))
        parent, count = np.arange(len(name)), np.zeros(len(name), np.int64)

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for q in np.flatnonzero(side != 0):
            found, times = divide_skip(values[bounds[q] : bounds[q + 1]], lists, int(-(-size[q] * percent // 100)))
            linked = found[(100 * times >= percent * (size[q] + size[found] - times)) & (found != q)]
            count[q] += copies[linked].sum()
            if side[q] == 1:  # the two halves of a tile: each pair is met once
                np.add.at(count, linked, copies[q])
            for other in linked.tolist():
                a, b = root(int(q)), root(other)
                parent[max(a, b)] = min(a, b)
        at = np.flatnonzero(count)
        return pa.table({"class": name[at], "other": name[[root(int(x)) for x in at]] if len(at) else name[:0], "links": count[at]})

    return links


def _links(blocks: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``class, other, links``: for each set and tile one set that it is connected with, and how many
    documents of other sets it links with there.

    ``side`` is 2 where a tile joins a part of a block with itself, else 0 and 1 for its two parts.
    """
    parts = blocks.groupBy("block").agg(F.ceil(F.count("*") / TILE_SETS).cast("int").alias("parts"), F.count("*").alias("members")).filter("members > 1")
    rows = blocks.join(parts, "block").join(classes.select("class", "copies"), "class")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int"))
    tiles = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.select(
        "class", "n", "copies", "shingles", "block", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
        F.when(F.col("part") == F.col("with"), 2).when(F.col("part") < F.col("with"), 0).otherwise(1).alias("side"),
    )
    return tiles.groupBy("block", "low", "high").applyInArrow(_tile_links(percent), "class long, other long, links long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for each row of ``docs`` (``doc_id``, ``text``).

    Words end at ASCII white space and A-Z count as a-z. A text of fewer than ``width`` words has one
    shingle with all of them. ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``n_links`` the number of documents that a document links with directly. Null, empty and blank
    texts have no shingles and link with nothing; a row without an id links with its exact copies
    only. Rows that repeat an id count as documents of their own. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signatures = _signatures(docs, width).checkpoint()
    classes = signatures.dropna(subset=["class"]).groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles")).checkpoint()
    shingles = signatures.agg(F.sum("n_shingles")).first()[0] or 0
    maybe = _maybe_linked(docs, classes, shingles, width, percent)
    blocks = _blocks(_full_sets(docs, maybe.checkpoint(), width).checkpoint(), percent)
    links = _links(blocks, classes, percent).checkpoint()
    joined = connected_components(links.select(F.col("class").alias("v")), links.select(F.col("class").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    grouped = classes.join(joined.select(F.col("vertex").alias("class"), "component"), "class", "left").join(counts, "class", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "class"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = grouped.join(smallest, "component").select("class", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    found = signatures.join(known.filter("n_links > 0"), "class", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document: five-word shingles, Jaccard similarity 0.8."""
    return similar_documents(read_table(spark, root, "documents"))
