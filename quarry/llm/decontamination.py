"""Benchmark passages inside documents, by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document contains a window only if it
has all its three-word shingles, so it is enough to join on one of them: the one that the documents
have least often. Each meeting fixes where the window would have to lie. It must fit between the
ends of the text, and then all of its words are compared.

Items go to the tasks in blocks of bounded size, one pass over the documents for each block, so the
benchmark may be larger than the memory of a task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import Words, distinct_sets, gathered, plain_words, shingles_of, text_slices, with_text_columns, words_of
from quarry.sources.tables import read_table

BLOCK_WORDS = 1_000_000
SHINGLE = 3
FILTER_BITS = 22


class Windows(NamedTuple):
    """The different windows of a block of items, and the shingle by which each is found."""

    items: list[str | None]
    words: np.ndarray  # of all items, one after the other
    item: np.ndarray  # the items of each window, one window after the other
    item_bounds: np.ndarray
    start: np.ndarray  # first word of each window in ``words``
    length: np.ndarray
    shingle: np.ndarray  # hash of the rarest shingle, ascending
    offset: np.ndarray  # its place in the window


def _item_words(column: pa.Array) -> list[pa.Array]:
    found = []
    for _, last, data, offsets in text_slices(column):
        words = words_of(data, offsets, plain_words())
        found += [h.tobytes() for h in np.split(words.hashes, words.bounds[1:-1])]
    return [pa.array(found, pa.binary()), pa.array([len(f) // 8 for f in found], pa.int64())]


def _bounds(rows: list) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(b"".join(r["words"] for r in rows), np.uint64)
    return words, np.concatenate([[0], np.cumsum([len(r["words"]) // 8 for r in rows])])


def _shingles_by_width(words: Words, widths) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Runs of exactly the given numbers of words: ``hashes, first words``."""
    found = {}
    for width in widths:
        values, at = shingles_of(words, width)
        whole = np.repeat(words.counts, words.counts)[at] >= width
        found[width] = values[whole], at[whole]
    return found


def _member_filter(values: np.ndarray) -> np.ndarray:
    """Marks the low bits of ``values``: most others are told apart by one look."""
    marks = np.zeros(1 << FILTER_BITS, bool)
    marks[values & np.uint64(len(marks) - 1)] = True
    return marks


def _frequencies(docs: DataFrame, wanted: np.ndarray, widths: list[int]) -> dict[int, int]:
    """How often the documents have each of the ``wanted`` shingles."""
    marks = _member_filter(wanted)

    def count(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                for values, _ in _shingles_by_width(words_of(data, offsets, plain_words()), widths).values():
                    values = values[marks[values & np.uint64(len(marks) - 1)]]
                    at = np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)
                    total += np.bincount(at[wanted[at] == values], minlength=len(wanted))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["at", "times"])

    rows = docs.select("text").mapInArrow(count, "at long, times long").groupBy("at").agg(F.sum("times").alias("times"))
    return {r["at"]: r["times"] for r in rows.toLocalIterator()}


def _windows(docs: DataFrame, rows: list, width: int) -> Windows:
    words, bounds = _bounds(rows)
    sizes = np.diff(bounds)
    item = np.repeat(np.arange(len(rows)), np.maximum(sizes - width + 1, 1))
    start = np.concatenate([np.arange(max(n - width + 1, 1)) + b for n, b in zip(sizes, bounds)])
    length = np.minimum(sizes[item], width)
    own = Words(words, bounds, bounds, bounds)
    _, first, window = np.unique(shingles_of(own, width)[0], return_index=True, return_inverse=True)
    item, item_bounds = distinct_sets(item, window, len(first))
    start, length = start[first], length[first]
    widths = sorted({int(min(SHINGLE, n)) for n in length})
    by_width = _shingles_by_width(own, widths)
    wanted = np.unique(np.concatenate([v for v, _ in by_width.values()]))
    times = np.zeros(len(wanted), np.int64)
    for at, n in _frequencies(docs, wanted, widths).items():
        times[at] = n
    shingle, offset, least = np.zeros(len(start), np.uint64), np.zeros(len(start), np.int64), np.full(len(start), np.iinfo(np.int64).max)
    for size, (values, at) in by_width.items():
        value, often = np.zeros(len(words), np.uint64), np.zeros(len(words), np.int64)
        value[at], often[at] = values, times[np.searchsorted(wanted, values)]
        for shift in range(width - size + 1):
            fits = np.flatnonzero((np.minimum(length, SHINGLE) == size) & (shift + size <= length))
            better = fits[often[start[fits] + shift] < least[fits]]
            shingle[better], offset[better], least[better] = value[start[better] + shift], shift, often[start[better] + shift]
    order = np.argsort(shingle, kind="stable")
    return Windows([r["item_id"] for r in rows], words, *gathered(item, item_bounds, order), start[order], length[order], shingle[order], offset[order])


def _occurrences(words: Words, windows: Windows, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``window, first word`` of every occurrence."""
    ends = np.repeat(words.bounds[1:], words.counts)
    begins = np.repeat(words.bounds[:-1], words.counts)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for values, at in _shingles_by_width(words, sorted(set(np.minimum(windows.length, SHINGLE).tolist()))).values():
        near = marks[values & np.uint64(len(marks) - 1)]
        values, at = values[near], at[near]
        low, high = np.searchsorted(windows.shingle, values), np.searchsorted(windows.shingle, values, "right")
        times = high - low
        window = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at = np.repeat(at, times)
        first = at - windows.offset[window]
        fits = (first >= begins[at]) & (first + windows.length[window] <= ends[at]) if len(at) else np.zeros(0, bool)
        window, first = window[fits], first[fits]
        for k in range(int(windows.length.max())):
            more = k < windows.length[window]
            same = ~more
            same[more] = words.hashes[first[more] + k] == windows.words[windows.start[window[more]] + k]
            window, first = window[same], first[same]
        found.append((window, first))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _ragged(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def _mark(windows: Windows):
    marks = _member_filter(windows.shingle)

    def compute(text: pa.Array, before: pa.Array, known: pa.Array) -> list[pa.Array]:
        counts, hits, spans, items = [], [], [], []
        for first_row, last_row, data, offsets in text_slices(text):
            words = words_of(data, offsets, plain_words())
            window, first = _occurrences(words, windows, marks)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + windows.length[window], -1)
            own = np.searchsorted(words.bounds, first, "right") - 1
            for row in range(first_row, last_row):  # what earlier blocks have found
                if len(pairs := before[row].values):
                    for a, b in np.asarray(pairs).reshape(-1, 2) + words.bounds[row - first_row]:
                        edges[a] += 1
                        edges[b] -= 1
            hit = np.cumsum(edges)[:-1] > 0
            opens, closes = hit.copy(), hit.copy()
            heads, tails = words.bounds[:-1][words.counts > 0], words.bounds[1:][words.counts > 0] - 1
            opens[1:] &= ~hit[:-1]
            closes[:-1] &= ~hit[1:]
            opens[heads], closes[tails] = hit[heads], hit[tails]
            opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            text_of = np.searchsorted(words.bounds, opens, "right") - 1
            flat = (np.stack([opens, closes], 1) - words.bounds[text_of][:, None]).ravel()
            spans.append((flat, 2 * np.bincount(text_of, minlength=last_row - first_row)))
            n_rows = last_row - first_row
            different, bounds = distinct_sets(window, own, n_rows)
            item, item_bounds = gathered(windows.item, windows.item_bounds, different)
            item, bounds = distinct_sets(item, np.repeat(np.repeat(np.arange(n_rows), np.diff(bounds)), np.diff(item_bounds)), n_rows)
            for row in range(n_rows):
                names = {windows.items[i] for i in item[bounds[row] : bounds[row + 1]]} - {None} | set(known[first_row + row].as_py())
                items.append(sorted(names))
            counts.append(words.counts)
            hits.append(np.diff(np.concatenate([[0], np.cumsum(hit)])[words.bounds]))
        flat = np.concatenate([s[0] for s in spans]) if spans else np.zeros(0, np.int64)
        sizes = np.concatenate([s[1] for s in spans]) if spans else np.zeros(0, np.int64)
        n, n_hit = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (counts, hits))
        return [pa.array(n, pa.int64()), pa.array(n_hit, pa.int64()), _ragged(pa.array(flat, pa.int64()), sizes), pa.array(items, pa.list_(pa.string()))]

    return compute


def with_benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 13, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids``.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. ``n_hit`` counts
    the words of a text inside an occurrence of a window of ``width`` words of an item (``item_id``,
    ``text``); a shorter item is one window. ``hit_spans`` lists them as first word and word after the
    last, one pair after the other. ``item_ids`` lists the items as text, without nulls or repeats.
    Null and empty texts have no words and null or empty items match nothing. ``keep`` names the
    columns of ``docs`` that stay (default: all).
    """
    added = "n_words long, n_hit long, hit_spans array<long>, item_ids array<string>"
    cut = with_text_columns(items.select(F.col("item_id").cast("string").alias("item_id"), "text"), _item_words, "words binary, n long", keep=["item_id"])
    cut = cut.filter("n > 0").distinct()
    blocks = 1 + (cut.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS
    keep = [c for c in (keep or docs.columns) if c not in ("n_words", "n_hit", "hit_spans", "item_ids")]
    found = docs.select(*dict.fromkeys([*keep, "text"])).withColumns({"hit_spans": F.array().cast("array<long>"), "item_ids": F.array().cast("array<string>")})
    for block in range(blocks):
        rows = cut.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        windows = _windows(docs, rows, width) if rows else Windows([], np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.int64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        left = [*keep, "text"] if block + 1 < blocks else keep
        found = with_text_columns(found, _mark(windows), added, ["text", "hit_spans", "item_ids"], list(dict.fromkeys(left)))
    return found


def is_contaminated():
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, from which items, and if that is too much."""
    found = with_benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated")
    )
