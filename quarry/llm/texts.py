"""Whole texts as arrays: rows, words and shingles of an Arrow batch without a Python step per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 21
PART_BYTES = 1 << 23
WORDS_AT_ONCE = 1 << 13  # the temporary arrays for the letters of so many fit into a core's cache


def lower_table() -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def spaced_words() -> np.ndarray:
    """Bytes of words that end at ASCII white space."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def plain_words() -> np.ndarray:
    """Bytes of words made of lower-case letters, digits and everything beyond ASCII."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x61:0x7B] = table[0x80:] = True
    return table


def by_byte(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]`` for a table of 256 bytes or truth values, without the eight times larger index that numpy makes."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first row, row after the last, UTF-8 bytes, offsets`` of consecutive whole texts, about
    ``max_bytes`` at a time (one text may be longer). Null texts count as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def row_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in turn, about ``PART_BYTES`` at a time."""
    rows = max(1, len(batch) * PART_BYTES // max(batch.nbytes, PART_BYTES))
    for first in range(0, len(batch), rows):
        yield batch[first : first + rows]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly, equal for equal input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2^64."""
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(0, n - 1), base, np.uint64))])[:n]


class Words(NamedTuple):
    hashes: np.ndarray  # of each lower-cased word, in text order
    bounds: np.ndarray  # first word of each text, and the number of words at the end
    starts: np.ndarray  # first byte of each word
    lengths: np.ndarray  # bytes of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes; the stretches are not empty, ascend and do not overlap."""
    hashes = np.zeros(len(starts), np.uint64)
    if not len(starts):
        return hashes
    table = powers(0x9E3779B97F4A7C15, int(lengths.max()))
    for at in range(0, len(starts), WORDS_AT_ONCE):
        begin, size = starts[at : at + WORDS_AT_ONCE], lengths[at : at + WORDS_AT_ONCE]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first, size)
        letters = data[place + np.repeat(begin, size)].astype(np.uint64) + np.uint64(1)
        hashes[at : at + WORDS_AT_ONCE] = mixed(np.add.reduceat(letters * table[place], first) + size.astype(np.uint64))
    return hashes


def word_spans(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts, lengths`` of the longest runs of bytes in ``alphabet`` within a text."""
    inside = by_byte(alphabet, data)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1 - starts


def words_of(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> Words:
    """Words are the longest runs of bytes in ``alphabet`` within a text, compared in lower case."""
    data = by_byte(lower_table(), data)
    starts, lengths = word_spans(data, offsets, alphabet)
    return Words(span_hashes(data, starts, lengths), np.searchsorted(starts, offsets), starts, lengths)


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``hash, first word`` of every run of ``width`` words; a text of fewer words, but not none, has
    one run with all its words."""
    n = len(words.hashes)
    ends = np.repeat(words.bounds[1:], words.counts)
    left = ends - np.arange(n)
    sums = np.zeros(n, np.uint64)
    for j, factor in enumerate(powers(0xD1342543DE82EF95, min(width, n))):
        sums[: n - j] += np.where(left[: n - j] > j, words.hashes[j:] * factor, np.uint64(0))
    short = np.repeat(words.counts < width, words.counts)
    first = np.zeros(n, bool)
    first[words.bounds[:-1][words.counts > 0]] = True
    at = np.flatnonzero((left >= width) | (short & first))
    return mixed(sums[at] + np.minimum(left[at], width).astype(np.uint64)), at


def distinct_sets(values: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``values, bounds``: the distinct values of each of ``n`` texts, ascending, one text after the other."""
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    return values[new], np.searchsorted(texts[new], np.arange(n + 1))


def sums_by(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values``; empty stretches give 0."""
    out = np.zeros(len(bounds) - 1, values.dtype)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full])
    return out


def with_text_columns(
    df: DataFrame, compute: Callable[..., Sequence[pa.Array]], added: str, inputs: Sequence[str] = ("text",), keep: Sequence[str] | None = None
) -> DataFrame:
    """Columns computed from whole texts, some rows of about ``PART_BYTES`` at a time.

    ``compute`` gets the ``inputs`` of these rows as arrays and returns an array for each column of the
    schema ``added``. ``keep`` names the input columns that stay (default: all). Where an input column
    has the name of an added one, the added one takes its place.
    """
    new = StructType.fromDDL(added)
    keep = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    read = list(dict.fromkeys([*keep, *inputs]))
    schema = StructType([df.schema[c] for c in keep] + [StructField(f.name, f.dataType) for f in new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_parts(batch):
                columns = dict(zip(read, part.columns))
                made = compute(*(columns[c] for c in inputs))
                yield pa.RecordBatch.from_arrays([*(columns[c] for c in keep), *made], names=[*keep, *new.names])

    return df.select(*read).mapInArrow(run, schema)


def gathered(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen stretches of ``values``, one after the other, and their bounds."""
    sizes = np.diff(bounds)[chosen]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1][chosen] - (ends - sizes), sizes)
    return values[at], np.concatenate([[0], ends])


class Known:
    """Number lists by hash that a worker has already made, for words that come again. Those not asked for in a
    long time are forgotten."""

    LIMIT = 300_000
    MADE_AT_ONCE = 150_000

    def __init__(self) -> None:
        self.recent = self.older = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def get(self, hashes: np.ndarray, make: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """``values, bounds`` of different ascending hashes; ``make`` gets the places of new ones, some at a time."""
        if len(self.recent[0]) > self.LIMIT:
            self.older, self.recent = self.recent, Known().recent
        new = np.flatnonzero(~_among(hashes, self.recent[0]))
        if len(new):
            known, values, bounds = self.older
            again = _among(hashes[new], known)
            found = [self.recent[1:], gathered(values, bounds, np.searchsorted(known, hashes[new[again]]))]
            unknown = new[~again]
            found += [make(unknown[first : first + self.MADE_AT_ONCE]) for first in range(0, len(unknown), self.MADE_AT_ONCE)]
            both = np.concatenate([self.recent[0], hashes[new[again]], hashes[unknown]])
            order = np.argsort(both, kind="stable")
            sizes = np.concatenate([np.diff(b) for _, b in found])
            self.recent = both[order], *gathered(np.concatenate([v for v, _ in found]), np.concatenate([[0], np.cumsum(sizes)]), order)
        known, values, bounds = self.recent
        return gathered(values, bounds, np.searchsorted(known, hashes))


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in the ascending ``known`` ones."""
    at = np.searchsorted(known, hashes)
    return np.append(known, np.uint64(0))[at] == np.where(at < len(known), hashes, np.uint64(1))
