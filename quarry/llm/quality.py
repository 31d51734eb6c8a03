"""Text quality learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: the risk of a classifier is estimated from trusted positives, from
unlabelled texts and from the share of good texts among these. The part that stands for bad texts
cannot truly be negative; where its estimate falls below zero, a step undoes it instead of fitting
it further. The classifier sees how a text is built (case, signs, repetition, lines), not what it says.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import about, descent, in_fold, labelled_texts, sigmoid
from quarry.llm.texts import distinct_sets, shingles_of, spaced_words, sums_by, text_slices, with_text_columns, words_of
from quarry.sources.tables import read_table

SAMPLE_ROWS = 8_000
BINS = 24


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How each text is built: a row of numbers."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    words = words_of(data, offsets, spaced_words())
    count = np.maximum(words.counts, 1)

    def share(marked: np.ndarray) -> np.ndarray:
        return sums_by(marked.astype(np.int64), offsets) / size

    def of_words(marked: np.ndarray) -> np.ndarray:
        return sums_by(marked.astype(np.int64), words.bounds) / count

    signs = np.zeros(256, bool)
    signs[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
    ends = data[words.starts + words.lengths - 1]
    heads = data[words.starts]
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.bounds[:-1][words.counts > 0]] = False
    rows = [np.log1p(words.counts), sums_by(words.lengths, words.bounds) / count]
    rows += [share((data >= 0x41) & (data <= 0x5A)), share((data >= 0x30) & (data <= 0x39)), share(signs[data]), share(data == 0x0A), share(data >= 0x80)]
    rows += [of_words(signs[ends] & (ends != 0x2C) & (ends != 0x2E)), of_words(signs[heads]), of_words(again), of_words((ends == 0x2E) | (ends == 0x2C))]
    for width in (1, 3, 8):
        values, first = shingles_of(words, width)
        text = words.texts[first]
        _, bounds = distinct_sets(values, text, n)
        rows.append(1 - np.diff(bounds) / np.maximum(np.bincount(text, minlength=n), 1))
    return np.stack(rows, 1)


def _measure(column: pa.Array) -> list[pa.Array]:
    return [pa.array([row for _, _, *part in text_slices(column) for row in measures(*part)], pa.list_(pa.float64()))]


def _collected(texts: DataFrame) -> np.ndarray:
    found = with_text_columns(texts, _measure, "measures array<double>", keep=[]).toArrow()["measures"].combine_chunks()
    return found.values.to_numpy().reshape(len(found), -1)


class QualityModel:
    """A score for each range of each measure, added up."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float):
        both = np.vstack([good, unlabelled])
        self.cuts = np.quantile(both, np.concatenate([np.linspace(0, 1, BINS - 7)[1:-1], [0.002, 0.01, 0.02, 0.98, 0.99, 0.998]]), axis=0)
        self.cuts.sort(axis=0)
        self.weights = np.zeros((both.shape[1], BINS))
        trusted, mixed = self._ranges(good), self._ranges(unlabelled)

        def total(ranges: np.ndarray, pull: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(ranges[:, j], pull, BINS) for j in range(ranges.shape[1])]) / len(ranges)

        def gradient(w: np.ndarray) -> np.ndarray:
            """Of the logistic risk; the slope of log(1 + exp(x)) is the sigmoid."""
            p, u = self._sum(w, trusted), self._sum(w, mixed)
            bad = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
            of_bad = total(mixed, sigmoid(u)) - prior * total(trusted, sigmoid(p))
            return (prior * total(trusted, -sigmoid(-p)) + of_bad if bad >= 0 else -of_bad) + 1e-5 * w

        self.weights = descent(gradient, self.weights, 1500, 0.1)

    def _ranges(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(self.cuts[:, j], rows[:, j]) for j in range(rows.shape[1])], 1)

    @staticmethod
    def _sum(weights: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        return weights[np.arange(ranges.shape[1]), ranges].sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self._sum(self.weights, self._ranges(rows)))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """A model from about ``rows`` good documents and as many of any kind.

    ``labels`` has ``doc_id`` and ``label``: 1 marks trusted texts, and the mean estimates the share of
    good ones. None where no document is labelled good.
    """
    prior = labels.agg(F.avg("label")).first()[0]
    if not prior:
        return None
    good = _collected(labelled_texts(docs, labels.filter("label = 1"), rows))
    unlabelled = _collected(about(docs.select("doc_id", "text"), rows))
    return QualityModel(good, unlabelled, float(prior)) if len(good) else None


def with_quality(docs: DataFrame, model: QualityModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, 0 to 1: how likely the whole text is good.

    Null texts score as empty ones. Without a model every score is 0.5. ``keep`` names the columns of
    ``docs`` that stay (default: all).
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [model.score(measures(*part)) if model else np.full(len(part[1]) - 1, 0.5) for _, _, *part in text_slices(column)]
        return [pa.array(np.concatenate([np.zeros(0), *found]))]

    return with_text_columns(docs, compute, "score double", keep=keep)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = in_fold(5, 0)
    model = fit_quality(docs, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    found = with_quality(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
