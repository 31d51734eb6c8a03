"""Folds and bounded samples for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.parallel import broadcast_if_small


def in_fold(folds: int, fold: int) -> Column:
    """True where the checksum of ``doc_id`` falls into the fold that is kept for testing; a row
    without an id falls into none."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def about(df: DataFrame, rows: int, column: str = "doc_id") -> DataFrame:
    """All of ``df`` if it has at most ``rows`` rows, else about as many, chosen by a hash of ``column``."""
    n = df.count()
    return df if n <= rows else df.filter(F.pmod(F.xxhash64(F.lit(7), F.col(column)), F.lit(1 << 20)) < int((1 << 20) * rows / n))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` labelled documents (``labels``: ``doc_id``, ``label``)."""
    chosen = about(labels.dropna().dropDuplicates(["doc_id"]), rows)
    return docs.select("doc_id", "text").join(broadcast_if_small(chosen, 1_000_000), "doc_id").select("text", "label")


def descent(gradient, weights: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam: ``steps`` full-batch steps from ``weights`` against ``gradient(weights)``."""
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        g = gradient(weights)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        weights = weights - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
