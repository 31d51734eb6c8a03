"""Language of whole texts by error-correcting output codes.

Each known language gets a codeword. For every bit a binary classifier over character n-grams
learns which languages have it set. A text belongs to the language whose codeword costs the least,
where each bit weighs by the confidence of its classifier; two codewords of nearly the same cost
make the text ambiguous.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import descent, in_fold, sigmoid
from quarry.llm.texts import lower_table, text_slices, with_text_columns
from quarry.sources.tables import read_table

BINS = 2048
SAMPLE_ROWS = 6_000
UNKNOWN = "und"


def ngram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of hashed pairs and triples of letters for each text, each row of length 1."""
    n = len(offsets) - 1
    letters = lower_table()[data]
    letters[(letters < 0x61) | ((letters > 0x7A) & (letters < 0x80))] = 0x20
    letters = letters.astype(np.int64)
    text = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.zeros(n * BINS)
    for width, factors in ((2, (31, 1009)), (3, (131, 5003, 70001))):
        size = len(letters) - width + 1
        if size > 0:
            code = sum(letters[j : j + size] * f for j, f in enumerate(factors))
            whole = (text[:size] == text[width - 1 :]) & (letters[:size] + letters[width - 1 :] > 0x40)
            counts += np.bincount((text[:size] * BINS + (code ^ code >> 11) % BINS)[whole], minlength=n * BINS)
    shares = np.sqrt(counts.reshape(n, BINS))
    return shares / np.maximum(np.linalg.norm(shares, axis=1, keepdims=True), 1e-9)


def codewords(n: int) -> np.ndarray:
    """``n`` different rows of -1 and 1: every way to split few languages, random ones for many."""
    if n <= 6:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1) if len(splits) else np.ones((n, 0), int)
    bits = 15 * int(np.ceil(np.log2(n)))
    return np.where(np.random.default_rng(n).random((n, bits)) < 0.5, 1, -1)


def fit_languages(known: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """``languages, weights`` from ``known`` texts (``doc_id``, ``text``, ``lang``): about ``rows`` of them, as many
    of each language if there are enough. Each copy of a text is chosen for itself."""
    known = known.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], np.zeros((BINS + 1, 0))
    limit = F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, rows / len(names) / sizes[name]))])
    chosen = known.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < limit[F.col("lang")] * (1 << 20))

    def features(column: pa.Array) -> list[pa.Array]:
        return [pa.array([row.tobytes() for _, _, *part in text_slices(column) for row in ngram_shares(*part).astype(np.float16)], pa.binary())]

    table = with_text_columns(chosen, features, "shares binary", keep=["lang"]).toArrow()
    shares = np.frombuffer(b"".join(table["shares"].to_pylist()), np.float16).reshape(-1, BINS).astype(np.float32)
    shares = np.hstack([shares, np.ones((len(shares), 1), np.float32)])
    bits = codewords(len(names))[np.searchsorted(names, table["lang"].to_pylist())].astype(np.float32)

    def gradient(w: np.ndarray) -> np.ndarray:
        return -shares.T @ (bits * sigmoid(-bits * (shares @ w))) / len(shares) + 1e-5 * w

    return names, descent(gradient, np.zeros((BINS + 1, bits.shape[1]), np.float32), 200, 0.3)


def with_language(docs: DataFrame, model: tuple[list[str], np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``.

    ``score`` is the share of the chosen language in the weighted codeword costs, 0 to 1. Null texts and
    texts without a letter are ``und`` with score 0, as are all texts where nothing was learned.
    ``keep`` names the columns of ``docs`` that stay (default: all).
    """
    names, weights = model
    codes = codewords(len(names))

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [np.zeros((0, len(names)))]
        for _, _, data, offsets in text_slices(column):
            margin = ngram_shares(data, offsets) @ weights[:-1] + weights[-1]
            found.append(np.stack([np.logaddexp(0, -margin * code).sum(axis=1) for code in codes], 1) if names else np.zeros((len(offsets) - 1, 0)))
        cost = np.concatenate(found)
        if not names:
            n = len(column)
            return [pa.array([UNKNOWN] * n, pa.string()), pa.array(np.zeros(n)), pa.array(np.ones(n, bool))]
        share = np.exp(cost.min(axis=1, keepdims=True) - cost)
        share /= share.sum(axis=1, keepdims=True)
        lettered = pc.match_substring_regex(column, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        score = np.where(lettered, share.max(axis=1), 0.0)
        best = np.where(lettered, np.array(names, object)[share.argmax(axis=1)], UNKNOWN)
        return [pa.array(best, pa.string()), pa.array(score), pa.array(score < 0.5)]

    return with_text_columns(docs, compute, "lang_pred string, score double, ambiguous boolean", keep=keep)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    held_out = in_fold(3, 1)
    model = fit_languages(docs.filter(F.col("doc_id").isNotNull() & ~held_out))
    return with_language(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
