"""Toxic passages in whole texts, found by a linear-chain conditional random field.

Labels say only which documents are toxic. Words get theirs from them: a word is taken as toxic where
it, or one of its beginnings, occurs in toxic documents far more often than chance allows, between
different neighbours each time: copies of a document don't make its words toxic. A chain
with the two states clean and toxic learns from these words, their beginnings and their neighbours'
states. Forward and backward passes over a whole text give each word's probability of being toxic;
the largest is the score of the document, and the words above one half are its toxic spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import descent, in_fold, labelled_texts
from quarry.llm.texts import Words, lower_table, mixed, plain_words, powers, text_slices, with_text_columns, words_of
from quarry.sources.tables import read_table

TOXIC_DOCS = 2_000
CLEAN_DOCS = 8_000
CHAIN_DOCS = 600
CHAIN = 64
STARTS = (3, 4, 5, 6, 7)
CHANCE = 1e-7
FILTER_BITS = 22


def word_features(data: np.ndarray, words: Words) -> np.ndarray:
    """Hashes of each word and of its first 3 to 7 bytes; 0 where it is no longer than that."""
    data = lower_table()[data]
    rows = np.zeros((1 + len(STARTS), len(words.hashes)), np.uint64)
    rows[0] = words.hashes
    table, total = powers(0x9E3779B97F4A7C15, STARTS[-1]), np.zeros(len(words.hashes), np.uint64)
    for j in range(STARTS[-1]):
        longer = words.lengths > j
        total[longer] += (data[words.starts[longer] + j].astype(np.uint64) + np.uint64(1)) * table[j]
        if j + 1 in STARTS:
            more = words.lengths > j + 1
            rows[1 + STARTS.index(j + 1), more] = mixed(total[more] ^ np.uint64(j + 1 << 56))
    return rows


def _document_counts(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``feature, docs``: in how many texts each feature occurs; only the ``wanted`` ones if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words = words_of(data, offsets, plain_words())
                features = word_features(data, words)
                text = np.tile(words.texts, len(features))
                features = features.ravel()
                keep = features != 0 if wanted is None else np.isin(features, wanted)
                features, text = features[keep], text[keep]
                order = np.lexsort((text, features))
                features, text = features[order], text[order]
                new = np.append(True, (features[1:] != features[:-1]) | (text[1:] != text[:-1]))[: len(features)]
                found, times = np.unique(features[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["feature", "docs"])

    return texts.select("text").mapInArrow(count, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))


def _contexts(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``feature, docs``: between how many different pairs of neighbours each wanted feature stands."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words = words_of(data, offsets, plain_words())
                padded = np.concatenate([[np.uint64(0)], words.hashes, [np.uint64(0)]])
                around = mixed(padded[:-2] ^ (padded[2:] << np.uint64(1))) if len(words.hashes) else words.hashes
                features = word_features(data, words)
                keep = np.isin(features, wanted)
                rows = np.unique(np.stack([features[keep], np.broadcast_to(around, features.shape)[keep]], 1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0].view(np.int64)), pa.array(rows[:, 1].view(np.int64))], names=["feature", "around"])

    return texts.select("text").mapInArrow(find, "feature long, around long").groupBy("feature").agg(F.countDistinct("around").alias("docs"))


def _aligned(counts: DataFrame, features: np.ndarray) -> np.ndarray:
    """The counts of ``features``, 0 where there is none."""
    found = counts.toArrow()
    made = np.zeros(len(features), np.int64)
    made[np.searchsorted(features, found["feature"].to_numpy().view(np.uint64))] = found["docs"].to_numpy()
    return made


class ToxicityModel(NamedTuple):
    features: np.ndarray  # hashes, ascending
    weights: np.ndarray  # of each, towards toxic; the last is that of any word
    moves: np.ndarray  # log weight of moving from one state to another


def known_features(rows: np.ndarray, features: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The place of each hash among ``features``; their number where it is not there."""
    places = np.full(rows.shape, len(features))
    near = marks[rows & np.uint64(len(marks) - 1)]
    values = rows[near]
    at = np.minimum(np.searchsorted(features, values), len(features) - 1)
    places[near] = np.where(features[at] == values, at, len(features))
    return places


def _marks(features: np.ndarray) -> np.ndarray:
    marks = np.zeros(1 << FILTER_BITS, bool)
    marks[features & np.uint64(len(marks) - 1)] = True
    return marks


def chain_marginals(pull: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains one after the other in ``pull`` (log odds of toxic by the word alone): each word's
    probability of being toxic, and the expected number of moves between states.

    All chains advance together, the longest first, so that those still running are a prefix.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    step = np.exp(moves - moves.max())
    odds = np.exp(np.clip(pull, -30, 30))
    ahead, behind = np.empty(len(pull)), np.empty(len(pull))  # odds of toxic by what stands before and after
    last = np.ones(0)
    for t, n in enumerate(running):
        at = starts[:n] + t
        last = np.ones(n) if t == 0 else (step[0, 1] + last[:n] * step[1, 1]) / (step[0, 0] + last[:n] * step[1, 0])
        ahead[at] = last
        last = last * odds[at]
    last = np.ones(0)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        coming = np.ones(n)
        coming[: len(last)] = (step[1, 0] + last * step[1, 1]) / (step[0, 0] + last * step[0, 1])
        behind[at] = coming
        last = coming * odds[at]
    whole = ahead * odds * behind
    first = np.zeros(len(pull), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    next_ = np.flatnonzero(~first)
    a, b = ahead[next_ - 1] * odds[next_ - 1], odds[next_] * behind[next_]
    pairs = np.stack([np.full(len(a), step[0, 0]), step[0, 1] * b, step[1, 0] * a, step[1, 1] * a * b])
    return whole / (1 + whole), (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


def _fit_chain(places: np.ndarray, toxic: np.ndarray, features: np.ndarray) -> ToxicityModel:
    """Maximum likelihood of the labelled words, in chains of ``CHAIN`` words."""
    n, size = len(toxic), len(features)
    lengths = np.full(-(-n // CHAIN), CHAIN)
    lengths[-1] -= lengths.sum() - n
    inner = np.flatnonzero(np.arange(n) % CHAIN)
    seen = np.bincount(toxic[inner - 1] * 2 + toxic[inner], minlength=4).reshape(2, 2)
    known = places < size
    word = np.broadcast_to(np.arange(n), places.shape)[known]
    place = places[known]

    def gradient(w: np.ndarray) -> np.ndarray:
        pull = w[size] + np.bincount(word, w[place], n)
        chance, moved = chain_marginals(pull, lengths, np.array([[0, w[-2]], [0, w[-1]]]))
        off = chance - toxic
        own = np.bincount(place, off[word], size + 1)
        own[size] = off.sum()
        return np.concatenate([own, (moved - seen)[:, 1]]) + 0.05 * np.concatenate([w[:size], [0, 0, 0]])

    w = descent(gradient, np.concatenate([np.zeros(size), [-4.0, 0.0, 0.0]]), 80, 0.2)
    return ToxicityModel(features, w[: size + 1], np.array([[0, w[-2]], [0, w[-1]]]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_docs: int = TOXIC_DOCS, clean_docs: int = CLEAN_DOCS) -> ToxicityModel | None:
    """A model from about as many toxic and clean documents as given (``labels``: ``doc_id``, ``label``).

    None where there are no toxic or no clean documents, or no word stands out in the toxic ones.
    """
    toxic = labelled_texts(docs, labels.filter("label = 1"), toxic_docs).checkpoint()
    clean = labelled_texts(docs, labels.filter("label = 0"), clean_docs).checkpoint()
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic or not n_clean:
        return None
    often = _document_counts(toxic).filter("docs >= 3").toArrow()
    features, hits = often["feature"].to_numpy().view(np.uint64), often["docs"].to_numpy()
    order = np.argsort(features)
    features, hits = features[order], hits[order]
    misses = _aligned(_document_counts(clean, features), features)
    rare = hits / (hits + misses) > 0.9
    features, misses = features[rare], misses[rare]
    hits = _aligned(_contexts(toxic, features), features)
    share = n_toxic / (n_toxic + n_clean)  # of a feature's documents, if it had nothing to do with toxicity
    telling = (hits > 9 * misses) & (-np.log(share) * hits > -np.log(CHANCE))
    features = features[telling] if telling.any() else features[hits >= hits.max(initial=3)]
    if not len(features):
        return None
    marks = _marks(features)

    def places_of(column: pa.Array) -> list[pa.Array]:
        rows = []
        for _, _, data, offsets in text_slices(column):
            words = words_of(data, offsets, plain_words())
            places = known_features(word_features(data, words), features, marks).astype(np.int32)
            rows += [part.tobytes() for part in np.split(places.T, words.bounds[1:-1])]
        return [pa.array(rows, pa.binary())]

    def collected(texts: DataFrame) -> np.ndarray:
        found = with_text_columns(texts, places_of, "places binary", keep=[]).toArrow()["places"].to_pylist()
        return np.frombuffer(b"".join(found), np.int32).reshape(-1, 1 + len(STARTS)).T

    bad, good = collected(toxic.limit(CHAIN_DOCS)), collected(clean.limit(CHAIN_DOCS))
    named = (bad < len(features)).any(axis=0)
    return _fit_chain(np.hstack([bad, good]), np.concatenate([named, np.zeros(good.shape[1], bool)]).astype(np.int64), features)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, and ``toxic_spans``.

    The spans are pairs of the first byte of a toxic word run and the byte after it in the UTF-8 text,
    one pair after the other. Null texts, texts without words, and all texts without a model score 0
    and have no spans. ``keep`` names the columns of ``docs`` that stay (default: all).
    """
    marks = _marks(model.features) if model else None

    def compute(column: pa.Array) -> list[pa.Array]:
        scores, spans = [np.zeros(0)], []
        for _, _, data, offsets in text_slices(column):
            score = np.zeros(len(offsets) - 1)
            if not model:
                scores.append(score)
                spans += [[]] * len(score)
                continue
            words = words_of(data, offsets, plain_words())
            pull = np.append(model.weights[:-1], 0.0)[known_features(word_features(data, words), model.features, marks)].sum(axis=0) + model.weights[-1]
            chance, _ = chain_marginals(pull, words.counts, model.moves)
            full = words.counts > 0
            if full.any():
                score[full] = np.maximum.reduceat(chance, words.bounds[:-1][full])
            scores.append(score)
            toxic = np.flatnonzero(chance > 0.5)
            text = words.texts[toxic]
            opens = np.append(True, (np.diff(toxic) > 1) | (np.diff(text) > 0))[: len(toxic)]
            closes = np.append(opens[1:], True)[: len(toxic)]
            pairs = np.stack([words.starts[toxic[opens]], (words.starts + words.lengths)[toxic[closes]]], 1) - offsets[text[opens]][:, None]
            spans += [part.ravel().tolist() for part in np.split(pairs, np.searchsorted(text[opens], np.arange(1, len(score))))]
        return [pa.array(np.concatenate(scores)), pa.array(spans, pa.list_(pa.int64()))]

    return with_text_columns(docs, compute, "score double, toxic_spans array<long>", keep=keep)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score and the toxic spans of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = in_fold(4, 2)
    model = fit_toxicity(docs, labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label")))
    found = with_toxicity(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_spans")
