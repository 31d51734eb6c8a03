"""Collocations against SQL over the same tables, and the trie against a dictionary."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import phrases
from tests.conftest import assert_same


@pytest.mark.parametrize("folder, lot", [("sf0.01", 1_000_000), ("odd", 700)])
def test_whole_tables(spark, data_dir, folder, lot, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES_AT_ONCE", lot)  # several tries for each width
    assert_same(phrases.document_collocations(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", phrases.DOCUMENT_COLLOCATIONS_SQL)


def test_made_up_texts(spark, tmp_root):
    rnd = random.Random(2)
    texts = ["a b. a b! A\tB c d", "x  x x x x", None, "", " .,;", "b\na\x0bb"] * 20 + [" ".join(rnd.choices("abcdé", k=rnd.randrange(30))) for _ in range(200)] + ["a b c " * 700]
    rows = [(i, t, rnd.choice(["en", None, "fr"]), 1, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, words int, phrase string")
    docs.repartition(3).toPandas().to_parquet(f"{tmp_root}/documents.parquet")
    assert_same(phrases.document_collocations(spark, tmp_root), tmp_root, phrases.DOCUMENT_COLLOCATIONS_SQL)
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.filter("text is null")).count() == 0


def test_trie_finds_each_phrase_where_it_starts():
    rnd = np.random.default_rng(1)
    known = {tuple(rnd.integers(0, 5_000, rnd.integers(1, 5)).tolist()) for _ in range(20_000)} | {(7, w) for w in range(4_000)}
    known = list(known)
    trie = phrases.PhraseTrie(pa.array(known, pa.list_(pa.int64())))
    text = np.concatenate([rnd.integers(0, 6_000, 5_000), *[np.array(p) for p in known[::9]], [7, 1, 7, 2]]).astype(np.uint64)
    left = np.minimum(len(text) - np.arange(len(text)), 1 + np.arange(len(text)) % 6)
    found = {(int(a), known[p]) for at, phrase in trie.advance(text, left) for a, p in zip(at, phrase)}
    places = set(known)
    want = {(i, p) for i in range(len(text)) for k in range(1, 5) if k <= left[i] and (p := tuple(int(w) for w in text[i : i + k])) in places}
    assert found == want


def test_only_phrases_with_a_frequent_end_are_counted():
    known = phrases.PhraseTrie(pa.array([[1, 2], [2, 3], [8, 9]], pa.list_(pa.int64())))
    text = np.array([1, 2, 3, 1, 2, 7, 8, 9], np.uint64)
    left = np.arange(len(text), 0, -1)
    phrase, word = phrases._followed(known, True, text, left)
    assert (phrase.tolist(), word.tolist()) == ([0], [3])
    phrase, word = phrases._followed(known, False, text, left)  # one of several tries
    assert (phrase.tolist(), word.tolist()) == ([0, 1, 0], [3, 1, 7])
    assert all(len(x) == 0 for x in phrases._followed(known, True, text[:0], left[:0]))


def test_cutting_texts_into_words_takes_little_memory():
    text = "some words, cut at spaces. " * 70_000
    batch = pa.RecordBatch.from_pydict({"text": [text], "lang": ["en"]})
    tracemalloc.start()
    try:
        n = sum(len(words.hashes) for _, words, _, _ in phrases._pieces(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 5 * 70_000
    assert most < 17 * len(text)
