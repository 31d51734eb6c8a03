"""Operators on documents against brute-force versions and the tokenizers library, odd rows included."""

import itertools
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import decontamination, similar
from quarry.llm.bpe import Vocabulary, default_tokenizer, with_decoded, with_tokens
from quarry.llm.token_files import read_token_files, token_positions, write_token_files

SCHEMA = "doc_id long, text string, score string, tokens string, class string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    texts = [None, "", " \n\t", "one", "One", "one two", "a b c d e", "A b\nc  d e", "<|endoftext|> x<|ENDOFTEXT|>  ", "\xa0 \xa0x  y\x85"]
    base = [rnd.choice(words) for _ in range(60)]
    for n in range(25):
        near = list(base)
        for _ in range(n % 9):
            near[rnd.randrange(60)] = rnd.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 80))) for _ in range(20)] + [texts[-1]] * 3 + ["long " * 20_000]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", "t", "c") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def linked_groups(rows):
    sets = {}
    for i, text in rows:
        w = SPACED.findall(lowered(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group, links = {i: i for i in sets}, Counter()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i], links[i]) for i in sets}


def test_similar_documents(docs, none, rows, monkeypatch):
    monkeypatch.setattr(similar, "TILE_SETS", 6)  # cuts the largest group into tiles
    got = {r[0]: tuple(r)[1:] for r in similar.similar_documents(docs).collect()}
    assert got == linked_groups(rows)
    assert similar.similar_documents(none).count() == 0


def test_rows_without_or_with_repeated_ids(spark):
    df = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (3, "other"), (1, "c d")], "doc_id long, text string")
    got = sorted((tuple(r) for r in similar.similar_documents(df).collect()), key=repr)
    assert got == sorted([(None, 1, 3, 2), (3, 1, 3, 2), (3, 1, 3, 2), (3, 1, 3, 0), (1, 1, 1, 0)], key=repr)


def test_benchmark_hits(spark, docs, none, rows, monkeypatch):
    words = [PLAIN.findall(lowered(t)) for _, t in rows]
    items = [(1, " ".join(words[12][5:30])), (10, "ONE, two"), (2, None), (3, "..."), (4, " ".join(words[30][:13])), (4, "w1"), (None, "a b c")]
    windows = {}
    for item, text in items:
        w = PLAIN.findall(lowered(text))
        for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(item)
    want = {}
    for (i, _), w in zip(rows, words):
        hit, found = set(), set()
        for window, own in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= own
        want[i] = (len(w), len(hit), sorted(str(x) for x in found - {None}))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000_000, 10):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        got = decontamination.with_benchmark_hits(docs, bench)
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got.collect()} == want
        assert got.columns[:5] == docs.columns
    assert decontamination.with_benchmark_hits(none, bench).count() == 0
    assert decontamination.with_benchmark_hits(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_benchmark_hits_of_one_repeated_word(spark):
    docs = spark.createDataFrame([(1, "again " * 100_000), (2, "again " * 12), (3, "so " + "again " * 13)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "again " * 10_000), (2, "Again " * 20), (3, "again so again")], "item_id long, text string")
    start = time.monotonic()
    got = {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in decontamination.with_benchmark_hits(docs, bench).collect()}
    assert got == {1: (100_000, ["1", "2"]), 2: (0, []), 3: (13, ["1", "2"])}
    assert time.monotonic() - start < 30  # comparing every place with every window would take hours


def test_tokens_and_text_match_the_library(docs, none, rows):
    definition = default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    found = with_decoded(with_tokens(docs, definition), definition)
    got = {r["doc_id"]: (r["tokens"], r["decoded"]) for r in found.collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))
    assert with_tokens(none, definition).count() == 0


def test_words_of_many_merges_get_the_ids_of_the_library():
    definition = default_tokenizer("word_bpe_49k.json")
    library, vocabulary = Tokenizer.from_str(definition), Vocabulary(definition)
    words = ["a" * n for n in range(1, 40)] + ["internationalization" * n for n in range(1, 5)] + ["ab" * 30, "été" * 20, "中文" * 12, "of"]
    ids, bounds = vocabulary.encode_words(words)
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_token_files(spark, docs, none, rows, tmp_root):
    definition = default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    write_token_files(docs, f"{tmp_root}/tokens", definition, 2)
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    assert {r["doc_id"]: r["ids"] for r in read_token_files(spark, f"{tmp_root}/tokens").collect()} == want
    assert {r["doc_id"]: r["ids"] for r in read_token_files(spark, f"{tmp_root}/tokens", [3, 11]).collect()} == {k: want[k] for k in (3, 11)}
    start = 0
    places = {r["doc_id"]: tuple(r)[1:] for r in token_positions(spark, f"{tmp_root}/tokens").collect()}
    for i in sorted(want):
        assert places[i] == (start, len(want[i]), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in want[i])))
        start += len(want[i])
    write_token_files(none, f"{tmp_root}/none", definition, 2)
    assert token_positions(spark, f"{tmp_root}/none").count() == 0
