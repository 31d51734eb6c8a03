"""Classifiers, vector search and page extraction on small tables that the tests build."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.language import fit_languages, with_language
from quarry.llm.neighbours import nearest_vectors
from quarry.llm.pages import extract_main_text, main_text
from quarry.llm.quality import fit_quality, with_quality
from quarry.llm.toxicity import fit_toxicity, with_toxicity

ODD = [(9001, None), (9002, ""), (9003, " \n "), (9004, "12 345 !?"), (9005, "word " * 30_000)]


def sentences(seed, syllables, n):
    rnd = random.Random(seed)
    return [" ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 3))) for _ in range(rnd.randint(20, 80))) + "." for _ in range(n)]


def accuracy(found, column, want):
    return np.mean([r[column] == want[r["doc_id"]] for r in found.collect() if r["doc_id"] in want])


def test_language(spark):
    texts = {"aa": sentences(1, ["the", "ing", "ou"], 60), "bb": sentences(2, ["sch", "und", "ei"], 60), "cc": sentences(3, ["é", "eau", "qu"], 60)}
    rows = [(i * 100 + k, t, name, "x") for i, name in enumerate(texts) for k, t in enumerate(texts[name])]
    df = spark.createDataFrame(rows + [(i, t, None, "x") for i, t in ODD], "doc_id long, text string, lang string, score string")
    found = with_language(df, fit_languages(df.filter("doc_id % 3 != 0")))
    assert accuracy(found.filter("doc_id % 3 = 0"), "lang_pred", {r[0]: r[2] for r in rows}) > 0.95
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found.filter("doc_id > 9000").collect()}
    assert all(odd[i] == ("und", 0.0) for i in (9001, 9002, 9003, 9004))
    nothing = with_language(df, fit_languages(df.limit(0)))
    assert nothing.select("lang_pred").distinct().collect()[0][0] == "und"


def test_languages_made_of_copies_are_learned(spark):
    texts = {"aa": "the outing though", "bb": "schund eis und ei", "cc": "queau quequ eaux"}  # made up
    rows = [(i * 5_000 + k, text, name) for i, (name, text) in enumerate(texts.items()) for k in range(5_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = with_language(df, fit_languages(df, 300)).groupBy("lang", "lang_pred").count().collect()
    assert sorted((r["lang"], r["lang_pred"], r["count"]) for r in found) == [(name, name, 5_000) for name in sorted(texts)]


def test_quality(spark):
    good = sentences(4, ["the", "ing", "ou", "an", "re", "st"], 150)
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in sentences(5, ["the", "ing", "ou", "an", "re", "st"], 60)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    df = spark.createDataFrame([(i, t) for i, t, _ in rows] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, label int")
    found = with_quality(df, fit_quality(df, labels.filter("doc_id % 4 != 0"))).withColumn("good", (F.col("score") >= 0.3).cast("int"))
    assert accuracy(found.filter("doc_id % 4 = 0"), "good", {i: q for i, _, q in rows}) > 0.9
    assert found.filter("score between 0 and 1").count() == df.count()
    assert with_quality(df, fit_quality(df, labels.limit(0))).filter("score = 0.5").count() == df.count()


def test_toxicity(spark):
    texts = sentences(6, ["the", "ing", "ou", "an", "re", "st", "lo", "mi"], 240)
    rnd = random.Random(7)
    toxic = {i for i in range(240) if i % 5 == 0}
    for i in toxic:  # the made-up words stand for insults
        words = texts[i].split()
        words.insert(rnd.randrange(1, len(words)), rnd.choice(["Zurgle", "zurgling", "zurgler"]))
        texts[i] = " ".join(words)
    df = spark.createDataFrame([*enumerate(texts), *ODD], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(240)], "doc_id long, label int")
    found = with_toxicity(df, fit_toxicity(df, labels.filter("doc_id % 4 != 0"))).withColumn("toxic", (F.col("score") >= 0.3).cast("int"))
    assert accuracy(found, "toxic", {i: int(i in toxic) for i in range(240)}) > 0.97
    for r in found.filter("size(toxic_spans) = 2").limit(5).collect():
        assert r["text"].encode()[slice(*r["toxic_spans"])].decode().lower().startswith("zurgl")
    assert with_toxicity(df, fit_toxicity(df, labels.limit(0))).filter("score = 0").count() == df.count()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, size=(900, 1))
    vectors[5] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 12), (2040, [None] + [1.0] * 11), (2060, [float("nan")] * 12), (2080, []), (2100, [1.0]), (None, [9.0] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 900, 20))
    hits = 0
    for q, found in got.items():
        scores = vectors @ vectors[q]
        best = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert [s for _, s in found] == pytest.approx([scores[i] for i, _ in found])
    assert hits >= 0.9 * 20 * len(got)
    assert nearest_vectors(df.filter("vec_id < 4"), F.col("vec_id") == 0).count() == 3
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_main_text(spark):
    page = """<html><body><nav><a href=x>Menu</a></nav><div class="promo-strip">Read also</div>
      <article><h1>A &amp; B</h1><p>One <b>two</b>
      three<p>4<br>5<div class="comments"><p>me too</div><script>var a = "</p>";</script></article><footer>end"""
    assert main_text(page, {}) == "A & B\nOne two three\n4 5"
    frame = "<body><div class=x1>Our {0} offers</div><div class=text><p>Story {0} of the day</p></div></body>"
    rows = [(i, "http://h.example/a", frame.format(i).replace(f"Our {i}", "Our")) for i in range(60)]
    rows += [(100, None, None), (101, "no url", ""), (102, "http://one.example", "<p>Only <i>text"), (103, "http://h.example", "x" * 200_000)]
    df = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert [got[i] for i in range(60)] == [f"Story {i} of the day" for i in range(60)]
    assert (got[100], got[101], got[102], len(got[103])) == ("", "", "Only text", 200_000)
    assert extract_main_text(df.limit(0)).count() == 0


def test_main_text_of_copied_pages(spark):
    page = "<body><{0}><h1>Story {1}</h1><p>All of story {1}</p></{0}></body>"
    rows = [(i, f"http://{tag}.example/{i}", page.format(tag, 0)) for tag in ("section", "article", "div") for i in range(1_000)]
    rows += [(i, f"http://mixed.example/{i}", page.format("div", max(0, i - 800))) for i in range(1_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extract_main_text(df).collect()
    assert len(found) == len(rows)
    assert all(r["text"] == f"Story {n}\nAll of story {n}" for r in found for n in [max(0, r["page_id"] - 800) if "mixed" in r["url"] else 0])
