"""Ranked search against SQL over the same tables, in small strata and blocks too."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import ranking
from tests.conftest import assert_same


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made up for the test: equal texts, empty and missing ones, a very long one, and many ties."""
    rnd = random.Random(3)
    words = [f"W{i}" for i in range(40)] + ["été", "x1"]
    texts = [None, "", " ...", "W1", "w1", "w1-w2", "w1 " * 30_000] + [" ".join(rnd.choices(words, k=rnd.randrange(1, 12))) for _ in range(300)]
    root = str(tmp_path_factory.mktemp("ranking"))
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in enumerate(texts + texts[7:60])], "doc_id long, text string, n int, terms string")
    items = spark.createDataFrame([(1, "w1 W2 w1"), (2, None), (3, "!"), (4, "nowhere"), (5, "ÉTÉ été x1"), (6, texts[20])], "item_id long, text string")
    docs.repartition(5).toPandas().to_parquet(f"{root}/documents.parquet")
    items.toPandas().to_parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("scores, items", [(1 << 21, 1_000), (8, 2)])
def test_ranks(spark, tables, monkeypatch, scores, items):
    monkeypatch.setattr(ranking, "SCORES_AT_ONCE", scores)
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", items)
    assert_same(ranking.benchmark_matches(spark, tables), tables, ranking.BENCHMARK_MATCHES_SQL)


def test_whole_tables(spark, sf001):
    assert_same(ranking.benchmark_matches(spark, sf001), sf001, ranking.BENCHMARK_MATCHES_SQL)


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a"), ("i", "a"), (None, "c")], "item_id string, text string")
    found = ranking.ranked_documents(docs, items, 5)
    assert sorted(((r.item_id, r["rank"], r.doc_id) for r in found.collect()), key=repr) == sorted([("i", 1, 7), ("i", 2, 7), ("i", 3, None), (None, 1, 3)], key=repr)
    assert ranking.ranked_documents(docs.limit(0), items).count() == 0
    assert ranking.ranked_documents(docs, items.limit(0)).count() == 0
    assert ranking.ranked_documents(docs.withColumn("text", F.lit(None).cast("string")), items).count() == 0
