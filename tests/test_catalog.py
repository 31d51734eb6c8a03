import pytest
from pyspark.sql import functions as F

from quarry.operators import catalog as C
from quarry.plans import catalog as G
from tests.conftest import assert_same

WITH_SQL = [
    (G.catalog_flatten, G.CATALOG_FLATTEN_SQL),
    (G.catalog_search, G.CATALOG_SEARCH_SQL),
    (G.catalog_facet, G.CATALOG_FACET_SQL),
    (G.catalog_stats, G.CATALOG_STATS_SQL),
    (G.catalog_category_check, G.CATALOG_CATEGORY_CHECK_SQL),
    (G.catalog_field_search, G.CATALOG_FIELD_SEARCH_SQL),
    (G.datasets_without_primary_key, G.DATASETS_WITHOUT_PRIMARY_KEY_SQL),
    (G.declared_type_check, G.DECLARED_TYPE_CHECK_SQL),
]
IDS = [q.__name__ for q, _ in WITH_SQL]


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_dir, query, sql):
    odd = f"{data_dir}/odd"
    assert_same(query(spark, odd), odd, sql)


def test_search_rules(spark):
    rows = [("a", "Water-Quality monthly", None, None, ["x"]),
            ("b", "water", "MONTHLY report", None, None),
            ("c", "water", None, "climate", ["month"]),
            ("d", None, None, None, ["WATER monthly"])]
    df = spark.createDataFrame(rows, "id string, name string, description string, category string, tags array<string>")
    assert sorted(r["id"] for r in C.search(df, "water monthly").collect()) == ["a", "b", "d"]
    assert sorted(r["id"] for r in C.search(df, "water-quality").collect()) == ["a"]
    assert [r["id"] for r in C.facet(df, category="CLIMATE").collect()] == ["c"]
    assert [r["id"] for r in C.facet(df, geography="month").collect()] == ["c"]


def test_category_suggestions_hold_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labelled = G._labelled(spark.read.parquet(f"{root}/registry_entries.parquet"),
                           spark.read.parquet(f"{root}/category_codes.parquet")).filter("known")
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    scored = G.suggest(G.train_category_model(train), test).join(test.select("id", "prefix"), "id")
    acc = scored.filter(F.col("suggested_code") == F.col("prefix")).count() / scored.count()
    assert acc >= 0.8
    out = G.catalog_category_suggest(spark, f"{data_dir}/sf0.01")
    codes = {r[0] for r in spark.read.parquet(f"{root}/category_codes.parquet").select("code").collect()}
    for r in out.collect():
        assert r["suggested_code"] in codes and 0.0 <= r["score"] <= 1.0
    unknown = G.catalog_category_check(spark, f"{data_dir}/sf0.01").filter(~F.col("known"))
    assert sorted(r[0] for r in out.select("id").collect()) == sorted(r[0] for r in unknown.select("id").collect())
