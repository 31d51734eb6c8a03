"""The pipeline keeps clean documents and drops what each stage looks for."""

from quarry.sources.tables import read_table

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).cache()
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).isEmpty()
        docs = kept
    assert 0.5 * before < docs.count() < before
    tokens = corpus_pipeline.encode(spark, docs, sf0001)
    assert tokens.count() == docs.count()
