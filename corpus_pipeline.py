"""From raw documents to tokens: quality, language, near-duplicates, benchmark passages, encoding.

Each stage takes the documents that the one before has kept and returns those it keeps with all their
columns; the last returns the token ids. ``run`` writes every stage to the shared work folder before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import default_tokenizer, with_tokens
from quarry.llm.decontamination import is_contaminated, with_benchmark_hits
from quarry.llm.language import UNKNOWN, fit_languages, with_language
from quarry.llm.quality import fit_quality, with_quality
from quarry.llm.similar import similar_documents
from quarry.operators.parallel import broadcast_if_small
from quarry.session import new_work_dir
from quarry.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside a struct of all other columns, whose names then meet no added ones."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*[c if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.3 or more; null and empty texts go."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    found = with_quality(_packed(docs), fit_quality(docs, labels))
    return _unpacked(found.filter((F.col("score") >= 0.3) & (F.length("text") > 0)), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a letter go."""
    found = with_language(_packed(docs), fit_languages(docs))
    return _unpacked(found.filter(F.col("lang_pred") != UNKNOWN), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows that repeat an id with the same text count as copies; rows without an id all stay.
    """
    gone = similar_documents(docs).filter("n_links > 0").groupBy("doc_id")
    gone = gone.agg(F.min(F.col("component_id") == F.col("doc_id")).alias("_first"), F.count("*").alias("_rows"))
    seen = docs.join(broadcast_if_small(gone.filter("not _first or _rows > 1"), 1_000_000), "doc_id", "left")
    once = seen.filter("_rows is null")
    repeated = seen.filter("_first and _rows > 1").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = with_benchmark_hits(_packed(docs), read_table(spark, sf_dir, "benchmark"))
    return _unpacked(found.filter(~is_contaminated()), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    found = with_tokens(docs, default_tokenizer("word_bpe_49k.json"), keep=["doc_id"])
    return found.withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents that pass all stages."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
