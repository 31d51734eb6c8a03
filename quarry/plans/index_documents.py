"""The dataset index as its publishers write it: nested JSON documents, read into one flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import read_json

ENTRY = (
    "struct<id:string, namespace:string, full_id:string, name:string, description:string, category:string, tags:array<string>, "
    "homepage:string, created:string, updated:string, version:string, s3_path:string, catalog:string, "
    "maintainers:array<struct<github:string, email:string>>, schedule:struct<frequency:string>, "
    "metrics:struct<records:bigint, file_size_mb:bigint, downloads:bigint>>"
)
DOCUMENT = f"version string, updated string, taps array<{ENTRY}>, stats struct<total_taps:bigint, categories:map<string,bigint>, total_records:bigint>"


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per index document below ``path``, with its ``file``."""
    return read_json(spark, path, DOCUMENT).withColumn("file", F.input_file_name())


def _date(column: str):
    text = F.trim(F.col(column))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.try_cast("date"))


def index_entries(documents: DataFrame) -> DataFrame:
    """One flat row per distinct entry of all documents; entries that differ in any column stay apart."""
    entries = documents.select(F.explode("taps").alias("e")).select("e.*")
    return entries.select(
        "id", "namespace", "full_id", "name", "description", "category", "tags", "homepage", _date("created").alias("created"),
        _date("updated").alias("updated"), "version", "s3_path", "catalog", F.col("maintainers.github").alias("maintainers"),
        F.col("schedule.frequency").alias("frequency"), "metrics.records", "metrics.file_size_mb", "metrics.downloads",
    ).distinct()


def wrong_totals(documents: DataFrame) -> DataFrame:
    """``file, stated, found`` of the documents whose stated totals are not those of their entries.

    Both are a struct of the number of entries, that of each category (ascending; entries without one
    are not counted) and the sum of their records.
    """
    entries = documents.select("file", F.explode_outer("taps").alias("e"))
    of_category = entries.groupBy("file", "e.category").agg(F.count("e").alias("n"), F.sum("e.metrics.records").alias("records"))
    found = of_category.groupBy("file").agg(
        F.sum("n").alias("entries"),
        F.array_sort(F.collect_list(F.when(F.col("category").isNotNull(), F.struct(F.col("category").alias("key"), F.col("n").alias("value"))))).alias("categories"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
    )
    stated = documents.select("file", F.struct(
        F.col("stats.total_taps").alias("entries"),
        F.array_sort(F.map_entries(F.coalesce("stats.categories", F.create_map().cast("map<string,bigint>")))).alias("categories"),
        F.col("stats.total_records").alias("records"),
    ).alias("stated"))
    both = stated.join(found.select("file", F.struct("entries", "categories", "records").alias("found")), "file")
    return both.filter(~F.col("stated").eqNullSafe(F.col("found")))


def load_index(spark: SparkSession, path: str, report: str) -> DataFrame:
    """The flat catalog of all index documents below ``path``. Documents whose stated totals are wrong
    are written to the new folder ``report``; their entries count all the same."""
    documents = read_index(spark, path)
    wrong_totals(documents).write.parquet(report)
    return index_entries(documents)
