"""File sinks and sources: partitioned Parquet, staging, JSON files and the export metadata record."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import storage

ROWS_PER_GROUP = 100_000


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    compression: str = "zstd",
    rows_per_group: int = ROWS_PER_GROUP,
    replace: str = "partitions",
) -> None:
    """Hive-partitioned Parquet (``key=value`` folders) with a codec and a row-group row limit.

    ``replace='partitions'`` rewrites only the partitions present in ``df`` (dynamic partition
    overwrite), so re-publishing one month leaves the other months untouched; ``'append'`` adds
    files. Rows are clustered by the keys with a rebalance hint: adaptive execution groups each
    partition's rows into few files and splits an oversized partition (a hot month) into several
    tasks instead of sending it all to one.
    """
    writer = df.hint("rebalance", *keys).sortWithinPartitions(*keys).write if keys else df.write
    writer = writer.option("compression", compression).option("parquet.block.row.count.limit", rows_per_group)
    if replace == "partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All Parquet files under ``root`` with the folder keys restored as columns.

    Passing the schema the data were written with restores the partition columns' types
    (e.g. ``year int``) instead of inferring them from folder names.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` once and return a DataFrame reading it back.

    Later actions read the staged files and never recompute the lineage (important after
    HTTP requests, which must not be repeated). Each attempt writes its own ``attempt=`` folder;
    when one already completed (``_SUCCESS``), it is reused as it is, which lets a stopped job
    resume. Incomplete attempts are never read.
    """
    spark = df.sparkSession
    done = completed_stage(spark, path)
    if done is None:
        done = f"{path}/attempt={uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(done)
    return spark.read.schema(df.schema).parquet(done)


def completed_stage(spark: SparkSession, path: str) -> str | None:
    """The first completed attempt folder of a stage, or None."""
    for name in storage.list_dirs(spark, path):
        if name.startswith("attempt=") and storage.exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A JSON document (one array or one object per file) as one row per element.

    With a schema, members are typed as declared and missing members are NULL; without one,
    nested types are inferred.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


EXPORT_METADATA_SCHEMA = (
    "tap_id string, tap_name string, s3_base_path string, catalog_s3_path string, data_s3_path string, "
    "total_records bigint, last_updated timestamp, note string"
)


def export_metadata(
    published: DataFrame,
    path: str,
    dataset_id: str,
    dataset_name: str,
    base_path: str,
    catalog_file: str,
    run_time: dt.datetime,
    note: str,
) -> DataFrame:
    """Write the one-row metadata record of a published dataset as a single Parquet file.

    A record that an earlier run has finished stays as it is; one that it could not finish is written anew.

    ``total_records`` is counted by a Spark aggregate over the published rows; identity, paths
    and the run time are literals of the run.
    """
    row = published.agg(F.count(F.lit(1)).alias("total_records")).select(
        *metadata_columns(dataset_id, dataset_name, base_path, catalog_file, F.lit(run_time).cast("timestamp"), note))
    return stage(row.coalesce(1), path)


def metadata_columns(dataset_id: str, dataset_name: str, base_path: str, catalog_file: str, run_time: Column, note: str) -> list[Column]:
    """The columns of a metadata record, over rows that hold ``total_records``."""
    base = base_path if base_path.endswith("/") else base_path + "/"
    return [
        F.lit(dataset_id).alias("tap_id"),
        F.lit(dataset_name).alias("tap_name"),
        F.lit(base).alias("s3_base_path"),
        F.lit(base + catalog_file).alias("catalog_s3_path"),
        F.lit(base + "data/").alias("data_s3_path"),
        F.col("total_records").cast("bigint"),
        run_time.alias("last_updated"),
        F.lit(note).alias("note"),
    ]
