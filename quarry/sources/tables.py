"""Reading the input tables of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{root}/{name}.parquet``.

    Projections and filters applied later reach the Parquet scan (column pruning and
    pushed filters), so callers select only what they need.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
