"""Shared streaming plumbing: file-stream sources and idempotent batch writers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry import storage
from quarry.operators.history import VersionedTable
from quarry.sources.tables import read_table


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of the Parquet table ``name``, stored as one file or as a folder of part files."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    like = read_table(spark, root, name)
    fs, place = storage._fs(spark, path)
    if fs.getFileStatus(place).isDirectory():
        return file_stream(spark, path, like, None, max_files)
    return file_stream(spark, root, like, f"{name}.parquet", max_files)


def file_stream(spark: SparkSession, folder: str, like: DataFrame, pattern: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (those matching ``pattern``), with the schema of ``like``."""
    reader = spark.readStream.schema(like.schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def touched_partitions(batch: DataFrame, partition_by: list[str]):
    """A filter matching the partitions that hold the batch's rows (a partition filter on the scan),
    or None when the batch is empty. The list of partition values (a few per batch) is read first."""
    from pyspark.sql import functions as F

    touched = [tuple(r) for r in batch.select(*partition_by).distinct().collect()]
    if not touched:
        return None
    cond = F.lit(False)
    for values in touched:
        match = F.lit(True)
        for col, value in zip(partition_by, values):
            match = match & F.col(col).eqNullSafe(F.lit(value))
        cond = cond | match
    return cond


def epoch_key(name: str, epoch_id: int) -> str:
    """Run key that tags the snapshot written for one micro-batch of a stream."""
    return f"{name}:batch:{epoch_id}"


def idempotent(table: VersionedTable, name: str, apply: Callable[[DataFrame, str], None],
               retain: int | None = None):
    """Wrap a batch function so a micro-batch already logged in ``table`` is skipped on replay.

    All snapshots stay unless the caller asks to keep only the newest ``retain`` ones."""
    def run(batch: DataFrame, epoch_id: int) -> None:
        key = epoch_key(name, epoch_id)
        if table.find_run(key) is not None:
            return
        batch.persist()
        try:
            apply(batch, key)
        finally:
            batch.unpersist()
        if retain is not None and len(table.entries()) > retain:
            table.retain_last(retain, remember_runs=False)
    return run


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything, and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
