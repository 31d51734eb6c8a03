"""Parallelism guard for CPU-heavy steps over few input splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the cluster's parallelism)
    when its scan yields fewer splits, e.g. one small file of large JSON bodies.

    On large inputs the scan already has more splits than cores and the data pass through
    unchanged, so no shuffle is added where it would cost the most.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a lookup side for broadcast only after counting it: at most ``max_rows`` rows are
    shipped to every task; a larger side is left to a regular shuffled join."""
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
