"""Streaming measurement series: newest successful row per station and day, and daily aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import decimal_or_null
from quarry.operators.history import VersionedTable
from quarry.plans.readings import KEY, LATEST_COLUMNS, latest_series
from quarry.session import new_work_dir
from quarry.streaming.common import idempotent, run_to_end, table_stream, touched_partitions


def merge_newest(table: VersionedTable, batch: DataFrame, keys: list[str], ts: str, run_key: str) -> None:
    """Merge one batch (already one row per key) so the newest row per key wins; an older or equally
    old arriving row never replaces the stored one. Deletes and inserts land in one snapshot.

    When the table is partitioned, only the partitions the batch touches are read: their list (a
    few months per batch) is read first and becomes a partition filter on the scan.
    """
    if table.latest() is None:
        table.refresh(batch, run_key=run_key)
        return
    current = table.read_with_ids()
    if table.partition_by:
        cond = touched_partitions(batch, table.partition_by)
        if cond is None:
            return
        current = current.filter(cond)
    stored = current.join(batch.select(*keys), keys, "left_semi")
    incoming = batch.select(*keys, F.col(ts).alias("__new_ts"))
    doomed = stored.join(incoming, keys).filter(F.col("__new_ts") > F.col(ts)).drop("__new_ts")
    old_ts = stored.select(*keys, F.col(ts).alias("__old_ts"))
    winners = batch.join(old_ts, keys, "left").filter(
        F.col("__old_ts").isNull() | (F.col(ts) > F.col("__old_ts"))).drop("__old_ts")
    table.merge_rows(winners, doomed, run_key=run_key)


def series_month_table(spark: SparkSession, root: str) -> VersionedTable:
    """The streamed series, Hive-partitioned by year and month of the reading's date."""
    return VersionedTable(spark, root, ["year", "month"])


def keep_series_current(stream: DataFrame, table: VersionedTable, checkpoint: str):
    """Start the stream that merges each micro-batch's newest successful rows into ``table``."""
    def apply(batch: DataFrame, key: str) -> None:
        rows = latest_series(batch)
        if table.partition_by:
            rows = rows.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
        merge_newest(table, rows, KEY, "extracted_at", key)
    return (stream.writeStream.foreachBatch(idempotent(table, "series", apply))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_readings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw readings and return the series kept current (newest row per station and day)."""
    work = new_work_dir(spark, "stream-series")
    table = series_month_table(spark, f"{work}/table")
    run_to_end(keep_series_current(table_stream(spark, root, "station_readings"),
                                   table, f"{work}/checkpoint"))
    return table.read().select(*LATEST_COLUMNS)


DAY_COLUMNS = ["station_id", "date", "readings", "mean_temp", "precip_total"]


def daily_sums(batch: DataFrame, late_days: int = 7) -> DataFrame:
    """Per station and day, sums over the successful readings of a batch that can be added up later.

    A row is left out when its day (UTC) started more than ``late_days`` before its own extraction.
    No other row decides over it, so one that is dated in the future costs nothing.
    """
    day_start = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400)
    ok = batch.filter(F.col("status_code") == 200).withColumn("temperature_c", decimal_or_null("temperature"))
    on_time = ok.filter(day_start >= F.col("extracted_at") - F.expr(f"INTERVAL {late_days} DAYS"))
    return on_time.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temperature_c").alias("temp_total"),
        F.count("temperature_c").alias("temp_readings"), F.sum("precipitation_mm").alias("precip_total"))


def daily_aggregates(sums: DataFrame) -> DataFrame:
    """The stored sums as readings, mean temperature and total precipitation per station and day."""
    return sums.withColumn("mean_temp", F.try_divide("temp_total", "temp_readings")).select(*DAY_COLUMNS)


def keep_daily_current(stream: DataFrame, table: VersionedTable, checkpoint: str):
    """Add each micro-batch's sums to those of the stored days, which they replace.

    With a partitioned table only the months the batch touches are read to find replaced rows.
    """
    def apply(batch: DataFrame, key: str) -> None:
        rows = daily_sums(batch)
        if table.partition_by:
            rows = rows.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
        if table.latest() is None:
            table.refresh(rows, run_key=key)
            return
        current = table.read_with_ids()
        if table.partition_by:
            cond = touched_partitions(rows, table.partition_by)
            if cond is None:
                return
            current = current.filter(cond)
        same = F.col("station_id").eqNullSafe(F.col("__station")) & F.col("date").eqNullSafe(F.col("__day"))
        days = rows.select(F.col("station_id").alias("__station"), F.col("date").alias("__day"))
        doomed = current.join(days, same, "left_semi")
        keys = ["station_id", "date", *table.partition_by]
        sums = [c for c in rows.columns if c not in keys]
        merged = rows.unionByName(doomed.select(*rows.columns)).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
        table.merge_rows(merged, doomed, run_key=key)
    return (stream.writeStream.foreachBatch(idempotent(table, "daily", apply))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_station_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw readings and return daily station aggregates, dropping rows too late for their day."""
    work = new_work_dir(spark, "stream-daily")
    table = series_month_table(spark, f"{work}/table")
    run_to_end(keep_daily_current(table_stream(spark, root, "station_readings"),
                                  table, f"{work}/checkpoint"))
    return daily_aggregates(table.read())
