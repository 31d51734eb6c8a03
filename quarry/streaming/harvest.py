"""Streaming harvest: the compounds table maintained as tile responses arrive, and API health per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import RunContext
from quarry.operators.history import VersionedTable
from quarry.plans.harvest import (
    COMPOUND_COLUMNS, HARVEST_CONTEXT, dedup_listings, finish, listing_hits, rejects, typed_hits,
)
from quarry.session import new_work_dir
from quarry.streaming.common import idempotent, run_to_end, table_stream, touched_partitions

# Hash buckets of the listing id: the maintained table is partitioned by them, so a micro-batch
# reads back only the buckets its ids fall in.
ID_BUCKETS = 64


def id_bucket(id_col: F.Column) -> F.Column:
    """Hash bucket of a listing id (the streamed table's partition)."""
    return F.pmod(F.xxhash64(id_col), F.lit(ID_BUCKETS)).cast("int")


def compounds_table(spark: SparkSession, root: str) -> VersionedTable:
    """The streamed compounds table, partitioned by id bucket."""
    return VersionedTable(spark, root, ["id_bucket"])


def _order_key(df: DataFrame) -> F.Column:
    """Sort key of a stored or arriving row: smaller area name first (NULL last), then earlier request and position."""
    return F.struct(F.col("area_name").isNull(), F.col("area_name"), F.col("source_request_id"),
                    F.col("source_position"))


def batch_rows(bodies: DataFrame, ctx: RunContext) -> DataFrame:
    """One typed row per listing id in this batch, carrying the order key that decides later merges."""
    unique = dedup_listings(typed_hits(listing_hits(bodies, object_members=True)))
    keep = finish(unique, ctx)
    order = unique.select("id", F.col("request_id").alias("source_request_id"),
                          F.col("position").alias("source_position"), F.col("area_name").alias("__a"))
    return keep.join(order, keep["id"].eqNullSafe(order["id"]) & keep["area_name"].eqNullSafe(order["__a"])).select(
        *[keep[c] for c in COMPOUND_COLUMNS], "source_request_id", "source_position")


def merge_first(table: VersionedTable, batch: DataFrame, run_key: str) -> None:
    """Upsert on id (NULL id is one key): a stored row is replaced only by a row that sorts before
    it (smaller area name, NULL last; then earlier request and position). Result is independent of
    how the responses were split into batches."""
    if table.partition_by:
        batch = batch.withColumn("id_bucket", id_bucket(F.col("id")))
    if table.latest() is None:
        table.refresh(batch, run_key=run_key)
        return
    current = table.read_with_ids()
    if table.partition_by:
        cond = touched_partitions(batch, table.partition_by)
        if cond is None:
            return
        current = current.filter(cond)
    inc = batch.select(F.col("id").alias("__id"), _order_key(batch).alias("__new"))
    stored = current.join(inc, current["id"].eqNullSafe(inc["__id"]))
    doomed = stored.filter(F.col("__new") < _order_key(stored)).drop("__id", "__new")
    old = current.select(F.col("id").alias("__id"), _order_key(current).alias("__old"))
    j = batch.join(old, batch["id"].eqNullSafe(old["__id"]), "left")
    winners = j.filter(F.col("__old").isNull() | (_order_key(j) < F.col("__old"))).drop("__id", "__old")
    table.merge_rows(winners, doomed, run_key=run_key)


def keep_compounds_current(stream: DataFrame, table: VersionedTable, rejects_root: str, checkpoint: str,
                           ctx: RunContext = HARVEST_CONTEXT):
    """Start the stream that merges each micro-batch's harvested rows into the compounds table."""
    def apply(batch: DataFrame, key: str) -> None:
        rejects(batch).write.mode("overwrite").parquet(f"{rejects_root}/{key.replace(':', '_')}")
        merge_first(table, batch_rows(batch, ctx), key)
    return (stream.writeStream.foreachBatch(idempotent(table, "harvest", apply))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_compounds_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Harvest the tile responses as a stream and return the maintained compounds table."""
    work = new_work_dir(spark, "stream-harvest")
    table = compounds_table(spark, f"{work}/table")
    run_to_end(keep_compounds_current(table_stream(spark, root, "tile_bodies"), table,
                                      f"{work}/rejects", f"{work}/checkpoint"))
    return table.read().select(*COMPOUND_COLUMNS)


HEALTH_COLUMNS = ["area_name", "status", "responses", "retries"]


def response_health(stream: DataFrame) -> DataFrame:
    """Running counts of responses and retries per (area, status); NULL is its own value in both."""
    return stream.groupBy("area_name", "status").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("attempt") > 1).alias("retries"))


def keep_health_current(stream: DataFrame, table: VersionedTable, checkpoint: str):
    """Each micro-batch emits the (area, status) groups it changed; they replace the stored rows."""
    def apply(batch: DataFrame, key: str) -> None:
        if table.latest() is None:
            table.refresh(batch, run_key=key)
            return
        current = table.read_with_ids()
        k = batch.select(F.col("area_name").alias("__a"), F.col("status").alias("__s"))
        doomed = current.join(k, current["area_name"].eqNullSafe(k["__a"]) & current["status"].eqNullSafe(k["__s"]),
                              "left_semi")
        table.merge_rows(batch, doomed, run_key=key)
    return (response_health(stream).writeStream.outputMode("update")
            .foreachBatch(idempotent(table, "health", apply))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_response_health(spark: SparkSession, root: str) -> DataFrame:
    """Stream the tile responses and return running response and retry counts per area and status."""
    work = new_work_dir(spark, "stream-health")
    table = VersionedTable(spark, f"{work}/table")
    run_to_end(keep_health_current(table_stream(spark, root, "tile_bodies"), table,
                                   f"{work}/checkpoint"))
    return table.read().select(*HEALTH_COLUMNS)


STREAM_RESPONSE_HEALTH_SQL = """
SELECT area_name, status, count(*) AS responses, count(*) FILTER (WHERE attempt > 1) AS retries
FROM tile_bodies GROUP BY area_name, status
"""
