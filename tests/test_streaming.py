"""Streams fed in several files (micro-batches), stopped and restarted from their checkpoint."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.operators.history import VersionedTable
from quarry.plans import harvest as H
from quarry.plans import readings as R
from quarry.streaming import harvest as SH
from quarry.streaming import readings as SR
from quarry.streaming.common import file_stream, run_to_end
from tests.conftest import rows_of


def _split(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, as arriving files would be."""
    ranked = df.withColumn("__part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/batch-{p:03d}"
        ranked.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, upto, inbox):
    """Expose the first ``upto`` split folders' files in the stream's input folder."""
    os.makedirs(inbox, exist_ok=True)
    for path in paths[:upto]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                dst = f"{inbox}/{os.path.basename(path)}-{name}"
                if not os.path.exists(dst):
                    os.link(f"{path}/{name}", dst)


def test_readings_stream_in_batches_with_restart(spark, sf0001, tmp_root):
    readings = spark.read.parquet(f"{sf0001}/station_readings.parquet")
    paths = _split(readings, "extracted_at", 4, f"{tmp_root}/split")
    inbox = f"{tmp_root}/inbox"
    table = SR.series_month_table(spark, f"{tmp_root}/table")
    _feed(spark, paths, 2, inbox)
    run_to_end(SR.keep_series_current(file_stream(spark, inbox, readings, max_files=1), table, f"{tmp_root}/ck"))
    _feed(spark, paths, 4, inbox)
    run_to_end(SR.keep_series_current(file_stream(spark, inbox, readings, max_files=1), table, f"{tmp_root}/ck"))
    assert len(table.entries()) == 4
    assert rows_of(table.read().select(*R.LATEST_COLUMNS)) == rows_of(R.latest_series(readings))


def test_harvest_stream_matches_batch_in_any_split(spark, sf0001, tmp_root):
    bodies = spark.read.parquet(f"{sf0001}/tile_bodies.parquet")
    paths = _split(bodies, "requested_at", 3, f"{tmp_root}/split")
    inbox = f"{tmp_root}/inbox"
    table = SH.compounds_table(spark, f"{tmp_root}/table")
    # Stop after the first file, then restart from the same checkpoint with the rest arriving.
    _feed(spark, paths, 1, inbox)
    run_to_end(SH.keep_compounds_current(file_stream(spark, inbox, bodies, max_files=1), table,
                                         f"{tmp_root}/rejects", f"{tmp_root}/ck"))
    _feed(spark, paths, 3, inbox)
    run_to_end(SH.keep_compounds_current(file_stream(spark, inbox, bodies, max_files=1), table,
                                         f"{tmp_root}/rejects", f"{tmp_root}/ck"))
    got = table.read().select(*H.COMPOUND_COLUMNS)
    want = H.harvest(bodies, H.HARVEST_CONTEXT)
    assert rows_of(got.filter("id is not null")) == rows_of(want.filter("id is not null"))
    assert got.filter("id is null").count() == want.filter("id is null").count() <= 1
    rejected = spark.read.parquet(f"{tmp_root}/rejects/*").count()
    assert rejected == H.rejects(bodies).count()


def test_health_stream_counts(spark, sf0001, tmp_root):
    bodies = spark.read.parquet(f"{sf0001}/tile_bodies.parquet")
    paths = _split(bodies, "requested_at", 3, f"{tmp_root}/split")
    inbox = f"{tmp_root}/inbox"
    _feed(spark, paths, 3, inbox)
    table = VersionedTable(spark, f"{tmp_root}/table")
    run_to_end(SH.keep_health_current(file_stream(spark, inbox, bodies, max_files=1), table, f"{tmp_root}/ck"))
    want = bodies.groupBy("area_name", "status").agg(F.count(F.lit(1)).alias("responses"),
                                                     F.count_if(F.col("attempt") > 1).alias("retries"))
    assert rows_of(table.read().select(*SH.HEALTH_COLUMNS)) == rows_of(want)


def test_daily_stream_drops_late_rows(spark, sf0001, tmp_root):
    readings = spark.read.parquet(f"{sf0001}/station_readings.parquet")
    paths = _split(readings, "extracted_at", 3, f"{tmp_root}/split")
    inbox = f"{tmp_root}/inbox"
    _feed(spark, paths, 3, inbox)
    table = SR.series_month_table(spark, f"{tmp_root}/table")
    run_to_end(SR.keep_daily_current(file_stream(spark, inbox, readings, max_files=1), table, f"{tmp_root}/ck"))
    # Brute force: the per-row lateness rule, then a plain grouped aggregate.
    from quarry.functions.text import decimal_or_null

    ok = readings.filter("status_code = 200").filter(
        F.expr("timestamp_seconds(unix_date(date) * 86400) >= extracted_at - INTERVAL 7 DAYS"))
    want = ok.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(decimal_or_null("temperature")).alias("mean_temp"),
        F.sum("precipitation_mm").alias("precip_total"))
    assert rows_of(SR.daily_aggregates(table.read())) == rows_of(want)


def test_stream_history_stays_bounded(spark, sf0001, tmp_root):
    from quarry.streaming.common import idempotent

    readings = spark.read.parquet(f"{sf0001}/station_readings.parquet")
    table = SR.series_month_table(spark, f"{tmp_root}/table")
    apply = idempotent(table, "series", lambda b, k: SR.merge_newest(
        table, R.latest_series(b).withColumn("year", F.year("date")).withColumn("month", F.month("date")),
        R.KEY, "extracted_at", k), retain=3)
    parts = readings.randomSplit([1.0] * 5, seed=3)
    for i, part in enumerate(parts):
        apply(part, i)
    apply(parts[-1], 4)  # a replayed batch is skipped
    assert len(table.entries()) == 3
    assert rows_of(table.read().select(*R.LATEST_COLUMNS)) == rows_of(R.latest_series(readings))


def test_future_reading_does_not_remove_later_days(spark, tmp_root):
    rows = [("a", dt.date(2031, 1, 1)), ("a", dt.date(2025, 1, 2)), ("a", dt.date(2025, 1, 2))]
    df = spark.createDataFrame([(s, d, dt.datetime.combine(d, dt.time(6)), "1.5", 2.0, 200) for s, d in rows],
                               "station_id string, date date, extracted_at timestamp, temperature string, precipitation_mm double, status_code int")
    table = SR.series_month_table(spark, f"{tmp_root}/table")
    for n, day in enumerate([dt.date(2031, 1, 1), dt.date(2025, 1, 2)]):
        df.filter(F.col("date") == F.lit(day)).coalesce(1).write.parquet(f"{tmp_root}/in/part{n}")
        source = file_stream(spark, f"{tmp_root}/in/part*", df)
        run_to_end(SR.keep_daily_current(source, table, f"{tmp_root}/ck"))
    got = {r["date"]: (r["readings"], r["mean_temp"], r["precip_total"]) for r in SR.daily_aggregates(table.read()).collect()}
    assert got == {dt.date(2031, 1, 1): (1, 1.5, 2.0), dt.date(2025, 1, 2): (2, 1.5, 4.0)}


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_root):
    bodies = spark.read.parquet(f"{sf0001}/tile_bodies.parquet")
    bodies.repartition(3).write.parquet(f"{tmp_root}/tile_bodies.parquet")
    got = SH.stream_response_health(spark, tmp_root)
    assert rows_of(got) == rows_of(SH.response_health(bodies).select(*SH.HEALTH_COLUMNS))
