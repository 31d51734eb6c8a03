"""Clustered Parquet: nothing is lost, row groups tell the truth, and filters skip most of the data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import readings
from quarry.sources.clustered import interleaved, row_groups
from tests.conftest import rows_of

SUMMER = 30.0, dt.date(2024, 6, 1), dt.date(2024, 8, 31)


def test_bits_are_interleaved(spark):
    found = spark.createDataFrame([(0b1010, 0b0110)], "a int, b int").select(interleaved([F.col("a"), F.col("b")])).first()[0]
    assert found == int("".join(b + a for a, b in zip("1010", "0110")), 2)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_filters_read_little(spark, data_dir, tmp_root, folder):
    series = readings.readings_latest_per_day(spark, f"{data_dir}/{folder}").checkpoint()
    found = {r["filter"]: r for r in readings.filter_costs(series, f"{tmp_root}/series", *SUMMER).collect()}
    days, warm = F.col("date").between(*SUMMER[1:]), F.col("temperature_c") > SUMMER[0]
    total = series.count()
    for name, condition, share in (("date", days, 2), ("temperature", warm, 2), ("both", days & warm, 4)):
        r = found[name]
        assert (r.total_rows, r.matches) == (total, series.filter(condition).count())
        assert r.matches <= r.rows_read <= (min(total, r.matches + total // share) if total >= 10_000 else total)
    back = spark.read.parquet(f"{tmp_root}/series")
    assert back.exceptAll(series).count() == series.exceptAll(back).count() == 0
    groups = row_groups(spark, f"{tmp_root}/series", ["date"]).agg(F.sum("rows"), F.max("rows"), F.min("date_least"), F.max("date_greatest")).first()
    assert groups[0] == total and groups[1] <= 100_000
    assert tuple(groups)[2:] == tuple(series.agg(F.min("date"), F.max("date")).first())


def test_empty_and_missing_values(spark, tmp_root):
    rows = spark.createDataFrame([(dt.date(2024, 7, 1), None)] * 5, "date date, temperature_c double")
    assert [r[1:] for r in rows_of(readings.filter_costs(rows, f"{tmp_root}/a", *SUMMER))] == [(5, 0, 0), (5, 5, 5), (5, 0, 0)]
    assert [r[1:] for r in rows_of(readings.filter_costs(rows.limit(0), f"{tmp_root}/b", *SUMMER))] == [(0, 0, 0)] * 3
