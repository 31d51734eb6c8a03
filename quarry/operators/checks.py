"""Data checks that return report DataFrames: schema, primary key, volume, freshness and coverage.

Each check is one or two aggregation passes over the table; only the report (a few rows) is
ever small enough to look at on the driver, and nothing is collected by the checks themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared type names of dataset manifests and the Spark types they mean.
DECLARED_TYPES = {
    "VARCHAR": T.StringType(),
    "INTEGER": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "GEOMETRY": T.BinaryType(),
}


def declared_schema(fields: Sequence[tuple[str, str]]) -> T.StructType:
    """A manifest's field list ``[(name, declared type)]`` as a Spark schema (unknown names fail)."""
    return T.StructType([T.StructField(n, DECLARED_TYPES[t.upper()]) for n, t in fields])


def check_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Per declared field: ``present``, ``type_matches`` and how many values do not convert to the
    declared type (``uncastable``); columns the table has but the schema lacks are reported too."""
    have = {f.name: f.dataType for f in df.schema.fields}
    aggs, rows = [], []
    for i, f in enumerate(schema.fields):
        if f.name in have:
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNotNull() & c.try_cast(f.dataType).isNull()).alias(f"u{i}"))
    counts = df.agg(*aggs) if aggs else df.sparkSession.range(1).select()
    for i, f in enumerate(schema.fields):
        present = f.name in have
        rows.append(F.struct(
            F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("declared"),
            F.lit(have[f.name].simpleString() if present else None).cast("string").alias("actual"),
            F.lit(present).alias("present"),
            F.lit(present and have[f.name] == f.dataType).alias("type_matches"),
            (F.col(f"u{i}") if present else F.lit(None)).cast("bigint").alias("uncastable")))
    for name, dtype in have.items():
        if name not in schema.fieldNames():
            rows.append(F.struct(
                F.lit(name).alias("field"), F.lit(None).cast("string").alias("declared"),
                F.lit(dtype.simpleString()).alias("actual"), F.lit(True).alias("present"),
                F.lit(False).alias("type_matches"), F.lit(None).cast("bigint").alias("uncastable")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_primary_key(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Key values held by two or more rows (``duplicate``) and rows with a NULL key part (``null``),
    with ``n_rows``; grouped additionally by ``by`` (e.g. per run). One grouped aggregation."""
    g = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("n_rows"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = g.filter(null_key | (F.col("n_rows") >= 2))
    return bad.withColumn("problem", F.when(null_key, F.lit("null")).otherwise(F.lit("duplicate")))


def check_volume(df: DataFrame, expected_rows: int, tolerance: float = 0.2, path: str | None = None,
                 expected_mb: float | None = None) -> DataFrame:
    """Row count (and, for a stored table, bytes on disk) against expected values within a tolerance."""
    rows = df.agg(F.count(F.lit(1)).alias("row_count"))
    ok = F.abs(F.col("row_count") - expected_rows) <= F.lit(tolerance * expected_rows)
    out = rows.select("row_count", F.lit(expected_rows).cast("bigint").alias("expected_rows"), ok.alias("rows_ok"))
    if path is not None:
        from quarry import storage

        size_mb = storage.file_size_total(df.sparkSession, path) / 1e6
        out = out.withColumn("size_mb", F.lit(size_mb))
        if expected_mb is not None:
            out = out.withColumn("size_ok", F.lit(abs(size_mb - expected_mb) <= tolerance * expected_mb))
    return out


def check_freshness(df: DataFrame, ts: str, now: dt.datetime, limit_hours: int = 720,
                    by: Sequence[str] = ()) -> DataFrame:
    """Newest ``ts`` (per ``by`` group), its age in whole hours at ``now`` and whether it exceeds the limit."""
    when = now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
    newest = df.groupBy(*by).agg(F.max(ts).alias("newest"))
    age = F.floor((F.unix_micros(F.lit(when).cast("timestamp")) - F.unix_micros("newest")) / F.lit(3_600_000_000))
    return newest.withColumn("age_hours", age.cast("bigint")).withColumn("stale", F.col("age_hours") > limit_hours)


def check_coverage(df: DataFrame, lon: str, lat: str, box: Mapping[str, float]) -> DataFrame:
    """How many rows lie outside a declared bounding box (edges inside) and how many lack coordinates."""
    inside = F.col(lon).between(box["min_lon"], box["max_lon"]) & F.col(lat).between(box["min_lat"], box["max_lat"])
    missing = F.col(lon).isNull() | F.col(lat).isNull()
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~missing & ~inside).alias("outside"),
                  F.count_if(missing).alias("no_coordinates"))


def manifest_schema(field_specs: DataFrame, dataset_id: str) -> T.StructType:
    """The declared schema of one dataset from its field list (a few rows, read in position order)."""
    rows = field_specs.filter(F.col("dataset_id") == dataset_id).select("position", "name", "type") \
        .distinct().orderBy("position").collect()
    return declared_schema([(r["name"], r["type"]) for r in rows])
