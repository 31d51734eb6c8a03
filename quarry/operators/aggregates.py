"""Aggregation helpers: counts, totals, marks, ranked top-k and per-column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def high_water_mark(df: DataFrame, col: str, default=None) -> DataFrame:
    """One row: ``mark`` = max(col), or ``default`` when there is no non-NULL value; ``rows_considered``."""
    mark = F.max(col)
    if default is not None:
        mark = F.coalesce(mark, F.lit(default).cast(df.schema[col].dataType))
    return df.agg(mark.alias("mark"), F.count(F.lit(1)).alias("rows_considered"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k. The ordered limit runs as a distributed
    top-k (each task keeps k rows); only those k rows are numbered."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_stats(df: DataFrame) -> DataFrame:
    """Per column: ``null_count``, and least/greatest value as double (numeric columns) or as text
    (string columns, binary order); other types get only the NULL count. One pass, then unpivot."""
    aggs, parts = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, _NUMERIC):
            aggs += [F.min(c).cast("double").alias(f"a{i}"), F.max(c).cast("double").alias(f"b{i}"),
                     F.lit(None).cast("string").alias(f"c{i}"), F.lit(None).cast("string").alias(f"d{i}")]
        elif isinstance(f.dataType, T.StringType):
            aggs += [F.lit(None).cast("double").alias(f"a{i}"), F.lit(None).cast("double").alias(f"b{i}"),
                     F.min(c).alias(f"c{i}"), F.max(c).alias(f"d{i}")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"a{i}"), F.lit(None).cast("double").alias(f"b{i}"),
                     F.lit(None).cast("string").alias(f"c{i}"), F.lit(None).cast("string").alias(f"d{i}")]
        name = f.name.replace("'", "\\'")
        parts.append(f"'{name}', n{i}, a{i}, b{i}, c{i}, d{i}")
    wide = df.agg(*aggs)
    return wide.selectExpr(
        f"stack({len(parts)}, {', '.join(parts)}) as (column_name, null_count, min_num, max_num, min_text, max_text)"
    ).select("column_name", F.col("null_count").cast("bigint"), "min_num", "max_num", "min_text", "max_text")


def query(df: DataFrame, sql: str, name: str = "data") -> DataFrame:
    """Run user SQL over one table bound under ``name`` (a session temporary view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def approx_distinct(c: Column | str, dtype: T.DataType | None = None, lg_k: int = 14) -> Column:
    """Distinct-count estimate with a DataSketches HLL sketch (2^lg_k buckets, ~0.8% error at 14).

    The sketch is an object buffer merged across tasks, so memory stays fixed however many rows
    or groups there are; small counts are held exactly (list mode). Types the sketch cannot take
    directly are turned into an equivalent integer or text first.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.DateType):
        col = F.unix_date(col)
    elif isinstance(dtype, T.TimestampType):
        col = F.unix_micros(col)
    elif isinstance(dtype, (T.ByteType, T.ShortType)):
        col = col.cast("int")
    elif dtype is not None and not isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        col = col.cast("string")
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
