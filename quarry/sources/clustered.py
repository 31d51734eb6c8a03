"""Parquet laid out so that filters on any of several columns skip most of it.

Rows are sorted by a key that interleaves the bits of their places in each column's order (a Z-order
curve). Rows that are close in all the columns then share a row group, whose recorded least and
greatest values tell a reader whether it can hold a match.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.files import ROWS_PER_GROUP

BITS = 4
LEAST_ROWS, GROUPS = 100, 128


def interleaved(places: Sequence[Column], bits: int = BITS) -> Column:
    """One number from several of ``bits`` bits each: their highest bits first, then the next ones."""
    n = len(places)
    return reduce(add, [F.shiftleft(F.shiftright(p, i).bitwiseAND(F.lit(1)), i * n + j) for i in range(bits) for j, p in enumerate(places)])


def write_clustered(df: DataFrame, path: str, by: Mapping[str, Column]) -> None:
    """Write ``df`` as a new folder of ZSTD Parquet clustered by the columns that ``by`` names, each with a numeric value to order it.

    Each column's order is cut at its own quantiles, so uneven values spread evenly. NULL counts as
    least. A row group has at most 100,000 rows, and fewer in small tables, so that there is something to skip.
    """
    cuts = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    *found, total = df.agg(*[F.percentile_approx(c.cast("double"), cuts, 10_000) for c in by.values()], F.count("*")).first()
    places = [F.coalesce(reduce(add, [(c.cast("double") >= cut).cast("int") for cut in own or cuts]), F.lit(0)) for c, own in zip(by.values(), found)]
    rows = min(ROWS_PER_GROUP, max(LEAST_ROWS, total // GROUPS))
    key = "_z"
    # the columns themselves split a place on the curve that very many rows share
    sorted_rows = df.withColumn(key, interleaved(places)).repartitionByRange(key, *by).sortWithinPartitions(key, *by).drop(key)
    sorted_rows.write.option("compression", "zstd").option("parquet.block.row.count.limit", rows).parquet(path)


def row_groups(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """``file, rows`` and for each column ``<name>_least, <name>_greatest, <name>_nulls`` of every row group below ``path``.

    Tasks read the footers of the files and no data. Values are NULL where the file records none, as for
    columns that hold only NULL, and for timestamps in Spark's default layout.
    """
    table = spark.read.parquet(path)
    names = [(c, table.schema[c].dataType) for c in columns]
    schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("rows", T.LongType())])
    for c, kind in names:
        schema = schema.add(f"{c}_least", kind).add(f"{c}_greatest", kind).add(f"{c}_nulls", T.LongType())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs, parquet
        from pyspark.sql.pandas.types import to_arrow_schema

        for batch in batches:
            found = []
            for file in batch.column(0).to_pylist():
                system, place = fs.FileSystem.from_uri(file)
                footer = parquet.read_metadata(place, filesystem=system)
                at = {footer.schema.column(i).path: i for i in range(footer.num_columns)}
                for g in range(footer.num_row_groups):
                    group = footer.row_group(g)
                    row = {"file": file, "rows": group.num_rows}
                    for c, _ in names:
                        known = group.column(at[c]).statistics
                        if known is not None:
                            row |= {f"{c}_nulls": known.null_count}
                            row |= {f"{c}_least": known.min, f"{c}_greatest": known.max} if known.has_min_max else {}
                    found.append(row)
            yield pa.RecordBatch.from_pylist(found, to_arrow_schema(schema))

    files = spark.createDataFrame([(f,) for f in table.inputFiles()], "file string")
    return files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, schema)


def may_match(column: str, least=None, greatest=None, above=None) -> Column:
    """Whether a row group of ``row_groups`` may hold a value from ``least`` to ``greatest``, or one ``above`` a limit."""
    low, high = F.col(f"{column}_least"), F.col(f"{column}_greatest")
    fits = F.lit(True)
    if least is not None:
        fits = fits & (high >= F.lit(least))
    if greatest is not None:
        fits = fits & (low <= F.lit(greatest))
    if above is not None:
        fits = fits & (high > F.lit(above))
    return F.coalesce(fits, F.coalesce(F.col(f"{column}_nulls") < F.col("rows"), F.lit(True)))
