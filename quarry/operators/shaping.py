"""Shaping operators: typing, run stamps, defaults, key filters and row-dependent ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.context import RunContext


def project_typed(df: DataFrame, fields: Mapping[str, tuple[Column | str, str]]) -> DataFrame:
    """Select, rename and cast in one projection: ``{name: (expression, type)}``, in output order."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).cast(t).alias(n) for n, (e, t) in fields.items()])


def run_stamp(ctx: RunContext, with_country: bool = True) -> dict[str, Column]:
    """``extracted_at``, ``year``, ``month`` (of the run time in UTC) and optionally ``country`` as literals."""
    cols = {
        "extracted_at": F.lit(ctx.utc_time).cast("timestamp"),
        "year": F.lit(ctx.year).cast("int"),
        "month": F.lit(ctx.month).cast("int"),
    }
    if with_country:
        cols["country"] = F.lit(ctx.country).cast("string")
    return cols


def stamp_run(df: DataFrame, ctx: RunContext, with_country: bool = True) -> DataFrame:
    """Add the run's stamp columns in front of the existing columns."""
    stamp = run_stamp(ctx, with_country)
    return df.select(*[c.alias(n) for n, c in stamp.items()], *[F.col(c) for c in df.columns if c not in stamp])


def fill_default(c: Column | str, default) -> Column:
    """NULL → default; empty strings and NaN stay as they are (unlike ``fillna``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(default))


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def expand_series(df: DataFrame, start: Column, stop: Column, name: str) -> DataFrame:
    """One row per integer in ``[start, stop]`` (inclusive) for each input row; an empty range gives no rows.

    ``sequence`` counts down when stop < start, so empty ranges are guarded explicitly.
    """
    return df.withColumn(name, F.explode(F.when(stop >= start, F.sequence(start.cast("int"), stop.cast("int")))))
