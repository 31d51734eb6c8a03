"""Catalog operators over any table of described, tagged records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import search_text


def searchable(name: Column, description: Column, category: Column, tags: Column) -> Column:
    """Name, description, category and every tag joined with spaces (NULLs skipped), in the match form."""
    return search_text(F.concat_ws(" ", name, description, category, F.array_join(tags, " ")))


def search(df: DataFrame, text: str, fields: Sequence[str] = ("name", "description", "category"),
           tags: str = "tags") -> DataFrame:
    """Rows whose searchable text contains every whitespace-separated term (case-insensitive,
    hyphen equal to space). The terms are literals, so the test is one filter inside the scan stage."""
    hay = searchable(*[F.col(f) for f in fields], F.col(tags))
    cond = F.lit(True)
    for term in text.split():
        needle = term.lower().replace("-", " ")
        cond = cond & F.instr(hay, needle).__gt__(0)
    return df.filter(cond)


def facet(df: DataFrame, category: str | None = None, geography: str | None = None,
          category_col: str = "category", tags: str = "tags") -> DataFrame:
    """Filter by category (ignoring case; NULL never matches) and by a tag equal to ``geography`` (ignoring case)."""
    out = df
    if category is not None:
        out = out.filter(F.lower(F.col(category_col)) == category.lower())
    if geography is not None:
        g = geography.lower()
        out = out.filter(F.exists(F.col(tags), lambda t: F.lower(t) == g))
    return out


def stats(df: DataFrame, category: str = "category", records: str = "records") -> DataFrame:
    """Entries and summed records per category, plus a grand-total row (``is_total``), in one rollup."""
    g = df.rollup(category).agg(
        F.count(F.lit(1)).alias("datasets"), F.sum(records).alias("total_records"),
        F.grouping(category).alias("__g"))
    return g.select(category, (F.col("__g") == 1).alias("is_total"), "datasets",
                    F.col("total_records").cast("bigint"))


def with_category(df: DataFrame, codes: DataFrame, id_col: str = "id") -> DataFrame:
    """The two-letter id prefix (case kept), its category name and whether the prefix is known.

    The code list is a small fixed lookup; it is broadcast once its row count is checked.
    """
    from quarry.operators.parallel import broadcast_if_small

    prefix = F.substring(F.col(id_col), 1, 2)
    lookup = broadcast_if_small(codes.select(F.col("code").alias("__code"), F.col("name").alias("category_name")))
    out = df.withColumn("prefix", prefix).join(lookup, F.col("prefix") == F.col("__code"), "left")
    return out.withColumn("known", F.col("__code").isNotNull()).drop("__code")
