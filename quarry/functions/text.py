"""Tolerant conversions of text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and surrounding spaces: "21.4", " -3 ", ".5".
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def decimal_or_null(c: Column | str) -> Column:
    """Text holding a decimal number as a double; 'N/A', '', '21,4' and NULL give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DECIMAL_NUMBER), F.trim(c).cast("double"))


def search_text(c: Column) -> Column:
    """Lower case with hyphens read as spaces, the normal form used for keyword matching."""
    return F.regexp_replace(F.lower(c), "-", " ")
