"""Deduplication operators.

One-row-per-key selection is written as a grouped ``min``/``max`` of a struct rather than a
``row_number`` window: the aggregate is combined map-side before the shuffle, so a key that
holds a large share of the rows (a hot listing id, the NULL key, a busy station) shrinks to one
row per task before it moves, and no task ever has to hold a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_key(c: Column | str, descending: bool, nulls_last: bool = True) -> list[Column]:
    c = F.col(c) if isinstance(c, str) else c
    # A NULL flag first makes NULL values sort after (or before) every value regardless of direction.
    flag = c.isNull() if nulls_last != descending else c.isNotNull()
    return [flag, c]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    descending: bool = False,
    nulls_last: bool = True,
) -> DataFrame:
    """Keep one row per key: the one that sorts first by ``order`` (ascending by default).

    ``order`` should end with columns that make it unique (a tie-break) so the winner is
    deterministic. NULL keys form one group, as in SQL ``GROUP BY``.
    """
    value_cols = [c for c in df.columns if c not in keys]
    sort_cols: list[Column] = []
    for i, o in enumerate(order):
        sort_cols.extend(
            a.alias(f"__o{i}_{j}") for j, a in enumerate(_order_key(o, descending, nulls_last))
        )
    packed = F.struct(*sort_cols, *[F.col(c) for c in value_cols])
    agg = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("__win"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"__win.{c}").alias(c) for c in value_cols]).select(
        *df.columns
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, *tiebreak: str) -> DataFrame:
    """Keep the newest row per key by ``ts`` (NULL times lose); ties go to the largest tie-break values."""
    rest = [c for c in df.columns if c not in keys and c != ts and c not in tiebreak]
    return first_per_key(df, keys, [ts, *tiebreak, *rest], descending=True, nulls_last=True)


def distinct_rows(df: DataFrame) -> DataFrame:
    """``SELECT DISTINCT *``: NULLs compare equal, text compares exactly."""
    return df.distinct()
