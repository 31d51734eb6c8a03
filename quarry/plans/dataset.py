"""Dataset specs: what a published dataset declares, and a publish step that enforces it.

A spec names the dataset's key, Hive partition keys, declared fields, how many snapshots to
keep and what volume and freshness to expect. ``publish_checked`` casts the rows to the declared
schema, checks the key and the volume, refuses to publish a batch that fails, then writes a
full-refresh snapshot and applies retention. All checks are aggregations over the batch; only
their one-row results are read on the driver to decide.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import checks as Q
from quarry.operators.history import LogEntry, VersionedTable


@dataclass(frozen=True)
class DatasetSpec:
    dataset_id: str
    name: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    fields: tuple[tuple[str, str], ...] = ()
    retain: int = 12
    expected_rows: int | None = None
    volume_tolerance: float = 0.5
    freshness_hours: int = 720
    extras: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return Q.declared_schema(list(self.fields))


# Declared output of the compounds dataset (geometry is WKB bytes).
COMPOUNDS = DatasetSpec(
    dataset_id="compounds",
    name="Compound Listings",
    key=("id",),
    partition_by=("country", "year", "month"),
    fields=(
        ("extracted_at", "TIMESTAMP"), ("year", "INTEGER"), ("month", "INTEGER"), ("country", "VARCHAR"),
        ("id", "BIGINT"), ("name", "VARCHAR"), ("name_ar", "VARCHAR"), ("latitude", "DOUBLE"),
        ("longitude", "DOUBLE"), ("geometry", "GEOMETRY"), ("area_name", "VARCHAR"),
        ("developer_name", "VARCHAR"), ("min_price", "DOUBLE"), ("max_price", "DOUBLE"),
        ("currency", "VARCHAR"), ("status", "VARCHAR"),
    ),
)

# Declared output of the countries dataset.
COUNTRIES = DatasetSpec(
    dataset_id="countries",
    name="World Population Data",
    key=("country_code",),
    partition_by=("year", "month"),
    fields=(
        ("extracted_at", "TIMESTAMP"), ("year", "INTEGER"), ("month", "INTEGER"), ("country_code", "VARCHAR"),
        ("country_name", "VARCHAR"), ("official_name", "VARCHAR"), ("population", "INTEGER"),
        ("area_km2", "DOUBLE"), ("region", "VARCHAR"), ("subregion", "VARCHAR"), ("capital", "VARCHAR"),
        ("latitude", "DOUBLE"), ("longitude", "DOUBLE"),
    ),
)


class PublishRefused(RuntimeError):
    """The batch failed a declared check and was not published."""


def conform(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The batch in the declared column order and types; a missing declared column is an error."""
    have = set(df.columns)
    missing = [f.name for f in spec.schema.fields if f.name not in have]
    if missing:
        raise PublishRefused(f"{spec.dataset_id}: missing declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def batch_report(df: DataFrame, spec: DatasetSpec) -> dict:
    """Row count, NULL and duplicate key counts and values that do not convert, in one aggregation."""
    key_null = F.lit(False)
    for k in spec.key:
        key_null = key_null | F.col(k).isNull()
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(key_null).alias("null_keys")]
    for i, f in enumerate(spec.schema.fields):
        if f.name in df.columns:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNotNull() & c.try_cast(f.dataType).isNull()).alias(f"bad{i}"))
    row = df.agg(*aggs).first().asDict()
    dup = Q.check_primary_key(df.filter(~key_null), list(spec.key)).limit(1).count()
    uncastable = sum(v for k, v in row.items() if k.startswith("bad"))
    return {"rows": row["rows"], "null_keys": row["null_keys"], "duplicate_keys": dup > 0, "uncastable": uncastable}


def publish_checked(df: DataFrame, spec: DatasetSpec, table: VersionedTable, run_time: dt.datetime,
                    allow_null_keys: bool = True, run_key: str | None = None) -> LogEntry:
    """Check, conform and publish ``df`` as a full refresh, then keep the newest ``spec.retain`` snapshots.

    Refused when key values repeat, when values do not convert to the declared types, or when the
    row count is outside the declared volume. Without one, the batch must not fall far below the rows
    of the latest snapshot: an outage must not replace a good table, but a table may grow.
    """
    report = batch_report(df, spec)
    problems = []
    if report["duplicate_keys"]:
        problems.append("duplicate key values")
    if report["null_keys"] and not allow_null_keys:
        problems.append(f"{report['null_keys']} rows without a key")
    if report["uncastable"]:
        problems.append(f"{report['uncastable']} values do not convert to their declared types")
    if spec.expected_rows is not None:
        low = spec.expected_rows * (1 - spec.volume_tolerance)
        high = spec.expected_rows * (1 + spec.volume_tolerance)
        if not low <= report["rows"] <= high:
            problems.append(f"{report['rows']} rows, expected about {spec.expected_rows}")
    elif table.latest() is not None:
        before = table.read().count()
        if report["rows"] < before * (1 - spec.volume_tolerance):
            problems.append(f"{report['rows']} rows after {before} in the latest snapshot")
    if problems:
        raise PublishRefused(f"{spec.dataset_id}: " + "; ".join(problems))
    entry = table.refresh(conform(df, spec), run_time, run_key=run_key)
    table.retain_last(spec.retain)
    return entry
