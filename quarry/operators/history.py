"""Versioned tables: snapshots, time travel, incremental writes, change sets and retention.

Layout under a table root::

    data/write=<token>/snapshot_id=<n>/<partition keys>/part-*.parquet   rows a write inserted
    deletes/write=<token>/snapshot_id=<n>/part-*.parquet                   rows a write removed
    log/<n>.json                                                           one entry per snapshot
    finished/<n>.json                                                      runs up to snapshot n whose entries are gone

Every inserted row carries ``_row``, unique within its write, so ``(snapshot_id, _row)``
identifies it for later deletes. A log entry lists the insert and delete groups whose
combination is the table at that snapshot: a full refresh lists one group, an append adds one,
a delete adds a delete group, a rollback copies an earlier entry's lists (no data is copied).
Reading a snapshot scans exactly its listed folders (no directory-wide discovery) and removes
deleted rows with an anti join on two longs.

Data are written first into a folder no reader knows; the log entry is written last, so a
stopped write never becomes visible and every logged snapshot keeps reading back the same rows.
One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import storage

ROW = "_row"
SNAP = "snapshot_id"
WRITE = "write"
ROWS_PER_GROUP = 100_000

LOG_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("parent_snapshot_id", T.LongType()),
    ]
)


class SnapshotNotFound(KeyError):
    """Raised when a snapshot id or moment does not resolve to a logged snapshot."""


@dataclass
class LogEntry:
    snapshot_id: int
    created_at: dt.datetime
    parent_snapshot_id: int | None
    operation: str
    inserts: list[str] = field(default_factory=list)
    deletes: list[str] = field(default_factory=list)
    schema_json: str = ""
    run_key: str | None = None
    slot: str | None = None  # what part of the table a bulk load replaced

    def to_json(self) -> str:
        d = dict(self.__dict__)
        d["created_at"] = self.created_at.astimezone(dt.timezone.utc).isoformat()
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> LogEntry:
        d = json.loads(text)
        d["created_at"] = dt.datetime.fromisoformat(d["created_at"])
        return LogEntry(**d)


def utc(ts: dt.datetime | None) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values are read as UTC."""
    if ts is None:
        return dt.datetime.now(dt.timezone.utc)
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def parse_moment(label: str | dt.datetime | dt.date) -> dt.datetime:
    """A time-travel moment: a datetime as given, or a date / ``@YYYYMMDD`` label meaning the end of that UTC day."""
    if isinstance(label, dt.datetime):
        return utc(label)
    if isinstance(label, dt.date):
        day = label
    else:
        text = label.strip().lstrip("@")
        if len(text) == 8 and text.isdigit():
            day = dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
        else:
            try:
                day = dt.date.fromisoformat(text)
            except ValueError:
                return utc(dt.datetime.fromisoformat(text))
    return dt.datetime.combine(day, dt.time(23, 59, 59, 999999), tzinfo=dt.timezone.utc)


class VersionedTable:
    """A Parquet table with a snapshot log. ``partition_by`` names the Hive folder keys of its data."""

    def __init__(self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = list(partition_by)
        # Parsed log entries by file name; log files never change once written, so each is read once.
        self._parsed: dict[str, LogEntry] = {}

    # ----------------------------------------------------------------- log
    @property
    def data_root(self) -> str:
        return f"{self.root}/data"

    @property
    def deletes_root(self) -> str:
        return f"{self.root}/deletes"

    @property
    def log_root(self) -> str:
        return f"{self.root}/log"

    def entries(self) -> list[LogEntry]:
        """The snapshot log, ordered by id (driver-side metadata only)."""
        fs, p = storage._fs(self.spark, self.log_root)
        if not fs.exists(p):
            self._parsed.clear()
            return []
        names = {}
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.endswith(".json") and not name.startswith(("_", ".")):
                names[name] = status.getPath().toString()
        for gone in set(self._parsed) - set(names):
            del self._parsed[gone]
        for name, path in names.items():
            if name not in self._parsed:
                self._parsed[name] = LogEntry.from_json(storage.read_text(self.spark, path))
        return sorted(self._parsed.values(), key=lambda e: e.snapshot_id)

    def entry(self, snapshot_id: int) -> LogEntry:
        for e in self.entries():
            if e.snapshot_id == snapshot_id:
                return e
        raise SnapshotNotFound(f"snapshot {snapshot_id} is not in the log of {self.root}")

    def latest(self) -> LogEntry | None:
        es = self.entries()
        return es[-1] if es else None

    def snapshots(self) -> DataFrame:
        """``snapshot_id, created_at, parent_snapshot_id`` for every logged snapshot."""
        rows = [(e.snapshot_id, e.created_at, e.parent_snapshot_id) for e in self.entries()]
        return self.spark.createDataFrame(rows, LOG_SCHEMA)

    def _commit(self, entry: LogEntry) -> LogEntry:
        tmp = f"{self.log_root}/_pending-{uuid.uuid4().hex}"
        storage.write_text(self.spark, tmp, entry.to_json())
        fs, src = storage._fs(self.spark, tmp)
        dst = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.log_root}/{entry.snapshot_id:020d}.json")
        if fs.exists(dst) or not fs.rename(src, dst):
            fs.delete(src, False)
            raise RuntimeError(f"snapshot {entry.snapshot_id} of {self.root} was logged concurrently")
        return entry

    # ----------------------------------------------------------------- reads
    def _schema(self, entry: LogEntry) -> T.StructType:
        return T.StructType.fromJson(json.loads(entry.schema_json))

    def _read_groups(self, base: str, groups: Sequence[str], schema: T.StructType, extra: Sequence[T.StructField]) -> DataFrame:
        part = [f for f in schema.fields if f.name in self.partition_by] if base == self.data_root else []
        body = [f for f in schema.fields if f.name not in self.partition_by or base != self.data_root]
        full = T.StructType(body + list(extra) + [T.StructField(WRITE, T.StringType()), T.StructField(SNAP, T.LongType())] + part)
        if not groups:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", base).parquet(*[f"{base}/{g}" for g in groups])

    def _state(self, entry: LogEntry, with_ids: bool = False) -> DataFrame:
        schema = self._schema(entry)
        rows = self._read_groups(self.data_root, entry.inserts, schema, [T.StructField(ROW, T.LongType())])
        if entry.deletes:
            gone = self._read_groups(
                self.deletes_root, entry.deletes, T.StructType([]),
                [T.StructField("origin", T.LongType()), T.StructField(ROW, T.LongType())],
            ).select(F.col("origin").alias(SNAP), ROW)
            rows = rows.join(gone, [SNAP, ROW], "left_anti")
        cols = [c.name for c in schema.fields]
        return rows.select(*cols, SNAP, ROW) if with_ids else rows.select(*cols)

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """The table at a snapshot (the latest when omitted). An id never logged is an error."""
        if snapshot_id is None:
            entry = self.latest()
            if entry is None:
                raise SnapshotNotFound(f"{self.root} has no snapshots")
        else:
            entry = self.entry(snapshot_id)
        return self._state(entry)

    def resolve(self, moment: str | dt.datetime | dt.date) -> int:
        """Id of the last snapshot created at or before the moment; before the first one is an error."""
        when = parse_moment(moment)
        ids = [e.snapshot_id for e in self.entries() if utc(e.created_at) <= when]
        if not ids:
            raise SnapshotNotFound(f"no snapshot of {self.root} at or before {when.isoformat()}")
        return max(ids)

    def as_of(self, moment: str | dt.datetime | dt.date) -> DataFrame:
        return self.read(self.resolve(moment))

    def query(self, sql: str, snapshot_id: int | None = None, as_of: str | dt.datetime | dt.date | None = None,
              name: str = "data") -> DataFrame:
        """Run consumer SQL over the table bound as ``name``: the latest snapshot, a snapshot id, or
        the table as of a moment (a date or ``@YYYYMMDD`` label means the end of that UTC day)."""
        if as_of is not None:
            snapshot_id = self.resolve(as_of)
        df = self.read(snapshot_id)
        df.createOrReplaceTempView(name)
        return self.spark.sql(sql)

    # ----------------------------------------------------------------- writes
    def _write_rows(self, df: DataFrame, snapshot_col: Column, token: str, sort_within: Sequence[Column] = ()) -> None:
        out = df.withColumn(SNAP, snapshot_col)
        if self.partition_by:
            # Few files per partition folder; adaptive execution splits a hot partition over tasks.
            out = out.hint("rebalance", *self.partition_by)
        # Numbered after the shuffle: a task that runs again numbers its own rows only.
        out = out.withColumn(ROW, F.monotonically_increasing_id())
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        (
            out.write.mode("errorifexists")
            .option("compression", "zstd")
            .option("parquet.block.row.count.limit", ROWS_PER_GROUP)
            .partitionBy(SNAP, *self.partition_by)
            .parquet(f"{self.data_root}/write={token}")
        )

    def _write_deletes(self, rows_with_ids: DataFrame, snapshot_id: int, token: str) -> None:
        (
            rows_with_ids.withColumnRenamed(SNAP, "origin").withColumn(SNAP, F.lit(snapshot_id).cast("bigint"))
            .write.mode("errorifexists").option("compression", "zstd")
            .partitionBy(SNAP).parquet(f"{self.deletes_root}/write={token}")
        )

    def _next(self) -> tuple[int, int | None, LogEntry | None]:
        last = self.latest()
        return (last.snapshot_id + 1 if last else 1), (last.snapshot_id if last else None), last

    def _schema_of(self, df: DataFrame) -> str:
        return df.schema.json()

    def refresh(self, df: DataFrame, created_at: dt.datetime | None = None, run_key: str | None = None,
                sort_within: Sequence[Column] = ()) -> LogEntry:
        """Full refresh: the new snapshot holds exactly ``df``; older snapshots stay readable."""
        sid, parent, _ = self._next()
        token = uuid.uuid4().hex
        self._write_rows(df, F.lit(sid).cast("bigint"), token, sort_within)
        group = f"write={token}/{SNAP}={sid}"
        groups = [group] if storage.exists(self.spark, f"{self.data_root}/{group}") else []
        return self._commit(LogEntry(sid, utc(created_at), parent, "refresh", groups, [], self._schema_of(df), run_key))

    def refresh_each(self, df: DataFrame, version: str, created: str) -> list[LogEntry]:
        """Load many full refreshes in one pass: each distinct ``version`` value, in ascending order,
        becomes one snapshot holding its rows, created at the largest ``created`` of those rows.

        Only the list of versions reaches the driver; all rows are written by a single job.
        """
        versions = df.groupBy(version).agg(F.max(created).alias("c")).orderBy(version).collect()
        first, parent, _ = self._next()
        ids = {row[0]: first + i for i, row in enumerate(versions)}
        if not ids:
            return []
        mapping = self.spark.createDataFrame([(k, v) for k, v in ids.items()], f"__v {df.schema[version].dataType.simpleString()}, __sid bigint")
        token = uuid.uuid4().hex
        tagged = df.join(mapping, df[version].eqNullSafe(mapping["__v"]))
        self._write_tagged(tagged, df.columns, token)
        out = []
        for i, row in enumerate(versions):
            sid = first + i
            entry = LogEntry(sid, utc(row[1]), parent, "refresh", [f"write={token}/{SNAP}={sid}"], [], self._schema_of(df))
            out.append(self._commit(entry))
            parent = sid
        return out

    def load_each(self, df: DataFrame, version: str, versions: DataFrame) -> list[LogEntry]:
        """Load many runs in one pass, each as one snapshot that replaces its own part of the table.

        ``versions`` has a row for each run, in the order of ``created, version``: its ``version``, the
        time ``created``, and the ``slot`` that it fills (text). A run takes the place of the rows that
        earlier runs of this method left in its slot and keeps all others. A run without rows in ``df``
        empties its slot. Runs that are in the log already are skipped, so a load can be repeated.
        Only the list of runs reaches the driver; all rows are written by a single job.
        """
        past = self.finished_runs() + self.entries()
        known = {e.run_key for e in past}
        runs = versions.select(version, F.unix_micros("created").alias("at"), "slot").orderBy("at", version).collect()
        runs = [(r, f"{version}={r[0]}") for r in runs if f"{version}={r[0]}" not in known]
        if not runs:
            return []
        first, parent, last = self._next()
        token = uuid.uuid4().hex
        ids = self.spark.createDataFrame([(r[0], first + i) for i, (r, _) in enumerate(runs)], f"__v {df.schema[version].dataType.simpleString()}, __sid bigint")
        columns = [c for c in df.columns if c != version]
        self._write_tagged(df.join(ids, df[version] == ids["__v"]), columns, token)
        written = set(storage.list_dirs(self.spark, f"{self.data_root}/write={token}"))
        groups = list(last.inserts) if last else []
        filled = {e.slot: {g for g in e.inserts if g.endswith(f"/{SNAP}={e.snapshot_id}")} for e in past if e.slot is not None}
        schema, out = df.select(*columns).schema.json(), []
        for i, (run, key) in enumerate(runs):
            own = f"{SNAP}={first + i}"
            added = {f"write={token}/{own}"} if own in written else set()
            groups = [g for g in groups if g not in filled.get(run["slot"], ())] + sorted(added)
            filled[run["slot"]] = added
            created = dt.datetime.fromtimestamp(run["at"] / 1e6, dt.timezone.utc)
            deletes = list(last.deletes) if last else []
            out.append(self._commit(LogEntry(first + i, created, parent, "load", list(groups), deletes, schema, key, run["slot"])))
            parent = first + i
        return out

    def _write_tagged(self, tagged: DataFrame, cols: Sequence[str], token: str) -> None:
        out = tagged.select(*cols, F.col("__sid").alias(SNAP)).hint("rebalance", SNAP, *self.partition_by)
        out = out.withColumn(ROW, F.monotonically_increasing_id())
        (
            out.write.mode("errorifexists")
            .option("compression", "zstd")
            .option("parquet.block.row.count.limit", ROWS_PER_GROUP)
            .partitionBy(SNAP, *self.partition_by)
            .parquet(f"{self.data_root}/write={token}")
        )

    def _change(self, operation: str, inserts: DataFrame | None, deletes_of: DataFrame | None,
                created_at: dt.datetime | None, run_key: str | None = None) -> LogEntry:
        sid, parent, last = self._next()
        if last is None:
            if inserts is None:
                raise SnapshotNotFound(f"{self.root} has no snapshots to change")
            return self.refresh(inserts, created_at, run_key)
        token = uuid.uuid4().hex
        ins, dels = list(last.inserts), list(last.deletes)
        group = f"write={token}/{SNAP}={sid}"
        # An empty change writes no partition folder; only folders that exist are listed.
        if deletes_of is not None:
            self._write_deletes(deletes_of.select(SNAP, ROW), sid, token)
            if storage.exists(self.spark, f"{self.deletes_root}/{group}"):
                dels.append(group)
        if inserts is not None:
            schema = self._schema(last)
            self._write_rows(inserts.select(*[c.name for c in schema.fields]), F.lit(sid).cast("bigint"), token)
            if storage.exists(self.spark, f"{self.data_root}/{group}"):
                ins.append(group)
        return self._commit(LogEntry(sid, utc(created_at), parent, operation, ins, dels, last.schema_json, run_key))

    def append(self, df: DataFrame, created_at: dt.datetime | None = None, run_key: str | None = None) -> LogEntry:
        """Add rows, keeping duplicates; only the added rows are stored for the new snapshot."""
        return self._change("append", df, None, created_at, run_key)

    def delete_where(self, condition: Column, created_at: dt.datetime | None = None) -> LogEntry:
        """Remove rows where ``condition`` is true; NULL keeps the row."""
        current = self._state(self.latest(), with_ids=True) if self.latest() else None
        if current is None:
            raise SnapshotNotFound(f"{self.root} has no snapshots")
        return self._change("delete", None, current.filter(F.coalesce(condition, F.lit(False))), created_at)

    def upsert(self, df: DataFrame, keys: Sequence[str], created_at: dt.datetime | None = None,
               run_key: str | None = None) -> LogEntry:
        """Delete every row whose key occurs in ``df`` (NULL keys never match), then insert all of ``df``; one snapshot."""
        last = self.latest()
        if last is None:
            return self.refresh(df, created_at, run_key)
        current = self._state(last, with_ids=True)
        batch_keys = df.select(*keys).dropna().distinct()
        doomed = current.join(batch_keys, list(keys), "left_semi")
        return self._change("upsert", df, doomed, created_at, run_key)

    def replace_where(self, condition: Column, df: DataFrame, created_at: dt.datetime | None = None,
                      run_key: str | None = None) -> LogEntry:
        """Delete the rows matching ``condition`` and insert ``df`` under one snapshot (both or neither visible)."""
        last = self.latest()
        if last is None:
            return self.refresh(df, created_at, run_key)
        current = self._state(last, with_ids=True)
        return self._change("replace", df, current.filter(F.coalesce(condition, F.lit(False))), created_at, run_key)

    def merge_rows(self, inserts: DataFrame | None, doomed: DataFrame | None, created_at: dt.datetime | None = None,
                   run_key: str | None = None) -> LogEntry:
        """Low-level write: insert rows and delete rows previously read with ``read_with_ids`` in one snapshot."""
        return self._change("merge", inserts, doomed, created_at, run_key)

    def read_with_ids(self, snapshot_id: int | None = None) -> DataFrame:
        entry = self.latest() if snapshot_id is None else self.entry(snapshot_id)
        if entry is None:
            raise SnapshotNotFound(f"{self.root} has no snapshots")
        return self._state(entry, with_ids=True)

    def rollback(self, snapshot_id: int, created_at: dt.datetime | None = None) -> LogEntry:
        """New snapshot whose contents equal an earlier one; no data is copied and history is kept."""
        target = self.entry(snapshot_id)
        sid, parent, _ = self._next()
        return self._commit(LogEntry(sid, utc(created_at), parent, f"rollback:{snapshot_id}", list(target.inserts),
                                     list(target.deletes), target.schema_json))

    def compact(self, created_at: dt.datetime | None = None) -> LogEntry:
        """Rewrite the current state as a new base so long chains of small writes read fast again.

        The new snapshot holds the same rows; its log entry keeps the run key of the snapshot it
        compacts, so a replayed micro-batch is still recognised.
        """
        last = self.latest()
        return self.refresh(self.read(), created_at, run_key=last.run_key if last else None)

    def group_counts(self) -> tuple[dict[str, int], dict[str, int]]:
        """Rows in every stored insert group and delete group the log lists, from one scan of each
        kind (only the files' row counts are needed). Only per-group counts reach the driver."""
        entries = self.entries()

        def counts(base: str, groups: set[str]) -> dict[str, int]:
            if not groups:
                return {}
            df = self._read_groups(base, sorted(groups), T.StructType([]), [])
            return {f"write={r[WRITE]}/{SNAP}={r[SNAP]}": r["n"]
                    for r in df.groupBy(WRITE, SNAP).agg(F.count(F.lit(1)).alias("n")).collect()}

        return (counts(self.data_root, {g for e in entries for g in e.inserts}),
                counts(self.deletes_root, {g for e in entries for g in e.deletes}))

    def row_counts(self) -> dict[int, int]:
        """Rows in the table at every logged snapshot: the sum of its insert groups minus the sum
        of its delete groups (a delete group only lists live rows)."""
        ins, dels = self.group_counts()
        return {e.snapshot_id: sum(ins.get(g, 0) for g in e.inserts) - sum(dels.get(g, 0) for g in e.deletes)
                for e in self.entries()}

    def storage_report(self) -> DataFrame:
        """Per snapshot: operation, stored groups it reads, rows its own write inserted and deleted,
        and rows in the table at that snapshot; what retention and compaction decisions need."""
        ins, dels = self.group_counts()
        rows = []
        for e in self.entries():
            own = f"{SNAP}={e.snapshot_id}"
            rows.append((
                e.snapshot_id, e.created_at, e.operation, len(e.inserts) + len(e.deletes),
                sum(ins.get(g, 0) for g in e.inserts if g.endswith(own)),
                sum(dels.get(g, 0) for g in e.deletes if g.endswith(own)),
                sum(ins.get(g, 0) for g in e.inserts) - sum(dels.get(g, 0) for g in e.deletes),
            ))
        return self.spark.createDataFrame(rows, "snapshot_id bigint, created_at timestamp, operation string, "
                                                "groups_read int, rows_inserted bigint, rows_deleted bigint, "
                                                "row_count bigint")

    def find_run(self, run_key: str) -> LogEntry | None:
        """The snapshot a run with this key already logged, if any (makes reruns idempotent).

        Retention may have removed that snapshot since; ``read_after`` reads either."""
        for e in self.entries() + self.finished_runs():
            if e.run_key == run_key:
                return e
        return None

    def read_after(self, entry: LogEntry) -> DataFrame:
        """The table as a write left it, or as it is now if retention has removed that snapshot."""
        return self.read(entry.snapshot_id if entry.snapshot_id in {e.snapshot_id for e in self.entries()} else None)

    def finished_runs(self) -> list[LogEntry]:
        """Runs whose log entries retention has removed: their keys, slots and own rows' groups."""
        fs, p = storage._fs(self.spark, f"{self.root}/finished")
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        logged = {e.snapshot_id for e in self.entries()}
        # a retention that stopped halfway has left some entries in the log too
        return [e for text in json.loads(storage.read_text(self.spark, f"{self.root}/finished/{max(names)}")) if (e := LogEntry.from_json(text)).snapshot_id not in logged] if names else []

    def retain_last(self, n: int = 12, remember_runs: bool = True) -> list[int]:
        """Keep the newest ``n`` snapshots; remove older log entries and the data folders no kept one lists.

        Log entries go first, so a removed snapshot cannot be read while its files are deleted.
        Only folders listed in this table's own log are removed. Returns the removed ids. Finished runs
        are remembered, so that repeating one changes nothing; a stream, which only ever repeats its
        last batch, can do without.
        """
        entries = self.entries()
        if len(entries) <= n:
            return []
        kept, gone = entries[-n:], entries[:-n]
        needed = {g for e in kept for g in e.inserts} | {("D", g) for e in kept for g in e.deletes}
        runs = [e for e in gone if e.run_key is not None]
        if runs and remember_runs:
            own = [replace(e, inserts=[g for g in e.inserts if g.endswith(f"/{SNAP}={e.snapshot_id}")], deletes=[], schema_json="") for e in runs]
            known = json.dumps([e.to_json() for e in self.finished_runs() + own])
            storage.write_text(self.spark, f"{self.root}/finished/{gone[-1].snapshot_id:020d}.json", known)
        for e in gone:
            storage.delete(self.spark, f"{self.log_root}/{e.snapshot_id:020d}.json")
        for e in gone:
            for g in e.inserts:
                if g not in needed:
                    storage.delete(self.spark, f"{self.data_root}/{g}")
            for g in e.deletes:
                if ("D", g) not in needed:
                    storage.delete(self.spark, f"{self.deletes_root}/{g}")
        return [e.snapshot_id for e in gone]


# --------------------------------------------------------------------------- change sets
def changes(old: DataFrame, new: DataFrame, key: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows changed from ``old`` to ``new``: INSERT, DELETE or UPDATE by ``key`` over ``columns``.

    ``key`` names one column or several; a key with a NULL in it counts as NULL.

    Exact repeats count once and NULLs compare equal. A non-NULL key only in ``new`` is INSERT
    (new values), only in ``old`` DELETE (old values), in both with different values UPDATE
    (new values, once). Rows with a NULL key are matched on all columns. No pairs are formed:
    the work is two grouped aggregations and one join on the key.
    """
    cols, keys = list(columns), [key] if isinstance(key, str) else list(key)
    whole = F.lit(True)
    for k in keys:
        whole = whole & F.col(k).isNotNull()
    tagged = old.select(*cols, F.lit(1).alias("__old"), F.lit(0).alias("__new")).unionByName(
        new.select(*cols, F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    )
    tuples = tagged.groupBy(*cols).agg(F.max("__old").alias("in_old"), F.max("__new").alias("in_new"))
    only = tuples.filter(F.col("in_old") != F.col("in_new"))
    keyed = only.filter(whole)
    per_key = keyed.groupBy(*keys).agg(
        F.max(F.col("in_old")).alias("k_old"), F.max(F.col("in_new")).alias("k_new")
    )
    keyed = keyed.join(per_key, keys)
    op = (
        F.when((F.col("k_old") == 1) & (F.col("k_new") == 1), F.lit("UPDATE"))
        .when(F.col("k_new") == 1, F.lit("INSERT"))
        .otherwise(F.lit("DELETE"))
    )
    keyed = keyed.withColumn("operation", op).filter(
        (F.col("operation") != "UPDATE") | (F.col("in_new") == 1)
    )
    nulls = only.filter(~whole).withColumn(
        "operation", F.when(F.col("in_new") == 1, F.lit("INSERT")).otherwise(F.lit("DELETE"))
    )
    return keyed.select("operation", *cols).unionByName(nulls.select("operation", *cols))


def change_summary(change_set: DataFrame) -> DataFrame:
    """Number of changed rows per operation."""
    return change_set.groupBy("operation").agg(F.count(F.lit(1)).alias("count"))


def replicate(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Emit each row ``count_col`` times. Large counts are split into chunks that are spread over
    tasks before expanding, so one heavily repeated row never lands in a single task."""
    n = F.col(count_col)
    chunks = df.withColumn("__chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))))
    # Hash on the whole row plus the chunk number: chunks of one tuple land in different tasks.
    chunks = chunks.repartition(*[F.col(c) for c in chunks.columns])
    size = F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * chunk)
    out = chunks.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return out.drop("__chunk", "__i", count_col)


def diff(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keyless multiset difference: ``side`` 'added' rows (in ``new`` more often) and 'removed' rows.

    Each value tuple is counted on both sides with one grouped aggregation (NULLs equal), and
    the surplus is re-emitted as that many copies. old - removed + added == new.
    """
    cols = list(columns)
    signed = old.select(*cols, F.lit(-1).alias("__d")).unionByName(new.select(*cols, F.lit(1).alias("__d")))
    net = signed.groupBy(*cols).agg(F.sum("__d").alias("__net")).filter(F.col("__net") != 0)
    net = net.select(
        F.when(F.col("__net") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("side"),
        *cols,
        F.abs(F.col("__net")).cast("long").alias("__n"),
    )
    return replicate(net, "__n")
