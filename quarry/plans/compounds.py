"""Monthly compound extractions: versioned history, time travel, change sets and run-to-run checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import history as H
from quarry.operators.aggregates import column_stats, top_k
from quarry.operators.checks import check_primary_key
from quarry.session import new_work_dir
from quarry.sources.files import read_partitioned, write_partitioned
from quarry.sources.tables import read_table

PARTITION_KEYS = ["country", "year", "month"]
# The columns that describe a compound; run stamps (run_id, extracted_at, year, month) are left out.
DATA_COLUMNS = [
    "country", "id", "name", "name_ar", "latitude", "longitude", "area_name", "developer_name",
    "min_price", "max_price", "currency", "status",
]


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "compound_runs")


# ------------------------------------------------------------------------------------ history
def load_history(runs: DataFrame, table_root: str) -> H.VersionedTable:
    """Load every run, in run order, as a full refresh of one versioned table (one write job)."""
    table = H.VersionedTable(runs.sparkSession, table_root, PARTITION_KEYS)
    table.refresh_each(runs, "run_id", "extracted_at")
    return table


def _history(spark: SparkSession, root: str, name: str) -> H.VersionedTable:
    """A fresh history in its own folder, for jobs that change it (rollback, retention)."""
    return load_history(_runs(spark, root), new_work_dir(spark, name))


def validity_history(runs: DataFrame) -> DataFrame:
    """Each compound's successive versions with the runs and the time span in which they held.

    A version lasts while successive runs hold the id with equal values (nulls are equal); a run
    without the id ends it. ``valid_to`` is the time of the run after its last, null while it holds.
    Repeated rows count once; ids with different rows in one run, and rows without an id, are left out.
    """
    times = runs.groupBy("run_id").agg(F.max("extracted_at").alias("at"))
    order = Window.orderBy("run_id")  # as many rows as runs
    times = times.select("run_id", "at", F.row_number().over(order).alias("step"), F.lead("at").over(order).alias("next_at"))
    rows = runs.filter("id is not null").select("run_id", *DATA_COLUMNS).distinct()
    of_id, same = Window.partitionBy("id"), Window.partitionBy(*DATA_COLUMNS).orderBy("step")
    rows = rows.join(times, "run_id").withColumn("stretch", F.struct(F.count("*").over(of_id).alias("rows"), F.size(F.collect_set("run_id").over(of_id)).alias("runs")))
    rows = rows.filter("stretch.rows = stretch.runs").withColumn("stretch", F.col("step") - F.row_number().over(same))
    held = rows.groupBy(*DATA_COLUMNS, "stretch").agg(F.min(F.struct("run_id", "at")).alias("first"), F.max(F.struct("run_id", "next_at")).alias("last"))
    return held.select(
        "id", F.col("first.run_id").alias("first_run"), F.col("last.run_id").alias("last_run"), F.col("first.at").alias("valid_from"),
        F.col("last.next_at").alias("valid_to"), *[c for c in DATA_COLUMNS if c != "id"])


def compounds_validity_history(spark: SparkSession, root: str) -> DataFrame:
    """All monthly runs as one history of compound versions with validity spans."""
    return validity_history(_runs(spark, root))


def area_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per area, the listings it had in the earlier harvest and how many moved out of it or into it since.

    Each harvest has one row per ``id`` (rows without one are left out). A listing has moved if both
    harvests hold it under different area names; no name counts as a name of its own.
    """
    old = before.filter("id is not null").select("id", F.struct("area_name").alias("old"))
    new = after.filter("id is not null").select("id", F.struct("area_name").alias("new"))
    moved = F.coalesce(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old.area_name").eqNullSafe(F.col("new.area_name")), F.lit(False)).cast("long")
    sides = F.array(
        F.when(F.col("old").isNotNull(), F.struct("old.area_name", F.lit(1).cast("long").alias("held"), moved.alias("gone"), F.lit(0).cast("long").alias("came"))),
        F.when(F.col("new").isNotNull(), F.struct("new.area_name", F.lit(0).cast("long").alias("held"), F.lit(0).cast("long").alias("gone"), moved.alias("came"))),
    )
    areas = old.join(new, "id", "full").select(F.explode(F.array_compact(sides)).alias("s")).groupBy(F.col("s.area_name").alias("area_name"))
    return areas.agg(F.sum("s.held").alias("listings_before"), F.sum("s.gone").alias("moved_out"), F.sum("s.came").alias("moved_in"))


_SHARED: dict[tuple, H.VersionedTable] = {}


def shared_history(spark: SparkSession, root: str) -> H.VersionedTable:
    """The history of the runs table, loaded once per session and input version and then only read.

    Read-only jobs (time travel, change sets, statistics) share it like consumers share a
    published table; a rewritten input file has a new signature and gets a new history.
    """
    from quarry import storage

    path = f"{root.rstrip('/')}/compound_runs.parquet"
    key = (id(spark.sparkContext), path, storage.signature(spark, path))
    table = _SHARED.get(key)
    if table is None or table.latest() is None:
        table = _history(spark, root, "compounds-history")
        _SHARED[key] = table
    return table


def snapshot_log(table: H.VersionedTable) -> DataFrame:
    """The snapshot log with each snapshot's row count, counted from the stored files."""
    counts = table.row_counts()
    rows = [(e.snapshot_id, e.created_at, e.parent_snapshot_id, counts.get(e.snapshot_id)) for e in table.entries()]
    return table.spark.createDataFrame(
        rows, "snapshot_id bigint, created_at timestamp, parent_snapshot_id bigint, row_count bigint")


def compounds_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every monthly run as a full refresh of one versioned table and list the snapshot log."""
    return snapshot_log(_history(spark, root, "compounds-history"))


def compounds_as_of_snapshot(spark: SparkSession, root: str, snapshot_id: int = 12) -> DataFrame:
    """The compounds table as it stood at one snapshot id."""
    return shared_history(spark, root).read(snapshot_id)


def compounds_read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The compounds table at its highest logged snapshot."""
    return shared_history(spark, root).read()


def compounds_as_of_date(spark: SparkSession, root: str, label: str = "@20250301") -> DataFrame:
    """The compounds table as of a date label or moment (last snapshot created at or before it)."""
    return shared_history(spark, root).as_of(label)


def compounds_changes(spark: SparkSession, root: str, start: int = 12, end: int = 24) -> DataFrame:
    """Rows inserted, deleted or updated (by compound id) between two snapshots."""
    t = shared_history(spark, root)
    return H.changes(t.read(start), t.read(end), "id", DATA_COLUMNS)


def compounds_change_summary(spark: SparkSession, root: str, start: int = 12, end: int = 24) -> DataFrame:
    """Number of changed rows per operation between two snapshots."""
    return H.change_summary(compounds_changes(spark, root, start, end))


def compounds_version_diff(spark: SparkSession, root: str, old: int = 23, new: int = 24) -> DataFrame:
    """Keyless multiset difference of two snapshots: rows added and rows removed."""
    t = shared_history(spark, root)
    return H.diff(t.read(old), t.read(new), DATA_COLUMNS)


def compounds_rollback(spark: SparkSession, root: str, target: int = 20) -> DataFrame:
    """Restore an earlier snapshot as a new snapshot and return the current table."""
    t = _history(spark, root, "compounds-rollback")
    t.rollback(target)
    return t.read()


def history_retention(spark: SparkSession, root: str, keep: int = 12) -> DataFrame:
    """Keep the newest snapshots, delete data no kept snapshot needs, and list the remaining log."""
    t = _history(spark, root, "compounds-retention")
    t.retain_last(keep)
    return t.snapshots()


def compounds_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the current table: NULL count and least and greatest value."""
    return column_stats(shared_history(spark, root).read())


def area_counts_as_of_date(spark: SparkSession, root: str, label: str = "@20250301") -> DataFrame:
    """A consumer's SQL run against the dataset as it stood at a past date."""
    return shared_history(spark, root).query(
        "SELECT area_name, count(*) AS compounds FROM data GROUP BY area_name", as_of=label)


def _one_run_table(spark: SparkSession, root: str, run_id: int, name: str) -> tuple[H.VersionedTable, DataFrame]:
    runs = _runs(spark, root)
    t = H.VersionedTable(spark, new_work_dir(spark, name), PARTITION_KEYS)
    first = runs.filter(F.col("run_id") == run_id)
    t.refresh(first, dt.datetime(2025, 11, 1, 2, tzinfo=dt.timezone.utc))
    return t, runs


def compounds_append_run(spark: SparkSession, root: str, target: int = 23, batch: int = 24) -> DataFrame:
    """Append one monthly batch to the table as a new snapshot, keeping duplicates."""
    t, runs = _one_run_table(spark, root, target, "compounds-append")
    t.append(runs.filter(F.col("run_id") == batch))
    return t.read()


def compounds_upsert_run(spark: SparkSession, root: str, target: int = 23, batch: int = 24,
                         status: str = "delivered") -> DataFrame:
    """Replace every row whose id occurs in a batch by the batch, as one snapshot."""
    t, runs = _one_run_table(spark, root, target, "compounds-upsert")
    t.upsert(runs.filter((F.col("run_id") == batch) & (F.col("status") == status)), ["id"])
    return t.read()


def compounds_delete_where(spark: SparkSession, root: str, target: int = 24, limit: float = 10_000_000) -> DataFrame:
    """Delete the rows matching a price predicate as a new snapshot."""
    t, _ = _one_run_table(spark, root, target, "compounds-delete")
    t.delete_where(F.col("min_price") > limit)
    return t.read()


def compounds_publish_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Publish every row as Hive-partitioned ZSTD Parquet and read the folder back."""
    runs = _runs(spark, root)
    path = new_work_dir(spark, "compounds-partitioned")
    write_partitioned(runs, path, PARTITION_KEYS)
    back = read_partitioned(spark, path, runs.select(*[c for c in runs.columns if c not in PARTITION_KEYS],
                                                      *PARTITION_KEYS).schema)
    return back.select(*runs.columns)


# ------------------------------------------------------------------------------ run analytics
def _latest_run(runs: DataFrame) -> DataFrame:
    """Rows of the largest run_id. The id is read first so the filter reaches the Parquet scan."""
    latest = runs.agg(F.max("run_id")).first()[0]
    return runs.filter(F.col("run_id") == F.lit(latest))


def _run_ids(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("id").isNotNull()).select("run_id", "id").distinct()


def _by_id_in_run_order() -> Window:
    # One row per (run, id) by the time this window runs, so an id's partition holds at most one
    # row per run, however hot the id is in the raw rows.
    return Window.partitionBy("id").orderBy("run_id")


def delisted(runs: DataFrame) -> DataFrame:
    """Ids present in run r-1 and absent from run r, for every r where both runs occur.

    Per (run, id) the row values are reduced map-side; one window over each id's runs finds the
    next run the id appears in. The list of present runs is one row per run.
    """
    present = runs.select((F.col("run_id") - 1).alias("run_id")).distinct()
    per = runs.filter(F.col("id").isNotNull()).groupBy("run_id", "id").agg(
        F.min(F.struct("name", "area_name")).alias("v"))
    nxt = per.withColumn("next_seen", F.lead("run_id").over(_by_id_in_run_order()))
    gone = nxt.join(present, "run_id", "left_semi").filter(
        F.col("next_seen").isNull() | (F.col("next_seen") != F.col("run_id") + 1))
    return gone.select(F.col("run_id").alias("last_run"), "id", F.col("v.name").alias("name"),
                       F.col("v.area_name").alias("area_name"))


def delisted_compounds(spark: SparkSession, root: str) -> DataFrame:
    """Compounds present in one run and absent from the next."""
    return delisted(_runs(spark, root))


def key_check(runs: DataFrame) -> DataFrame:
    """Per run: ids with two or more rows ('duplicate') and the NULL ids ('null')."""
    return check_primary_key(runs, ["id"], by=["run_id"]).select("run_id", "id", "problem", "n_rows")


def compounds_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Per run: ids held by several rows and rows without an id."""
    return key_check(_runs(spark, root))


def volume_check(runs: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Each run's row count against the previous present run's count."""
    counts = runs.groupBy("run_id").agg(F.count(F.lit(1)).alias("row_count"))
    # One row per run: the window over the per-run counts is tiny whatever the data size.
    prev = F.lag("row_count").over(Window.orderBy("run_id"))
    out = counts.withColumn("previous_count", prev)
    ok = F.when(F.col("previous_count").isNull(), F.lit(True)).otherwise(
        F.abs(F.col("row_count") - F.col("previous_count")) <= F.lit(tolerance) * F.col("previous_count"))
    return out.select("run_id", "row_count", "previous_count", ok.alias("ok")).orderBy("run_id")


def run_volume_check(spark: SparkSession, root: str) -> DataFrame:
    """Each run's row count against the previous run's, within a tolerance."""
    return volume_check(_runs(spark, root))


def new_and_gone(runs: DataFrame) -> DataFrame:
    """Per run: distinct ids, first-time ids, returning ids and ids gone since the previous present run.

    One window over each id's runs gives the previous and next run it appears in; compared with
    the previous and next present run (a one-row-per-run table), every (run, id) row emits the
    events it causes, and one grouped count per run adds them up.
    """
    order = runs.select("run_id").distinct()
    w = Window.orderBy("run_id")
    order = order.select("run_id", F.lag("run_id").over(w).alias("prev_run"), F.lead("run_id").over(w).alias("next_run"))
    pairs = _run_ids(runs)
    seen = pairs.select("run_id", "id", F.lag("run_id").over(_by_id_in_run_order()).alias("prev_seen"),
                        F.lead("run_id").over(_by_id_in_run_order()).alias("next_seen"))
    j = seen.join(order, "run_id")
    events = F.array(
        F.struct(F.col("run_id").alias("r"), F.lit("total").alias("k")),
        F.when(F.col("prev_seen").isNull(), F.struct(F.col("run_id").alias("r"), F.lit("new").alias("k"))),
        F.when(F.col("prev_seen").isNotNull() & ~F.col("prev_seen").eqNullSafe(F.col("prev_run")),
               F.struct(F.col("run_id").alias("r"), F.lit("returning").alias("k"))),
        F.when(F.col("next_run").isNotNull() & ~F.col("next_seen").eqNullSafe(F.col("next_run")),
               F.struct(F.col("next_run").alias("r"), F.lit("gone").alias("k"))),
    )
    ev = j.select(F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e")).select("e.r", "e.k")
    counts = ev.groupBy("r").agg(*[F.count_if(F.col("k") == k).alias(k) for k in ("total", "new", "returning", "gone")])
    return order.join(counts, order["run_id"] == counts["r"], "left").select(
        "run_id", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(f"{k}_ids") for k in ("total", "new", "returning", "gone")])


def monthly_new_listings(spark: SparkSession, root: str) -> DataFrame:
    """Per run: distinct, first-time, returning and vanished compound ids."""
    return new_and_gone(_runs(spark, root))


def price_changes(runs: DataFrame) -> DataFrame:
    """Ids whose single minimum price changed between consecutive runs r-1 and r, with the relative change."""
    per = runs.filter(F.col("id").isNotNull()).groupBy("run_id", "id").agg(
        F.countDistinct("min_price").alias("nd"), F.count_if(F.col("min_price").isNull()).alias("nn"),
        F.min("min_price").alias("price"))
    one = F.when((F.col("nd") == 1) & (F.col("nn") == 0), F.col("price"))
    w = _by_id_in_run_order()
    j = per.select("run_id", "id", one.alias("new_price"), F.lag("run_id").over(w).alias("prev_run"),
                   F.lag(one).over(w).alias("old_price"))
    j = j.filter((F.col("prev_run") == F.col("run_id") - 1) & F.col("old_price").isNotNull()
                 & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    pct = F.when(F.col("old_price") != 0, F.lit(100.0) * (F.col("new_price") - F.col("old_price")) / F.col("old_price"))
    return j.select("run_id", "id", "old_price", "new_price", pct.alias("pct_change"))


def price_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Compounds whose single minimum price changed between consecutive runs."""
    return price_changes(_runs(spark, root))


def price_range(latest: DataFrame) -> DataFrame:
    """Row count, price range and mean minimum price per area."""
    return latest.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("compounds"), F.min("min_price").alias("lowest_price"),
        F.max("max_price").alias("highest_price"), F.avg("min_price").alias("mean_min_price"))


def price_range_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Price range and compound count per area in the latest run."""
    return price_range(_latest_run(_runs(spark, root)))


def portfolio(latest: DataFrame) -> DataFrame:
    """Distinct compounds, distinct areas and mean minimum price per developer."""
    return latest.groupBy("developer_name").agg(
        F.countDistinct("id").alias("compounds"), F.countDistinct("area_name").alias("areas"),
        F.avg("min_price").alias("mean_min_price"))


def developer_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per developer in the latest run: distinct compounds, areas and mean minimum price."""
    return portfolio(_latest_run(_runs(spark, root)))


def top_developers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The developers with the most distinct compounds in the latest run, ranked."""
    latest = _latest_run(_runs(spark, root)).filter(F.col("developer_name").isNotNull() & F.col("id").isNotNull())
    counts = latest.groupBy("developer_name").agg(F.countDistinct("id").alias("compounds"))
    return top_k(counts, k, [F.desc("compounds"), F.asc("developer_name")]).select("rank", "developer_name", "compounds")


def transitions(runs: DataFrame) -> DataFrame:
    """(from_status, to_status) moves between consecutive runs r-1 and r, over ids with one distinct row per run."""
    one = runs.filter(F.col("id").isNotNull()).distinct().groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("n"), F.first("status").alias("status"))
    w = _by_id_in_run_order()
    j = one.select("run_id", "n", F.col("status").alias("to_status"), F.lag("run_id").over(w).alias("prev_run"),
                   F.lag("n").over(w).alias("prev_n"), F.lag("status").over(w).alias("from_status"))
    moved = j.filter((F.col("prev_run") == F.col("run_id") - 1) & (F.col("n") == 1) & (F.col("prev_n") == 1)
                     & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moved.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How many compounds moved between each pair of statuses from one run to the next."""
    return transitions(_runs(spark, root))


def compounds_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot of the whole compound history, whose latest run came as an append and went through
    an upsert, a delete and a rollback: the groups it reads and the rows its own write added and removed."""
    runs = _runs(spark, root)
    last = runs.agg(F.max("run_id")).first()[0]
    t = load_history(runs.filter(F.col("run_id") < last), new_work_dir(spark, "compounds-storage"))
    batch = runs.filter(F.col("run_id") == last)
    appended = t.append(batch)
    t.upsert(batch.filter(F.col("status") == "delivered"), ["id"])
    t.delete_where(F.col("min_price") > 10_000_000)
    t.rollback(appended.snapshot_id)
    return t.storage_report()


def price_jumps(runs: DataFrame, factor: float = 10.0) -> DataFrame:
    """Single-price ids whose minimum price moves by more than ``factor`` times (up or down) between
    consecutive runs: likely unit or currency errors in the source."""
    ch = price_changes(runs)
    ratio = F.col("new_price") / F.col("old_price")
    return ch.filter((F.col("old_price") > 0) & (F.col("new_price") > 0)
                     & ((ratio > factor) | (ratio < 1.0 / factor))).select(
        "run_id", "id", "old_price", "new_price", ratio.alias("ratio"))


def price_jump_check(spark: SparkSession, root: str) -> DataFrame:
    """Compounds whose minimum price moves more than tenfold between consecutive runs."""
    return price_jumps(_runs(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of minimum price per developer in the latest run (rank error < 0.01%)."""
    latest = _latest_run(_runs(spark, root)).filter(F.col("min_price").isNotNull())
    q = F.percentile_approx("min_price", [0.5, 0.9], 10000)
    return latest.groupBy("developer_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "developer_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


LATEST = "(SELECT * FROM compound_runs WHERE run_id = (SELECT max(run_id) FROM compound_runs))"

PRICE_RANGE_BY_AREA_SQL = f"""
SELECT area_name, count(*) AS compounds, min(min_price) AS lowest_price, max(max_price) AS highest_price,
       avg(min_price) AS mean_min_price
FROM {LATEST} GROUP BY area_name
"""

DEVELOPER_PORTFOLIO_SQL = f"""
SELECT developer_name, count(DISTINCT id) AS compounds, count(DISTINCT area_name) AS areas, avg(min_price) AS mean_min_price
FROM {LATEST} GROUP BY developer_name
"""

TOP_DEVELOPERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY compounds DESC, developer_name) AS INTEGER) AS rank, developer_name, compounds
FROM (SELECT developer_name, count(DISTINCT id) AS compounds FROM {LATEST}
      WHERE developer_name IS NOT NULL AND id IS NOT NULL GROUP BY developer_name)
ORDER BY rank LIMIT 10
"""

COMPOUNDS_KEY_CHECK_SQL = """
SELECT run_id, id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS n_rows
FROM compound_runs GROUP BY run_id, id HAVING id IS NULL OR count(*) >= 2
"""

RUN_VOLUME_CHECK_SQL = """
WITH c AS (SELECT run_id, count(*) AS row_count FROM compound_runs GROUP BY run_id),
l AS (SELECT run_id, row_count, lag(row_count) OVER (ORDER BY run_id) AS previous_count FROM c)
SELECT run_id, row_count, previous_count,
       CASE WHEN previous_count IS NULL THEN true ELSE abs(row_count - previous_count) <= 0.2 * previous_count END AS ok
FROM l
"""

DELISTED_COMPOUNDS_SQL = """
WITH p AS (SELECT DISTINCT run_id, id FROM compound_runs WHERE id IS NOT NULL),
runs AS (SELECT DISTINCT run_id FROM compound_runs),
v AS (SELECT run_id, id, min((name, area_name)) AS v FROM compound_runs WHERE id IS NOT NULL GROUP BY run_id, id)
SELECT v.run_id AS last_run, v.id, v.v[1] AS name, v.v[2] AS area_name
FROM v JOIN runs r ON r.run_id = v.run_id + 1
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.run_id = v.run_id + 1 AND p.id = v.id)
"""

MONTHLY_NEW_LISTINGS_SQL = """
WITH p AS (SELECT DISTINCT run_id, id FROM compound_runs WHERE id IS NOT NULL),
o AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run FROM (SELECT DISTINCT run_id FROM compound_runs)),
f AS (SELECT id, min(run_id) AS first_run FROM p GROUP BY id)
SELECT o.run_id,
  (SELECT count(*) FROM p WHERE p.run_id = o.run_id) AS total_ids,
  (SELECT count(*) FROM p JOIN f USING (id) WHERE p.run_id = o.run_id AND f.first_run = o.run_id) AS new_ids,
  (SELECT count(*) FROM p JOIN f USING (id) WHERE p.run_id = o.run_id AND f.first_run < o.run_id
     AND NOT EXISTS (SELECT 1 FROM p q WHERE q.run_id = o.prev_run AND q.id = p.id)) AS returning_ids,
  (SELECT count(*) FROM p q WHERE q.run_id = o.prev_run
     AND NOT EXISTS (SELECT 1 FROM p WHERE p.run_id = o.run_id AND p.id = q.id)) AS gone_ids
FROM o
"""

PRICE_CHANGES_BETWEEN_RUNS_SQL = """
WITH per AS (
  SELECT run_id, id, count(DISTINCT min_price) AS nd, count(*) FILTER (WHERE min_price IS NULL) AS nn, min(min_price) AS price
  FROM compound_runs WHERE id IS NOT NULL GROUP BY run_id, id
), one AS (SELECT run_id, id, price FROM per WHERE nd = 1 AND nn = 0)
SELECT n.run_id, n.id, o.price AS old_price, n.price AS new_price,
       CASE WHEN o.price <> 0 THEN 100.0 * (n.price - o.price) / o.price END AS pct_change
FROM one n JOIN one o ON o.run_id = n.run_id - 1 AND o.id = n.id
WHERE o.price <> n.price
"""

STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM compound_runs WHERE id IS NOT NULL),
one AS (SELECT run_id, id, min(status) AS status, count(*) AS n FROM d GROUP BY run_id, id HAVING count(*) = 1)
SELECT o.status AS from_status, n.status AS to_status, count(*) AS transitions
FROM one n JOIN one o ON o.run_id = n.run_id - 1 AND o.id = n.id
WHERE o.status IS DISTINCT FROM n.status
GROUP BY 1, 2
"""

COMPOUNDS_HISTORY_LOAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY run_id) AS BIGINT) AS snapshot_id, max(extracted_at) AS created_at,
       CASE WHEN row_number() OVER (ORDER BY run_id) = 1 THEN NULL
            ELSE CAST(row_number() OVER (ORDER BY run_id) - 1 AS BIGINT) END AS parent_snapshot_id,
       count(*) AS row_count
FROM compound_runs GROUP BY run_id
"""

_RUN_COLUMNS = ("run_id, extracted_at, year, month, country, id, name, name_ar, latitude, longitude, area_name, "
                "developer_name, min_price, max_price, currency, status")

COMPOUNDS_AS_OF_SNAPSHOT_SQL = f"""
SELECT {_RUN_COLUMNS} FROM compound_runs
WHERE run_id = (SELECT run_id FROM (SELECT run_id, row_number() OVER (ORDER BY run_id) AS s FROM (SELECT DISTINCT run_id FROM compound_runs)) WHERE s = 12)
"""

COMPOUNDS_READ_LATEST_SQL = f"SELECT {_RUN_COLUMNS} FROM compound_runs WHERE run_id = (SELECT max(run_id) FROM compound_runs)"

COMPOUNDS_APPEND_RUN_SQL = f"SELECT {_RUN_COLUMNS} FROM compound_runs WHERE run_id IN (23, 24)"

COMPOUNDS_UPSERT_RUN_SQL = f"""
SELECT {_RUN_COLUMNS} FROM compound_runs t WHERE run_id = 23
  AND (id IS NULL OR id NOT IN (SELECT id FROM compound_runs WHERE run_id = 24 AND status = 'delivered' AND id IS NOT NULL))
UNION ALL
SELECT {_RUN_COLUMNS} FROM compound_runs WHERE run_id = 24 AND status = 'delivered'
"""

COMPOUNDS_DELETE_WHERE_SQL = f"""
SELECT {_RUN_COLUMNS} FROM compound_runs WHERE run_id = 24 AND NOT coalesce(min_price > 10000000, false)
"""

COMPOUNDS_PUBLISH_PARTITIONED_SQL = f"SELECT {_RUN_COLUMNS} FROM compound_runs"

APPROX_PRICE_QUANTILES_N_SQL = f"""
SELECT developer_name, count(*) AS n FROM {LATEST} WHERE min_price IS NOT NULL GROUP BY developer_name
"""

_SNAP = """(SELECT run_id, row_number() OVER (ORDER BY run_id) AS snapshot_id, max_ts FROM
  (SELECT run_id, max(extracted_at) AS max_ts FROM compound_runs GROUP BY run_id))"""

COMPOUNDS_AS_OF_DATE_SQL = f"""
SELECT {_RUN_COLUMNS} FROM compound_runs
WHERE run_id = (SELECT run_id FROM {_SNAP} WHERE max_ts <= TIMESTAMPTZ '2025-03-01 23:59:59.999999+00'
                ORDER BY snapshot_id DESC LIMIT 1)
"""

AREA_COUNTS_AS_OF_DATE_SQL = f"SELECT area_name, count(*) AS compounds FROM ({COMPOUNDS_AS_OF_DATE_SQL}) GROUP BY area_name"

COMPOUNDS_ROLLBACK_SQL = f"""
SELECT {_RUN_COLUMNS} FROM compound_runs WHERE run_id = (SELECT run_id FROM {_SNAP} WHERE snapshot_id = 20)
"""

HISTORY_RETENTION_SQL = f"""
SELECT CAST(snapshot_id AS BIGINT) AS snapshot_id, max_ts AS created_at,
       CAST(CASE WHEN snapshot_id = 1 THEN NULL ELSE snapshot_id - 1 END AS BIGINT) AS parent_snapshot_id
FROM {_SNAP} WHERE snapshot_id > (SELECT count(*) FROM {_SNAP}) - 12
"""

_DATA = "country, id, name, name_ar, latitude, longitude, area_name, developer_name, min_price, max_price, currency, status"


def _state_sql(k: int) -> str:
    return f"(SELECT {_DATA} FROM compound_runs WHERE run_id = (SELECT run_id FROM {_SNAP} WHERE snapshot_id = {k}))"


COMPOUNDS_CHANGES_SQL = f"""
WITH t AS (
  SELECT {_DATA}, max(o) AS in_old, max(n) AS in_new FROM (
    SELECT {_DATA}, 1 AS o, 0 AS n FROM {_state_sql(12)}
    UNION ALL SELECT {_DATA}, 0, 1 FROM {_state_sql(24)}) GROUP BY ALL
), diffrows AS (SELECT * FROM t WHERE in_old <> in_new),
k AS (SELECT id, max(in_old) AS k_old, max(in_new) AS k_new FROM diffrows WHERE id IS NOT NULL GROUP BY id)
SELECT CASE WHEN k.k_old = 1 AND k.k_new = 1 THEN 'UPDATE' WHEN k.k_new = 1 THEN 'INSERT' ELSE 'DELETE' END AS operation,
       {', '.join('diffrows.' + c.strip() for c in _DATA.split(','))}
FROM diffrows JOIN k ON diffrows.id = k.id
WHERE NOT (k.k_old = 1 AND k.k_new = 1) OR diffrows.in_new = 1
UNION ALL
SELECT CASE WHEN in_new = 1 THEN 'INSERT' ELSE 'DELETE' END, {_DATA} FROM diffrows WHERE id IS NULL
"""

COMPOUNDS_CHANGE_SUMMARY_SQL = f"SELECT operation, count(*) AS count FROM ({COMPOUNDS_CHANGES_SQL}) GROUP BY operation"

COMPOUNDS_VERSION_DIFF_SQL = f"""
WITH d AS (
  SELECT {_DATA}, sum(s) AS net FROM (
    SELECT {_DATA}, -1 AS s FROM {_state_sql(23)} UNION ALL SELECT {_DATA}, 1 FROM {_state_sql(24)}
  ) GROUP BY ALL HAVING sum(s) <> 0
)
SELECT CASE WHEN net > 0 THEN 'added' ELSE 'removed' END AS side, {_DATA}
FROM d, range(CAST(abs(net) AS BIGINT)) AS r(i)
"""


def price_consistency(runs: DataFrame) -> DataFrame:
    """Rows whose prices cannot be right: minimum above maximum, or a price at or below zero."""
    problem = (
        F.when(F.col("min_price") > F.col("max_price"), F.lit("min_above_max"))
        .when((F.col("min_price") <= 0) | (F.col("max_price") <= 0), F.lit("non_positive"))
    )
    return runs.select("run_id", "id", "min_price", "max_price", problem.alias("problem")).filter(
        F.col("problem").isNotNull())


def price_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Compound rows whose minimum price exceeds the maximum or whose prices are not positive."""
    return price_consistency(_runs(spark, root))


def name_variants(runs: DataFrame, col: str = "developer_name") -> DataFrame:
    """Names that differ only in case or surrounding spaces: one row per normal form with two or
    more spellings, the spellings (sorted) and the rows carrying them. Spellings per name are few,
    so collecting them per group stays small."""
    norm = F.lower(F.trim(F.col(col)))
    per = runs.filter(F.col(col).isNotNull()).groupBy(norm.alias("normal_name"), F.col(col).alias("spelling")).agg(
        F.count(F.lit(1)).alias("n"))
    g = per.groupBy("normal_name").agg(F.count(F.lit(1)).alias("spellings"),
                                       F.array_sort(F.collect_list("spelling")).alias("variants"),
                                       F.sum("n").alias("rows"))
    return g.filter(F.col("spellings") >= 2).select("normal_name", F.col("spellings").cast("bigint"), "variants",
                                                     F.col("rows").cast("bigint"))


def developer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Developer names that differ only in case or surrounding spaces."""
    return name_variants(_runs(spark, root))


PRICE_JUMP_CHECK_SQL = f"""
SELECT run_id, id, old_price, new_price, new_price / old_price AS ratio FROM ({PRICE_CHANGES_BETWEEN_RUNS_SQL})
WHERE old_price > 0 AND new_price > 0 AND (new_price / old_price > 10.0 OR new_price / old_price < 0.1)
"""

PRICE_CONSISTENCY_CHECK_SQL = """
SELECT run_id, id, min_price, max_price,
  CASE WHEN min_price > max_price THEN 'min_above_max' ELSE 'non_positive' END AS problem
FROM compound_runs WHERE min_price > max_price OR min_price <= 0 OR max_price <= 0
"""

DEVELOPER_NAME_VARIANTS_SQL = """
WITH per AS (SELECT lower(trim(developer_name)) AS normal_name, developer_name AS spelling, count(*) AS n
             FROM compound_runs WHERE developer_name IS NOT NULL GROUP BY 1, 2)
SELECT normal_name, count(*) AS spellings, list_sort(list(spelling)) AS variants, sum(n) AS rows
FROM per GROUP BY normal_name HAVING count(*) >= 2
"""

_NUMERIC_COLUMNS = ("run_id", "year", "month", "id", "latitude", "longitude", "min_price", "max_price")
_TEXT_COLUMNS = ("country", "name", "name_ar", "area_name", "developer_name", "currency", "status")


def _column_stats_sql() -> str:
    """One SELECT per column of the latest snapshot, following the statistics rules."""
    latest = f"(SELECT * FROM compound_runs WHERE run_id = (SELECT max(run_id) FROM compound_runs))"
    parts = []
    for c in [x.strip() for x in _RUN_COLUMNS.split(",")]:
        if c in _NUMERIC_COLUMNS:
            lo, hi, tlo, thi = f"CAST(min({c}) AS DOUBLE)", f"CAST(max({c}) AS DOUBLE)", "NULL", "NULL"
        elif c in _TEXT_COLUMNS:
            lo, hi, tlo, thi = "NULL", "NULL", f"min({c})", f"max({c})"
        else:
            lo = hi = tlo = thi = "NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
                     f"CAST({lo} AS DOUBLE) AS min_num, CAST({hi} AS DOUBLE) AS max_num, "
                     f"CAST({tlo} AS VARCHAR) AS min_text, CAST({thi} AS VARCHAR) AS max_text FROM {latest}")
    return "\nUNION ALL\n".join(parts)


COMPOUNDS_COLUMN_STATS_SQL = _column_stats_sql()

COMPOUNDS_VALIDITY_HISTORY_SQL = f"""
WITH times AS (
  SELECT run_id, max(extracted_at) AS t, row_number() OVER (ORDER BY run_id) AS step FROM compound_runs GROUP BY run_id),
rows AS (SELECT DISTINCT run_id, {", ".join(DATA_COLUMNS)} FROM compound_runs WHERE id IS NOT NULL),
single AS (
  SELECT rows.*, step FROM rows JOIN times USING (run_id)
  WHERE id NOT IN (SELECT id FROM rows GROUP BY id, run_id HAVING count(*) > 1)),
marked AS (
  SELECT *, CASE WHEN lag(step) OVER w = step - 1 AND lag(hash(row({", ".join(DATA_COLUMNS)}))) OVER w = hash(row({", ".join(DATA_COLUMNS)}))
    THEN 0 ELSE 1 END AS opens FROM single WINDOW w AS (PARTITION BY id ORDER BY step)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY step) AS period FROM marked)
SELECT n.id, min(n.run_id) AS first_run, max(n.run_id) AS last_run,
  (SELECT t FROM times WHERE step = min(n.step)) AS valid_from, (SELECT t FROM times WHERE step = max(n.step) + 1) AS valid_to,
  {", ".join(f"any_value({c}) AS {c}" for c in DATA_COLUMNS if c != "id")}
FROM numbered n GROUP BY n.id, n.period
"""
