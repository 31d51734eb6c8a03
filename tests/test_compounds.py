import pytest

from quarry.plans import compounds as C
from tests.conftest import assert_same, rows_of

WITH_SQL = [
    (C.price_range_by_area, C.PRICE_RANGE_BY_AREA_SQL),
    (C.developer_portfolio, C.DEVELOPER_PORTFOLIO_SQL),
    (C.top_developers, C.TOP_DEVELOPERS_SQL),
    (C.compounds_key_check, C.COMPOUNDS_KEY_CHECK_SQL),
    (C.run_volume_check, C.RUN_VOLUME_CHECK_SQL),
    (C.delisted_compounds, C.DELISTED_COMPOUNDS_SQL),
    (C.monthly_new_listings, C.MONTHLY_NEW_LISTINGS_SQL),
    (C.price_changes_between_runs, C.PRICE_CHANGES_BETWEEN_RUNS_SQL),
    (C.status_transitions, C.STATUS_TRANSITIONS_SQL),
    (C.compounds_history_load, C.COMPOUNDS_HISTORY_LOAD_SQL),
    (C.compounds_as_of_snapshot, C.COMPOUNDS_AS_OF_SNAPSHOT_SQL),
    (C.compounds_read_latest, C.COMPOUNDS_READ_LATEST_SQL),
    (C.compounds_append_run, C.COMPOUNDS_APPEND_RUN_SQL),
    (C.compounds_upsert_run, C.COMPOUNDS_UPSERT_RUN_SQL),
    (C.compounds_delete_where, C.COMPOUNDS_DELETE_WHERE_SQL),
    (C.compounds_publish_partitioned, C.COMPOUNDS_PUBLISH_PARTITIONED_SQL),
    (C.price_consistency_check, C.PRICE_CONSISTENCY_CHECK_SQL),
    (C.developer_name_variants, C.DEVELOPER_NAME_VARIANTS_SQL),
    (C.compounds_as_of_date, C.COMPOUNDS_AS_OF_DATE_SQL),
    (C.area_counts_as_of_date, C.AREA_COUNTS_AS_OF_DATE_SQL),
    (C.compounds_rollback, C.COMPOUNDS_ROLLBACK_SQL),
    (C.history_retention, C.HISTORY_RETENTION_SQL),
    (C.compounds_changes, C.COMPOUNDS_CHANGES_SQL),
    (C.compounds_change_summary, C.COMPOUNDS_CHANGE_SUMMARY_SQL),
    (C.compounds_version_diff, C.COMPOUNDS_VERSION_DIFF_SQL),
    (C.compounds_column_stats, C.COMPOUNDS_COLUMN_STATS_SQL),
]


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
def test_matches_sql_on_odd_rows(spark, data_dir, query, sql):
    odd = f"{data_dir}/odd"
    assert_same(query(spark, odd), odd, sql)


def test_version_diff_law(spark, sf001):
    from quarry.operators import history as H

    t = C.load_history(C._runs(spark, sf001), f"{spark.conf.get('spark.checkpoint.dir')}/difflaw")
    old, new = t.read(23).select(*C.DATA_COLUMNS), t.read(24).select(*C.DATA_COLUMNS)
    d = H.diff(old, new, C.DATA_COLUMNS)
    removed = d.filter("side = 'removed'").drop("side")
    added = d.filter("side = 'added'").drop("side")
    assert rows_of(old.exceptAll(removed).unionByName(added)) == rows_of(new)


def test_changes_summary_counts_match_changes(spark, sf001):
    changes = C.compounds_changes(spark, sf001)
    summary = {r["operation"]: r["count"] for r in C.compounds_change_summary(spark, sf001).collect()}
    assert sum(summary.values()) == changes.count()
    assert set(summary) <= {"INSERT", "DELETE", "UPDATE"}


def test_column_stats_shape(spark, sf001):
    stats = {r["column_name"]: r for r in C.compounds_column_stats(spark, sf001).collect()}
    assert len(stats) == 16
    assert stats["extracted_at"]["min_num"] is None and stats["extracted_at"]["min_text"] is None
    assert stats["run_id"]["min_num"] == stats["run_id"]["max_num"] == 24.0
    assert stats["name"]["min_num"] is None and stats["name"]["min_text"] is not None


def test_quantiles_within_rank_error(spark, sf001):
    exact = {}
    runs = C._runs(spark, sf001)
    latest = C._latest_run(runs).filter("min_price is not null")
    for r in latest.select("developer_name", "min_price").collect():
        exact.setdefault(r[0], []).append(r[1])
    for r in C.approx_price_quantiles(spark, sf001).collect():
        prices = sorted(exact[r["developer_name"]])
        n = len(prices)
        assert r["n"] == n
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= tol + 1


def _runs_of(spark, rows):
    import datetime as dt

    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    full = [(r, t, 2025, 1, "X", i, n, None, None, None, "A", None, p, None, None, s) for r, i, n, p, s in rows]
    return spark.createDataFrame(full, (
        "run_id bigint, extracted_at timestamp, year int, month int, country string, id bigint, name string, "
        "name_ar string, latitude double, longitude double, area_name string, developer_name string, "
        "min_price double, max_price double, currency string, status string"))


def test_run_to_run_rules_on_built_rows(spark):
    rows = [
        (1, 1, "a", 10.0, "launching"), (1, 2, "b", 5.0, "launching"),
        (2, None, "n", None, None),
        (3, 1, "a", 12.0, "delivered"), (3, 3, "c", 0.0, None),
        (4, 3, "c", 7.0, "sold_out"), (4, 3, "c", 8.0, "sold_out"),
        (5, 1, "a", 12.0, "delivered"),
    ]
    runs = _runs_of(spark, rows)
    got = {r["run_id"]: tuple(r)[1:] for r in C.new_and_gone(runs).collect()}
    assert got == {1: (2, 2, 0, 0), 2: (0, 0, 0, 2), 3: (2, 1, 1, 0), 4: (1, 0, 0, 1), 5: (1, 0, 1, 1)}
    assert sorted((r["last_run"], r["id"]) for r in C.delisted(runs).collect()) == [(1, 1), (1, 2), (3, 1), (4, 3)]
    # Run 4 holds two prices for id 3, so 3->4 and 4->5 give no price change; run 2 breaks 1->3.
    assert C.price_changes(runs).count() == 0
    # Id 3 has two different rows in run 4, so 3->4 is left out; no id is in both runs of another pair.
    assert C.transitions(runs).count() == 0


def test_price_jumps_match_sql(spark, sf001):
    assert_same(C.price_jump_check(spark, sf001), sf001, C.PRICE_JUMP_CHECK_SQL)


def test_snapshot_report_counts(spark, sf001):
    rep = {r["snapshot_id"]: r for r in C.compounds_snapshot_report(spark, sf001).collect()}
    runs = C._runs(spark, sf001)
    n = {r["run_id"]: r["count"] for r in runs.groupBy("run_id").count().collect()}
    assert sorted(rep) == list(range(1, 28)) and sorted(n) == list(range(1, 25))
    assert all(rep[k]["row_count"] == rep[k]["rows_inserted"] == n[k] for k in range(1, 24))
    assert rep[24]["rows_inserted"] == n[24] and rep[24]["row_count"] == n[23] + n[24]
    assert rep[25]["row_count"] == rep[24]["row_count"] - rep[25]["rows_deleted"] + rep[25]["rows_inserted"]
    assert rep[26]["rows_inserted"] == 0 and rep[26]["row_count"] == rep[25]["row_count"] - rep[26]["rows_deleted"]
    assert rep[27]["operation"] == "rollback:24" and rep[27]["row_count"] == rep[24]["row_count"]
