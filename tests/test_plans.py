"""Physical-plan properties the jobs rely on at scale."""

import re

from quarry.plans import compounds as C
from quarry.plans import harvest as H
from quarry.plans import readings as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_harvest_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(H.listings_per_area_developer(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "requested_at" not in schema and "attempt" not in schema
    # The one-row-per-id step combines rows before its shuffle.
    first_agg = plan.rfind("SortAggregate")
    assert first_agg > plan.rfind("Exchange hashpartitioning(id")


def test_latest_run_filter_reaches_the_scan(spark, sf001):
    plan = _plan(C.price_range_by_area(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(run_id,\d+\)", plan)


def test_readings_dedup_is_partially_aggregated(spark, sf001):
    plan = _plan(R.readings_latest_per_day(spark, sf001))
    assert "EqualTo(status_code,200)" in plan
    assert plan.count("SortAggregate") >= 2  # partial before and final after the shuffle


def test_snapshot_read_lists_only_its_folder(spark, sf001):
    t = C.shared_history(spark, sf001)
    df = t.read(12)
    assert re.findall(r"InMemoryFileIndex\((\d+) paths\)", _plan(df)) == ["1"]
    files = df.inputFiles()
    assert files and all("/snapshot_id=12/" in f for f in files)


def test_hot_area_total_is_not_a_join(spark, sf001):
    plan = _plan(H.approx_hot_areas(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_run_analytics_shuffle_counts(spark, sf001):
    for query, most in ((C.monthly_new_listings, 8), (C.delisted_compounds, 5), (C.price_changes_between_runs, 3)):
        plan = _plan(query(spark, sf001))
        assert plan.count("Exchange") <= most, (query.__name__, plan.count("Exchange"))


def test_spread_and_size_checked_broadcast(spark):
    from quarry.operators.parallel import broadcast_if_small, spread

    one = spark.range(100).coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4).rdd.getNumPartitions() == 6
    big = spark.range(50)
    left = spark.range(10)
    small_plan = _plan(left.join(broadcast_if_small(big, max_rows=100), "id"))
    assert "BroadcastHashJoin" in small_plan
    assert broadcast_if_small(big, max_rows=10) is big
