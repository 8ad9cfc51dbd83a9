"""Physical plans: no Python in the row path, group limits before shuffles,
filters and column pruning reaching the scans, broadcasts only of small sides."""

from __future__ import annotations

from conftest import data_dir
from casestar.model import CURRENT_UPDATE_COLUMNS, DEFAULT_RUN_TS, KEY, TIE_BREAK_COLUMNS, VERSION
from casestar.operators.latest import latest_per_key
from casestar.operators.merge import apply_changes
from casestar.plans import feed_reports, gold, silver, star_reports
from casestar.plans.silver import batch_source
from casestar.sources.tables import in_even_parts, read_current, read_feed

SF = data_dir("sf0.001")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_newest_row_is_limited_before_the_shuffle(spark):
    plan = physical(latest_per_key(read_feed(spark, SF), [KEY], VERSION, TIE_BREAK_COLUMNS))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_delivery_filter_reaches_the_scan(spark):
    plan = physical(batch_source(read_feed(spark, SF), 2))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,2)]" in plan


def test_reports_read_only_their_columns(spark):
    plan = physical(feed_reports.new_cases_per_batch(spark, SF))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<case_id:string,batch_id:int,folder:string>" in scan


def test_no_python_evaluation_in_row_paths(spark):
    frames = [
        silver.cleanse_feed_rows(spark, SF),
        silver.latest_version_per_case(spark, SF),
        silver.merge_decisions(spark, SF),
        gold.build_case_fact(spark, SF),
        star_reports.open_backlog_by_month_end(spark, SF),
        feed_reports.feed_quality_report(spark, SF),
    ]
    for df in frames:
        plan = physical(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan


def test_dimension_lookups_are_broadcast(spark):
    plan = physical(gold.build_case_fact(spark, SF))
    assert plan.count("BroadcastHashJoin") >= 6


def test_aggregates_combine_before_the_shuffle(spark):
    plan = physical(silver.region_month_case_counts(spark, SF))
    assert "partial_count" in plan


def test_a_small_delivery_leaves_stored_rows_where_they_are(spark):
    stored = read_current(spark, SF)
    few = stored.limit(5).checkpoint()
    plan = physical(apply_changes(stored, few, few, key=KEY, version=VERSION, update_columns=CURRENT_UPDATE_COLUMNS, run_ts=DEFAULT_RUN_TS))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_a_larger_feed_is_sorted_in_more_parts(spark):
    """The rows are the same, and a delivery's filter still reaches the scan."""
    feed = read_feed(spark, SF)
    parts = in_even_parts(feed, part_bytes=1000)
    assert parts.rdd.getNumPartitions() > 2 * in_even_parts(feed, part_bytes=3000).rdd.getNumPartitions() > 16
    assert parts.exceptAll(feed).isEmpty() and parts.count() == feed.count()
    plan = physical(batch_source(parts, 2))
    assert "EqualTo(batch_id,2)]" in plan and "RoundRobinPartitioning" not in plan
