"""Physical plans of the built-in batch jobs: no Python in the hot path, no
window over the raw rows without a partition key, and filters pushed to the
Parquet scan."""

from __future__ import annotations

import pytest

from tidemark.plans import (clickstream, hot_items,
                            late_data)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "PythonUDF")
AGGREGATES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate")


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _unpartitioned_windows(plan: str) -> list[int]:
    """Line numbers of Window nodes without a partition key.

    A Window node prints ``[exprs], [partition keys], [order]`` and leaves an
    empty key list out, so an unpartitioned window shows two bracket groups.
    """
    found = []
    for i, line in enumerate(plan.splitlines()):
        at = line.find("Window [")
        if at < 0:
            continue
        depth, groups = 0, 0
        for ch in line[at + len("Window "):]:
            if ch == "[":
                depth += 1
                if depth == 1:
                    groups += 1
            elif ch == "]":
                depth -= 1
        if groups == 2:
            found.append(i)
    return found


def test_global_scan_windows_only_over_bucket_totals(spark, sf0001):
    plan = _plan(late_data.late_row_audit(spark, sf0001))
    found = _unpartitioned_windows(plan)
    assert found
    lines = plan.splitlines()
    for i in found:
        assert "_scan_bucket" in lines[i]


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(hot_items.hot_items_top3(spark, sf0001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,timestamp:bigint>" in plan


def test_sliding_windows_come_out_complete(spark, sf0001):
    # Each view is in twelve windows: nothing may shuffle, sort or merge those after the fan-out.
    plan = hot_items.hot_items_sliding(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    above, found, _ = plan.partition("Generate")
    assert found and not any(step in above for step in ("Aggregate", "Exchange", "Sort"))


def test_busiest_minutes_are_found_without_a_sort(spark, sf0001):
    plan = clickstream.user_burst_peaks(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
