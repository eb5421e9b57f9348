"""Physical plans stay JVM-side, keep windows partitioned and prune the scan."""

from __future__ import annotations

import pytest

from flowlens.plans import analysis, discovery, whatif

PLANNED = {
    "path_bottlenecks": discovery.path_bottlenecks,
    "case_variants": discovery.case_variants,
    "top_variants": discovery.top_variants,
    "truncate_cases": discovery.truncate_cases,
    "case_spans": analysis.case_spans,
    "duration_box_stats": analysis.duration_box_stats,
    "scenario_comparison": whatif.scenario_comparison,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(PLANNED[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_windows_are_partitioned(spark, sf001):
    df = discovery.transitions(spark, sf001)
    plan = _plan(df)
    assert "Window [" in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(analysis.activity_frequency(spark, sf001))
    scan = [line for line in plan.splitlines() if "log_rows" in line and "ReadSchema" in line]
    assert scan
    assert "note" not in scan[0] and "cost" not in scan[0] and "start_time" not in scan[0]
