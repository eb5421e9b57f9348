"""Wide upload files, and plans once the header table is too large to broadcast."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from flowlens.plans import analysis, discovery


@pytest.mark.parametrize("job, keys", [
    (discovery.path_bottlenecks, "log_id.*case_id"), (analysis.case_spans, "log_id.*case_id"),
    (analysis.activity_performance, "log_id.*event"), (analysis.filter_domains, "log_id"),
])
def test_logs_are_not_gathered_in_one_task(spark, sf0001, job, keys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above = plan[: plan.index("SortMergeJoin [log_id")]
    assert re.search(rf"hashpartitioning\([^)]*{keys}", above)
    assert "log_part" in plan


@pytest.mark.parametrize("job", [analysis.duration_box_stats, analysis.analysis_chart_data])
def test_charts_parse_the_lines_once(spark, sf0001, job):
    files = job(spark, sf0001).inputFiles()
    assert files and not [f for f in files if sf0001 in f]
