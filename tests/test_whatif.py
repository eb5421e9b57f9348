"""Scenario totals of cases."""

from __future__ import annotations

import datetime as dt

from flowlens.operators.whatif import scenario_case_totals_preaggregated


def test_scenarios_become_rows_after_the_sums(spark):
    """Expanded before them, each line of a case and activity is shuffled once for every scenario."""
    minute = 60_000_000
    events = spark.createDataFrame(
        [("L", "a", "Review", 10 * minute), ("L", "a", "Review", 20 * minute), ("L", "a", None, minute), ("L", "b", "Pay", None)],
        "log_id string, case_id string, activity string, duration_us bigint")
    rules = spark.createDataFrame(
        [("fast", "Review", "SPEEDUP", "0.5"), ("fixed", "Review", "DETERMINISTIC", "0:05:00"), ("none", "Pay", "OTHER", None)],
        "scenario string, activity string, kind string, amount string").selectExpr("*", f"timestamp_ntz'{dt.date(2024, 1, 1)}' AS set_at")
    totals = scenario_case_totals_preaggregated(events, rules)
    found = {(r.scenario, r.case_id): (r.baseline_work_min, r.scenario_work_min) for r in totals.collect()}
    assert found == {
        ("fast", "a"): (31, 16), ("fixed", "a"): (31, 11), ("none", "a"): (31, 31),
        ("fast", "b"): (0, 0), ("fixed", "b"): (0, 0), ("none", "b"): (0, 0)}
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
