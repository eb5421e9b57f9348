"""Repeated activities, the transition matrix and the filtered tables agree with the jobs they extend."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.plans import analysis, discovery


def test_rework_and_matrix_agree_with_the_graph(spark, odd):
    edges = {tuple(r) for r in discovery.dfg(spark, odd).select("log_id", "source", "target", "frequency").collect()}
    matrix = [tuple(r) for r in discovery.activity_transition_matrix(spark, odd).collect()]
    assert {r for r in matrix if r[3]} == edges and len({r[:3] for r in matrix}) == len(matrix)
    rework = discovery.rework_cases(spark, odd)
    assert rework.where("n_self_loops + n_returns <> n_occurrences - 1 OR n_returns < 0 OR n_occurrences < 2").count() == 0
    loops = rework.groupBy("log_id", "event").agg(F.sum("n_self_loops").alias("n")).where("n > 0").collect()
    assert {tuple(r) for r in loops} == {(a, b, n) for a, b, c, n in edges if b == c}


def test_filtered_tables_agree_with_the_report(spark, odd):
    rows = analysis.filtered_analysis_tables(spark, odd).collect()
    report = analysis.filtered_analysis_report(spark, odd)
    assert sum(r.kind == "log" for r in rows) == report["kpis"].count() > 0
    want = {(r.log_id, r.event): r.frequency for r in report["activities"].where("event IS NOT NULL").collect()}
    assert {(r.log_id, r.event): r.frequency for r in rows if r.kind == "activity"} == want
