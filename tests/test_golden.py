"""Worked answers on the hand-checked log (values computed by hand)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.operators import activities as A
from flowlens.operators import cases as C
from flowlens.operators import discovery as D
from flowlens.operators import events as E
from flowlens.operators import markov as M
from flowlens.operators import whatif as W
from flowlens.operators.prepare import prepare_log
from flowlens.operators.sequence import SequenceOptions, case_variants
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def ev(spark):
    return prepare_log(*golden_tables(spark)).cache()


def _edges(df, col):
    return {(r.source, r.target): getattr(r, col) for r in df.collect()}


def test_path_bottlenecks(ev):
    pb = D.path_bottlenecks(D.transitions(ev))
    assert _edges(pb, "frequency") == {("Review", "Pay"): 3, ("Review", "Review"): 1, ("Submit", "Review"): 3}
    assert _edges(pb, "mean_transition_min") == {("Review", "Pay"): 40.0, ("Review", "Review"): 120.0,
                                                 ("Submit", "Review"): 20.0}
    assert _edges(pb, "score") == {("Review", "Pay"): 120.0, ("Review", "Review"): 120.0,
                                   ("Submit", "Review"): 60.0}
    order = [(r.source, r.target) for r in D.ranked(pb).collect()]
    assert order == [("Review", "Pay"), ("Review", "Review"), ("Submit", "Review")]


def test_waits_and_weighted_scores(ev):
    perf = D.performance_dfg(D.transitions(ev))
    assert _edges(perf, "mean_wait_sec") == {("Review", "Pay"): 800.0, ("Review", "Review"): 3600.0,
                                             ("Submit", "Review"): 400.0}
    assert _edges(perf, "median_wait_sec") == {("Review", "Pay"): 1200.0, ("Review", "Review"): 3600.0,
                                               ("Submit", "Review"): 600.0}
    w = _edges(D.weighted_bottlenecks(perf), "score")
    assert w == pytest.approx({("Review", "Pay"): 481.2, ("Review", "Review"): 2160.4,
                               ("Submit", "Review"): 241.2})


def test_markov_probabilities(ev):
    p = _edges(M.transition_probabilities(D.dfg(D.transitions(ev))), "probability")
    assert p == {("Review", "Pay"): 0.75, ("Review", "Review"): 0.25, ("Submit", "Review"): 1.0}


def test_case_spans_and_work(ev):
    spans = {r.case_id: r.span_min for r in C.case_spans(ev).collect()}
    assert spans == {"c1": 65.0, "c2": 185.0, "c3": 65.0, "c4": 10.0}
    work = {r.case_id: r.work_min for r in C.case_work_time(ev).collect()}
    assert work == {"c1": 45.0, "c2": 115.0, "c3": 35.0, "c4": 10.0}
    kpi = A.log_kpis(ev).first()
    assert (kpi.n_cases, kpi.n_events, kpi.mean_work_min) == (4, 11, 51.25)


def test_activity_bottlenecks_keep_their_own_means(ev):
    score = {r.event: r.score for r in A.activity_bottlenecks(ev).collect()}
    assert score == {"Review": 140.0, "Submit": 50.0, "Pay": 15.0}


def test_variants_and_start_activity(ev):
    top = D.top_variants(case_variants(ev), 3)
    got = [(r.rank, r.variant, r.n_cases) for r in top.orderBy("rank").collect()]
    assert got == [(1, ["Submit", "Review", "Pay"], 2), (2, ["Submit"], 1),
                   (3, ["Submit", "Review", "Review", "Pay"], 1)]
    assert D.start_activity(ev).first().start_activity == "Submit"


def test_filters_run_before_pairing(ev):
    kept = E.filter_event_types(ev, ["Submit", "Pay"])
    assert _edges(D.dfg(D.transitions(kept)), "frequency") == {("Submit", "Pay"): 3}


def test_what_if_scenarios(spark, ev):
    rules = spark.createDataFrame(
        [("speed", "Review", "SPEEDUP", "0.5", None), ("slow", "Review", "SLOWDOWN", "0.25", None),
         ("fixed", "Review", "DETERMINISTIC", "00:15:00", None), ("none", "Nothing", "SPEEDUP", "0.5", None)],
        "scenario string, activity string, kind string, amount string, set_at timestamp_ntz"
    ).withColumn("set_at", F.current_timestamp().cast("timestamp_ntz"))
    # The golden log has no ACTIVITY column, so activity falls back to the event label.
    cmp = {r.scenario: r for r in W.scenario_comparison(W.scenario_case_totals(W.apply_interventions(ev, rules)))
           .collect()}
    assert cmp["speed"].scenario_mean_min == pytest.approx(33.75)
    assert cmp["speed"].improvement_pct == pytest.approx(34.146, abs=1e-3)
    assert cmp["slow"].scenario_mean_min == pytest.approx(60.0)
    assert cmp["slow"].verdict == "slower"
    assert cmp["fixed"].scenario_mean_min == pytest.approx(31.25)
    assert cmp["none"].improvement_pct == 0.0


def test_shuffled_lines_give_the_same_answers(spark):
    from tests.golden import LINES
    a = prepare_log(*golden_tables(spark))
    # Reversed file order with the same line numbers: same case order.
    b = prepare_log(*golden_tables(spark, shuffle=True))
    assert D.dfg(D.transitions(a)).exceptAll(D.dfg(D.transitions(b))).count() == 0
    assert len(LINES) == 11


def test_padded_and_null_case_ids(spark):
    from tests.golden import HEADER
    lines = [(" c1", "A", "2023-01-01 09:00:00", "2023-01-01 09:10:00", None, None, None),
             ("c1\t", "B", "2023-01-01 10:00:00", "2023-01-01 10:10:00", None, None, None),
             (None, "C", "2023-01-01 11:00:00", "2023-01-01 11:10:00", None, None, None),
             ("   ", "D", "2023-01-01 11:00:00", "2023-01-01 11:10:00", None, None, None)]
    ev = prepare_log(*golden_tables(spark, lines=lines, header=HEADER))
    assert [r.case_id for r in C.list_cases(ev).collect()] == ["c1"]
    assert _edges(D.dfg(D.transitions(ev)), "frequency") == {("A", "B"): 1}


def test_null_label_breaks_pairs(spark):
    from tests.golden import HEADER
    lines = [("c1", "A", "2023-01-01 09:00:00", "2023-01-01 09:10:00", None, None, None),
             ("c1", None, "2023-01-01 10:00:00", "2023-01-01 10:10:00", None, None, None),
             ("c1", "B", "2023-01-01 11:00:00", "2023-01-01 11:10:00", None, None, None)]
    ev = prepare_log(*golden_tables(spark, lines=lines, header=HEADER))
    assert D.transitions(ev).count() == 0
    assert D.transitions(ev, options=SequenceOptions(chunk_rows=1, sample_hits=1)).count() == 0


def test_missing_end_column_gives_zero_durations(spark):
    lines = [("c1", "A", "2023-01-01 09:00:00"), ("c1", "B", "not a date")]
    lines = [(c, e, s, None, None, None, None) for c, e, s in lines]
    ev = prepare_log(*golden_tables(spark, lines=lines, header=["CASE ID", "EVENT", "START TIME"]))
    got = {r.event: r.duration_min for r in ev.collect()}
    assert got == {"A": 0.0, "B": None}


def test_preaggregated_totals_match_per_event_totals(spark, odd):
    from flowlens.plans.common import events
    from flowlens.sources.tables import read_interventions
    ev = events(spark, odd)
    rules = read_interventions(spark, odd)
    a = W.scenario_case_totals(W.apply_interventions(ev, rules)).select("scenario", "log_id", "case_id", "b_us", "s_us")
    b = W.scenario_case_totals_preaggregated(ev, rules).select("scenario", "log_id", "case_id", "b_us", "s_us")
    assert a.count() == b.count()
    joined = a.join(b, ["scenario", "log_id", "case_id"])
    assert joined.count() == a.count()
    assert joined.where(F.abs(a.s_us - b.s_us) > 1e-3).count() == 0
    assert joined.where(a.b_us != b.b_us).count() == 0
