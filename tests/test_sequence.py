"""Case order: the chunked path for hot cases gives the same answers as one window."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowlens.operators import discovery
from flowlens.operators.discovery import ranked_variants, transitions
from flowlens.operators.sequence import SequenceOptions, case_sequence, case_variants, hot_cases
from flowlens.plans.common import events

SMALL_CHUNKS = SequenceOptions(chunk_rows=200, oversplit=4, sample_hits=16)
SEQ_COLUMNS = ["log_id", "case_id", "event_seq", "position", "case_len", "next_seq", "next_label",
               "next_start_ts", "case_first_start", "case_last_end", "run_sum", "case_sum"]


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_hot_case_is_found(spark, sf001):
    hot = hot_cases(events(spark, sf001), SMALL_CHUNKS)
    assert hot is not None
    ids = {r.case_id for r in hot.collect()}
    assert "PA-000000000" in ids


def test_chunked_sequence_matches_single_window(spark, sf001):
    ev = events(spark, sf001)
    one = case_sequence(ev, running_sum="duration_us").select(*SEQ_COLUMNS)
    chunked = case_sequence(ev, running_sum="duration_us", options=SMALL_CHUNKS).select(*SEQ_COLUMNS)
    _same(one, chunked)


def test_chunked_variants_and_transitions_match(spark, odd):
    ev = events(spark, odd)
    _same(case_variants(ev), case_variants(ev, options=SMALL_CHUNKS))
    _same(transitions(ev), transitions(ev, options=SMALL_CHUNKS))


def _toy(spark):
    t = dt.datetime(2024, 1, 1, 8, 0)
    rows = []
    # One long case with null starts, tied starts and null labels; two short ones.
    for i in range(40):
        start = None if i % 9 == 4 else t + dt.timedelta(minutes=(i // 2) * 7)
        label = None if i % 11 == 5 else f"A{i % 3}"
        rows.append(("L1", "big", i + 1, label, start, start and start + dt.timedelta(minutes=3), 180_000_000))
    rows.append(("L1", "small", 100, "A0", t, t, 0))
    rows.append(("L1", "small", 101, "A1", t, None, None))
    rows.append(("L2", "big", 1, "A2", None, None, None))
    return spark.createDataFrame(
        rows, "log_id string, case_id string, event_seq bigint, event string, start_ts timestamp_ntz, "
              "end_ts timestamp_ntz, duration_us bigint")


def test_chunked_path_on_ties_and_null_starts(spark):
    ev = _toy(spark)
    tiny = SequenceOptions(chunk_rows=5, oversplit=2, sample_hits=4)
    assert hot_cases(ev, tiny) is not None
    one = case_sequence(ev, running_sum="duration_us").select(*SEQ_COLUMNS)
    chunked = case_sequence(ev, running_sum="duration_us", options=tiny).select(*SEQ_COLUMNS)
    _same(one, chunked)
    _same(case_variants(ev), case_variants(ev, options=tiny))


def test_case_order_puts_null_starts_last_and_breaks_ties_by_line(spark):
    ev = _toy(spark).where(F.col("case_id") == "big").where(F.col("log_id") == "L1")
    rows = case_sequence(ev).orderBy("position").collect()
    starts = [r.start_ts for r in rows]
    n_null = sum(s is None for s in starts)
    assert all(s is None for s in starts[-n_null:])
    timed = [(r.start_ts, r.event_seq) for r in rows if r.start_ts is not None]
    assert timed == sorted(timed)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("head", [2, 1000])
def test_ranked_variants_of_long_cases(spark, monkeypatch, head):
    """Long cases that are equal, differ late or not at all from short ones rank as whole variants do."""
    monkeypatch.setattr(discovery, "HEAD", head)
    t = dt.datetime(2024, 1, 1)
    long = ["A", None, "B", "C"] * 8
    cases = {  # made-up cases of two logs
        "L1": [long, long, long[:-1] + ["D"], long[:-1] + [None], ["A", "B"], ["A", "B"], ["A", "B"], ["A", None], ["B"]],
        "L2": [long[:-1] + ["D"], long, long[:3], long[:2], ["Z"]],
    }
    rows = [
        (log, f"case {i}", 100 * i + j, label, t + dt.timedelta(minutes=j), None)
        for log, own in cases.items() for i, labels in enumerate(own) for j, label in enumerate(labels)
    ]
    ev = spark.createDataFrame(
        rows, "log_id string, case_id string, event_seq long, event string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    tiny = SequenceOptions(chunk_rows=20, oversplit=4, sample_hits=20)
    assert hot_cases(ev, tiny).count() == 6
    for k in (1, 2, 3, 5):
        for plain, found in zip(ranked_variants(ev, k), ranked_variants(ev, k, options=tiny)):
            _same(plain, found)


def test_long_cases_are_not_gathered_by_a_join(spark):
    """A join that shuffles by case would put a whole catch-all case into one task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, cases = ranked_variants(_toy(spark), options=SequenceOptions(chunk_rows=5, oversplit=2, sample_hits=4))
        plan = cases._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "LeftAnti" in plan
    assert not [x for x in plan.splitlines() if "SortMergeJoin" in x and "LeftAnti" in x]


def test_long_cases_are_told_apart_from_stored_events(spark):
    """Events come from parsed text, which each of the many reads would parse again."""
    parsed = _toy(spark).withColumn("event", F.when(F.col("event").rlike("^[^#]*$"), F.col("event")))
    for found in ranked_variants(parsed, options=SequenceOptions(chunk_rows=5, oversplit=2, sample_hits=4)):
        assert "RLIKE" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_events_are_shuffled_once_beside_long_cases(spark):
    """Only chunks of long cases need sums beside the window; summing up every case would shuffle all events again."""
    tiny = SequenceOptions(chunk_rows=5, oversplit=2, sample_hits=4)
    plan = case_sequence(_toy(spark), running_sum="duration_us", options=tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
