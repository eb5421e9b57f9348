"""Per-case aggregates and case selection.

Every operator here is one ``groupBy(log_id, case_id)`` aggregate.  Spark
computes partial aggregates before the shuffle, so a catch-all case with a
large share of the lines is combined map-side like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.timestamps import US_PER_MIN, US_PER_SEC, micros_between
from flowlens.operators.sequence import CASE_KEYS
from flowlens.operators.stats import exact_sum, scaled


def _span_us():
    return micros_between(F.min("start_ts"), F.max("end_ts"))


def case_spans(events: DataFrame) -> DataFrame:
    """Per case: first start, last end, span (minutes and seconds), rows and labelled events."""
    agg = events.groupBy(*CASE_KEYS).agg(
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
        _span_us().alias("span_us"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("event").alias("n_events"),
    )
    return agg.select(
        *CASE_KEYS, "first_start", "last_end",
        (F.col("span_us") / F.lit(US_PER_MIN)).alias("span_min"),
        (F.col("span_us") / F.lit(US_PER_SEC)).alias("span_sec"),
        "n_rows", "n_events")


def case_work_time(events: DataFrame) -> DataFrame:
    """Per case: worked minutes (sum of event durations, 0 if none), first start, last end, events."""
    return events.groupBy(*CASE_KEYS).agg(
        F.coalesce(scaled(exact_sum("duration_us"), US_PER_MIN), F.lit(0.0)).alias("work_min"),
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
        F.count("event").alias("n_events"),
    )


def case_event_counts(events: DataFrame) -> DataFrame:
    """Per case: number of events with a non-null label (0 if all are null)."""
    return events.groupBy(*CASE_KEYS).agg(F.count("event").alias("n_events"))


def case_summary(events: DataFrame) -> DataFrame:
    """Per case: span, rows, distinct labels, and sorted distinct systems and users.

    Systems and users come from fixed vocabularies, so the sets stay small.
    """
    return events.groupBy(*CASE_KEYS).agg(
        (_span_us() / F.lit(US_PER_MIN)).alias("span_min"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event").alias("n_labels"),
        F.sort_array(F.collect_set("system_name")).alias("systems"),
        F.sort_array(F.collect_set("user_name")).alias("users"),
    )


def list_cases(events: DataFrame) -> DataFrame:
    """Distinct ``(log_id, case_id)`` pairs."""
    return events.select(*CASE_KEYS).distinct()


@dataclass(frozen=True)
class CaseCriteria:
    """Case selection; an unset field is not tested.

    Dates are timestamps (a bare date means midnight).  ``start_lo`` requires
    some event to start at or after it, ``end_hi`` some event to end at or
    before it: any event, not containment.
    """

    min_span_min: float | None = None
    max_span_min: float | None = None
    min_events: int | None = None
    max_events: int | None = None
    system: str | None = None
    user: str | None = None
    start_lo: str | None = None
    end_hi: str | None = None


def filter_cases(events: DataFrame, criteria: CaseCriteria) -> DataFrame:
    """Cases meeting every set criterion, combined with AND, in one aggregate."""
    c = criteria
    aggs = [F.lit(True).alias("ok")]
    conds = []
    if c.min_span_min is not None or c.max_span_min is not None:
        aggs.append((_span_us() / F.lit(US_PER_MIN)).alias("span_min"))
        if c.min_span_min is not None:
            conds.append(F.col("span_min") >= F.lit(c.min_span_min))
        if c.max_span_min is not None:
            conds.append(F.col("span_min") <= F.lit(c.max_span_min))
    if c.min_events is not None or c.max_events is not None:
        aggs.append(F.count(F.lit(1)).alias("n"))
        if c.min_events is not None:
            conds.append(F.col("n") >= c.min_events)
        if c.max_events is not None:
            conds.append(F.col("n") <= c.max_events)
    if c.system is not None:
        aggs.append(F.bool_or(F.coalesce(F.col("system_name") == F.lit(c.system), F.lit(False))).alias("on_system"))
        conds.append(F.col("on_system"))
    if c.user is not None:
        aggs.append(F.bool_or(F.coalesce(F.col("user_name") == F.lit(c.user), F.lit(False))).alias("by_user"))
        conds.append(F.col("by_user"))
    if c.start_lo is not None:
        aggs.append(F.max("start_ts").alias("last_start"))
        conds.append(F.col("last_start") >= F.lit(c.start_lo).cast("timestamp_ntz"))
    if c.end_hi is not None:
        aggs.append(F.min("end_ts").alias("first_end"))
        conds.append(F.col("first_end") <= F.lit(c.end_hi).cast("timestamp_ntz"))
    out = events.groupBy(*CASE_KEYS).agg(*aggs)
    for cond in conds:
        out = out.where(F.coalesce(cond, F.lit(False)))
    return out.select(*CASE_KEYS)
