"""Event filters.  An unset or empty argument means no filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_event_types(events: DataFrame, types: Sequence[str] | None) -> DataFrame:
    """Events whose label equals one of ``types`` exactly; null labels never match."""
    if not types:
        return events
    return events.where(F.col("event").isin(list(types)))


def filter_teams(events: DataFrame, teams: Sequence[str] | None) -> DataFrame:
    if not teams:
        return events
    return events.where(F.col("team").isin(list(teams)))


def filter_case(events: DataFrame, case_id: str | None) -> DataFrame:
    """Events of one (stripped) case id, in every log that has it."""
    if not case_id:
        return events
    return events.where(F.col("case_id") == F.lit(case_id))


def filter_start_range(events: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Events with ``lo <= start_ts <= hi``; applied only when both bounds are set.

    Bare dates mean midnight, so events later on the ``hi`` day are excluded.
    """
    if lo is None or hi is None:
        return events
    return events.where(F.col("start_ts").between(
        F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")))


def drop_incomplete_events(events: DataFrame) -> DataFrame:
    """Events with a case, a label, a start and an end (model input)."""
    return events.where(
        F.col("case_id").isNotNull() & F.col("event").isNotNull()
        & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
