"""From raw upload lines to typed, normalised events.

``prepare_log`` is the base of every analysis: it keeps the lines of live
logs, resolves the two header dialects, strips case ids, parses times, fills a
missing end column from the start and derives durations.  The projections
below it expose each step on its own, one row per raw line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import strip_blank_or_null
from flowlens.functions.timestamps import US_PER_MIN, US_PER_SEC, micros_between, parse_event_time
from flowlens.sources.tables import header_flags, live_uploads

EVENT_COLUMNS = [
    "log_id", "case_id", "event_seq", "event", "activity", "task", "system_name",
    "user_name", "team", "start_ts", "end_ts", "duration_us", "duration_min",
]
# Tasks that share the lines of one log when its header flags are joined by shuffling.
LOG_PARTS = 16
FLAG_COLUMNS = [
    "has_case", "has_event", "has_activity", "has_task", "has_system", "has_user",
    "has_team", "has_start", "has_end",
]


def live_lines(uploads: DataFrame, log_rows: DataFrame, live_only: bool = True) -> DataFrame:
    """Lines of live logs with the header flags of their log attached.

    With ``live_only=False`` the given uploads are taken as they are (the
    caller has already chosen which logs count).

    The flags table has one small row per log.  Where it is too large to broadcast,
    lines are shuffled by log and a part of the line number: a large log is shared
    by many tasks, and work on other keys above the join shuffles on those keys
    instead of taking over whole logs.
    """
    chosen = live_uploads(uploads) if live_only else uploads
    parts = F.explode(F.sequence(F.lit(0), F.lit(LOG_PARTS - 1)))
    flags = header_flags(chosen).withColumn("log_part", parts)
    lines = log_rows.withColumn("log_part", F.pmod(F.xxhash64("line_no"), F.lit(LOG_PARTS)).cast("int"))
    return lines.join(flags, ["log_id", "log_part"], "inner").drop("log_part")


def resolved_labels(lines: DataFrame) -> tuple:
    """``(event, activity)`` columns after resolving the header dialects."""
    event = F.when(F.col("has_event"), F.col("event")).otherwise(F.col("activity"))
    activity = F.when(F.col("has_activity"), F.col("activity")).otherwise(F.col("event"))
    return event, activity


def parsed_times(lines: DataFrame, default_end: bool = True, time_formats: Sequence[str] = ()) -> tuple:
    """``(start_ts, end_ts)``; a log without an END TIME column ends where it starts."""
    start = parse_event_time(F.col("start_time"), time_formats)
    end = parse_event_time(F.col("end_time"), time_formats)
    if default_end:
        end = F.when(F.col("has_end"), end).otherwise(start)
    return start, end


def events_with_flags(uploads: DataFrame, log_rows: DataFrame, extra: list[str] | None = None,
                      live_only: bool = True, time_formats: Sequence[str] = ()) -> DataFrame:
    """Prepared events plus the per-log header flags (and any ``extra`` raw columns)."""
    lines = live_lines(uploads, log_rows, live_only)
    event, activity = resolved_labels(lines)
    start, end = parsed_times(lines, time_formats=time_formats)
    base = lines.select(
        "log_id",
        strip_blank_or_null(F.col("case_ref")).alias("case_id"),
        F.col("line_no").alias("event_seq"),
        event.alias("event"),
        activity.alias("activity"),
        "task", "system_name", "user_name", "team",
        start.alias("start_ts"),
        end.alias("end_ts"),
        *FLAG_COLUMNS,
        *(extra or []),
    ).where(F.col("case_id").isNotNull())
    dur = micros_between(F.col("start_ts"), F.col("end_ts"))
    return base.withColumn("duration_us", dur).withColumn(
        "duration_min", F.col("duration_us") / F.lit(US_PER_MIN)
    )


def prepare_log(uploads: DataFrame, log_rows: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Typed, normalised events of every live log; one row per kept line.

    Lines whose stripped case id is null or empty are dropped.  ``event_seq``
    is the line number; with the start time it fixes the order of a case.
    ``time_formats`` names further layouts of times, such as ``dd.MM.yyyy HH:mm``.
    """
    return events_with_flags(uploads, log_rows, time_formats=time_formats).select(*EVENT_COLUMNS)


def parse_timestamps(uploads: DataFrame, log_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Parsed start and end of every line of a live log; bad text becomes null.

    With ``strict=True`` the result raises when a non-null time text does not
    parse (``assert_true`` fails the job), instead of returning null.
    """
    lines = live_lines(uploads, log_rows)
    start, end = parsed_times(lines, default_end=False)
    out = lines.select("log_id", "line_no", start.alias("start_ts"), end.alias("end_ts"),
                       "start_time", "end_time")
    if strict:
        bad = (F.col("start_time").isNotNull() & F.col("start_ts").isNull()) | (
            F.col("end_time").isNotNull() & F.col("end_ts").isNull())
        out = out.where(F.assert_true(~bad, "unparseable event time").isNull())
    return out.select("log_id", "line_no", "start_ts", "end_ts")


def default_end_time(uploads: DataFrame, log_rows: DataFrame) -> DataFrame:
    """Start and end of every line; logs without an END TIME column end at the start."""
    lines = live_lines(uploads, log_rows)
    start, end = parsed_times(lines, default_end=True)
    return lines.select("log_id", "line_no", start.alias("start_ts"), end.alias("end_ts"))


def normalize_case_id(uploads: DataFrame, log_rows: DataFrame) -> DataFrame:
    """Stripped case id of every line; null or blank ids stay (as null)."""
    return live_lines(uploads, log_rows).select(
        "log_id", "line_no", strip_blank_or_null(F.col("case_ref")).alias("case_id"))


def resolve_columns(uploads: DataFrame, log_rows: DataFrame) -> DataFrame:
    """Event and activity label of every line after resolving the header dialects."""
    lines = live_lines(uploads, log_rows)
    event, activity = resolved_labels(lines)
    return lines.select("log_id", "line_no", event.alias("event"), activity.alias("activity"))


def event_durations(events: DataFrame) -> DataFrame:
    """Duration of each event in minutes and seconds (negative kept, null if a time is null)."""
    return events.select(
        "log_id", "event_seq",
        (F.col("duration_us") / F.lit(US_PER_MIN)).alias("duration_min"),
        (F.col("duration_us") / F.lit(US_PER_SEC)).alias("duration_sec"),
    )


LABEL_LEVELS = {
    "event": ("event", None),
    "activity": ("activity", "has_activity"),
    "task": ("task", "has_task"),
    "system_name": ("system_name", "has_system"),
}


def abstract_activity(events_flagged: DataFrame, level: str = "event") -> DataFrame:
    """Adds ``label``: the chosen label column, or the event where the log lacks it.

    The fallback is per log (by header), never per null value.
    """
    col_name, flag = LABEL_LEVELS[level]
    label = F.col(col_name) if flag is None else F.when(F.col(flag), F.col(col_name)).otherwise(F.col("event"))
    return events_flagged.withColumn("label", label)
