"""Jobs that prepare events and expose each preparation step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import prepare as P
from flowlens.plans.common import PREPARED_EVENTS_SQL, events, flagged_events, raw


def prepare_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events(spark, tables_dir)


def parse_timestamps(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return P.parse_timestamps(*raw(spark, tables_dir), strict=strict)


def default_end_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.default_end_time(*raw(spark, tables_dir))


def normalize_case_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_case_id(*raw(spark, tables_dir))


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.resolve_columns(*raw(spark, tables_dir))


def event_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.event_durations(events(spark, tables_dir))


def abstract_activity(spark: SparkSession, tables_dir: str, level: str = "task") -> DataFrame:
    return P.abstract_activity(flagged_events(spark, tables_dir), level).select("log_id", "event_seq", "label")


# The catch-all log of unmatched intake events, used as the default log to load.
DEFAULT_LOG_FILE = "intake_unmatched_events.csv"


def load_log(spark: SparkSession, tables_dir: str, log_id: str | None = None) -> DataFrame:
    """Prepared events of one log; an unknown or removed id gives no rows.

    Without ``log_id`` the live upload named ``DEFAULT_LOG_FILE`` is loaded.
    """
    ev = events(spark, tables_dir)
    if log_id is not None:
        return ev.where(F.col("log_id") == F.lit(log_id))
    uploads, _ = raw(spark, tables_dir)
    chosen = uploads.where(F.col("removed_at").isNull() & (F.col("file_name") == DEFAULT_LOG_FILE))
    return ev.join(chosen.select("log_id"), "log_id", "left_semi")


# Expected-result SQL (DuckDB) for the jobs above, as tests of them.

PREPARE_LOG_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, case_id, event_seq, event, activity, task, system_name, user_name, team,
       start_ts, end_ts, duration_us, duration_min FROM events"""

PARSE_TIMESTAMPS_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, line_no, start_p AS start_ts, end_p AS end_ts FROM lines"""

DEFAULT_END_TIME_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, line_no, start_p AS start_ts, CASE WHEN has_end THEN end_p ELSE start_p END AS end_ts
FROM lines"""

NORMALIZE_CASE_ID_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, line_no, case_id FROM lines"""

RESOLVE_COLUMNS_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, line_no, event_label AS event, activity_label AS activity FROM lines"""

EVENT_DURATIONS_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, event_seq, duration_us / 60000000.0::DOUBLE AS duration_min,
       duration_us / 1000000.0::DOUBLE AS duration_sec FROM events"""

ABSTRACT_ACTIVITY_TASK_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, event_seq, CASE WHEN has_task THEN task ELSE event END AS label FROM events"""

LOAD_LOG_SQL = PREPARED_EVENTS_SQL + """
SELECT e.log_id, case_id, event_seq, event, activity, task, system_name, user_name, team,
       start_ts, end_ts, duration_us, duration_min
FROM events e JOIN live_logs l USING (log_id)
WHERE l.file_name = 'intake_unmatched_events.csv'"""
