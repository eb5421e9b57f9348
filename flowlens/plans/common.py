"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dataclasses import replace

from flowlens.operators.prepare import events_with_flags, prepare_log
from flowlens.operators.sequence import DEFAULT_OPTIONS, SequenceOptions
from flowlens.sources.tables import log_rows_count, read_log_rows, read_uploads


def sequence_options(spark: SparkSession, tables_dir: str) -> SequenceOptions:
    """Case-order options for an upload folder: no case can exceed its line count."""
    return replace(DEFAULT_OPTIONS, max_case_rows=log_rows_count(spark, tables_dir))


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared events of every live log (see ``prepare_log``)."""
    return prepare_log(read_uploads(spark, tables_dir), read_log_rows(spark, tables_dir))


def flagged_events(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Prepared events with their log's header flags."""
    return events_with_flags(read_uploads(spark, tables_dir), read_log_rows(spark, tables_dir), extra)


def raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_uploads(spark, tables_dir), read_log_rows(spark, tables_dir)


def _parse_time_sql(x: str) -> str:
    """DuckDB expression parsing trimmed time text ``x`` like ``parse_event_time``."""
    return rf"""CASE
      WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
      THEN try_strptime(substr({x}, 1, 10) || ' ' || substr({x}, 12, 8), '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(rpad(coalesce(nullif(substr({x}, 21), ''), '0'), 6, '0') AS BIGINT))
      WHEN regexp_full_match({x}, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}')
      THEN try_strptime({x}, '%m/%d/%Y %H:%M')
    END"""


_STRIP = r"'^[ \t\r\n]+|[ \t\r\n]+$'"

# Expected-result SQL (DuckDB) for the prepared events of every live log.  Views
# named after the upload tables must exist.  It defines the CTEs
# ``live_logs``, ``lines`` (every line of a live log, parsed) and ``events``
# (prepared events, with header flags).
PREPARED_EVENTS_SQL = rf"""
WITH live_logs AS (
  SELECT log_id, file_name, header,
         list_contains(header, 'EVENT') AS has_event,
         list_contains(header, 'ACTIVITY') AS has_activity,
         list_contains(header, 'TASK') AS has_task,
         list_contains(header, 'SYSTEM NAME') AS has_system,
         list_contains(header, 'USER') AS has_user,
         list_contains(header, 'END TIME') AS has_end
  FROM uploads WHERE removed_at IS NULL
),
trimmed_lines AS (
  SELECT r.*, l.has_event, l.has_activity, l.has_task, l.has_system, l.has_user, l.has_end,
         regexp_replace(r.start_time, {_STRIP}, '', 'g') AS st,
         regexp_replace(r.end_time, {_STRIP}, '', 'g') AS et
  FROM log_rows r JOIN live_logs l USING (log_id)
),
lines AS (
  SELECT *,
    nullif(regexp_replace(case_ref, {_STRIP}, '', 'g'), '') AS case_id,
    CASE WHEN has_event THEN event ELSE activity END AS event_label,
    CASE WHEN has_activity THEN activity ELSE event END AS activity_label,
    {_parse_time_sql('st')} AS start_p,
    {_parse_time_sql('et')} AS end_p
  FROM trimmed_lines
),
events AS (
  SELECT log_id, case_id, line_no AS event_seq, event_label AS event, activity_label AS activity,
         task, system_name, user_name, team,
         start_p AS start_ts,
         CASE WHEN has_end THEN end_p ELSE start_p END AS end_ts,
         epoch_us(CASE WHEN has_end THEN end_p ELSE start_p END) - epoch_us(start_p) AS duration_us,
         (epoch_us(CASE WHEN has_end THEN end_p ELSE start_p END) - epoch_us(start_p)) / 60000000.0::DOUBLE
           AS duration_min,
         has_task, has_system, has_user, has_activity, cost, note
  FROM lines WHERE case_id IS NOT NULL
)"""

# Case order, transitions and waits on top of PREPARED_EVENTS_SQL (label = event).
SEQUENCE_SQL = PREPARED_EVENTS_SQL + r""",
seq AS (
  SELECT *, row_number() OVER w AS position,
         count(*) OVER (PARTITION BY log_id, case_id) AS case_len,
         lead(event_seq) OVER w AS next_seq, lead(event) OVER w AS next_label,
         lead(start_ts) OVER w AS next_start
  FROM events
  WINDOW w AS (PARTITION BY log_id, case_id ORDER BY start_ts ASC NULLS LAST, event_seq)
),
trans AS (
  SELECT log_id, case_id, event_seq, next_seq, event AS source, next_label AS target,
         epoch_us(next_start) - epoch_us(start_ts) AS transition_us,
         epoch_us(next_start) - epoch_us(end_ts) AS wait_us
  FROM seq WHERE next_seq IS NOT NULL AND event IS NOT NULL AND next_label IS NOT NULL
)"""


def mean_sql(x: str, scale: str) -> str:
    """DuckDB twin of ``scaled_mean(exact_sum(x), count(x), scale)``."""
    return f"(CAST(sum({x}) AS DOUBLE) / CAST(count({x}) AS DOUBLE)) / {scale}::DOUBLE"
