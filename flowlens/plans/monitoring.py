"""Jobs that watch incoming logs: faulty lines and the current state of cases."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.line_faults import fault_counts, line_faults
from flowlens.plans.common import PREPARED_EVENTS_SQL
from flowlens.session import checkpoint_dir
from flowlens.sources.tables import read_log_rows, read_uploads
from flowlens.streaming.case_status import current_status, stream_case_status


def log_quality_report(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Count the faulty lines of every live log and set them aside in the Parquet table ``quarantine``.

    The table gets every faulty line, unchanged, with the names of its faults.  It must not
    exist yet; by default it is a new folder below the shared checkpoint folder.
    """
    quarantine = quarantine or f"{checkpoint_dir(spark)}/quarantine-{uuid.uuid4().hex}"
    uploads, log_rows = read_uploads(spark, tables_dir), read_log_rows(spark, tables_dir)
    line_faults(uploads, log_rows).where(F.size("faults") > 0).write.parquet(quarantine)
    return fault_counts(uploads, log_rows, spark.read.parquet(quarantine))


def live_case_status(spark: SparkSession, tables_dir: str, status_dir: str | None = None) -> DataFrame:
    """Read the log lines as a stream up to its present end and return the state of every case.

    Called again with the same ``status_dir``, it reads only the files that are new.
    """
    status_dir = status_dir or f"{checkpoint_dir(spark)}/case-status-{uuid.uuid4().hex}"
    # Written as a pattern: a file stream takes a table that is one file only that way.
    lines = f"{tables_dir.rstrip('/')}/{{log_rows}}.parquet"
    stream_case_status(spark, read_uploads(spark, tables_dir), lines, status_dir, available_now=True).awaitTermination()
    return current_status(spark, status_dir)


LOG_QUALITY_REPORT_SQL = PREPARED_EVENTS_SQL + """,
checked AS (
  SELECT log_id, case_id IS NULL AS no_case, event_label IS NULL AS no_event, start_p IS NULL AS bad_start,
         has_end AND end_p IS NULL AS bad_end, coalesce(has_end AND end_p < start_p, false) AS negative,
         rank() OVER (PARTITION BY log_id, case_ref, event, activity, task, system_name, user_name, team,
                                   start_time, end_time, cost, note ORDER BY line_no) > 1 AS repeated
  FROM lines
)
SELECT l.log_id, count(c.log_id) AS n_lines, count_if(no_case) AS n_no_case, count_if(no_event) AS n_no_event,
       count_if(bad_start) AS n_bad_start, count_if(bad_end) AS n_bad_end, count_if(negative) AS n_negative,
       count_if(repeated) AS n_repeated,
       count_if(no_case OR no_event OR bad_start OR bad_end OR negative OR repeated) AS n_faulty
FROM live_logs l LEFT JOIN checked c USING (log_id) GROUP BY l.log_id"""

LIVE_CASE_STATUS_SQL = PREPARED_EVENTS_SQL + """,
placed AS (
  SELECT *, row_number() OVER (PARTITION BY log_id, case_id
                               ORDER BY start_ts DESC NULLS LAST, event_seq DESC, event DESC NULLS LAST) AS place
  FROM events
)
SELECT log_id, case_id, count(*) AS n_events, min(start_ts) AS first_start, max(start_ts) AS last_start,
       max(event) FILTER (place = 1 AND start_ts IS NOT NULL) AS last_event
FROM placed GROUP BY ALL"""
