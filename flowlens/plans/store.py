"""Store jobs: ingest every live log, list, load and drop stored logs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.text import strip_blank_or_null
from flowlens.plans.common import PREPARED_EVENTS_SQL
from flowlens.plans.logs import DEFAULT_LOG_FILE
from flowlens.session import checkpoint_dir
from flowlens.sources.store import LogStore
from flowlens.sources.tables import header_flags, live_uploads, read_log_rows, read_uploads


def store_root(spark: SparkSession, tables_dir: str) -> str:
    """Default store folder for an upload folder: under the shared checkpoint folder.

    The same upload folder always maps to the same store, so re-running a job
    resumes and never stores a log twice.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/flowlens-store/{tag}"


def open_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> LogStore:
    return LogStore(spark, root or store_root(spark, tables_dir))


def ingest_logs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store every live log not yet stored and drop those removed since; returns the stored event table."""
    store = open_store(spark, tables_dir, root)
    uploads = read_uploads(spark, tables_dir)
    store.ingest(uploads, read_log_rows(spark, tables_dir))
    store.drop(uploads.where(F.col("removed_at").isNotNull()))
    return store.events().drop("extra")


def log_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live upload with file name, header columns, line count and distinct cases.

    Logs without lines count 0.  A header without a case column gives a null
    number of cases; such a log is listed although the store does not take it.
    """
    live = live_uploads(read_uploads(spark, tables_dir))
    case_id = strip_blank_or_null(F.col("case_ref"))
    counts = read_log_rows(spark, tables_dir).groupBy("log_id", case_id.alias("case_id")).agg(
        F.count(F.lit(1)).alias("n")).groupBy("log_id").agg(F.sum("n").alias("lines"), F.count("case_id").alias("cases"))
    listed = live.join(header_flags(live).select("log_id", "has_case"), "log_id").join(counts, "log_id", "left")
    return listed.select(
        "log_id", "file_name", F.col("header").alias("columns"), F.coalesce("lines", F.lit(0)).alias("n_events"),
        F.when(F.col("has_case"), F.coalesce("cases", F.lit(0))).alias("n_cases"))


def drop_log(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Drop every stored log whose removal was requested; report what remains."""
    ingest_logs(spark, tables_dir, root)
    return open_store(spark, tables_dir, root).stored_counts()


def load_stored_log(spark: SparkSession, tables_dir: str, log_id: str | None = None,
                    root: str | None = None) -> DataFrame:
    """Events of one log, read from the store after ingestion (none for an unknown or dropped id).

    Without ``log_id`` the live upload named ``DEFAULT_LOG_FILE`` is loaded.
    """
    ingest_logs(spark, tables_dir, root)
    if log_id is None:
        named = live_uploads(read_uploads(spark, tables_dir)).where(F.col("file_name") == DEFAULT_LOG_FILE)
        log_id = named.agg(F.min("log_id")).first()[0]
    return open_store(spark, tables_dir, root).load(log_id).drop("extra")


# Expected-result SQL (DuckDB) for the jobs above, as tests of them.
INGEST_LOGS_SQL = PREPARED_EVENTS_SQL + """
SELECT e.log_id, case_id, event_seq, event, activity, task, system_name, user_name, team,
       start_ts, end_ts, duration_us, duration_min, cost, note
FROM events e JOIN live_logs l USING (log_id)
WHERE (list_contains(l.header, 'CASE ID') OR list_contains(l.header, 'CASE_ID'))
  AND (list_contains(l.header, 'EVENT') OR list_contains(l.header, 'ACTIVITY'))
  AND list_contains(l.header, 'START TIME')"""

LOG_MANIFEST_SQL = PREPARED_EVENTS_SQL + """
SELECT l.log_id, l.file_name, l.header AS columns,
       (SELECT count(*) FROM log_rows r WHERE r.log_id = l.log_id) AS n_events,
       CASE WHEN list_contains(l.header, 'CASE ID') OR list_contains(l.header, 'CASE_ID')
            THEN (SELECT count(DISTINCT case_id) FROM events e WHERE e.log_id = l.log_id) END AS n_cases
FROM live_logs l"""

LOAD_STORED_LOG_SQL = INGEST_LOGS_SQL + f"""
  AND log_id = (SELECT min(log_id) FROM live_logs WHERE file_name = '{DEFAULT_LOG_FILE}')"""

DROP_LOG_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, count(*) AS n_events FROM events GROUP BY log_id"""
