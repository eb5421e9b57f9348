"""An event-log store on Parquet: ingest, manifest, load and drop.

Layout under the store root:

* ``events/run=<run>/log_id=<id>/*.parquet``: prepared events, written once
  per ingest run, partitioned by log;
* ``manifest/run=<run>/*.parquet``: one entry per log and action
  (``stored`` or ``dropped``), appended after the events of that run.

A log is *stored* when its latest manifest entry says so; readers take its
events from the run named in that entry and ignore anything else.  This makes
every step restartable without deleting files:

* a run stopped before its manifest entries are written leaves only
  unreferenced event files, and the next run stores those logs again;
* logs already stored are skipped, so running again stores each log once;
* dropping a log appends a ``dropped`` entry, after which readers no longer
  see its events or its manifest row.

``compact`` then copies what is left into a new *generation*, a folder with the
same layout, and switches readers and writers to it with one entry in
``generations/``.  No file of the current generation holds a dropped log.  The store
removes no files: folders of earlier generations can be deleted once nothing reads them.

Lines are clustered by log and case before they are written, and files carry a
Bloom filter on ``case_id``, so a log has few files and one case is found in few of them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators.prepare import EVENT_COLUMNS, events_with_flags
from flowlens.operators.sequence import case_sequence
from flowlens.session import checkpoint_dir, path_exists
from flowlens.sources.tables import header_flags

STORED_COLUMNS = EVENT_COLUMNS + ["cost", "note", "extra"]
EVENTS_SCHEMA = (
    "case_id string, event_seq bigint, event string, activity string, task string, "
    "system_name string, user_name string, team string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
    "duration_us bigint, duration_min double, cost string, note string, extra map<string,string>, run string, log_id string"
)
MANIFEST_SCHEMA = (
    "log_id string, file_name string, columns array<string>, n_events bigint, n_cases bigint, "
    "state string, at timestamp_ntz, run string"
)


def _utc_now() -> str:
    """Time of a manifest entry, the same whatever the zone of the machine that writes it."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


class LogStore:
    """Event logs kept under ``root`` (any Hadoop-compatible folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading -----------------------------------------------------------
    def folder(self) -> str:
        """The current generation's folder; the root itself before the first ``compact``."""
        path = f"{self.root}/generations"
        if not path_exists(self.spark, path):
            return self.root
        latest = self.spark.read.schema("name string, at timestamp_ntz").parquet(path).agg(F.max_by("name", "at")).first()[0]
        return f"{self.root}/{latest}" if latest else self.root

    def manifest_entries(self) -> DataFrame:
        path = f"{self.folder()}/manifest"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).option("basePath", path).parquet(path)

    def current(self) -> DataFrame:
        """The latest manifest entry of each log that is currently stored."""
        w = Window.partitionBy("log_id").orderBy(
            F.col("at").desc(), F.when(F.col("state") == "dropped", 0).otherwise(1))
        latest = self.manifest_entries().withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")
        return latest.where(F.col("state") == "stored")

    def manifest(self) -> DataFrame:
        """One row per stored log: file name, header columns, line count and distinct cases."""
        return self.current().select("log_id", "file_name", "columns", "n_events", "n_cases")

    def events(self) -> DataFrame:
        """Stored events of every stored log (from the run that stored it)."""
        path = f"{self.folder()}/events"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], EVENTS_SCHEMA).select(*STORED_COLUMNS)
        ev = self.spark.read.schema(EVENTS_SCHEMA).option("basePath", path).parquet(path)
        live = self.current().select("log_id", "run")
        return ev.join(live, ["log_id", "run"], "left_semi").select(*STORED_COLUMNS)

    def load(self, log_id: str) -> DataFrame:
        """Events of one stored log; an unknown or dropped id gives no rows.

        The filter on the partition column prunes the scan to that log's folders.
        """
        return self.events().where(F.col("log_id") == F.lit(log_id))

    def trace(self, log_id: str, case_id: str) -> DataFrame:
        """One case's events in case order, with ``position`` and every column of its upload."""
        return case_sequence(self.load(log_id).where(F.col("case_id") == F.lit(case_id))).select("position", *STORED_COLUMNS)

    # -- writing -----------------------------------------------------------
    def _write_events(self, events: DataFrame, folder: str, run: str) -> None:
        clustered = events.select(*STORED_COLUMNS).repartitionByRange("log_id", "case_id", "event_seq")
        clustered.sortWithinPartitions("log_id", "case_id").write.mode("append").partitionBy("log_id").option(
            "parquet.bloom.filter.enabled#case_id", True).parquet(f"{folder}/events/run={run}")

    def _append_manifest(self, rows: DataFrame, run: str, folder: str | None = None) -> None:
        rows.select(*[c.split()[0] for c in MANIFEST_SCHEMA.split(", ") if not c.startswith("run ")]) \
            .write.mode("append").parquet(f"{folder or self.folder()}/manifest/run={run}")

    def ingest(self, uploads: DataFrame, log_rows: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
        """Store every live, valid, not yet stored log; return the stored events.

        A log is live when its removal was not requested (or was requested
        after ``as_of``).  A log whose header lacks a case column, both EVENT
        and ACTIVITY, or START TIME is not stored.
        """
        spark = self.spark
        checkpoint_dir(spark)
        live = uploads.where(F.col("removed_at").isNull()) if as_of is None else uploads.where(
            F.col("removed_at").isNull() | (F.col("removed_at") > F.lit(as_of)))
        flags = header_flags(live)
        valid = flags.where(F.col("has_case") & (F.col("has_event") | F.col("has_activity")) & F.col("has_start"))
        stored = self.current().select("log_id")
        pending = valid.select("log_id").join(stored, "log_id", "left_anti")
        pending_ids = pending.checkpoint()
        if pending_ids.isEmpty():
            return self.events()
        run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        rows = log_rows.join(pending_ids, "log_id", "left_semi")
        lives = live.join(pending_ids, "log_id", "left_semi")
        if "extra" not in rows.columns:
            rows = rows.withColumn("extra", F.lit(None).cast("map<string,string>"))
        folder = self.folder()
        self._write_events(events_with_flags(lives, rows, extra=["cost", "note", "extra"], live_only=False), folder, run)
        n_lines = rows.groupBy("log_id").agg(F.count(F.lit(1)).alias("n_events"))
        written = spark.read.schema(EVENTS_SCHEMA).parquet(f"{folder}/events/run={run}") \
            if path_exists(spark, f"{folder}/events/run={run}") else None
        n_cases = (written.select("log_id", "case_id").distinct().groupBy("log_id")
                   .agg(F.count(F.lit(1)).alias("n_cases")) if written is not None
                   else spark.createDataFrame([], "log_id string, n_cases bigint"))
        entries = lives.select("log_id", "file_name", F.col("header").alias("columns")) \
            .join(n_lines, "log_id", "left").join(n_cases, "log_id", "left") \
            .select("log_id", "file_name", "columns",
                    F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
                    F.coalesce("n_cases", F.lit(0)).cast("bigint").alias("n_cases"),
                    F.lit("stored").alias("state"),
                    F.lit(_utc_now()).cast("timestamp_ntz").alias("at"))
        self._append_manifest(entries, run, folder)
        return self.events()

    def drop(self, log_ids: DataFrame) -> None:
        """Drop the given logs (a ``log_id`` column); absent or already dropped logs are no-ops.

        If any was stored, the others move to a new generation, whose files hold no dropped log.
        """
        targets = self.current().join(log_ids.select("log_id").distinct(), "log_id", "left_semi")
        if targets.isEmpty():
            return
        run = "drop-" + uuid.uuid4().hex[:12]
        self._append_manifest(
            targets.select("log_id", "file_name", "columns", "n_events", "n_cases",
                           F.lit("dropped").alias("state"),
                           F.lit(_utc_now()).cast("timestamp_ntz").alias("at")), run)
        self.compact()

    def compact(self) -> None:
        """Copy all stored logs into a new generation and switch to it.

        The switch is one small file, written last: a stopped run changes nothing
        for readers.  A log that another job stores meanwhile is missing from the
        new generation, and the next ingest stores it again.
        """
        run = uuid.uuid4().hex
        name = f"generation-{run}"
        kept = self.current().checkpoint()
        events = self.spark.read.schema(EVENTS_SCHEMA).parquet(f"{self.folder()}/events")
        self._write_events(events.join(kept.select("log_id", "run"), ["log_id", "run"], "left_semi"), f"{self.root}/{name}", run)
        self._append_manifest(kept, run, f"{self.root}/{name}")
        switch = self.spark.range(1).select(F.lit(name).alias("name"), F.lit(_utc_now()).cast("timestamp_ntz").alias("at"))
        switch.coalesce(1).write.mode("append").parquet(f"{self.root}/generations")

    def stored_counts(self) -> DataFrame:
        """Per stored log with at least one event: number of stored events."""
        return self.events().groupBy("log_id").agg(F.count(F.lit(1)).alias("n_events"))
