"""The event store: exactly-once ingest, restart after a stop, manifest, load and drop."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from flowlens.operators.prepare import prepare_log
from flowlens.plans import store as jobs
from flowlens.sources.store import STORED_COLUMNS, LogStore
from flowlens.sources.tables import LOG_ROWS_SCHEMA, UPLOADS_SCHEMA, read_log_rows, read_uploads
from flowlens.session import checkpoint_dir


def _store(spark):
    checkpoint_dir(spark)
    return LogStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))


def test_ingest_is_exactly_once_and_matches_prepared_events(spark, sf0001):
    uploads, rows = read_uploads(spark, sf0001), read_log_rows(spark, sf0001)
    store = _store(spark)
    first = store.ingest(uploads, rows)
    again = store.ingest(uploads, rows)
    assert first.count() == again.count()
    want = prepare_log(uploads, rows)
    got = again.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert again.columns == STORED_COLUMNS
    live = uploads.where(F.col("removed_at").isNull()).count()
    assert store.manifest().count() == live


def test_unfinished_run_is_ignored_and_redone(spark, sf0001):
    uploads, rows = read_uploads(spark, sf0001), read_log_rows(spark, sf0001)
    store = _store(spark)
    # A run that wrote events but stopped before its manifest entries.
    ev = prepare_log(uploads, rows).withColumn("cost", F.lit(None).cast("string")) \
        .withColumn("note", F.lit(None).cast("string")).withColumn("extra", F.lit(None).cast("map<string,string>"))
    ev.select(*STORED_COLUMNS).write.partitionBy("log_id").parquet(f"{store.root}/events/run=stopped")
    assert store.events().count() == 0
    store.ingest(uploads, rows)
    assert store.events().count() == prepare_log(uploads, rows).count()


def test_drop_removes_logs_from_every_view(spark, sf0001):
    uploads, rows = read_uploads(spark, sf0001), read_log_rows(spark, sf0001)
    store = _store(spark)
    # Ingest as of a time before any removal, so removed logs are stored first.
    store.ingest(uploads, rows, as_of=dt.datetime(2000, 1, 1))
    removed = uploads.where(F.col("removed_at").isNotNull()).select("log_id")
    gone = [r.log_id for r in removed.collect()]
    assert gone and store.load(gone[0]).count() > 0
    store.drop(removed)
    store.drop(removed)
    assert store.load(gone[0]).count() == 0
    assert store.manifest().where(F.col("log_id").isin(gone)).count() == 0
    files = store.events().inputFiles() + spark.read.parquet(f"{store.folder()}/events").inputFiles()
    assert store.folder() != store.root and files and not any(x in path for x in gone for path in files)
    kept = {r.log_id for r in store.stored_counts().collect()}
    assert not kept & set(gone)
    assert store.load("ffffffffffffffffffffffff").count() == 0


def test_manifest_and_store_follow_the_uploads(spark):
    """Live logs without lines or a case column are listed; a log removed after it was stored disappears."""
    folder = tempfile.mkdtemp(prefix="run-uploads-", dir="/tmp")
    full = ["CASE ID", "EVENT", "START TIME", "END TIME"]
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)

    def write(name, removed):
        spark.createDataFrame(
            [("a", "a.csv", early, "u", full, None), ("b", "b.csv", early, "u", full, removed),
             ("empty", "e.csv", early, "u", full, None), ("caseless", "c.csv", early, "u", ["EVENT", "COST"], None)],
            UPLOADS_SCHEMA).write.parquet(f"{folder}/{name}/uploads.parquet")
        spark.createDataFrame(
            [(log, n, case, "Intake", None, None, None, None, None, "2024-01-01 08:00:00", None, None, None)
             for log, n, case in [("a", 1, " x "), ("a", 2, "x"), ("a", 3, ""), ("b", 1, "y"), ("caseless", 1, None)]],
            LOG_ROWS_SCHEMA).write.parquet(f"{folder}/{name}/log_rows.parquet")
        return f"{folder}/{name}"

    before, after = write("before", None), write("after", late)
    listed = {r.log_id: (r.n_events, r.n_cases) for r in jobs.log_manifest(spark, before).collect()}
    assert listed == {"a": (3, 1), "b": (1, 1), "empty": (0, 0), "caseless": (1, None)}
    root = f"{folder}/store"
    assert {r.log_id for r in jobs.ingest_logs(spark, before, root).collect()} == {"a", "b"}
    assert {r.log_id for r in jobs.ingest_logs(spark, after, root).collect()} == {"a"}
    assert [tuple(r) for r in jobs.drop_log(spark, after, root).collect()] == [("a", 2)]
    assert jobs.load_stored_log(spark, after, "b", root).count() == 0
